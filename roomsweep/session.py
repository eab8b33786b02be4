"""Session helpers: the reliable checkpoint folder and materialising shared intermediates."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


class NoCheckpointDir(RuntimeError):
    """No shared checkpoint folder is configured for the session."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``), registered with Spark."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured and sc.master.startswith("local"):
        # A local session runs on one machine, so a fresh local folder is shared by all its tasks.
        import tempfile
        configured = tempfile.mkdtemp(prefix="roomsweep-")
    if not configured:
        raise NoCheckpointDir(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and return it with its lineage cut.

    Raises ``NoCheckpointDir`` on a cluster whose session names no such folder.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint folder for one run's durable outputs."""
    base = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not base:
        base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"

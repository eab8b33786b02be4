"""Current state of the booking export: the newest line of every reservation.

The table lives in a folder of numbered snapshots (``version=N``), each partitioned by a
hash bucket of the site. A merge rewrites only the buckets its batch touches, so its cost
follows the batch, not the table. A snapshot counts once Spark has committed it (its
``_SUCCESS`` marker exists), so a merge that dies half-way changes nothing; each bucket is
read from the newest committed snapshot that holds it. Merging is an aggregation with
``max_by`` on ``exported_at`` and a set union of the export times seen, both commutative
and idempotent: any batch split or order, and any re-delivery, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = ["site_id", "booking_ref"]
RAW = ["status", "first_day", "start_date", "start_time", "end_time", "locations", "event_name", "exported_at"]
CURRENT_COLUMNS = KEY + RAW + ["versions"]


def reduce_versions(bookings: DataFrame) -> DataFrame:
    """Newest line per reservation, with the set of export times seen (map-side combined)."""
    return (bookings.groupBy(*KEY)
            .agg(F.max_by(F.struct(*RAW), "exported_at").alias("line"),
                 F.collect_set("exported_at").alias("seen")))


def _combine(states: DataFrame) -> DataFrame:
    return (states.groupBy(*KEY)
            .agg(F.max_by("line", F.col("line.exported_at")).alias("line"),
                 F.array_distinct(F.flatten(F.collect_list("seen"))).alias("seen")))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, table_path: str) -> list[int]:
    """Committed snapshot numbers of the table, ascending."""
    fs, root, jvm = _fs(spark, table_path)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("site_id")), F.lit(buckets)).cast("int")


def latest_buckets(spark: SparkSession, table_path: str) -> dict[int, str]:
    """Each bucket's folder in the newest committed snapshot that holds it."""
    fs, _, jvm = _fs(spark, table_path)
    latest = {}
    for v in committed_versions(spark, table_path):
        for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(f"{table_path}/version={v}")):
            name = st.getPath().getName()
            if name.startswith("site_bucket="):
                latest[int(name.split("=", 1)[1])] = f"{table_path}/version={v}/{name}"
    return latest


def _state(spark: SparkSession, table_path: str, buckets: set[int] | None = None) -> DataFrame | None:
    paths = [p for b, p in sorted(latest_buckets(spark, table_path).items()) if buckets is None or b in buckets]
    if not paths:
        return None
    return spark.read.option("basePath", table_path).parquet(*paths).drop("version")


def merge_bookings(spark: SparkSession, table_path: str, batch: DataFrame, buckets: int = 64) -> int:
    """Upsert one batch of raw booking lines into the table; returns the new snapshot number.

    ``buckets`` must stay the same for the life of a table.
    """
    incoming = reduce_versions(batch)
    touched = {r.b for r in incoming.select(_bucket(buckets).alias("b")).distinct().collect()}
    stored = _state(spark, table_path, touched)
    if stored is not None:
        stored = stored.drop("site_bucket")
    merged = _combine(incoming if stored is None else stored.unionByName(incoming))
    versions = committed_versions(spark, table_path)
    n = (versions[-1] + 1) if versions else 0
    (merged.withColumn("site_bucket", _bucket(buckets))
     .write.mode("overwrite").partitionBy("site_bucket").parquet(f"{table_path}/version={n}"))
    return n


def current_bookings(spark: SparkSession, table_path: str) -> DataFrame:
    """The table's current state: one row per reservation."""
    state = _state(spark, table_path)
    if state is None:
        raise FileNotFoundError(f"no committed snapshot under {table_path}")
    return state.select(*KEY, *[F.col(f"line.{c}").alias(c) for c in RAW],
                        F.size("seen").cast("int").alias("versions"))


def newest_versions(bookings: DataFrame) -> DataFrame:
    """Current state computed in one pass, without a persistent table."""
    return (_combine(reduce_versions(bookings))
            .select(*KEY, *[F.col(f"line.{c}").alias(c) for c in RAW],
                    F.size("seen").cast("int").alias("versions")))

"""Digests of long ordered texts that are never held as a whole."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ordered_digest(parts: DataFrame, key: str, order: list[str], text: str, separator: str) -> DataFrame:
    """``key, sha256``: the SHA-256 of each key's texts, joined by ``separator`` in ``order``.

    The parts of a key meet in one task, since a digest is read from front to back, but they pass through it in
    batches, so memory does not grow with them. A null text counts as empty. A key without parts has no row.
    """
    joint = separator.encode()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_now = running = None
        for batch in batches:
            keys, found = batch.column(0), ([], [])
            for k, part in zip(keys.to_pylist(), batch.column(1).to_pylist(), strict=True):
                if running is not None and k == key_now:
                    running.update(joint)
                else:
                    if running is not None:
                        found[0].append(key_now)
                        found[1].append(running.hexdigest())
                    key_now, running = k, hashlib.sha256()
                running.update(part.encode())
            yield pa.record_batch([pa.array(found[0], keys.type), pa.array(found[1], pa.string())], ["key", "sha256"])
        if running is not None:
            yield pa.record_batch([pa.array([key_now], keys.type), pa.array([running.hexdigest()], pa.string())], ["key", "sha256"])

    rows = parts.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
                        *[F.col(c).alias(f"by_{i}") for i, c in enumerate(order)])
    rows = rows.repartition("key").sortWithinPartitions("key", *[f"by_{i}" for i in range(len(order))])
    schema = T.StructType([T.StructField("key", parts.schema[key].dataType), T.StructField("sha256", T.StringType())])
    return rows.select("key", "text").mapInArrow(digests, schema).withColumnRenamed("key", key)

"""Exact deduplication: group texts by a 128-bit hash, compare their bytes, keep the smallest id."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_space(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null counts as empty."""
    # A lone space is left alone: the pattern takes runs of one other character or of two and more.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     normalise: Callable[[Column], Column] = one_space,
                     content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Which document stands for each document of ``docs``.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``. Texts are equal
    when they are identical after ``normalise``; the row with the smallest id of a group stays.

    Rows are grouped by ``content_hash`` together with the text itself, so two texts that share a hash
    are told apart by their bytes. Map-side aggregation leaves one row per distinct text and task, so
    a group of copies of any size costs one task no more than the others. Documents then find their
    group by content hash and SHA-256; a large group's share of that join can be split.

    Null and empty texts form one group. A null id never stays while its group has another id; it is
    returned like any row. An empty table gives an empty result. Other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), normalise(F.col(text)).alias("__text"))
    hashed = texts.withColumn("__hash", content_hash("__text"))
    groups = (hashed.groupBy("__hash", "__text")
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("__hash", F.sha2("__text", 256).alias("text_sha256"), "keep_id", "group_size"))
    members = hashed.select("doc_id", "__hash", F.sha2("__text", 256).alias("text_sha256")).alias("m")
    # Null-safe, although neither key is null: else null checks at the scan hash every text again.
    same = (F.col("m.__hash").eqNullSafe(F.col("g.__hash"))
            & F.col("m.text_sha256").eqNullSafe(F.col("g.text_sha256")))
    return (members.join(groups.alias("g"), same)
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "m.text_sha256"))


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another row with a smaller id has."""
    dropped = exact_duplicates(docs, doc_id, text).where(~F.col("kept")).select(F.col("doc_id").alias("__dropped"))
    return docs.join(dropped, F.col(doc_id) == F.col("__dropped"), "left_anti")

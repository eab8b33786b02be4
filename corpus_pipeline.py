"""A corpus from raw documents to token shards: filter, remove near copies and test items, mix, write.

``python corpus_pipeline.py TABLES_DIR`` runs the stages over the documents in a folder of tables.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsweep.llm import decontaminate, jaccard_join, mixing, quality, queries, token_shards
from roomsweep.llm.staging import read, staged
from roomsweep.session import scratch_path


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on their labels, does not reject."""
    scores = quality.score_quality(docs, queries.quality_model(spark, docs, sf_dir))
    poor = scores.where(F.col("score") < queries.GOOD).select(F.col("doc_id").alias("__poor"))
    return docs.join(poor, F.col("doc_id") == F.col("__poor"), "left_anti")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.drop_near_duplicates(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten-word passage with a benchmark item."""
    return decontaminate.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, those of small sources up to twice."""
    return mixing.mixed_documents(docs, tokens=token_shards.token_counts(queries.vocabulary_file()))


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shards of token sequences in training order; returns where each sequence is."""
    return token_shards.write_shards(docs, queries.vocabulary_file(), scratch_path(spark, "token-shards"), keep_tokens=False)


STAGES = [
    ("quality classifier", good_quality),
    ("near copies", without_near_copies),
    ("benchmark decontamination", without_test_items),
    ("source mixing", mixed_sources),
    ("token shards", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is written and read again before the next stage."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]).show()

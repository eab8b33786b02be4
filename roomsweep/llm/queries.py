"""Corpus jobs: each reads the tables of one folder, applies one operator and returns its whole result.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds ``documents.parquet`` and, where a job
needs them, ``benchmark.parquet``, ``labels.parquet`` and ``pages.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from . import decontaminate, exact_dedup, html_text, jaccard_join, language_id, mixing, neighbours, quality, secret_scan, suffix_dedup, token_shards
from .staging import fold_bucket, read

#: Scores from here on predict label 1.
GOOD = 0.3


def vocabulary_file() -> str:
    """The byte-pair ranks in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and in which order documents are read so that small sources gain weight, at most twofold."""
    return mixing.mix(read(spark, tables_dir, "documents"), tokens=token_shards.token_counts(vocabulary_file()))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words inside ten-word passages of benchmark items, and a digest of those items."""
    found = decontaminate.contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by profiles learned from the three quarters that are not held out."""
    docs = read(spark, tables_dir, "documents")
    profiles = language_id.learn_profiles(docs.where(fold_bucket("doc_id", 4) != 2))
    return (language_id.identify(docs, profiles)
            .select("doc_id", (fold_bucket("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score"))


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> quality.AttentionModel:
    """The quality model fitted on labelled ``docs``, one fifth of them held out."""
    return quality.fit_quality(docs, read(spark, tables_dir, "labels").where(fold_bucket("doc_id", 5) != 0))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, by a model fitted on labels outside the held-out fifth."""
    docs = read(spark, tables_dir, "documents")
    scores = quality.score_quality(docs, quality_model(spark, docs, tables_dir))
    return scores.select("doc_id", (fold_bucket("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token shards in training order under the shared folder; where each sequence is."""
    return token_shards.write_shards(read(spark, tables_dir, "documents"), vocabulary_file(), scratch_path(spark, "token-shards"),
                                     keep_tokens=False)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.near_duplicates(read(spark, tables_dir, "documents"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(read(spark, tables_dir, "documents"))


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind, all spans, and a digest of those found by form alone."""
    spans = secret_scan.find_secrets(read(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(secret_scan.ASSIGN, secret_scan.ACCESS, secret_scan.HEX))
    written = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return spans.select("doc_id", *map(count, (secret_scan.ASSIGN, secret_scan.ACCESS, secret_scan.HEX)),
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text that each web page shows, laid out in lines."""
    return html_text.extract_text(read(spark, tables_dir, "pages"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes that an earlier document has."""
    left = suffix_dedup.remove_repeats(read(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    vectors = read(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))

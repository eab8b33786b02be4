"""Language identification by rank-order n-gram profiles and their out-of-place distance."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: N-grams in a profile, of a language or of a document.
PROFILE_SIZE = 300
#: Characters that are counted at once; longer texts are counted in pieces and summed.
PIECE = 1 << 20
#: What a text without letters is.
UNDETERMINED = "und"


def letter_table() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def gram_counts(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 1- to 3-grams of the lower-cased words of ``text``, as integers, and how often each occurs.

    Anything but letters separates words and counts as one mark at their ends. A code point takes 21 bits.
    """
    codes, counts = [], []
    for first in range(0, len(text), PIECE):
        points = np.frombuffer(text[first:first + PIECE].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        points = np.where(letters[points], points, 0).astype(np.int64)
        points = np.concatenate([[0], points, [0]])
        points = points[(points != 0) | np.concatenate([[True], points[:-1] != 0])]
        if len(points) < 2:
            continue
        pairs = points[:-1] << 21 | points[1:]
        triples = pairs[:-1] << 21 | points[2:]
        found = np.concatenate([points[points != 0], pairs, triples[points[1:-1] != 0]])
        code, count = np.unique(found, return_counts=True)
        codes.append(code)
        counts.append(count)
    if len(codes) == 1:
        return codes[0], counts[0]
    if not codes:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return summed(codes, counts)


def summed(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    code, place = np.unique(np.concatenate(codes), return_inverse=True)
    return code, np.bincount(place, np.concatenate(counts)).astype(np.int64)


def learn_profiles(labelled: DataFrame, lang: str = "lang", text: str = "text", size: int = PROFILE_SIZE) -> DataFrame:
    """The ``size`` most frequent n-grams of each language: ``lang, gram, rank`` from 0.

    Every text counts in full; each task sums its n-grams before they are shuffled. Rows with a null
    language or text are left out. Equal counts are ranked by n-gram, so profiles are reproducible.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in batches:
            parts: dict[str, tuple[list, list]] = {}
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                code, n = gram_counts(value.as_py(), letters)
                codes, counts = parts.setdefault(name, ([], []))
                codes.append(code)
                counts.append(n)
            for name, (codes, counts) in parts.items():
                code, n = summed(codes, counts)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(code), pa.string()), pa.array(code), pa.array(n)],
                                                 names=["lang", "gram", "n"])

    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).cast("string"), F.col(text))
    grams = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return grams.withColumn("rank", rank).where(F.col("rank") < size).select("lang", "gram", "rank")


def identify(docs: DataFrame, profiles: DataFrame, doc_id: str = "doc_id", text: str = "text",
             size: int = PROFILE_SIZE) -> DataFrame:
    """The language of each whole text of ``docs``: ``doc_id, lang_pred, score``.

    A document's most frequent n-grams are ranked like a profile. Its distance to a language is the sum of
    how far each is from its place there, ``size`` for one that is missing; the nearest language wins,
    the first by name among equals. The score is 1 for no distance and 0 for no n-gram in common.

    A text that is null or has no letters is ``und`` with score 0, as is every text if there are no
    profiles. Profiles hold at most ``size`` rows for each language and are collected. Other columns are
    ignored, and repeated rows are each answered.
    """
    ranked: dict[str, list] = {}
    for row in profiles.orderBy("lang", "gram").collect():
        ranked.setdefault(row["lang"], []).append((row["gram"], row["rank"]))
    known = [(name, np.array([g for g, _ in rows]), np.array([r for _, r in rows])) for name, rows in ranked.items()]

    def predict(value: str | None, letters: np.ndarray) -> tuple[str, float]:
        code, n = gram_counts(value or "", letters)
        if not len(code) or not known:
            return UNDETERMINED, 0.0
        code = code[np.lexsort((code, -n))[:size]]
        place = np.arange(len(code))
        best = (len(code) * size + 1, UNDETERMINED)
        for name, grams, ranks in known:
            at = np.minimum(np.searchsorted(grams, code), len(grams) - 1)
            distance = np.where(grams[at] == code, np.abs(ranks[at] - place), size).sum()
            best = min(best, (int(distance), name))
        return best[1], 1.0 - best[0] / (len(code) * size)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in batches:
            found = [predict(value.as_py(), letters) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x for x, _ in found], pa.string()),
                                              pa.array([x for _, x in found], pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    schema = T.StructType([T.StructField("doc_id", docs.schema[doc_id].dataType), T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(answer, schema)

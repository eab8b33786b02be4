"""Benchmark decontamination by winnowing: find every passage that documents share with test items."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words in the n-grams that are hashed, where the window is long enough.
GRAM = 5
#: Fingerprints of up to this many test passages (8 bytes each) are broadcast; more are joined by shuffle.
BROADCAST_FINGERPRINTS = 1_000_000


def words(text: Column) -> Column:
    """Lower-cased (A-Z) words: runs of ASCII letters and digits and of all non-ASCII characters."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)  # there, lower() is the same and faster
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    parts = F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(parts, lambda word: word != "")


def word_count(text: Column) -> Column:
    """How many ``words`` there are in ``text``, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")), F.lit(0)).cast("long")


def _marked(frame: DataFrame, window: int) -> DataFrame:
    """One row for each ``window`` words in a row of ``words``: ``start`` and ``mark``, its fingerprint.

    The fingerprint is the least hash of the n-grams in the window. The hashes are combined after the
    positions are exploded, in generated code that reads neighbours from the array of word hashes.
    """
    gram = min(GRAM, window)
    rows = (frame.withColumn("__hashes", F.transform("words", lambda word: F.xxhash64(word)))
            .select("*", F.posexplode_outer("__hashes").alias("start", "__first")))
    grams = [F.xxhash64(*[F.get("__hashes", F.col("start") + first + i) for i in range(gram)])
             for first in range(window - gram + 1)]
    return (rows.where(F.col("start") + window <= F.size("__hashes"))
            .withColumn("mark", F.least(*grams) if len(grams) > 1 else grams[0]).drop("__hashes", "__first"))


def _window_text(window: Column, position: Column) -> Column:
    return F.array_join(F.slice("words", position + 1, window), " ")


def _test_windows(items: DataFrame, window: int) -> DataFrame:
    """Each window of each test item: ``item_id, size, mark, passage``; a short item is one window."""
    n = F.size("words")
    split = items.where(n > 0).withColumn("size", F.least(n, F.lit(window)))
    parts = [_marked(split.where(F.col("size") == size), size)
             .select("item_id", "size", "mark", _window_text(F.lit(size), F.col("start")).alias("passage"))
             for size in range(1, window + 1)]
    return reduce(DataFrame.union, parts).distinct()


def _candidates(docs: DataFrame, marks: DataFrame, size: int, few: bool) -> DataFrame:
    """Windows of ``size`` words of documents whose fingerprint a test item has: ``doc_id, start, size, passage``."""
    if few:
        found = _marked(docs, size).join(F.broadcast(marks), "mark", "left_semi")
    else:
        # Shuffle the fingerprints alone, then come back for the words of the documents that are hit.
        hit = (_marked(docs, size).select("doc_id", "start", "mark").join(marks, "mark", "left_semi")
               .groupBy("doc_id").agg(F.collect_list("start").alias("starts")))
        found = docs.join(hit, "doc_id").select("doc_id", "words", F.explode_outer("starts").alias("start"))
    return found.select("doc_id", "start", F.lit(size).alias("size"),
                        _window_text(F.lit(size), F.col("start")).alias("passage"))


def _covered(spans: Column) -> Column:
    """How many positions the spans ``(start, size)`` cover together."""
    def add(state, span):
        end = span["start"] + span["size"]
        new = F.greatest(end - F.greatest(span["start"], state["end"]), F.lit(0))
        return F.struct(F.greatest(end, state["end"]).alias("end"), (state["n"] + new).alias("n"))
    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), add, lambda s: s["n"])


def contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                  text: str = "text", window: int = 10,
                  broadcast_fingerprints: int = BROADCAST_FINGERPRINTS) -> DataFrame:
    """Words of each document that lie in a passage of ``window`` words which a test item also has.

    Returns one row per document: ``doc_id, n_words, n_hit, items`` (sorted ids, as text, of the items
    with a shared passage) ``, contaminated``. An item of fewer words is one shorter passage.

    Of the n-gram hashes in each window only the least is kept, on both sides. Equal windows have equal
    fingerprints, so a shared passage of ``window`` words or more always meets in the join; the words of
    each window that meets are then compared, which removes chance hits.

    Null and empty texts have no words and are never hit; items without words or without an id match
    nothing or are not listed. Repeated items count once. Empty tables give no rows or no hits. Ids must
    be unique in ``docs``; other columns are ignored.
    """
    items = items.select(F.col(item_id).cast("string").alias("item_id"), words(F.col(text)).alias("words"))
    tests = staged(_test_windows(items, window), "test-passages")
    counts = docs.select(F.col(doc_id).alias("doc_id"), word_count(F.col(text)).alias("n_words"))
    docs = docs.select(F.col(doc_id).alias("doc_id"), words(F.col(text)).alias("words"))
    sizes = {row["size"]: row["n"] for row in tests.groupBy("size").agg(F.count_distinct("mark").alias("n")).collect()}
    none = docs.select("doc_id", F.lit(0).alias("start"), F.lit(0).alias("size"), F.lit("").alias("passage")).where(F.lit(False))
    found = [_candidates(docs, tests.where(F.col("size") == size).select("mark").distinct(), size,
                         n <= broadcast_fingerprints) for size, n in sorted(sizes.items())]
    windows = reduce(DataFrame.union, found, none)
    passages = tests.groupBy("size", "passage").agg(F.collect_set("item_id").alias("items"))
    hits = staged(windows.join(passages, ["size", "passage"]).select("doc_id", "start", "size", "items"), "shared-passages")
    spans = hits.groupBy("doc_id").agg(_covered(F.collect_list(F.struct("start", "size"))).cast("long").alias("n_hit"),
                                       F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return (counts.join(spans, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      window: int = 10) -> DataFrame:
    """``docs`` without the documents that share a passage of ``window`` words with a test item."""
    hit = contamination(docs, items, doc_id, text=text, window=window).where("contaminated")
    return docs.join(hit.select(F.col("doc_id").alias("__hit")), F.col(doc_id) == F.col("__hit"), "left_anti")

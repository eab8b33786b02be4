"""Near-duplicate groups by an exact n-gram Jaccard join with vertical partitioning."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import connected_components
from .hashing import PIECE, SpanHasher, mixed, text_groups
from .staging import staged

#: Words in a shingle and the least similarity, in hundredths.
SHINGLE, LEAST = 5, 80
#: Counters from which the global order of shingles is made: a fixed 2 MiB, whatever the corpus.
COUNTERS = 1 << 18
#: Pieces into which the global order is cut; overlaps are counted in each and summed.
FRAGMENTS = 8
#: 64-bit words in a short parity sketch; a long one has two to four bits for each shingle.
SKETCH = 8
#: Orders of documents, one of which each shingle uses to name its hub. Few, so that near copies meet at the same hubs.
ORDERS = 4
#: The same once groups are known. More, so that each document outside a group is held against many of its members.
LATER_ORDERS = 64
#: Ids of up to this many candidates (8 bytes each) are broadcast to find their texts; more are joined by shuffle.
BROADCAST_IDS = 1_000_000


class Shingler:
    """The set of word shingles of a text, as sorted 64-bit hashes."""

    def __init__(self, size: int):
        self.size, self.hasher = size, SpanHasher()
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[65:91] += 32
        self.space = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
        self.turns = np.random.default_rng(2).integers(0, 2 ** 62, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def words(self, ends: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A hash of each word of neighbouring texts, and how many words stand before each end."""
        data = self.lower[data]
        inside = ~self.space[data]
        before, after = np.append(False, inside[:-1]), np.append(inside[1:], False)
        bounds = ends[(ends > 0) & (ends < len(data))]
        before[bounds], after[bounds - 1] = False, False
        start = np.flatnonzero(inside & ~before)
        hashes = self.hasher.spans(self.hasher.sums(data), start, np.flatnonzero(inside & ~after) + 1)
        return hashes, np.searchsorted(start, ends)

    def long_text(self, data: np.ndarray) -> np.ndarray:
        """The word hashes of one text, a piece at a time; pieces end between words."""
        found, at = [], 0
        while at < len(data):
            end = min(at + PIECE, len(data))
            gaps = np.flatnonzero(self.space[data[at:end]]) if end < len(data) else []
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            while end < len(data) and not len(gaps) and not self.space[data[end]]:
                end += 1
            found.append(self.words(np.array([0, end - at]), data[at:end])[0])
            at = end
        return np.concatenate(found)

    def shingles(self, words: np.ndarray, n: int) -> np.ndarray:
        total = np.full(max(len(words) - n + 1, 0), n, np.uint64)
        for i in range(n):
            total += words[i:i + len(total)] * self.turns[i]
        return mixed(total)

    def sets(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The distinct shingles of each text of ``column``, sorted."""
        for ends, data in text_groups(column):
            if len(data) > PIECE:
                words = self.long_text(data)
                at = np.array([0, len(words)])
            else:
                words, at = self.words(ends, data)
            whole = self.shingles(words, self.size)
            for first, last in zip(at[:-1], at[1:], strict=True):
                if last - first >= self.size:
                    found = np.sort(whole[first:last - self.size + 1])
                    yield found[np.append(True, found[1:] != found[:-1])]
                else:
                    yield self.shingles(words[first:last], last - first) if last > first else words[:0]


def _counters(docs: DataFrame, size: int) -> np.ndarray:
    """How many shingles of all texts fall to each counter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle, counts = Shingler(size), np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for members in shingle.sets(batch.column(1)):
                np.add.at(counts, (members % np.uint64(COUNTERS)).astype(np.int64), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], names=["counter", "n"])

    rows = docs.mapInArrow(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[rows["counter"].to_numpy(np.int64)] = rows["n"]
    return counts


def _parities(members: np.ndarray, words: int) -> np.ndarray:
    """Whether an odd number of ``members`` fell to each bit of so many 64-bit words (a power of two)."""
    at = (members >> np.uint64(24) & np.uint64(64 * words - 1)).astype(np.int64)
    return np.packbits((np.bincount(at, minlength=64 * words) & 1).astype(bool)).view(np.int64)


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(x) for x in parts]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(parts or [np.zeros(0, np.int64)]))


def _profiles(docs: DataFrame, counts: np.ndarray, size: int, least: int) -> DataFrame:
    """``doc_id, same, n, sketch, outline, rare``: a digest of the set, its size, a short and a long sketch, its rarest shingles.

    Two sets that are similar enough share one of the first n - (least needed) + 1 shingles in any common
    order; the order is by counter, rare ones first, then by hash. A bit of the sketch says whether an odd
    number of shingles fell to it, so two sketches differ in at most as many bits as the sets in members.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("same", T.BinaryType()), T.StructField("n", T.LongType()),
                           *(T.StructField(name, T.ArrayType(T.LongType())) for name in ("sketch", "outline", "rare"))])

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(size)
        for batch in batches:
            same, sizes, sketches, outlines, rare = [], [], [], [], []
            for members in shingle.sets(batch.column(1)):
                n = len(members)
                same.append(hashlib.blake2b(members.tobytes(), digest_size=16).digest())
                sizes.append(n)
                sketches.append(_parities(members, SKETCH))
                outlines.append(_parities(members, 1 << (n // 32).bit_length()))
                prefix = n - -(-least * n // 100) + 1 if n else 0
                order = np.lexsort((members, counts[(members % np.uint64(COUNTERS)).astype(np.int64)]))
                rare.append(members[order[:prefix]].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(same, pa.binary()), pa.array(sizes, pa.int64()),
                                              _lists(sketches), _lists(outlines), _lists(rare)], names=schema.names)

    return docs.mapInArrow(profile, schema)


def _fragments(docs: DataFrame, counts: np.ndarray, size: int) -> DataFrame:
    """``doc_id, fragment, members``: the shingles of each text by their place in the global order."""
    total = np.sort(counts)
    cuts = total[np.searchsorted(np.cumsum(total), total.sum() * np.arange(1, FRAGMENTS) / FRAGMENTS)]
    schema = T.StructType([docs.schema["doc_id"], T.StructField("fragment", T.IntegerType()),
                           T.StructField("members", T.ArrayType(T.LongType()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(size)
        for batch in batches:
            ids, fragments, parts = [], [], []
            for name, members in zip(batch.column(0).to_pylist(), shingle.sets(batch.column(1)), strict=True):
                at = np.searchsorted(cuts, counts[(members % np.uint64(COUNTERS)).astype(np.int64)])
                for k in np.unique(at):
                    ids.append(name)
                    fragments.append(k)
                    parts.append(members[at == k].view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column(0).type), pa.array(fragments, pa.int32()), _lists(parts)],
                                             names=schema.names)

    return docs.mapInArrow(cut, schema)


def _may_link(a: str, b: str, least: int) -> Column:
    """False only where sizes or sketches prove that two sets are not similar enough."""
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    apart = sum((F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH)), F.lit(0))
    sizes = (100 * n_a >= least * n_b) & (100 * n_b >= least * n_a)
    return sizes & ((100 + least) * apart <= (100 - least) * (n_a + n_b))


def _may_start_at(x: str, y: str, least: int) -> Column:
    """False only where two similar sets cannot have this shingle as the first one in common.

    ``place`` counts the shingles of a set that come before it in the global order. None of them would be in both sets.
    """
    left = F.least(*[F.col(f"{side}.n") - F.col(f"{side}.place") for side in (x, y)])
    return (100 + least) * left >= least * (F.col(f"{x}.n") + F.col(f"{y}.n"))


def _outlines_allow(least: int) -> Column:
    """False only where long sketches prove that two sets are not similar enough.

    A longer sketch is cut into pieces of the shorter one's length and these are laid over each other.
    """
    words = F.least(F.size("outline_a"), F.size("outline_b"))
    laid = lambda x, i: F.aggregate(F.sequence(i, F.size(x) - 1, words), F.lit(0).cast("long"), lambda bits, k: bits.bitwiseXOR(F.get(x, k)))
    fold = lambda x: F.when(F.size(x) > words, F.transform(F.sequence(F.lit(0), words - 1), lambda i: laid(F.col(x), i))).otherwise(F.col(x))
    apart = F.aggregate(F.zip_with(fold("outline_a"), fold("outline_b"), lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda x, y: x + y)
    return (100 + least) * apart <= (100 - least) * (F.col("n_a") + F.col("n_b"))


def _linked(pairs: DataFrame, docs: DataFrame, counts: np.ndarray, size: int, profiles: DataFrame, least: int) -> DataFrame:
    """Those of ``pairs(a, b)`` that are similar enough, by the sum of their overlaps in each fragment."""
    seen = lambda end: profiles.select(F.col("doc_id").alias(end), F.col("n").alias(f"n_{end}"), F.col("outline").alias(f"outline_{end}"))
    pairs = staged(pairs.join(seen("a"), "a").join(seen("b"), "b").where(_outlines_allow(least)).select("a", "b", "n_a", "n_b"),
                   "candidate-pairs")
    ids = staged(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate-ids")
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    fragments = staged(_fragments(docs.join(ids, "doc_id", "left_semi"), counts, size), "shingle-fragments")
    of = lambda end: fragments.select(F.col("doc_id").alias(end), "fragment", F.col("members").alias(f"members_{end}"))
    partial = (pairs.join(of("a"), "a").join(of("b"), ["b", "fragment"])
               .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("members_a", "members_b")).alias("common")))
    common = F.col("common")
    return (partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("common"))
            .where(100 * common >= least * (F.col("n_a") + F.col("n_b") - common)).select("a", "b"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE,
                    least: int = LEAST) -> DataFrame:
    """The group of near copies that each document belongs to: ``doc_id, n_shingles, component_id``.

    Two documents link when their sets of ``size``-word shingles have a Jaccard similarity of ``least``
    hundredths or more; ``component_id`` is the smallest id that links reach. Words are lower-cased (A-Z)
    and end at ASCII white space. A text of fewer words is one shingle; one without words links with none.

    Texts with equal sets are joined first, and one stands for them. Candidates share one of their rarest
    shingles, and no pair that could link is left out, but pairs within a group that is known to belong
    together are not listed: first each document is held against one hub for each rare shingle, then against newly
    drawn ones as long as that finds many links, and only then documents still in different groups against each other, where a
    shingle can be the first that they share. The overlap of a pair is counted in each
    fragment of the global order of shingles and summed.

    Null counts as empty. Ids must be unique and not null; an empty table gives no rows. Other columns
    are ignored.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    counts = _counters(docs, size)
    profiles = staged(_profiles(docs, counts, size, least), "shingle-profiles")
    sets = profiles.where("n > 0").groupBy("same").agg(F.min(F.struct("doc_id", "rare")).alias("first")).select("first.*")

    by_shingle = Window.partitionBy("shingle")
    entries = sets.select("doc_id", F.posexplode("rare").alias("place", "shingle"))
    hub = F.min(F.struct(F.xxhash64(F.pmod("shingle", F.lit(ORDERS)), "doc_id").alias("rank"), F.col("doc_id").alias("id"))).over(by_shingle)["id"]
    shared = staged(entries.withColumn("hub", hub).withColumn("held", F.count(F.lit(1)).over(by_shingle))
                    .where("held > 1"), "shared-rare-shingles")
    looks = staged(profiles.join(shared.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "n", "sketch"), "sketches")

    look = lambda name: looks.select(F.col("doc_id").alias(name), F.struct("n", "sketch").alias(f"look_{name}"))
    stars = shared.where("doc_id != hub").select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct()
    likely = stars.join(look("a"), "a").join(look("b"), "b").where(_may_link("look_a", "look_b", least)).select("a", "b")
    first_links = staged(_linked(likely, docs, counts, size, profiles, least), "links-to-hubs")
    links, turn = first_links, 0
    while True:
        turn += 1
        groups = connected_components(links)
        # Of a shingle that two documents share, the first round has already judged the only pair.
        placed = (shared.where("held > 2").select("doc_id", "shingle", "place").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                  .withColumn("component", F.coalesce("component", "doc_id")))
        # Of each shingle, the members outside its most common group are held against all the others.
        held = placed.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
        main = (held.groupBy("shingle").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count(F.lit(1)).alias("groups"))
                .where("groups > 1").select("shingle", "main"))
        apart = staged(placed.join(main, "shingle").join(looks, "doc_id"), "shingles-of-many-groups")
        # But first against one member of that group, another for other shingles and in each turn.
        drawn = F.xxhash64(F.pmod("shingle", F.lit(LATER_ORDERS)), F.lit(turn), "doc_id")
        hubs = (apart.where("component = main").groupBy("shingle")
                .agg(F.min_by(F.struct("doc_id", "component", "n", "sketch"), F.struct(drawn, "doc_id")).alias("y")))
        stars = (apart.alias("x").join(hubs, "shingle").where((F.col("x.component") != F.col("y.component")) & _may_link("x", "y", least))
                 .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct())
        found = staged(_linked(stars, docs, counts, size, profiles, least), "links-to-new-hubs")
        if 100 * found.count() <= links.count():  # another turn would cost more than it saves
            break
        links = staged(links.unionByName(found), "links-so-far")

    left, right = apart.where("component != main").alias("x"), apart.alias("y")
    across = (left.join(right, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
                        & _may_start_at("x", "y", least) & _may_link("x", "y", least))
              .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct())
    group = lambda end: groups.select(F.col("id").alias(end), F.col("component").alias(f"group_{end}"))
    links = (_linked(across, docs, counts, size, profiles, least).join(group("a"), "a", "left").join(group("b"), "b", "left")
             .select(F.coalesce("group_a", "a").alias("a"), F.coalesce("group_b", "b").alias("b")))
    merged = connected_components(staged(links, "links-of-groups")).select(F.col("id").alias("group"), F.col("component").alias("whole"))

    named = (profiles.where("n > 0").groupBy("same").agg(F.min("doc_id").alias("id")).join(groups, "id", "left")
             .select("same", F.coalesce("component", "id").alias("group")).join(merged, "group", "left")
             .select("same", F.coalesce("whole", "group").alias("component_id")))
    return (profiles.select("doc_id", "n", "same").join(named, "same", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document, that with the smallest id, of each group of near copies."""
    extra = near_duplicates(docs, doc_id, text).where("doc_id != component_id").select(F.col("doc_id").alias("__extra"))
    return docs.join(extra, F.col(doc_id) == F.col("__extra"), "left_anti")

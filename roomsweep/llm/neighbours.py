"""Nearest neighbours by few stable projections: near vectors stay near in them, which a kd-tree finds fast.

The squared distance of two vectors in ``m`` random normal projections, divided by their true squared distance, follows
the chi-square distribution with ``m`` degrees of freedom. So neighbours are taken in order of projected distance and
measured on the full vectors, until the test holds: a vector as near as the k-th found so far would by now have turned
up with the demanded confidence. The work adapts to the data, and no number of candidates is set.

Vectors are dealt evenly into blocks by a hash of their id, whatever their distribution, and each block has its own
tree. Queries stream past the blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Any, Tuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Vectors in a leaf of a tree.
LEAF = 128
#: Most components in a block: with single precision 128 MB, which a task holds.
BLOCK_VALUES = 1 << 25


def chi_square_point(probability: float, degrees: int) -> float:
    """The value that a chi-square variable with an even number of degrees of freedom stays below with ``probability``."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))

    low, high = 0.0, 1.0
    while below(high) < probability:
        high *= 2
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < probability else (low, middle)
    return high


class ProjectedTree:
    """A kd-tree over the stable projections of some vectors, searched nearest first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projections: int, seed: int):
        self.ids, self.vectors = ids, vectors
        self.directions = np.random.default_rng(seed).standard_normal((vectors.shape[1], projections))
        places = vectors @ self.directions
        leaves = [np.arange(len(ids))]
        while len(leaves[0]) > LEAF:
            leaves = [half for leaf in leaves for half in self._halves(places, leaf)]
        self.places = [places[leaf] for leaf in leaves]
        self.leaves = leaves
        self.low, self.high = (np.stack([edge(p, axis=0) for p in self.places]) for edge in (np.min, np.max))

    @staticmethod
    def _halves(places: np.ndarray, leaf: np.ndarray) -> list[np.ndarray]:
        inside = places[leaf]
        order = np.argpartition(inside[:, np.argmax(np.ptp(inside, axis=0))], len(leaf) // 2)
        return [leaf[order[:len(leaf) // 2]], leaf[order[len(leaf) // 2:]]]

    def nearest(self, query_id: int, query: np.ndarray, k: int, point: float) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances and ids of the ``k`` nearest found, ties to smaller ids; ``point`` is the test's value."""
        place = query @ self.directions
        slack = 1e-9 * (1 + place @ place)  # equal vectors can differ by rounding
        apart = np.maximum(np.maximum(self.low - place, place - self.high), 0)
        to_leaf = (apart * apart).sum(1)
        order = np.argsort(to_leaf)
        best, ids = np.zeros(0), np.zeros(0, np.int64)
        rows, gaps = np.zeros(0, np.int64), np.zeros(0)
        seen, step, limit = 0, 2, np.inf
        while seen < len(order):
            opened, seen, step = order[seen:seen + step], seen + step, step * 2
            radius = to_leaf[order[seen]] if seen < len(order) else np.inf
            offset = np.concatenate([self.places[i] for i in opened]) - place
            rows = np.concatenate([rows, *[self.leaves[i] for i in opened]])
            gaps = np.concatenate([gaps, (offset * offset).sum(1)])
            ready = gaps <= min(radius, limit)  # no unopened leaf has a nearer projection than these
            now, rows, gaps = rows[ready], rows[~ready], gaps[~ready]
            difference = self.vectors[now].astype(np.float64) - query
            distance = (difference * difference).sum(1)
            keep = self.ids[now] != query_id
            if len(best) == k:
                keep &= distance <= best[-1]
            best, ids = np.concatenate([best, distance[keep]]), np.concatenate([ids, self.ids[now[keep]]])
            first = np.lexsort((ids, best))[:k]
            best, ids = best[first], ids[first]
            if len(best) == k:
                limit = point * best[-1] + slack
                if radius > limit:
                    break
        return best, ids


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _usable(vector: str) -> Column:
    """Whether a vector has a direction and a length: no null, infinite or NaN component, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, projections: int = 8, confidence: float = 0.95,
                       vec_id: str = "vec_id", vector: str = "embedding", seed: int = 1) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries``: ``query_id, rank, vec_id, score``.

    Both tables have the columns named by ``vec_id`` and ``vector``; others are ignored. ``score`` is the Euclidean
    distance in double precision; ties go to the smaller id. ``projections`` is an even number. A true neighbour is
    found with a probability of at least ``confidence``, and equal vectors always are.

    Rows with the query's own id are no candidates for it. Repeated rows are candidates each. Vectors that are null,
    empty or all zeros, or hold a null or non-finite component, and rows without an id take no part. Vectors are
    compared with those of equal length. A query with fewer than ``k`` candidates gets all of them.
    """
    def rows(df: DataFrame, kind: int) -> DataFrame:
        return (df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"), F.lit(kind).alias("kind"))
                .where(F.col("id").isNotNull() & _usable("vector")).withColumn("length", F.size("vector")))

    count, values = vectors.select(F.count(F.lit(1)), F.coalesce(F.sum(F.size(vector).cast("long")), F.lit(0))).first()
    blocks = max(1, math.ceil(math.sqrt(count) / 32), math.ceil(values / BLOCK_VALUES))
    dealt = rows(vectors, 0).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    asked = rows(queries, 1).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    point = chi_square_point(confidence, projections)

    def search(key: Tuple[Any, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, tree = [], [], None
        for batch in batches:
            n = batch.column("kind").to_pylist().count(0)
            if n:
                ids.append(batch.column("id")[:n].to_numpy())
                parts.append(_matrix(batch.column("vector")[:n]))
            if n == batch.num_rows or not parts and tree is None:
                continue
            if tree is None:
                tree = ProjectedTree(np.concatenate(ids), np.concatenate(parts), projections, seed)
                ids = parts = None
            asking = batch.column("id")[n:].to_numpy()
            found = [tree.nearest(i, q, k, point) for i, q in zip(asking, _matrix(batch.column("vector")[n:]).astype(np.float64))]
            yield pa.record_batch([np.repeat(asking, [len(f[1]) for f in found]), np.concatenate([f[1] for f in found]),
                                   np.sqrt(np.concatenate([f[0] for f in found]))], ["query_id", "vec_id", "score"])

    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stream = dealt.unionByName(asked).repartition(parts, "length", "block").sortWithinPartitions("length", "block", "kind")
    schema = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("vec_id", T.LongType()), T.StructField("score", T.DoubleType())])
    found = stream.groupBy("length", "block").applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

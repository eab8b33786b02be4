"""Connected components of a graph of links, by repeated contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .staging import staged

#: Once no more links than this are left, a single task joins them: a few hundred kilobytes, whatever the graph.
REST = 2_000


def _joined_rest(links: DataFrame) -> DataFrame:
    """``id, into`` for each id in at most ``REST`` links."""
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        into = {}

        def top(x):
            while into.setdefault(x, x) != x:
                x = into[x]
            return x

        for batch in batches:
            for a, b in zip(batch["a"].tolist(), batch["b"].tolist(), strict=True):
                low, high = sorted((top(a), top(b)))
                into[high] = low
        if into:
            yield pd.DataFrame({"id": list(into), "into": [top(x) for x in into]})

    kind = links.schema["a"].dataType
    return links.coalesce(1).mapInPandas(join, T.StructType([T.StructField("id", kind), T.StructField("into", kind)]))


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for each id in ``links(a, b)``; a component is named by its smallest id.

    In each pass every node joins the neighbour that comes first in an order drawn anew, itself included,
    and links between nodes that joined differently remain. Each pass leaves a fraction of the nodes, for
    long chains too, so the number of passes grows with the logarithm of the graph. The last few links are
    joined at once.
    """
    left, joined = links.where(F.col("a") != F.col("b")).select("a", "b"), []
    while left.count() > REST:
        both = left.union(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(c, F.lit(len(joined))).alias("rank"), F.col(c).alias("id"))
        step = staged(both.groupBy(F.col("a").alias("id"))
                      .agg(F.least(F.min(rank("b")), F.min(rank("a")))["id"].alias("into")), "joined-nodes")
        joined.append(step)
        into = lambda end: step.select(F.col("id").alias(end), F.col("into").alias(f"{end}_into"))
        left = staged(left.join(into("a"), "a").join(into("b"), "b").where(F.col("a_into") != F.col("b_into"))
                      .select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b")).distinct(), "links-left")
    found = _joined_rest(left)
    while joined:
        after = found.select(F.col("id").alias("into"), F.col("into").alias("last"))
        found = joined.pop().join(after, "into", "left").select("id", F.coalesce("last", "into").alias("into"))
    found = staged(found, "node-groups")
    names = found.groupBy("into").agg(F.min("id").alias("component"))
    return found.join(names, "into").select("id", "component")

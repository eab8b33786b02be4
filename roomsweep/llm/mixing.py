"""Temperature mixing: how often each document is read so that sources meet their target weights."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import staged

#: Exponents tried at once, and how often the range between two of them is divided again.
STEPS, ROUNDS = 64, 4
#: Tokens in a block, the unit in which a source is permuted and its last partial pass is filled.
BLOCK_TOKENS = 8_000_000


def approximate_tokens(text: Column) -> Column:
    """A quarter of the bytes, rounded up: about what a byte-pair vocabulary needs. Null has none."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("long")


def find_exponent(sizes: DataFrame, most_repeats: float | None = None, least_entropy: float | None = None) -> float:
    """The exponent for the token shares of ``sizes(source, tokens)``, by bisection between 0 and 1.

    Weights go with share ** exponent: 1 keeps the shares and 0 makes sources equal. With ``most_repeats``
    it is the least exponent at which no source is read more than that many times for each time that the
    largest is; with ``least_entropy`` the greatest at which the weights have that entropy, in nats, or 0
    if none has. Each pass over the sources tries many exponents, so the sources need not fit in memory.
    """
    if (most_repeats is None) == (least_entropy is None):
        raise ValueError("give either most_repeats or least_entropy")
    sizes = sizes.where(F.col("tokens") > 0)
    largest = sizes.agg(F.max("tokens")).first()[0]
    if largest is None:
        return 1.0
    share = F.col("tokens") / F.lit(float(largest))
    weight = F.pow(share, F.col("exponent"))

    def flat_enough(row) -> bool:
        if most_repeats is not None:
            return row["repeats"] > most_repeats
        return math.log(row["total"]) - row["logs"] / row["total"] >= least_entropy

    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        grid = [low + (high - low) * k / STEPS for k in range(STEPS + 1)]
        tried = (sizes.select("tokens", F.explode(F.array(*map(F.lit, grid))).alias("exponent")).groupBy("exponent")
                 .agg(F.sum(weight).alias("total"), F.sum(weight * F.log(weight)).alias("logs"),
                      F.max(weight / share).alias("repeats")).collect())
        flat = [row["exponent"] for row in tried if flat_enough(row)]
        if not flat:
            return low
        low = max(flat)
        high = min((x for x in grid if x > low), default=low)
    return high if most_repeats is not None else low


def mix(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
        most_repeats: float | None = 2.0, least_entropy: float | None = None, budget: int | None = None,
        tokens: Callable[[Column], Column] = approximate_tokens, block_tokens: int = BLOCK_TOKENS,
        seed: int = 0, positions: bool = False) -> DataFrame:
    """Which documents are read, how often and in which order.

    Returns one row for each reading of a document: ``doc_id, source, pass, block, place, turn, tokens``.
    Reading in order of ``turn, source, place`` keeps the sources close to their weights all along.
    With ``positions`` there is also ``position``: which share of its source's tokens is read before it. That
    order keeps the weights within blocks too, and so also where sources have few blocks.

    A source's weight is its token share to the power that ``find_exponent`` gives, normalised. ``budget``
    is how many tokens to read in all; by default just enough for every source to be read whole, so that
    the largest is read once, smaller ones up to ``most_repeats`` times, and no document is left out. A
    source gives whole passes and then part of one. In each pass its blocks, and the documents in each
    block, come in an order of their own; the partial pass takes blocks, and documents of its last block,
    until its tokens are used up, overshooting by less than one document.

    Null is a source of its own. Documents without text have no tokens and go along. Repeated rows each
    count; an empty table gives no rows. Other columns are ignored.

    ``tokens`` turns the texts into their numbers of tokens. The default is an estimate, which is further off
    in some languages than in others; ``token_shards.token_counts`` counts by a vocabulary.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), tokens(F.col(text)).alias("tokens"),
                       F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("key"))
    rows = staged(rows, "document-sizes")  # so that each text is counted once
    sizes = staged(rows.groupBy("key").agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("docs")), "source-sizes")
    exponent = find_exponent(sizes, most_repeats if least_entropy is None else None, least_entropy)
    total, largest = sizes.agg(F.sum(F.pow(F.col("tokens").cast("double"), F.lit(exponent))), F.max("tokens")).first()
    # Tokens to read of a source over its tokens to the power of the exponent.
    scale = budget / total if budget is not None and total else float(largest or 1) ** (1 - exponent)
    repeats = F.when(F.col("tokens") > 0, F.lit(scale) * F.pow(F.col("tokens").cast("double"), F.lit(exponent - 1))).otherwise(1.0)
    # Rounding must not turn a whole number of passes into that and a sliver of another.
    plan = sizes.select("key", F.round(repeats, 9).alias("repeats"), F.col("tokens").alias("size"),
                        # Documents count too, so that those without tokens do not all meet in one block.
                        F.ceil((F.col("tokens") + F.col("docs")) / block_tokens).alias("blocks"))

    readings = (rows.join(plan, "key")
                .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("blocks")))
                .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil("repeats") - 1, F.lit(0))))))
    in_turn = Window.partitionBy("key", "pass").orderBy(F.xxhash64("block", "pass", F.lit(seed)), "block")
    blocks = (readings.groupBy("key", "pass", "block", "repeats", "size").agg(F.sum("tokens").alias("held"))
              .withColumn("before", F.sum("held").over(in_turn) - F.col("held"))
              .withColumn("goal", F.greatest(F.col("repeats") * F.col("size"), F.lit(1)))
              .select("key", "pass", "block",
                      ((F.col("repeats") - F.col("pass")) * F.col("size") - F.col("before")).alias("left"),
                      ((F.col("pass") * F.col("size") + F.col("before")) / F.col("goal")).alias("turn"), "goal"))
    within = Window.partitionBy("key", "pass", "block").orderBy(F.xxhash64("doc_id", "pass", F.lit(seed)), "doc_id")
    earlier = F.sum("tokens").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")
    return (readings.select("key", "pass", "block", "doc_id", "source", "tokens", "repeats").join(blocks, ["key", "pass", "block"])
            .withColumn("place", F.row_number().over(within)).withColumn("earlier", earlier)
            .where((F.col("pass") + 1 <= F.col("repeats")) | (F.col("earlier") < F.col("left")))
            .select("doc_id", "source", "pass", "block", "place", "turn", "tokens",
                    *[(F.col("turn") + F.col("earlier") / F.col("goal")).alias("position")] * positions))


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", **settings) -> DataFrame:
    """``docs`` with a row for each time that ``mix`` reads it, in the order of reading; ids must be unique.

    Partitions hold ranges of that order, so files written from them do too. Other readings of a document
    belong to other passes over its source, with documents of all sources between them.
    """
    order = ["__position", "__source", "__place"]
    readings = mix(docs, doc_id, positions=True, **settings).select(
        F.col("doc_id").alias("__id"), *(F.col(name[2:]).alias(name) for name in order))
    return (docs.join(readings, F.col(doc_id).eqNullSafe(F.col("__id")))
            .repartitionByRange(*order).sortWithinPartitions(*order).drop("__id", *order))

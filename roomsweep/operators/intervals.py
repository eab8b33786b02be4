"""Interval-overlap join over time buckets of several widths.

Spark has no range join. Equality on a coarse key alone (site and weekday) would compare
every shift with every booking of that weekday, which grows quadratically with history.
Here each interval has a level: the narrowest bucket width that it fits in, so that it touches
at most two buckets however long it is (the widest level takes all that is longer). It is listed there as the owner of the bucket, and at
every wider level as a guest. Two intervals meet at the wider of their levels, where at least
one of them is an owner; guests never meet guests, so short intervals are not compared across a
wide bucket. A pair is kept only in the bucket that holds the start of its overlap (``max`` of
the two starts), so every overlapping pair comes out exactly once, with no ``distinct``
afterwards. The buckets also spread a hot site over many join keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKET_MICROS = 4 * 60 * 60_000_000  # the narrowest bucket: four hours
LEVELS, LEVEL_FACTOR = 4, 256  # four hours, six weeks, 30 years and over 7,000 years


def floor_div(value: Column, width: int) -> Column:
    """Exact floor division of a long column by a positive constant."""
    w = F.lit(width)
    return F.round((value - F.pmod(value, w)) / w).cast("long")


def bucket_keys(start: Column, end: Column, width: int, side: str) -> Column:
    """Where ``[start, end)`` is listed: an array of ``(level, bucket, meet)``.

    ``meet`` says whom an entry looks for: ``both`` owners, or the ``left`` or ``right`` owner and a guest.
    An empty or inverted interval counts as the moment of its start. A null bound gives null.
    """
    last = F.greatest(start, end - F.lit(1))
    other = "right" if side == "left" else "left"
    entries = []
    for level in range(LEVELS):
        step = width * LEVEL_FACTOR ** level
        span = F.sequence(floor_div(start, step), floor_div(last, step))
        fits = last - start < F.lit(step)
        owned = fits if level == 0 else fits & (last - start >= F.lit(step // LEVEL_FACTOR))
        if level == LEVELS - 1:
            owned = last - start >= F.lit(step // LEVEL_FACTOR)
        listed = lambda meet: F.transform(span, lambda b: F.struct(F.lit(level).alias("level"), b.alias("bucket"), F.lit(meet).alias("meet")))
        none = F.array().cast("array<struct<level:int,bucket:bigint,meet:string>>")
        entries.append(F.when(owned, F.concat(listed("both"), listed(side)))
                       .when(fits, listed(other)).otherwise(none))
    return F.when(start.isNotNull() & end.isNotNull(), F.concat(*entries))


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_bounds: tuple[str, str],
    right_bounds: tuple[str, str],
    bucket_width: int = DEFAULT_BUCKET_MICROS,
    extra=None,
) -> DataFrame:
    """Inner join of rows whose ``[start, end)`` long intervals overlap, with equal ``keys``.

    Overlap means ``left.start < right.end and left.end > right.start``; touching ends do
    not overlap, and a zero-length interval strictly inside the other does. Rows with a
    null bound never match. The result has the columns of both sides (names must not
    clash apart from ``keys``) plus ``overlap_from``, the later of the two starts.
    ``extra``, if given, maps the aliased sides ``(l, r)`` to one more join condition,
    such as an ordering of ids for a self join.
    """
    ls, le = left_bounds
    rs, re_ = right_bounds
    # A null bound gives a null bucket list, which explodes to no rows: no explicit null
    # filter is needed, and none is pushed down to recompute the bounds at the scan.
    lb = left.select("*", F.inline_outer(bucket_keys(F.col(ls), F.col(le), bucket_width, "left")).alias("_level", "_bucket", "_meet"))
    rb = right.select("*", F.inline_outer(bucket_keys(F.col(rs), F.col(re_), bucket_width, "right")).alias("_level", "_bucket", "_meet"))
    lb = lb.alias("_l")
    rb = rb.alias("_r")
    cond = [F.col(f"_l.{k}") == F.col(f"_r.{k}") for k in keys]
    cond += [F.col(f"_l.{k}") == F.col(f"_r.{k}") for k in ("_level", "_bucket", "_meet")]
    # Null-safe forms of the overlap test: a plain comparison would let the optimizer infer
    # isnotnull filters on the bounds and push them to the scan, recomputing every bound there.
    cond.append(F.coalesce(F.col(f"_l.{ls}") < F.col(f"_r.{re_}"), F.lit(False)))
    cond.append(F.coalesce(F.col(f"_l.{le}") > F.col(f"_r.{rs}"), F.lit(False)))
    anchor = F.greatest(F.col(f"_l.{ls}"), F.col(f"_r.{rs}"))
    home = F.lit(None)
    for level in range(LEVELS):
        home = F.when(F.col("_l._level") == level, floor_div(anchor, bucket_width * LEVEL_FACTOR ** level)).otherwise(home)
    cond.append(home == F.col("_l._bucket"))
    if extra is not None:
        cond.append(extra(lambda c: F.col(f"_l.{c}"), lambda c: F.col(f"_r.{c}")))
    joined = lb.join(rb, on=_and(cond), how="inner")
    left_cols = [F.col(f"_l.{c}") for c in left.columns]
    right_cols = [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    return joined.select(*left_cols, *right_cols, anchor.alias("overlap_from"))


def _and(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def join_on_parsed_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi join on keys computed by parsing, written with null-safe equality.

    For a plain equality the optimizer infers ``isnotnull`` filters on the keys and pushes
    them down to the scan, where they recompute the parse of every row a second time.
    Null-safe equality infers nothing and still plans as a hash or sort-merge join.
    """
    la, ra = left.alias("_jl"), right.alias("_jr")
    cond = _and([F.col(f"_jl.{k}").eqNullSafe(F.col(f"_jr.{k}")) for k in keys])
    rest = [F.col(f"_jr.{c}") for c in right.columns if c not in keys]
    return la.join(ra, cond, how).select(*[F.col(f"_jl.{k}") for k in keys],
                                         *[F.col(f"_jl.{c}") for c in left.columns if c not in keys], *rest)

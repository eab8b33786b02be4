"""Repair of chat transcripts: the cheapest edits after which roles alternate and no turn is blank or repeated.

A sound transcript is empty, or an optional system turn and then pairs of a user and an assistant turn. Edits keep a
turn (K), give it the role user or assistant (R, cost 2), delete it (D, cost 3) or insert an empty turn (I, cost 2).
Blank turns and repeats must go; a turn that is cut short and stays adds 1.

Spark orders the turns, finds their faults and writes each turn as one symbol. A task then holds a character for each
turn, not its text. It computes the least cost from every node (turns read, roles written), keeps the arcs that lie on
cheapest repairs, and ranks the nodes by their least audits of 1, 2, 4, 8 ... edits: two halves of a known rank give
the rank of the whole. Transcripts of equal rank share one audit, which is read through the doubled pointers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What a turn can be to the repair: one that must go, then whole and cut short turns by role initial.
SYMBOLS = "dsuaoSUAO"
#: Steps in the order in which ties are broken: delete, insert assistant or user, keep, make assistant or user.
STEPS = np.frombuffer(b"\0DAUKau", np.uint8)
DELETE, INSERT, KEEP, REROLE = 1, 2, 4, 5
#: What has been written so far: nothing, only a system turn, last a user turn, last an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after one more user or assistant turn, whichever is due.
DUE = np.array([USER, USER, ASSISTANT, USER])
NEVER = 1 << 40

WHITE_SPACE = " \t\n\x0b\f\r"


def _keep_target(symbol: np.ndarray) -> np.ndarray:
    """For each turn and state, the state after keeping the turn, or -1 where its role is not due."""
    role = np.where(symbol > 4, symbol - 4, symbol)
    to = np.full((len(symbol), 4), -1)
    to[role == 1, NOTHING] = SYSTEM
    for state in (NOTHING, SYSTEM, ASSISTANT):
        to[role == 2, state] = USER
    to[role == 3, USER] = ASSISTANT
    return to


def least_audits(symbols: list[str]) -> tuple[np.ndarray, list[str]]:
    """The least cost of repairing each transcript, and its cheapest steps, of equals the least in ``STEPS``' order."""
    turns = np.array([len(s) for s in symbols])
    ends = np.cumsum(turns + 1) - 1  # one place for each turn and one for the end
    starts = ends - turns
    symbol = np.zeros(ends[-1] + 1, np.int64)
    reads = np.ones(len(symbol), bool)
    reads[ends] = False
    code = np.zeros(128, np.int64)
    code[np.frombuffer(SYMBOLS.encode(), np.uint8)] = np.arange(len(SYMBOLS))
    symbol[reads] = code[np.frombuffer("".join(symbols).encode(), np.uint8)]
    kept = _keep_target(symbol)
    must_go, cut = (symbol == 0)[:, None], (symbol > 4)[:, None]

    def reading(at: np.ndarray) -> np.ndarray:
        """Cost of each step that reads the turn at a place, by state: delete, keep, rerole."""
        after = cost[at + 1]
        keep = np.where(kept[at] >= 0, np.take_along_axis(after, np.maximum(kept[at], 0), 1), NEVER) + cut[at]
        rerole = after[:, DUE] + 2 + cut[at]
        return np.stack([after + 3, np.where(must_go[at], NEVER, keep), np.where(must_go[at], NEVER, rerole)])

    cost = np.full((len(symbol), 4), NEVER)
    cost[np.ix_(ends, [NOTHING, ASSISTANT])] = 0
    by_length = np.argsort(-turns, kind="stable")
    longer = np.searchsorted(-turns[by_length], -np.arange(turns.max() + 1), "right")
    for back in range(turns.max() + 1):  # from the ends to the starts, all transcripts at once
        at = ends[by_length[:longer[back]]] - back
        if back:
            cost[at] = reading(at).min(0)
        cost[at, USER], cost[at, ASSISTANT] = (np.minimum(cost[at, USER], cost[at, ASSISTANT] + 2),
                                               np.minimum(cost[at, ASSISTANT], cost[at, USER] + 2))
        for state in (NOTHING, SYSTEM):
            cost[at, state] = np.minimum(cost[at, state], cost[at, USER] + 2)

    # A node has at most one cheapest arc for each letter, so its least letter names the arc to follow.
    place = np.arange(len(symbol))[:, None]
    label, follow = np.zeros_like(cost), place * 4 + np.arange(4)
    inside = np.flatnonzero(reads)
    delete, keep, rerole = reading(inside)
    due_user = (DUE == USER).astype(np.int64)

    def take(rows, on_path, step, target):
        label[rows], follow[rows] = np.where(on_path, step, label[rows]), np.where(on_path, target, follow[rows])

    now = cost[inside]
    take(inside, rerole == now, REROLE + due_user, (inside[:, None] + 1) * 4 + DUE)
    take(inside, keep == now, KEEP, (inside[:, None] + 1) * 4 + kept[inside])
    take(slice(None), cost[:, DUE] + 2 == cost, INSERT + due_user, place * 4 + DUE)
    take(inside, delete == now, DELETE, (inside[:, None] + 1) * 4 + np.arange(4))

    label, follow = label.ravel(), follow.ravel()
    first = starts * 4 + NOTHING
    rank, jumps = label, [follow]
    while label[jumps[-1][first]].any():
        rank = np.unique(rank * (rank.max() + 1) + rank[jumps[-1]], return_inverse=True)[1]
        jumps.append(jumps[-1][jumps[-1]])
    _, of_rank, which = np.unique(rank[first], return_index=True, return_inverse=True)
    path, owner = first[of_rank], np.arange(len(of_rank))
    for jump in reversed(jumps):  # nodes that are 2**k edits apart, then those halfway between them
        path, owner = np.stack([path, jump[path]], 1).ravel(), np.repeat(owner, 2)
        there = label[path] > 0
        path, owner = path[there], owner[there]
    written = STEPS[label[path]].tobytes().decode()
    cuts = np.searchsorted(owner, np.arange(len(of_rank) + 1))
    audits = [written[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    return cost.ravel()[first], [audits[i] for i in which]


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            cost, steps = least_audits(batch.column("symbols").to_pylist())
            found = {"cost": pa.array(cost, pa.int64()), "steps": pa.array(steps, pa.string())}
            yield pa.record_batch({n: batch.column(n) for n in batch.schema.names if n != "symbols"} | found)


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns with ``place``, their number in the conversation from 1, and what is wrong with them."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text")).repartition("conv_id")
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    written = F.rtrim("text", F.lit(WHITE_SPACE))
    placed = rows.select("*", F.row_number().over(by_turn).alias("place"), F.lag("role").over(by_turn).alias("before"),
                         F.md5("text").alias("content"), F.right(written, F.lit(1)).alias("last"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "content").orderBy("place")) > 1
    fault = F.when(F.col("last") == "", "blank").when(seen, "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    return placed.withColumn("fault", fault)


def _symbol() -> Column:
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (F.when(F.col("fault").isin("blank", "duplicate"), "d")
            .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults of each conversation in ``turns(conv_id, turn, role, text)`` and its cheapest repair.

    Columns: ``conv_id``; ``gaps``, turn numbers missing between the first and the last; ``blank``, ``duplicate``
    and ``truncated``, turns by their first fault; ``illegal``, neighbours whose roles do not follow each other;
    ``cost``; ``audit``, the edits' letters; ``steps``, the same with the role that an edit gives.

    Turns are ordered by number, those without one first, then by role and text. A null role or text counts as one
    space, so a turn without text is blank. Roles count by their first letter. A table without rows gives none.
    """
    rows = _ordered(turns)
    pair = F.concat(F.substring("before", 1, 1), F.substring("role", 1, 1))
    count = lambda condition: F.count_if(condition).cast("long")
    faults = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        *[count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        count(F.col("before").isNotNull() & ~pair.isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", _symbol().alias("symbol")))),
                                 lambda x: x["symbol"]), "").alias("symbols"))
    schema = T.StructType([f for f in faults.schema.fields if f.name != "symbols"]).add("cost", "long").add("steps", "string")
    return faults.mapInArrow(_repairs, schema).withColumn("audit", F.translate("steps", "UAua", "IIRR"))


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns after the repairs of ``plan_repairs``: ``conv_id, turn, role, text, edit``, numbered from 0.

    A conversation whose turns all go has no rows.
    """
    of_turn = plan.select("conv_id", F.regexp_extract_all("steps", F.lit("[UA]*[DKua]"), F.lit(0)).alias("by_turn"),
                          F.regexp_extract("steps", r"[UA]*\z", 0).alias("at_end"))
    rows = _ordered(turns).select("conv_id", "place", "role", "text").join(of_turn, "conv_id")
    here = F.concat(F.element_at("by_turn", F.col("place")), F.when(F.col("place") == F.size("by_turn"), F.col("at_end")).otherwise(""))
    steps = rows.select("conv_id", "place", "role", "text", F.posexplode(F.split(here, "")).alias("part", "step")).where("step not in ('D', '')")
    inserted = F.col("step").isin("U", "A")
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("place", "part")) - 1
    return steps.select(
        "conv_id", number.alias("turn"),
        F.when(F.lower("step") == "u", "user").when(F.lower("step") == "a", "assistant").otherwise(F.col("role")).alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"), F.translate("step", "UAua", "IIRR").alias("edit"))

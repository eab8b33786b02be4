"""The tree of shared conversation openings, built by peeling off last turns from the deepest conversations up.

A conversation becomes its path: a digest and the length of each turn, end to end. Sorted by path, all conversations
below a node stand together. A task takes sorted conversations and starts at the greatest depth. At each depth it
merges conversations that end there with the nodes that survive from below, adds up what they hold, then strips the
last turn and regroups. So every node is found and summed up once.

Only nodes on the path of a chunk's first or last conversation can have members elsewhere. What a chunk knows of them
goes into another round of the same work, whose input is smaller by orders of magnitude. However many conversations
share an opening, or are equal, they are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from .staging import staged

#: Bytes of a turn in a path: a digest, and the number of characters.
TURN = 20
#: Conversations and path bytes that a task peels at once.
CHUNK_ROWS, CHUNK_BYTES = 100_000, 1 << 26
#: Open nodes that one task may close. More of them take another round.
LAST_ROUND = 100_000
NO_END = np.iinfo(np.int64).max

SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
LEAST = ["conv_id", "first_end"]
#: What tasks return. An open node has a path; a finished one has a name, and its parent's smallest member or name.
NODES = pa.schema([(c, pa.int64()) for c in LEAST + SUMS + ["depth", "parent_conv_id"]] + [(c, pa.binary()) for c in ("path", "node", "parent")])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path`` for each conversation in ``turns(conv_id, turn, role, text)``.

    Turns are ordered by number, those without one first, then by role and a digest of the text. A null role or text
    counts as empty. ``conversations(conv_id)`` adds conversations that may have no turns; they have an empty path.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    key = F.concat(digest, F.lpad(F.hex(F.length(text)), 8, "0"))
    rows = turns.select("conv_id", F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", role.alias("role"), key.alias("key")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).alias("turn")))
    path = F.array_join(F.transform(F.array_sort(F.collect_list("turn")), lambda t: t["key"]), "")
    return rows.groupBy("conv_id").agg(F.unhex(path).alias("path"))


def _peel(chunk: pa.Table, whole: bool) -> Iterator[dict[str, np.ndarray | list]]:
    """Nodes of one run of sorted paths; those that can have members outside it keep their path and stay open."""
    paths = chunk.column("path").combine_chunks()
    _, offsets, data = paths.buffers()
    begin = np.frombuffer(offsets, np.int32)[paths.offset:paths.offset + len(paths) + 1].astype(np.int64) // TURN
    depths = np.diff(begin)
    turns = np.frombuffer(data or b"", "<u4", count=int(begin[-1]) * TURN // 4).reshape(-1, TURN // 4)
    given = {c: chunk.column(c).to_numpy() for c in LEAST + SUMS}

    shared = np.zeros(len(depths), np.int64)  # turns that each conversation shares with the next one
    shared[-1] = -1
    pairs, level = np.arange(len(depths) - 1), 0
    while len(pairs):
        pairs = pairs[np.minimum(depths[pairs], depths[pairs + 1]) > level]
        pairs = pairs[(turns[begin[pairs] + level] == turns[begin[pairs + 1] + level]).all(1)]
        shared[pairs] += 1
        level += 1
    with_first = np.concatenate([[NO_END], np.minimum.accumulate(shared[:-1])])
    with_last = np.concatenate([np.minimum.accumulate(shared[:-1][::-1])[::-1], [NO_END]])

    def prefixes(rows: np.ndarray, depth: int) -> list[bytes]:
        return [turns[begin[r]:begin[r] + depth].tobytes() for r in rows]

    def named(rows: np.ndarray, depth: int) -> list[bytes]:
        return [hashlib.blake2b(p, digest_size=16).digest() for p in prefixes(rows, depth)]

    by_depth = np.argsort(depths, kind="stable")
    upto = np.searchsorted(depths[by_depth], np.arange(depths.max() + 2))
    nodes = {c: np.zeros(0, np.int64) for c in ["at", *LEAST, *SUMS]}
    for depth in range(depths.max(), -1, -1):
        ended = by_depth[upto[depth]:upto[depth + 1]]
        below = dict(nodes, first_end=np.full(len(nodes["at"]), NO_END), n_children=np.ones(len(nodes["at"]), np.int64))
        at = np.concatenate([ended, below["at"]])
        if not len(at):
            continue
        order = np.argsort(at)
        at = at[order]
        apart = np.minimum.reduceat(shared, at)[:-1] < depth
        heads = np.concatenate([[0], np.flatnonzero(apart) + 1])
        merged = {"at": at[heads]}
        for names, add in ((LEAST, np.minimum), (SUMS, np.add)):
            for c in names:
                merged[c] = add.reduceat(np.concatenate([given[c][ended], below[c]])[order], heads)
        is_open = np.zeros(len(heads), bool) if whole else (np.maximum(with_first, with_last)[merged["at"]] >= depth)

        if len(nodes["at"]):
            group = np.empty(len(at), np.int64)
            group[order] = np.repeat(np.arange(len(heads)), np.diff([*heads, len(at)]))
            group = group[len(ended):]
            for waits in (False, True):
                chosen = is_open[group] == waits
                rows = nodes["at"][chosen]
                found = {c: nodes[c][chosen] for c in LEAST + SUMS} | {"depth": np.full(len(rows), depth + 1), "node": named(rows, depth + 1)}
                yield found | ({"parent": named(rows, depth)} if waits else {"parent_conv_id": merged["conv_id"][group[chosen]]})
        if is_open.any():
            left = {c: v[is_open] for c, v in merged.items()}
            yield {c: left[c] for c in LEAST + SUMS} | {"path": prefixes(left["at"], depth)}
        nodes = {c: v[~is_open] for c, v in merged.items()}
        nodes["n_leaves"] = np.where(nodes["n_children"] == 0, 1, nodes["n_leaves"])
        if depth:
            nodes["saved_tokens"] = nodes["saved_tokens"] + (nodes["n_convs"] - 1) * turns[begin[nodes["at"]] + depth - 1, -1].byteswap()
    if len(nodes["at"]):
        yield {c: nodes[c] for c in LEAST + SUMS} | {"depth": np.zeros(1, np.int64), "node": named(nodes["at"], 0)}


def _peeled(whole: bool):
    """A task function that peels sorted paths chunk by chunk; ``whole`` means that it sees all there are."""
    def peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, size, deepest = [], 0, 0, 0

        def flush():
            for found in _peel(pa.Table.from_batches(held), whole):
                n = len(found["conv_id"])
                if n:
                    yield pa.record_batch([pa.array(found[f.name], f.type) if f.name in found else pa.nulls(n, f.type) for f in NODES], NODES)

        for batch in batches:
            if batch.num_rows:
                lengths = pc.binary_length(batch.column("path"))
                held.append(batch)
                rows, size = rows + batch.num_rows, size + (pc.sum(lengths).as_py() or 0)
                deepest = max(deepest, pc.max(lengths).as_py() // TURN)
                # A chunk leaves at most two open nodes for each depth, so it must have many more rows than that.
                if not whole and (rows >= CHUNK_ROWS or size >= CHUNK_BYTES) and rows >= 8 * deepest:
                    yield from flush()
                    held, rows, size, deepest = [], 0, 0, 0
        if held:
            yield from flush()
    return peel


def prefix_trie(paths: DataFrame) -> DataFrame:
    """The nodes of the tree of ``conversation_paths``, one row for each distinct opening, the empty one included.

    Columns: ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``, the parent's smallest member, null for
    the root; ``n_convs``, members; ``n_children``; ``n_leaves``, childless nodes below or the node itself;
    ``saved_tokens``, characters that need not be read again below and at the node if each shared turn is read once;
    ``first_end``, the smallest conversation that ends here, or null. No conversations give no nodes.
    """
    zero = [F.lit(0).cast("long").alias(c) for c in SUMS[1:]]
    items = paths.select("path", "conv_id", F.col("conv_id").alias("first_end"), F.lit(1).cast("long").alias("n_convs"), *zero)
    rounds, last = [], False
    while not last:
        if rounds:
            items = rounds[-1].where("path is not null").select("path", *LEAST, *SUMS)
            last = items.count() <= LAST_ROUND
        dealt = items.repartition(1) if last else items.repartitionByRange("path", "conv_id")
        rounds.append(staged(dealt.sortWithinPartitions("path", "conv_id").mapInArrow(_peeled(last), from_arrow_schema(NODES)), "conversation-nodes"))
    nodes, later = rounds[0], rounds[1]
    for r in rounds[2:]:
        later = later.unionByName(r)
    nodes = nodes.unionByName(later).where("path is null")
    parents = later.where("path is null").select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    known = nodes.where("parent is null")
    waiting = (nodes.where("parent is not null").join(parents, "parent").withColumn("parent_conv_id", F.col("found")).select(*known.columns))
    return known.unionByName(waiting).select(
        "conv_id", "depth", "parent_conv_id", *SUMS, F.nullif("first_end", F.lit(NO_END)).alias("first_end"))

"""Removal of repeated passages by suffix sorting: shallow multikey sorting, then blind tries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .hashing import SpanHasher, text_groups
from .staging import staged

#: Bytes in the shortest passage that counts as repeated.
LENGTH = 50
#: Bytes in the hashed strings of which the least in a passage says where its suffixes meet.
ANCHOR = 16
#: Suffixes that are sent together at most.
RUN = 64
#: Bytes that the multikey sort compares, eight at a time; blind tries order what is still equal.
SHALLOW = 24


def passage_runs(ends: np.ndarray, data: np.ndarray, sums: np.ndarray, hasher: SpanHasher, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring passages with the same anchor: ``text, anchor, first, last`` (starts, inclusive).

    The anchor of a passage is the least hash of the short strings in it, so equal passages have equal
    anchors wherever they stand. ``data`` holds neighbouring texts that end at ``ends``; no run leaves its text.
    """
    anchor, n = min(ANCHOR, length), len(data) - length + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    strings = len(data) - anchor + 1
    least, reach, width = hasher.spans(sums, slice(0, strings), slice(anchor, None)), 1, length - anchor + 1
    while reach < width:
        step = min(reach, width - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    # Where each text has no more room for a passage.
    full = np.maximum(ends[1:] - length + 1, ends[:-1])
    cuts = np.unique(np.concatenate([np.flatnonzero(least[1:] != least[:-1]) + 1, ends[:-1], full]))
    first, last = cuts[cuts < n], np.append(cuts[1:], n)[cuts < n]
    text = np.searchsorted(ends, first, "right") - 1
    inside = first < full[text]
    text, first, last = text[inside], first[inside], np.minimum(last[inside], n)
    pieces = -(-(last - first) // RUN)
    row = np.repeat(np.arange(len(first)), pieces)
    start = first[row] + RUN * (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    return text[row], least[start].view(np.int64), start, np.minimum(start + RUN, last[row]) - 1


def stretches(start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``count`` numbers from each ``start`` on, one after the other, and the row that each belongs to."""
    row = np.repeat(np.arange(len(start)), count)
    return np.arange(len(row)) + (start - np.cumsum(count) + count)[row], row


class BlindTrie:
    """Orders strings of one length that share a long prefix.

    A branch notes only the depth at which strings part and their bytes there. A new string goes down by
    those bytes alone, is compared once with a string it meets, and branches off where the two differ.
    """

    def __init__(self, length: int):
        self.length, self.root = length, None

    def insert(self, text: bytes, value: int) -> None:
        if self.root is None:
            self.root = (self.length, text, [value])
            return
        node = self.root
        while node[0] < self.length:
            node = node[2].get(text[node[0]]) or next(iter(node[2].values()))
        differing = int.from_bytes(text) ^ int.from_bytes(node[1])
        depth = self.length - (differing.bit_length() + 7) // 8
        if depth == self.length:
            node[2].append(value)
            return
        above, node = None, self.root
        while node[0] < depth:
            above, node = node, node[2][text[node[0]]]
        if node[0] == depth:
            node[2][text[depth]] = (self.length, text, [value])
            return
        branch = (depth, text, {node[1][depth]: node, text[depth]: (self.length, text, [value])})
        if above is None:
            self.root = branch
        else:
            above[2][text[above[0]]] = branch

    def groups(self) -> Iterator[list[int]]:
        """The values of equal strings, in the order of the strings."""
        todo = [self.root] if self.root else []
        while todo:
            depth, _, below = todo.pop()
            if depth == self.length:
                yield below
            else:
                todo += [below[byte] for byte in sorted(below, reverse=True)]


def suffix_groups(data: bytes, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes of ``data`` at ``starts`` by their first ``length`` bytes.

    Returns their places in that order and a number for each that is equal for equal strings. A multikey
    sort puts suffixes in order by eight bytes, those still equal by the next eight, down to a shallow
    depth; groups that are equal there and differ further on go into a blind trie each.
    """
    words = np.ndarray(len(data) + 1, ">u8", data + bytes(8), strides=(1,))

    def key(rows: np.ndarray, depth: int) -> np.ndarray:
        return words[starts[rows] + depth].astype(np.uint64) >> np.uint64(8 * max(0, depth + 8 - length))

    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    depth, open_rows = 0, np.arange(len(starts))
    while depth < min(SHALLOW, length) and len(open_rows):
        rows, above = order[open_rows], group[open_rows]
        keys = key(rows, depth)
        by_key = np.lexsort((keys, above)) if depth else np.argsort(keys)
        order[open_rows], keys = rows[by_key], keys[by_key]
        # A group is named by the place of its first suffix.
        new = np.append(True, (keys[1:] != keys[:-1]) | (above[1:] != above[:-1]))
        group[open_rows] = open_rows[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        alone = new & np.append(new[1:], True)
        open_rows, depth = open_rows[~alone], depth + 8
    if depth < length and len(open_rows):
        rows, leaders = order[open_rows], order[group[open_rows]]
        differs = np.zeros(len(open_rows), bool)
        for below in range(depth, length, 8):
            differs |= key(rows, below) != key(leaders, below)
        mixed = np.zeros(len(starts), bool)
        mixed[group[open_rows[differs]]] = True
        open_rows = open_rows[mixed[group[open_rows]]]
        edges = np.flatnonzero(np.append(True, group[open_rows][1:] != group[open_rows][:-1])) if len(open_rows) else open_rows
        for first, last in zip(edges, np.append(edges[1:], len(open_rows)), strict=False):
            trie, at = BlindTrie(length), int(open_rows[first])
            for row in order[open_rows[first:last]].tolist():
                start = int(starts[row])
                trie.insert(data[start:start + length], row)
            for rows in trie.groups():
                order[at:at + len(rows)], group[at:at + len(rows)] = rows, at
                at += len(rows)
    return order, group


def first_holders(data: bytes, begins: np.ndarray, counts: np.ndarray, holders: np.ndarray, length: int) -> np.ndarray:
    """For each passage of each context, the smallest of ``holders`` of any context that contains it.

    Contexts begin at ``begins`` in ``data`` and have ``counts`` passages; the answers follow one another.
    """
    starts, owner = stretches(begins, counts)
    order, group = suffix_groups(data, starts, length)
    edges = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    first = np.empty(len(starts), np.int64)
    first[order] = np.repeat(np.minimum.reduceat(holders[owner[order]], edges), np.diff(np.append(edges, len(starts))))
    return first


def repeated_spans(docs: DataFrame, distinct: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, start, end`` of stretches of ``docs(doc_id long, text binary)`` that a smaller id also has.

    ``distinct`` has the rows of ``docs`` to look at.
    """
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            ids, at = batch.column(0).to_numpy(), 0
            for ends, data in text_groups(batch.column(1)):
                text, anchor, _, _ = passage_runs(ends, data, hasher.sums(data), hasher, length)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(ids[at + text])], names=["anchor", "doc_id"])
                at += len(ends) - 1

    same = Window.partitionBy("anchor")
    # Only passages whose anchor another document has can be repeated.
    shared = staged(distinct.mapInArrow(anchors, "anchor long, doc_id long")
                    .withColumn("low", F.min("doc_id").over(same)).withColumn("high", F.max("doc_id").over(same))
                    .where("low < high").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors")), "shared-anchors")

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each run with a shared anchor, and once for each group of texts its own text with the smallest id that has it."""
        hasher = SpanHasher()
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            ids, at = batch.column(0).to_numpy(), 0
            for ends, data in text_groups(batch.column(1)):
                sums, n = hasher.sums(data), len(ends) - 1
                text, anchor, first, last = passage_runs(ends, data, sums, hasher, length)
                chosen = np.isin(anchor, batch.column(2).slice(at, n).flatten().to_numpy())
                text, anchor, first, last = text[chosen], anchor[chosen], first[chosen], last[chosen] + length
                whole, owner = hasher.spans(sums, first, last).view(np.int64), ids[at + text]
                order = np.lexsort((owner, whole))
                once = order[np.append(True, whole[order][1:] != whole[order][:-1])] if len(order) else order
                sizes = (last - first)[once]
                places, _ = stretches(first[once], sizes)
                offsets = np.concatenate([np.zeros(len(first) + 1, np.int32), np.cumsum(sizes, dtype=np.int32)])
                present = np.packbits(np.arange(len(first) + len(once)) >= len(first), bitorder="little")
                texts = pa.Array.from_buffers(pa.binary(), len(first) + len(once), [pa.py_buffer(present), pa.py_buffer(offsets), pa.py_buffer(data[places])])
                both = lambda runs, texts: pa.array(np.concatenate([runs, texts]))
                yield pa.RecordBatch.from_arrays(
                    [both(anchor, anchor[once]), both(whole, whole[once]), both(owner, owner[once]),
                     both(first - ends[text], np.full(len(once), -1)), texts], names=["anchor", "whole", "doc_id", "start", "context"])
                at += n

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by anchor, contexts first: sort their suffixes, then answer the runs as they pass."""
        held = None
        # Contexts of the anchor that the last batch ended with: anchor, hash, number of passages, and who has each first.
        origins, names, counts, firsts = (np.zeros(0, np.int64) for _ in range(4))
        for batch in batches:
            batch = pa.concat_batches([held, batch]) if held is not None else batch
            held = None
            anchor, start = batch.column(0).to_numpy(), batch.column(3).to_numpy()
            if len(batch) and start[-1] < 0:  # more contexts of this anchor may follow
                cut = int(np.searchsorted(anchor, anchor[-1]))
                held, batch = batch.slice(cut), batch.slice(0, cut)
                anchor, start = anchor[:cut], start[:cut]
            if not len(batch):
                continue
            whole, ids = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            rows = np.flatnonzero(start < 0)
            if len(rows):
                rows = rows[np.lexsort((ids[rows], whole[rows]))]
                rows = rows[np.append(True, whole[rows][1:] != whole[rows][:-1])]
                _, offsets, data = batch.column(4).buffers()
                offsets = np.frombuffer(offsets, np.int32)[batch.column(4).offset:].astype(np.int64)
                sizes = offsets[rows + 1] - offsets[rows] - length + 1
                found = first_holders(data.to_pybytes(), offsets[rows], sizes, ids[rows], length)
                origins, names = np.append(origins, anchor[rows]), np.append(names, whole[rows])
                counts, firsts = np.append(counts, sizes), np.append(firsts, found)
            runs = np.flatnonzero(start >= 0)
            by_name = np.argsort(names)
            context = by_name[np.searchsorted(names, whole[runs], sorter=by_name)]
            begins = np.cumsum(counts) - counts
            places, row = stretches(begins[context], counts[context])
            gone = firsts[places] < ids[runs][row]
            edge = np.append(True, row[1:] != row[:-1])
            opens = np.flatnonzero(gone & (edge | ~np.append(False, gone[:-1])))
            closes = np.flatnonzero(gone & (np.append(edge[1:], True) | ~np.append(gone[1:], False)))
            shift = start[runs][row[opens]] - begins[context][row[opens]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[runs][row[opens]], places[opens] + shift, places[closes] + shift + length)],
                                             names=["doc_id", "start", "end"])
            keep = origins == anchor[-1]
            firsts = firsts[stretches(begins[keep], counts[keep])[0]]
            origins, names, counts = origins[keep], names[keep], counts[keep]

    # A left join, so that the texts are shuffled once for this join and the one that cuts them.
    runs = docs.join(shared, "doc_id", "left").select("doc_id", "text", "anchors").mapInArrow(
        contexts, "anchor long, whole long, doc_id long, start long, context binary")
    contexts_first = F.when(F.col("start") < 0, 0).otherwise(1)
    return (runs.repartition("anchor").sortWithinPartitions("anchor", contexts_first)
            .mapInArrow(repeated, "doc_id long, start long, end long"))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Each text without the passages that a document with a smaller id also has.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``; ``kept`` holds the remaining bytes, which may
    break off inside a character. Every byte in a string of ``length`` bytes that also starts in a document
    with a smaller id is removed; strings are judged on the input, and matches never cross documents.

    Suffixes that can be equal are sent to the same task by the least hash in their first ``length``
    bytes, neighbours together as one stretch of text. There, stretches with equal text are sorted once,
    and the smallest id in each group of equal suffixes says whose copy stays.

    Null counts as empty, and shorter texts stay whole. Ids must be unique, whole numbers and not null; an
    empty table gives no rows. Other columns are ignored.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    # Later copies of a whole text go whole, and no other text needs them. Their list is written to let its size decide how it is joined.
    same = Window.partitionBy("hash")
    copies = staged(docs.select("doc_id", F.length("text").alias("end"), F.sha2("text", 256).alias("hash"))
                    .withColumn("low", F.min("doc_id").over(same)).where("low < doc_id").select("doc_id", F.lit(0).cast("long").alias("start"), F.col("end").cast("long")), "text-copies")
    spans = repeated_spans(docs, docs.join(copies, "doc_id", "left_anti"), length).union(copies.where(F.col("end") >= length))
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, value, found in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                data = value.as_py()
                if not found.is_valid:
                    rows.append((name, len(data), 0, 0, data))
                    continue
                edges = np.zeros(len(data) + 1, np.int32)
                np.add.at(edges, found.values.field(0).to_numpy(), 1)
                np.add.at(edges, found.values.field(1).to_numpy(), -1)
                gone = np.cumsum(edges[:-1]) > 0
                rows.append((name, len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone, prepend=False) & gone)),
                             np.frombuffer(data, np.uint8)[~gone].tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i < 4 else pa.binary()) for i, c in enumerate(zip(*rows, strict=True))],
                                                 names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(cut, schema)

"""Vectorised hashes of words and byte strings, for use inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that are hashed at once: some texts, or a piece of a long one. Small enough for a processor's cache.
PIECE = 1 << 17
BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """Hashes spans of a byte array in constant time each, from running sums of weighted bytes."""

    def __init__(self, seed: int = 1):
        self.values = np.random.default_rng(seed).integers(0, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        if len(self.powers) <= len(data):
            n = max(len(data), PIECE) + 1
            steps = lambda base: np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))
            self.powers, self.inverses = steps(BASE), steps(pow(BASE, -1, 2 ** 64))
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.values[data] * self.powers[:len(data)], dtype=np.uint64)])

    def spans(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Equal bytes give equal hashes wherever they stand."""
        return mixed((sums[end] - sums[start]) * self.inverses[start])


def text_groups(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Neighbouring texts of up to ``PIECE`` bytes together, or one longer text: their ends and UTF-8 bytes.

    The ends start with 0; null is an empty text. Nothing is copied.
    """
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + PIECE, "right")) - 1)
        yield ends[first:last + 1] - ends[first], whole[ends[first]:ends[last]]
        first = last

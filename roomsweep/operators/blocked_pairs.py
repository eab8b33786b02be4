"""Counts the bookings that block each room during each shift, inside Spark tasks.

A group has some rooms of one site and weekday label, and all shifts of that site and label. The shifts come first; each
room then arrives with its booked times and leaves with the shifts that it is blocked or free in, or with their number, so no
pair is held or shuffled.
This module is shipped by value with the task, so executors need not have the package installed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


PAIRS_AT_ONCE = 200_000
FEW = 20_000  # so few pairs of a booking and a window are compared at once, which costs less than sorting


def overlaps(starts, ends, counts, from_, to):
    """For each window ``[from_, to)``, how many bookings, each counted ``counts`` times, start before ``to`` and end after ``from_``."""
    if len(starts) * len(from_) <= FEW:
        return counts @ ((starts[:, None] < to) & (ends[:, None] > from_)).astype(np.int64)
    by_start, by_end = np.argsort(starts), np.argsort(ends)
    total = lambda order: np.concatenate([[0], np.cumsum(counts[order])])
    found = (total(by_start)[np.searchsorted(starts[by_start], to, "left")]
             - total(by_end)[np.searchsorted(ends[by_end], from_, "right")])
    # What ends before a window and starts after it was taken off without having been counted: only reversed times can.
    reversed_ = ends <= starts
    for start, end, n in zip(starts[reversed_], ends[reversed_], counts[reversed_]):
        found += n * ((end <= from_) & (start >= to))
    for i in np.flatnonzero(to <= from_):
        found[i] += counts[~reversed_ & (ends <= from_[i]) & (starts >= to[i])].sum()
    return found


def bookings_by_shift(batches):
    """Some rooms at a time, the site's shifts, and the bookings that block each room (row) during each shift (column)."""
    parts, windows = [], None
    for batch in batches:
        n_shifts = batch.column("room").null_count
        parts.append([batch.column(c).slice(0, n_shifts).to_numpy(zero_copy_only=False) for c in ("shift_seq", "_ws", "_we")])
        if n_shifts == batch.num_rows:
            continue
        if windows is None:
            windows = [np.concatenate(c).astype(np.int64) for c in zip(*parts)]
        seqs, from_, to = windows
        step = max(1, PAIRS_AT_ONCE // len(seqs))
        for at in range(n_shifts, batch.num_rows, step):
            rooms = batch.slice(at, step)
            times = rooms.column("times")
            bounds, fields = times.offsets.to_numpy(), [times.values.field(i).to_numpy(zero_copy_only=False) for i in range(3)]
            yield rooms, seqs, np.stack([overlaps(*(f[a:b] for f in fields), from_, to) for a, b in zip(bounds[:-1], bounds[1:])])


def blocked_in_group(key, batches):
    """Yield ``site_id, shift_seq, room, bookings`` for one group of shifts (without room) and then rooms."""
    for rooms, seqs, found in bookings_by_shift(batches):
        room, shift = np.nonzero(found)
        yield pa.record_batch([pa.repeat(key[0], len(room)), pa.array(seqs[shift]), rooms.column("room").take(pa.array(room)),
                               pa.array(found[room, shift])], ["site_id", "shift_seq", "room", "bookings"])


def free_in_group(key, batches):
    """Yield ``site_id, shift_seq, room, zone, best_priority`` for each room and shift of a group without a booking."""
    for rooms, seqs, found in bookings_by_shift(batches):
        room, shift = np.nonzero(found == 0)
        yield pa.record_batch([pa.repeat(key[0], len(room)), pa.array(seqs[shift]),
                               *(rooms.column(c).take(pa.array(room)) for c in ("room", "zone", "best_priority"))],
                              ["site_id", "shift_seq", "room", "zone", "best_priority"])


def blocked_shifts_in_group(key, batches):
    """Yield ``site_id, room, blocked_shifts``: in how many shifts of a group each room is blocked."""
    for rooms, _, found in bookings_by_shift(batches):
        yield pa.record_batch([pa.repeat(key[0], rooms.num_rows), rooms.column("room"), pa.array((found > 0).sum(axis=1))],
                              ["site_id", "room", "blocked_shifts"])

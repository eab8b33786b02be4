"""Per-unit greedy allocation, run inside a Spark task over one planning unit's rows.

This module runs on executors. It imports only the standard library and pyarrow, and
it is shipped by value with the task, so executors need not have the package installed.

The unit's rows arrive as an ordered stream of Arrow batches: first its room rows
(``kind = 0``), then what is blocked (``kind = 1``) and its shifts (``kind = 2``) in picking order.
What is blocked comes as the times at which each room is booked, ahead of all shifts, and is looked
up for the rooms that a shift walks past. Or it comes as the rooms blocked during a shift time, right
before the first shift of that time, and is let go after the last.
Memory holds the room pool and the booked times of its rooms, which grow with the unit's rooms and
bookings, not with shifts times rooms; shifts stream through and are never collected. For every shift the state is updated
incrementally: zone scores are
counters kept in a lazy max-heap, and taking a name removes all of its rows from
every zone at once.
"""

from __future__ import annotations

import heapq
from array import array
from bisect import bisect_left

import pyarrow as pa
import pyarrow.compute as pc

FLUSH_ROWS = 8192

OUTPUT_FIELDS = [
    ("rec", pa.string()),
    ("shift_seq", pa.int64()),
    ("pick_seq", pa.int32()),
    ("room_seq", pa.int64()),
    ("zone", pa.string()),
    ("score", pa.int64()),
    ("chosen", pa.bool_()),
    ("picks", pa.int32()),
    ("blocked", pa.int32()),
    ("outcome", pa.string()),
    ("person", pa.string()),
    ("day", pa.string()),
    ("shift_start", pa.string()),
    ("shift_end", pa.string()),
]
SHIFT_FIELDS = ("person", "day", "shift_start", "shift_end")  # go along with each pick


class OrderError(RuntimeError):
    """The unit's rows did not arrive with its rooms first, then by ``seq`` and ``kind``."""


class Pool:
    """The rooms still untaken in one planning unit, grouped by zone in walk order."""

    def __init__(self, seq, name_id, zone, prio, pos, threshold):
        self.seq = seq
        self.name = name_id
        self.prio = prio
        n = len(seq)
        self.zone_names = sorted(set(zone))
        zi = {z: i for i, z in enumerate(self.zone_names)}
        self.zone_of = [zi[z] for z in zone]
        self.zone_rows = [[] for _ in self.zone_names]
        for r in sorted(range(n), key=lambda r: (self.zone_of[r], pos[r], seq[r])):
            self.zone_rows[self.zone_of[r]].append(r)
        self.rows_of_name = {}
        for r in range(n):
            self.rows_of_name.setdefault(name_id[r], []).append(r)
        self.remaining = [len(rows) for rows in self.zone_rows]
        self.score = [sum(1 for r in rows if prio[r] <= threshold) for rows in self.zone_rows]
        self.threshold = threshold
        self.taken = set()
        self.total = n
        self.heap = [(-self.score[z], self.zone_names[z], z) for z in range(len(self.zone_names))]
        heapq.heapify(self.heap)

    def best_zone(self):
        """Highest-scoring zone with rooms left, ties to the smaller zone name; None if empty."""
        heap = self.heap
        while heap:
            neg, _, z = heap[0]
            if self.remaining[z] > 0 and -neg == self.score[z]:
                return z
            heapq.heappop(heap)
        return None

    def take(self, nid):
        self.taken.add(nid)
        changed = set()
        for r in self.rows_of_name[nid]:
            z = self.zone_of[r]
            self.remaining[z] -= 1
            self.total -= 1
            if self.prio[r] <= self.threshold:
                self.score[z] -= 1
                changed.add(z)
        for z in changed:
            if self.remaining[z] > 0:
                heapq.heappush(self.heap, (-self.score[z], self.zone_names[z], z))

    def walk(self, z, blocked, usable, minutes):
        """Take free rooms of zone ``z`` in walk order within the time budget.

        Returns (picked rows, blocked rows skipped, stopped for lack of time).
        """
        rows = self.zone_rows[z]
        taken = self.taken
        name = self.name
        if 2 * self.remaining[z] < len(rows):
            # Most rows are taken: leave them out from now on, so that walks stay as short as what is left.
            rows = self.zone_rows[z] = [r for r in rows if name[r] not in taken]
        picks = []
        skipped = 0
        for r in rows:
            nid = name[r]
            if nid in taken:
                continue
            if nid in blocked:
                skipped += 1
                continue
            if minutes * len(picks) + minutes > usable:
                return picks, skipped, True
            picks.append(r)
            self.take(nid)
        return picks, skipped, False


class BookedTimes:
    """When the rooms of one planning unit are booked, by weekday label."""

    def __init__(self):
        self.days = {}

    def add(self, day, room, starts, ends):
        """Note a room's bookings, sorted by start. Those that end before an earlier one does decide nothing and are left out."""
        kept_starts, kept_ends = array("q"), array("q")
        for start, end in zip(starts, ends):
            if not kept_ends or end > kept_ends[-1]:
                kept_starts.append(start)
                kept_ends.append(end)
        self.days.setdefault(day, {})[room] = kept_starts, kept_ends

    def add_sorted(self, days, rooms, starts, ends):
        """Note the bookings of many rooms, two Arrow lists of times for each. Both starts and ends must rise."""
        offsets, all_starts, all_ends = starts.offsets.to_pylist(), array("q"), array("q")
        for times, column in ((all_starts, starts), (all_ends, ends)):
            times.frombytes(column.flatten().to_numpy().tobytes())
        first = offsets[0] if offsets else 0
        for day, room, i, j in zip(days, rooms, offsets, offsets[1:]):
            self.days.setdefault(day, {})[room] = all_starts[i - first:j - first], all_ends[i - first:j - first]

    def during(self, day, start, end):
        return Blocked(self.days.get(day, {}), start, end)


class Blocked:
    """The rooms booked during one shift; ``room in blocked`` looks a room up."""

    __slots__ = ("rooms", "start", "end")

    def __init__(self, rooms, start, end):
        self.rooms, self.start, self.end = rooms, start, end

    def __contains__(self, room):
        found = self.rooms.get(room)
        if found is None:
            return False
        before = bisect_left(found[0], self.end)
        return before > 0 and found[1][before - 1] > self.start


class _Out:
    def __init__(self, unit_fields, key):
        self.unit_fields = unit_fields
        self.key = key
        self.cols = {n: [] for n, _ in OUTPUT_FIELDS}
        self.n = 0

    def add(self, rec, shift_seq, pick_seq=None, room_seq=None, zone=None, score=None, chosen=None,
            picks=None, blocked=None, outcome=None, shift=(None, None, None, None)):
        c = self.cols
        c["rec"].append(rec)
        c["shift_seq"].append(shift_seq)
        c["pick_seq"].append(pick_seq)
        c["room_seq"].append(room_seq)
        c["zone"].append(zone)
        c["score"].append(score)
        c["chosen"].append(chosen)
        c["picks"].append(picks)
        c["blocked"].append(blocked)
        c["outcome"].append(outcome)
        for name, value in zip(SHIFT_FIELDS, shift):
            c[name].append(value)
        self.n += 1

    def batch(self):
        arrays = [pa.array([k] * self.n, type=t) for k, (_, t) in zip(self.key, self.unit_fields)]
        arrays += [pa.array(self.cols[n], type=t) for n, t in OUTPUT_FIELDS]
        names = [n for n, _ in self.unit_fields] + [n for n, _ in OUTPUT_FIELDS]
        b = pa.RecordBatch.from_arrays(arrays, names=names)
        self.cols = {n: [] for n, _ in OUTPUT_FIELDS}
        self.n = 0
        return b


def blocked_in_turn(rows, windows):
    """The blocked set of each shift in ``rows``, made when its time first occurs and dropped after its last use.

    ``windows`` holds the sets in use and how many shifts still need each.
    """
    column = rows.column("blocked")
    offsets, values = column.offsets.to_pylist(), column.values
    times = zip(*(rows.column(name).to_pylist() for name in ("day", "_ws", "_we")))
    for i, (kind, time, uses) in enumerate(zip(rows.column("kind").to_pylist(), times, rows.column("uses").to_pylist())):
        if kind == 1:
            windows[time] = [frozenset(values[offsets[i]:offsets[i + 1]].to_pylist()), uses]
            continue
        found = windows.get(time)
        yield found[0] if found else frozenset()
        if found:
            found[1] -= 1
            if not found[1]:
                del windows[time]


def looked_up(rows, booked):
    """What is blocked during each shift in ``rows``, after noting the booked times among them."""
    times = list(zip(*(rows.column(name).to_pylist() for name in ("day", "_ws", "_we"))))
    n_booked = rows.column("kind").to_pylist().count(1)
    days, known = (rows.column(name).slice(0, n_booked).to_pylist() for name in ("day", "room_id"))
    booked.add_sorted(days, known, rows.column("starts").slice(0, n_booked), rows.column("ends").slice(0, n_booked))
    for time in times[n_booked:]:
        yield booked.during(*time)


def read_unit(key, batches, rooms, windows):
    """Collect the unit's room columns in ``rooms``, then yield its shifts batch by batch with what is blocked in them.

    ``windows`` is the ``BookedTimes`` to fill, or a dict where the stream brings blocked sets.
    """
    blocked_in = looked_up if isinstance(windows, BookedTimes) else blocked_in_turn
    last = None
    for batch in batches:
        kinds = batch.column("kind").to_pylist()
        for k, s in zip(kinds, batch.column("seq").to_pylist()):
            now = (min(k, 1), s, k)
            if last is not None and now < last:
                raise OrderError(f"unit {key}: row {now} after {last}")
            last = now
        n_rooms = kinds.count(0)
        for name in ("seq", "room_id", "zone", "priority", "walk_pos"):
            rooms.setdefault(name, []).extend(batch.column(name).slice(0, n_rooms).to_pylist())
        rest = batch.slice(n_rooms)
        if rest.num_rows:
            yield rest.filter(pc.equal(rest.column("kind"), 2)), blocked_in(rest, windows)


def pool_of(rooms, threshold):
    """A fresh pool of the collected rooms."""
    return Pool(*(rooms.get(name, []) for name in ("seq", "room_id", "zone", "priority", "walk_pos")), threshold)


def allocate_unit(key, batches, unit_fields, minutes, threshold, short_min, trace):
    """Run the greedy allocation over one unit's ordered stream; yields output batches."""
    key = tuple(k.as_py() if hasattr(k, "as_py") else k for k in key)
    out = _Out(unit_fields, key)
    rooms, pool = {}, None
    for shifts, blocked in read_unit(key, batches, rooms, BookedTimes()):
        if pool is None:
            pool = pool_of(rooms, threshold)
        if pool.total == 0:
            # Nothing is left to take: every remaining shift of the unit ends the same way.
            if out.n:
                yield out.batch()
            yield _exhausted(unit_fields, key, shifts.column("seq"))
            continue
        lines = zip(*(shifts.column(name).to_pylist() for name in SHIFT_FIELDS))
        for seq, u, b, line in zip(shifts.column("seq").to_pylist(), shifts.column("usable_min").to_pylist(), blocked, lines):
            _one_shift(pool, out, seq, u, b, minutes, short_min, trace, line)
            if out.n >= FLUSH_ROWS:
                yield out.batch()
        for _ in blocked:  # rows after the last shift of the batch
            pass
    if out.n:
        yield out.batch()


def compare_settings(key, batches, settings, threshold):
    """Plan one site under several ``(minutes per room, buffer)`` at once; yields one row of totals for each.

    The site's rows are read once. Each setting has its own pool.
    """
    rooms, totals, pools = {}, [[0, 0, 0, 0.0] for _ in settings], None
    for shifts, blocked in read_unit(key, batches, rooms, BookedTimes()):
        pools = pools or [pool_of(rooms, threshold) for _ in settings]
        for usable, now_blocked in zip(shifts.column("usable_min").to_pylist(), blocked):
            for (minutes, buffer), pool, total in zip(settings, pools, totals):
                left = usable - buffer
                if left <= 0:
                    continue
                zone = pool.best_zone()
                picks = [] if zone is None else pool.walk(zone, now_blocked, left, minutes)[0]
                total[0] += bool(picks)
                total[1] += len(picks)
                total[2] += sum(pool.prio[r] <= threshold for r in picks)
                total[3] += left - minutes * len(picks)
        for _ in blocked:
            pass
    rows = []
    for (minutes, buffer), pool, (used, checked, urgent, idle) in zip(settings, pools or [pool_of(rooms, threshold)] * len(settings), totals):
        missed = sum(name not in pool.taken and any(pool.prio[r] <= threshold for r in found) for name, found in pool.rows_of_name.items())
        rows.append((key[0].as_py(), minutes, buffer, used, checked, urgent, missed, idle))
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]
    names = ["site_id", "check_minutes", "buffer_minutes", "shifts_used", "rooms_checked", "urgent_checked", "urgent_left", "idle_minutes"]
    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _exhausted(unit_fields, key, seqs):
    """Outcome rows, built column-wise, for shifts that find the pool empty."""
    n = len(seqs)
    arrays = [pa.array([k] * n, type=t) for k, (_, t) in zip(key, unit_fields)]
    for name, t in OUTPUT_FIELDS:
        if name == "rec":
            arrays.append(pa.array(["shift"] * n, type=t))
        elif name == "shift_seq":
            arrays.append(seqs.cast(t))
        elif name in ("picks", "blocked"):
            arrays.append(pa.array([0] * n, type=t))
        elif name == "outcome":
            arrays.append(pa.array(["no_rooms_left"] * n, type=t))
        else:
            arrays.append(pa.nulls(n, type=t))
    names = [n for n, _ in unit_fields] + [n for n, _ in OUTPUT_FIELDS]
    return pa.RecordBatch.from_arrays(arrays, names=names)


def _one_shift(pool, out, seq, usable, blocked, minutes, short_min, trace, line):
    z = pool.best_zone() if pool.total > 0 else None
    if z is None:
        out.add("shift", seq, picks=0, blocked=0, outcome="no_rooms_left")
        return
    if trace:
        for zz, zname in enumerate(pool.zone_names):
            if pool.remaining[zz] > 0:
                out.add("score", seq, zone=zname, score=pool.score[zz], chosen=zz == z)
    picks, skipped, stopped = pool.walk(z, blocked, usable, minutes)
    for n, r in enumerate(picks, start=1):
        out.add("pick", seq, pick_seq=n, room_seq=pool.seq[r], zone=pool.zone_names[z], shift=line)
    if usable < short_min:
        outcome = "too_short"
    elif stopped:
        outcome = "budget_full"
    elif not picks:
        outcome = "all_blocked"
    else:
        outcome = "zone_exhausted"
    out.add("shift", seq, zone=pool.zone_names[z], picks=len(picks), blocked=skipped, outcome=outcome)

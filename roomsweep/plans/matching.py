"""Assign urgent rooms to shifts by an auction, so that as many as possible are checked.

First come, first served can leave an urgent room unchecked because the only shift in which it is free was filled with
rooms that others could have taken. Here rooms bid for shift times. A room bids for the cheapest time in which it is
free, one more than its second choice costs, and may outbid the cheapest room there, which then bids again. A room
gives up once prices exceed the number of shift times: from there no chain of moves leads to free time.
"""

from __future__ import annotations

import heapq
import sys
from collections import deque
from collections.abc import Container, Iterator
from typing import Any, Tuple

import pyarrow as pa

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators import conflicts
from . import greedy
from .allocate import HIGH_PRIORITY, ONE_WEEK, unit_stream

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def auction(rooms: list[int], times: list[tuple[int, Container[int]]]) -> list[list[int]]:
    """The rooms that each of ``times``, a capacity and the rooms blocked in it, gets: as many rooms as possible.

    Rooms bid in the given order; of equally cheap times the first is taken.
    """
    limit = len(times) + 1
    held = [[] for _ in times]
    market = [(0, t) for t, (capacity, _) in enumerate(times) if capacity > 0]
    waiting = deque(rooms)
    while waiting:
        room, seen, choices = waiting.popleft(), [], []
        while market and len(choices) < 2:
            offer = heapq.heappop(market)
            seen.append(offer)
            if room not in times[offer[1]][1]:
                choices.append(offer)
        if choices and choices[0][0] < limit:
            seen.remove(choices[0])
            t = choices[0][1]
            bid = (min(choices[1][0] if len(choices) == 2 else limit, limit) + 1, room)
            if len(held[t]) < times[t][0]:
                heapq.heappush(held[t], bid)
            else:
                waiting.append(heapq.heapreplace(held[t], bid)[1])
            seen.append((held[t][0][0] if len(held[t]) == times[t][0] else 0, t))
        for offer in seen:
            heapq.heappush(market, offer)
    return [sorted(room for _, room in found) for found in held]


def assign_site(key, batches, minutes):
    """Auction the urgent rooms of one site; yields ``site_id, shift_seq, room_seq``."""
    rooms, shifts_at, blocked_at = {}, {}, {}
    for shifts, blocked in greedy.read_unit(key, batches, rooms, greedy.BookedTimes()):
        times = zip(*(shifts.column(name).to_pylist() for name in ("day", "_ws", "_we")))
        for seq, usable, time, closed in zip(shifts.column("seq").to_pylist(), shifts.column("usable_min").to_pylist(), times, blocked):
            if usable >= minutes:
                shifts_at.setdefault(time, []).append((seq, int(usable // minutes)))
                blocked_at[time] = closed
        for _ in blocked:
            pass
    line = dict(zip(rooms.get("room_id", []), rooms.get("seq", [])))
    wanted = sorted(line, key=lambda room: line[room])
    given = auction(wanted, [(sum(n for _, n in shifts_at[t]), blocked_at[t]) for t in shifts_at])
    found = []
    for time, taken in zip(shifts_at, given):
        slots = (seq for seq, n in shifts_at[time] for _ in range(n))
        found += [(seq, line[room]) for seq, room in zip(slots, taken)]
    site = key[0].as_py()
    yield pa.record_batch([pa.array([site] * len(found), pa.int64()), pa.array([s for s, _ in found], pa.int64()),
                           pa.array([r for _, r in found], pa.int64())], ["site_id", "shift_seq", "room_seq"])


def optimal_coverage(shifts: DataFrame, rooms: DataFrame, bookings: DataFrame, minutes: int = 10, threshold: int = HIGH_PRIORITY) -> DataFrame:
    """Which shift checks each urgent room, such that no plan could check more of them.

    The objective is the number of distinct room names with a row of priority ``threshold`` or less that are checked,
    each once, by a shift in which no booking blocks it and that has ``minutes`` for each of its rooms. Unlike in the
    rosters, a shift may work in several zones, so the result is never below theirs. Of equally good plans, rooms
    listed first choose first, and the shift submitted first is preferred. A name's most urgent row counts.

    One site is one task. It holds the site's urgent rooms and the times at which they are booked.
    """
    best = Window.partitionBy("site_id", "room").orderBy("priority", "room_seq")
    urgent = rooms.where(F.col("priority") <= threshold).withColumn("_n", F.row_number().over(best)).where("_n = 1").drop("_n")

    def assign(key: Tuple[Any, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from assign_site(key, batches, minutes)

    found = (unit_stream(shifts, urgent, bookings, ONE_WEEK, conflicts.ABSOLUTE, ("site_id",))
             .groupBy("site_id").applyInArrow(assign, "site_id long, shift_seq long, room_seq long"))
    return (found.join(urgent, ["site_id", "room_seq"]).join(shifts.select("site_id", "shift_seq", "person", "day"), ["site_id", "shift_seq"])
            .select("site_id", "shift_seq", "person", "day", "room", "building", "zone", "priority"))

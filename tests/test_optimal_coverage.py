import os
import random
from collections import defaultdict

import pytest

from roomsweep import jobs
from roomsweep.operators import clean
from roomsweep.plans import matching
from roomsweep.sources.tables import read_tables

import bruteforce


def most_rooms(rooms, times):
    """The greatest number of rooms that fit, by moving rooms along alternating paths."""
    held = [[] for _ in times]

    def place(room, seen):
        for t, (capacity, blocked) in enumerate(times):
            if room in blocked or t in seen:
                continue
            seen.add(t)
            if len(held[t]) < capacity:
                held[t].append(room)
                return True
            for other in list(held[t]):
                if place(other, seen):
                    held[t].remove(other)
                    held[t].append(room)
                    return True
        return False

    return sum(place(r, set()) for r in rooms)


def test_auction_is_optimal():
    rng = random.Random(11)
    for _ in range(1500):
        rooms = list(range(rng.randrange(9)))
        share = rng.random()
        times = [(rng.randrange(4), frozenset(r for r in rooms if rng.random() < share)) for _ in range(rng.randrange(7))]
        found = matching.auction(rooms, times)
        taken = [r for got in found for r in got]
        assert len(taken) == len(set(taken)) == most_rooms(rooms, times)
        assert all(len(got) <= n and not blocked & set(got) for got, (n, blocked) in zip(found, times))


def test_auction_with_scarce_time_ends_soon():
    times = [(2, frozenset(range(t, 3000, 7))) for t in range(150)]
    assert sum(map(len, matching.auction(list(range(3000)), times))) == 300


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_coverage_is_valid_and_beats_the_roster(spark, data_root, size):
    folder = os.path.join(data_root, size)
    raw = read_tables(spark, folder, "shifts", "rooms", "bookings")
    shifts, rooms = clean.clean_shifts(raw["shifts"]).collect(), clean.clean_rooms(raw["rooms"]).collect()
    blocked = bruteforce.blocked_pairs(shifts, clean.clean_bookings(raw["bookings"]).collect())
    usable = {(s.site_id, s.shift_seq): s.usable_min for s in shifts}
    got = jobs.optimal_coverage_assignment(spark, folder).collect()
    assert len({(r.site_id, r.room) for r in got}) == len(got)
    by_shift = defaultdict(list)
    for r in got:
        assert r.priority <= 2 and r.room not in blocked[r.site_id, r.shift_seq]
        by_shift[r.site_id, r.shift_seq].append(r)
    assert all(10 * len(found) <= usable[k] for k, found in by_shift.items())
    by_seq = {r.room_seq: r for r in rooms}
    greedy = defaultdict(int)
    for site, _, _, room in bruteforce.plan(shifts, rooms, blocked):
        greedy[site] += by_seq[room].priority <= 2
    for site in {s.site_id for s in shifts}:
        urgent = {r.room for r in rooms if r.site_id == site and r.priority <= 2}
        times = [(int(u // 10), blocked[k]) for k, u in usable.items() if k[0] == site]
        covered = sum(r.site_id == site for r in got)
        assert covered == most_rooms(urgent, times) >= greedy[site]

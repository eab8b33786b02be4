import os

import pytest

from roomsweep import jobs
from roomsweep.operators import clean, conflicts
from roomsweep.plans import rosters
from roomsweep.sources.tables import read_tables

import bruteforce


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def inputs(request, spark, data_root):
    raw = read_tables(spark, os.path.join(data_root, request.param), "shifts", "rooms", "bookings")
    shifts = clean.clean_shifts(raw["shifts"])
    rooms = clean.clean_rooms(raw["rooms"])
    bookings = clean.clean_bookings(raw["bookings"])
    return shifts, rooms, bookings, shifts.collect(), rooms.collect(), bookings.collect()


def test_blocked_pairs_match_nested_loops(inputs):
    shifts, rooms, bookings, s, r, b = inputs
    want = bruteforce.blocked_pairs(s, b)
    got = {}
    for row in conflicts.blocked_shift_rooms(shifts, bookings).collect():
        got.setdefault((row.site_id, row.shift_seq), set()).add(row.room)
    assert got == dict(want)


def test_weekly_blocked_pairs_match_nested_loops(inputs):
    shifts, rooms, bookings, s, r, b = inputs
    want = bruteforce.blocked_pairs(s, b, weekly=True)
    got = {}
    for row in conflicts.blocked_shift_rooms(shifts, bookings, mode=conflicts.WEEKLY).collect():
        got.setdefault((row.site_id, row.shift_seq), set()).add(row.room)
    assert got == dict(want)


def test_one_week_allocation_matches_bruteforce(inputs):
    shifts, rooms, bookings, s, r, b = inputs
    want = bruteforce.plan(s, r, bruteforce.blocked_pairs(s, b))
    got = rosters.one_week_allocation(shifts, rooms, bookings).picks.collect()
    assert sorted(tuple(x) for x in got) == sorted(want)


def test_two_week_allocation_matches_bruteforce(inputs):
    shifts, rooms, bookings, s, r, b = inputs
    want = bruteforce.plan(s, r, bruteforce.blocked_pairs(s, b), minutes=5, two_week=True)
    got = rosters.two_week_allocation(shifts, rooms, bookings).picks.collect()
    assert sorted(tuple(x) for x in got) == sorted(want)


def test_hot_site_alone_equals_its_rows_in_the_full_plan(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    alone = jobs.hot_site_plan(spark, d)
    site = alone.select("site_id").distinct().collect()
    assert len(site) == 1
    full = jobs.one_week_roster(spark, d).where(f"site_id = {site[0].site_id}").select(*alone.columns)
    assert sorted(alone.collect()) == sorted(full.collect())


def test_shift_outcomes_and_zone_scores_match_bruteforce(inputs):
    shifts, rooms, bookings, s, r, b = inputs
    want_out, want_scores = bruteforce.plan_trace(s, r, bruteforce.blocked_pairs(s, b))
    alloc = rosters.one_week_allocation(shifts, rooms, bookings, trace=True)
    got_out = {(x.site_id, x.shift_seq): (x.zone, x.picks, x.blocked, x.outcome) for x in alloc.outcomes.collect()}
    assert got_out == want_out
    got_scores = {}
    for x in alloc.scores.collect():
        got_scores.setdefault((x.site_id, x.shift_seq), set()).add((x.zone, x.score, x.chosen))
    assert got_scores == want_scores

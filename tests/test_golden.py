from pyspark.sql import functions as F

from roomsweep.operators import clean, conflicts
from roomsweep.plans import rosters

from fixtures import (GOLDEN_BOOKINGS, GOLDEN_ONE_WEEK, GOLDEN_ROOMS, GOLDEN_SHIFTS, GOLDEN_TWO_WEEK,
                      GOLDEN_UNCHECKED, bookings_df, rooms_df, shifts_df)

ROSTER = ["person", "day", "shift_start", "shift_end", "room", "building", "zone", "priority", "room_type"]


def golden(spark, site=1):
    return (clean.clean_shifts(shifts_df(spark, GOLDEN_SHIFTS, site)),
            clean.clean_rooms(rooms_df(spark, GOLDEN_ROOMS, site)),
            clean.clean_bookings(bookings_df(spark, GOLDEN_BOOKINGS, site)))


def test_usable_shifts(spark):
    shifts, _, _ = golden(spark)
    assert sorted(r.shift_seq for r in shifts.collect()) == [1, 2, 3, 4, 5]


def test_blocked_pairs(spark):
    shifts, _, bookings = golden(spark)
    got = {(r.shift_seq, r.room) for r in conflicts.blocked_shift_rooms(shifts, bookings).collect()}
    assert got == {(1, "ALP 101"), (1, "GAM 301"), (3, "ALP 101"), (3, "BET 202")}


def test_one_week_roster(spark):
    shifts, rooms, bookings = golden(spark)
    out = rosters.one_week_roster(shifts, rooms, bookings).orderBy("shift_seq", "pick_seq")
    assert [tuple(r[c] for c in ROSTER) for r in out.collect()] == GOLDEN_ONE_WEEK


def test_unchecked_report(spark):
    shifts, rooms, bookings = golden(spark)
    picks = rosters.one_week_allocation(shifts, rooms, bookings).picks
    out = rosters.unchecked_rooms(rooms, picks).orderBy("rank")
    assert [(r.room, r.building, r.zone, r.priority, r.room_type) for r in out.collect()] == GOLDEN_UNCHECKED
    assert [r["rank"] for r in out.collect()] == [1, 2, 3, 4]


def test_two_week_roster(spark):
    shifts, rooms, bookings = golden(spark)
    out = (rosters.two_week_roster(shifts, rooms, bookings)
           .orderBy("person", "day_label", "priority", "building", "room"))
    cols = ["person", "day_label", "shift_start", "shift_end", "room", "building", "zone", "priority", "room_type"]
    assert [tuple(r[c] for c in cols) for r in out.collect()] == GOLDEN_TWO_WEEK


def test_sites_are_independent(spark):
    s1, r1, b1 = golden(spark, 1)
    s2, r2, b2 = golden(spark, 2)
    shifts = s1.unionByName(s2.withColumn("shift_seq", F.col("shift_seq") + 100))
    rooms = r1.unionByName(r2.withColumn("room_seq", F.col("room_seq") + 100))
    out = rosters.one_week_roster(shifts, rooms, b1.unionByName(b2))
    for site in (1, 2):
        rows = out.where(F.col("site_id") == site).orderBy("shift_seq", "pick_seq").collect()
        assert [tuple(r[c] for c in ROSTER) for r in rows] == GOLDEN_ONE_WEEK

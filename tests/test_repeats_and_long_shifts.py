"""Shift lines that share an id, and intervals of any length in the overlap join. All rows are made up."""

import random

from pyspark.sql import functions as F

from fixtures import rooms_df, shifts_df
from roomsweep.functions import timefmt
from roomsweep.operators import clean, intervals
from roomsweep.plans import reports, rosters

HOUR = 3_600_000_000


def test_overlap_join_of_mixed_lengths(spark):
    rng = random.Random(3)
    lengths = [0, 1, HOUR // 2, 3 * HOUR, 40 * HOUR, 5_000 * HOUR, 70_000_000 * HOUR]

    def made(n):
        rows = []
        for i in range(n):
            start = rng.randrange(-50 * HOUR, 9_000 * HOUR)
            rows.append((i, 1, start, start + rng.choice(lengths) - rng.choice([0, 0, HOUR])))
        return rows + [(n, 1, None, 5), (n + 1, 1, 5, None)]

    a, b = made(150), made(150)
    left = spark.createDataFrame(a, "x long, k long, s long, e long")
    right = spark.createDataFrame(b, "y long, k long, t long, f long")
    found = intervals.overlap_join(left, right, ["k"], ("s", "e"), ("t", "f")).select("x", "y").collect()
    bounded = lambda rows: [r for r in rows if None not in r]
    wanted = sorted((x, y) for x, _, s, e in bounded(a) for y, _, t, f in bounded(b) if s < f and e > t)
    assert sorted(map(tuple, found)) == wanted


def test_shifts_that_share_an_id_keep_their_own_picks(spark):
    raw = shifts_df(spark, [
        ("Ada", "M", "2026-09-14 09:00", "2026-09-14 09:20"),
        ("Bob", "Tu", "2026-09-15 10:00", "2026-09-15 10:10"),
    ])
    shifts = clean.clean_shifts(raw.withColumn("shift_seq", F.lit(1).cast("long")))
    rooms = clean.clean_rooms(rooms_df(spark, [(f"ALP {i}", "A", "1", "Lab") for i in range(5)]))
    got = rosters.one_week_roster(shifts, rooms, None).select("person", "day", "shift_start", "room").collect()
    assert sorted(map(tuple, got)) == [("Ada", "Monday", "09:00", "ALP 0"), ("Ada", "Monday", "09:00", "ALP 1"),
                                       ("Bob", "Tuesday", "10:00", "ALP 2")]


def test_trailing_newline_is_not_a_time(spark):
    row = spark.range(1).select(
        timefmt.parse_shift_ts(F.lit("2026-09-14 09:00\n")).alias("shift"),
        timefmt.parse_booking_date(F.lit("2026-09-14\n")).alias("date"),
        timefmt.at_clock(F.lit("2026-09-14").cast("date"), F.lit("9:00 PM\n")).alias("clock")).first()
    assert (row["shift"], row["date"], row["clock"]) == (None, None, None)


def test_urgent_leftover_takes_the_smallest_zone_of_all_its_rows(spark):
    rows = spark.createDataFrame([(1, "ALP 1", "B", 1), (1, "ALP 1", "A", 4), (1, "ALP 2", "A", 4)],
                                 "site_id long, room string, zone string, priority int")
    assert [tuple(r) for r in reports.high_priority_unchecked(rows, rows).collect()] == [(1, "ALP 1", "A", 1)]

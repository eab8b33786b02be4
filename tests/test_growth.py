"""Steps whose work must grow with the tables, not with their square. All rows are made up."""

import types

import numpy as np
from pyspark.sql import functions as F

from fixtures import bookings_df, rooms_df, shifts_df
from roomsweep.functions import timefmt
from roomsweep.operators import blocked_pairs, clean, conflicts
from roomsweep.plans import allocate, greedy, matching, plan_sites, repair, rosters


def test_double_bookings_compare_every_booking_once(spark):
    rows = [("Confirmed", "Mon", "2026-09-14", "9:00 AM", "11:00 AM", "R 1, R 2"), ("Confirmed", "Mon", "9/14/2026", "10:00 AM", "10:00 AM", "R 1"),
            ("Confirmed", "Tue", "2026-09-14", "11:00 AM", "10:30 AM", "R 1"), ("Confirmed", "Mon", "2026-09-15", "9:00 AM", "11:00 AM", "R 1"),
            ("Confirmed", "Mon", "2026-09-14", "11:00 AM", "12:00 PM", "R 2"), ("Confirmed", "Mon", "2026-09-14", "TBA", "12:00 PM", "R 1")]
    found = conflicts.double_booked_rooms(clean.clean_bookings(bookings_df(spark, rows)))
    assert [(r.room, r.ref_a, r.ref_b, r.overlap_start.hour) for r in found.collect()] == [("R 1", 1, 2, 10)]
    assert "inline" not in found._jdf.queryExecution().optimizedPlan().toString()  # no copies of a booking for each stretch of time


def test_planner_looks_bookings_up_instead_of_listing_blocked_rooms():
    """Ten thousand booked rooms and a thousand shift times: their pairs are never listed."""
    booked = greedy.BookedTimes()
    for room in range(10_000):
        booked.add("Monday", room, [10, 20, 30, 40], [15, 35, 32, 30])  # the third ends within the second, the last before it starts
    assert sum(len(starts) for starts, _ in booked.days["Monday"].values()) == 20_000
    times = [(10, 35, 30), (0, 10, None), (15, 20, None), (5, 11, 10), (34, 90, 20), (35, 90, None)]
    for start, end, hit in times:
        blocked = booked.during("Monday", start, end)
        assert (9_999 in blocked) == (hit is not None) and 10_000 not in blocked
    assert 1 not in booked.during("Tuesday", 0, 90)


def test_planning_joins_no_shifts_to_bookings(spark):
    shifts = clean.clean_shifts(shifts_df(spark, [("Ada", "M", "2026-09-14 09:00", "2026-09-14 10:00")]))
    rooms = clean.clean_rooms(rooms_df(spark, [("R 1", "A", "1", None), ("R 2", "A", "1", None)]))
    bookings = clean.clean_bookings(bookings_df(spark, [("Confirmed", "Mon", "2026-09-14", "9:00 AM", "11:00 AM", "R 1")]))
    found = rosters.one_week_roster(shifts, rooms, bookings)
    assert [r.room for r in found.collect()] == ["R 2"]
    assert "_bucket" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_blocked_pairs_count_like_a_comparison_of_all(monkeypatch):
    rng = np.random.default_rng(5)
    starts, from_ = rng.integers(0, 60, 80), rng.integers(0, 60, 50)
    ends, to, counts = starts + rng.integers(-9, 20, 80), from_ + rng.integers(-9, 20, 50), rng.integers(1, 4, 80)
    wanted = [int(counts[(starts < t) & (ends > f)].sum()) for f, t in zip(from_, to)]
    assert blocked_pairs.overlaps(starts, ends, counts, from_, to).tolist() == wanted
    monkeypatch.setattr(blocked_pairs, "FEW", 0)
    assert blocked_pairs.overlaps(starts, ends, counts, from_, to).tolist() == wanted


def test_blocked_pairs_of_a_large_site_are_dealt_over_groups(spark):
    shifts = clean.clean_shifts(shifts_df(spark, [("Ada", "M", "2026-09-14 09:00", f"2026-09-14 1{i}:00") for i in range(9)]))
    lines = [("Confirmed", "Mon", "2026-09-14", "9:30 AM", "10:00 AM", f"R {i}, R 0") for i in range(20)]
    found = conflicts.blocked_shift_rooms(shifts, clean.clean_bookings(bookings_df(spark, lines)), shifts_per_part=2)
    assert sorted((r.shift_seq, r.room, r.bookings) for r in found.collect()) == sorted(
        (s, f"R {i}", 21 if i == 0 else 1) for s in range(1, 10) for i in range(20))
    assert "_bucket" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_repair_lists_no_blocked_rooms_of_shifts(spark, monkeypatch):
    monkeypatch.setattr(conflicts, "blocked_shift_rooms", None)
    shifts = clean.clean_shifts(shifts_df(spark, [("Ada", "M", "2026-09-14 09:00", "2026-09-14 10:00")]))
    rooms = clean.clean_rooms(rooms_df(spark, [(f"R {i}", "A", "1", None) for i in range(4)]))
    before = clean.clean_bookings(bookings_df(spark, [("Confirmed", "Mon", "2026-09-14", "9:00 AM", "10:00 AM", "R 1, R 2, R 3")]))
    now = clean.clean_bookings(bookings_df(spark, [("Confirmed", "Mon", "2026-09-14", "9:00 AM", "10:00 AM", "R 0, R 1"),
                                                   ("Confirmed", "Tue", "2026-09-14", "9:00 AM", "10:00 AM", "R 2")]))
    found = repair.repair_roster(rosters.one_week_roster(shifts, rooms, before), shifts, rooms, now)
    assert sorted((r.shift_seq, r.room, r.status) for r in found.collect()) == [(1, "R 0", "dropped"), (1, "R 2", "added")]


def test_free_rooms_and_shares_list_no_blocked_pairs(spark, monkeypatch):
    monkeypatch.setattr(conflicts, "blocked_shift_rooms", None)
    shifts = clean.clean_shifts(shifts_df(spark, [("Ada", "M", "2026-09-14 09:00", "2026-09-14 10:00"), ("Ben", "Tu", "2026-09-15 09:00", "2026-09-15 10:00")]))
    rooms = clean.clean_rooms(rooms_df(spark, [("R 1", "B", "1", None), ("R 2", "A", "3", None), ("R 1", "A", "2", None)]))
    bookings = clean.clean_bookings(bookings_df(spark, [("Confirmed", "Mon", "2026-09-14", "9:30 AM", "9:45 AM", "R 1, R 3")]))
    free = conflicts.free_rooms_per_shift(shifts, rooms, bookings)
    assert sorted(map(tuple, free.collect())) == [(1, 1, "R 2", "A", 3), (1, 2, "R 1", "A", 1), (1, 2, "R 2", "A", 3)]
    share = conflicts.room_free_share(shifts, rooms, bookings)
    assert sorted(map(tuple, share.collect())) == [(1, "R 1", 2, 1, 0.5), (1, "R 2", 2, 0, 1.0)]


def test_best_coverage_joins_no_shifts_to_bookings(spark):
    shifts = clean.clean_shifts(shifts_df(spark, [("Ada", "M", "2026-09-14 09:00", "2026-09-14 09:10"), ("Ben", "M", "2026-09-14 10:00", "2026-09-14 10:10")]))
    rooms = clean.clean_rooms(rooms_df(spark, [("R 1", "A", "1", None), ("R 2", "A", "1", None)]))
    bookings = clean.clean_bookings(bookings_df(spark, [("Confirmed", "Mon", "2026-09-14", "10:00 AM", "11:00 AM", "R 2")]))
    found = matching.optimal_coverage(shifts, rooms, bookings)
    assert sorted((r.shift_seq, r.room) for r in found.collect()) == [(1, "R 2"), (2, "R 1")]
    assert "_bucket" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_plans_of_the_same_rooms_share_booked_times(spark, tmp_path, monkeypatch):
    """Both plans of a run read and group the bookings once."""
    seen, grouped = [], allocate.booked_times
    monkeypatch.setattr(allocate, "booked_times", lambda *given: seen.append(1) or grouped(*given))
    raw = {"rooms": rooms_df(spark, [("R 1", "A", "1", None), ("R 2", "A", "1", None)]),
           "shifts": shifts_df(spark, [("Ada", "M", "2026-09-14 09:00", "2026-09-14 10:00")]),
           "bookings": bookings_df(spark, [("Confirmed", "Mon", "2026-09-14", "9:00 AM", "11:00 AM", "R 1")] * 2)}
    raw["sites"] = raw["rooms"].select("site_id").distinct()
    found = plan_sites.plan_all_sites(spark, raw, str(tmp_path / "out")).first()
    assert (found.one_week_picks, found.two_week_picks, found.unchecked_one_week) == (1, 1, 1)
    assert len(seen) == 1


def test_clock_times_are_parsed_without_splitting_them(spark):
    texts = ["12:00 AM", "12:59 pm", "1:05 AM", "01:05 PM", "0:30 AM", "13:00 PM", "9:60 AM", "9:5 AM", "9:00AM", "9:00 XM", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    at = timefmt.at_clock(F.lit("1969-12-31").cast("date"), F.col("t"))
    found = rows.select(at.alias("at"), timefmt.epoch_micros(at).alias("e"), timefmt.clock_micros(at).alias("c"))
    minutes = [0, 779, 65, 785] + [None] * 8
    assert [r.c for r in found.collect()] == [m if m is None else m * 60_000_000 for m in minutes]
    assert [r.e for r in found.collect()] == [m if m is None else (m - 1440) * 60_000_000 for m in minutes]
    assert "split(" not in found._jdf.queryExecution().optimizedPlan().toString()  # a split for each part cost most of the parsing


def test_bookings_that_touch_or_overlap_are_looked_up_as_one_time(spark):
    """A lecture room booked all day has one time to look up, not one for each class."""
    lines = [("Confirmed", "Mon", "2026-09-14", f"{h}:00 AM", f"{h + 1}:10 AM", "R 1, R 2") for h in range(6, 11)]
    lines += [("Confirmed", "Mon", "2026-09-14", "8:00 AM", "7:00 AM", "R 1"), ("Confirmed", "Mon", "2026-09-14", "2:00 PM", "2:00 PM", "R 2"),
              ("Confirmed", "Mon", "2026-09-14", "TBA", "9:00 PM", "R 2")]
    bookings = clean.clean_bookings(bookings_df(spark, lines))
    ids = bookings.selectExpr("site_id", "room", "int(substr(room, 3)) AS room_id").distinct()
    found = {r.room_id: (r.starts, r.ends) for r in allocate.booked_times(None, bookings, ids, conflicts.ABSOLUTE, ("site_id",)).collect()}
    assert {room: len(starts) for room, (starts, _) in found.items()} == {1: 1, 2: 2}
    clock = {r.room_id: [t // timefmt.MICROS_PER_MINUTE for t in r.starts]
             for r in allocate.booked_times(None, bookings, ids, conflicts.WEEKLY, ("site_id",)).collect()}
    assert clock == {1: [360, 420, 480, 540, 600], 2: [360, 420, 480, 540, 600, 840]}  # a shift may run past midnight, so these stay apart


def test_merged_times_block_the_shifts_that_the_bookings_block(spark):
    rng = np.random.default_rng(8)
    times = [(int(room), int(start), int(start + length)) for room, start, length in zip(rng.integers(0, 9, 90), rng.integers(0, 600, 90), rng.integers(-30, 60, 90))]
    bookings = spark.createDataFrame(times, "room_id int, s int, e int").selectExpr(
        "1L AS site_id", "string(room_id) AS room", "'Monday' AS day", "room_id",
        *(f"timestamp_ntz'2026-09-14 06:00:00' + make_dt_interval(0, 0, {c}, 0) AS {name}" for c, name in (("s", "start_ts"), ("e", "end_ts"))))
    rows = allocate.booked_times(None, bookings, bookings.select("site_id", "room", "room_id").distinct(), conflicts.ABSOLUTE, ("site_id",)).toArrow()
    booked = greedy.BookedTimes()
    columns = [rows.column(name).combine_chunks() for name in ("starts", "ends")]
    booked.add_sorted(rows.column("day").to_pylist(), rows.column("room_id").to_pylist(), *columns)
    day = min(min(starts) for starts, _ in booked.days["Monday"].values()) // timefmt.MICROS_PER_DAY * timefmt.MICROS_PER_DAY
    at = lambda minute: day + (360 + minute) * timefmt.MICROS_PER_MINUTE
    for start, length in zip(rng.integers(-20, 620, 200).tolist(), rng.integers(1, 90, 200).tolist()):
        blocked = booked.during("Monday", at(start), at(start + length))
        assert {room for room in range(9) if room in blocked} == {room for room, s, e in times if s < start + length and e > start}

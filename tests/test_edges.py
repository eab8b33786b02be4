from roomsweep.operators import clean, conflicts
from roomsweep.plans import rosters
from roomsweep.functions import timefmt

from fixtures import bookings_df, rooms_df, shifts_df

DAY = "2026-09-14"  # a Monday


def _shift(start, end, person="Ada", code="M"):
    return (person, code, f"{DAY} {start}", f"{DAY} {end}")


def _blocked(spark, shift, booking):
    s = clean.clean_shifts(shifts_df(spark, [shift]))
    b = clean.clean_bookings(bookings_df(spark, [booking]))
    return {r.room for r in conflicts.blocked_shift_rooms(s, b).collect()}


def test_touching_booking_does_not_block(spark):
    assert _blocked(spark, _shift("09:00", "10:00"), ("Confirmed", "Mon", DAY, "10:00 AM", "11:00 AM", "R1")) == set()


def test_zero_length_booking_inside_blocks(spark):
    assert _blocked(spark, _shift("09:00", "10:00"), ("Confirmed", "Mon", DAY, "9:30 AM", "9:30 AM", "R1")) == {"R1"}


def test_bad_day_and_times_never_block(spark):
    assert _blocked(spark, _shift("09:00", "10:00"), ("Confirmed", "Wed", DAY, "9:00 AM", "10:00 AM", "R1")) == set()
    assert _blocked(spark, _shift("09:00", "10:00"), ("Confirmed", "Mon", DAY, "09:00", "10:00", "R1")) == set()
    assert _blocked(spark, _shift("09:00", "10:00"), ("confirmed", "Mon", DAY, "9:00 AM", "10:00 AM", "R1")) == set()


def test_booking_date_forms(spark):
    for date in ("2026-09-14", "9/14/2026", "2026-09-14 00:00:00"):
        assert _blocked(spark, _shift("09:00", "10:00"), ("Confirmed", "Mon", date, "9:00 am", "9:30 PM", "R1")) == {"R1"}


def test_priority_coercion(spark):
    rows = [("A 1", "Z", p, None) for p in ["0", "-1.5", "2.9", " 3 ", "1.0", "high", "", None, "10", "Infinity"]]
    got = [r.priority for r in clean.clean_rooms(rooms_df(spark, rows)).orderBy("room_seq").collect()]
    assert got == [0, -1, 2, 3, 1, 5, 5, 5, 10, 5]


def test_room_text_cleaning(spark):
    rows = [("\tALP 101 ", None, "1", None), ("Kewood 3", "", "1", None), ("annex 7", " N ", "1", None),
            (" ", "N", "1", None), (None, "N", "1", None)]
    got = [(r.room, r.building, r.zone) for r in clean.clean_rooms(rooms_df(spark, rows)).orderBy("room_seq").collect()]
    assert got == [("ALP 101", "ALP", "nan"), ("Kewood 3", "K", ""), ("annex 7", None, "N")]


def test_shift_forms_and_quarantine(spark):
    rows = [("A", "M", "2026-09-14 09:00", "2026-09-14T09:30:00"), ("B", "Tu", "9/15/2026 9:00", "9/15/2026 9:20"),
            ("C", "T", "2026-09-15 09:00", "2026-09-15 10:00"), ("D", "W", "unknown", "2026-09-16 10:00"),
            ("E", "Th", "2026-09-17 10:00", ""), ("F", "F", "2026-09-18 10:00", "2026-09-18 10:00")]
    raw = shifts_df(spark, rows)
    assert [(r.person, r.usable_min) for r in clean.clean_shifts(raw).orderBy("shift_seq").collect()] == [
        ("A", 30.0), ("B", 20.0)]
    reasons = [r.reason for r in clean.shift_quarantine(raw).orderBy("shift_seq").collect()]
    assert reasons == ["bad_day", "bad_start", "bad_end", "no_time"]


def test_check_minutes():
    assert [timefmt.check_minutes(b, 0.5) for b in (5, 7, 10)] == [2, 4, 5]
    assert timefmt.check_minutes(10, 0.01) == 1


def _plan(spark, rooms, shifts, bookings=(), two_week=False):
    s = clean.clean_shifts(shifts_df(spark, shifts))
    r = clean.clean_rooms(rooms_df(spark, rooms))
    b = clean.clean_bookings(bookings_df(spark, list(bookings) or [("Tentative", "Mon", DAY, "1:00 AM", "2:00 AM", "X")]))
    if two_week:
        return rosters.two_week_roster(s, r, b).orderBy("shift_seq", "pick_seq").collect()
    return rosters.one_week_roster(s, r, b).orderBy("shift_seq", "pick_seq").collect()


def test_capacity_is_floor_of_time(spark):
    rooms = [(f"R {i}", "Z", "1", None) for i in range(5)]
    assert len(_plan(spark, rooms, [_shift("09:00", "09:20")])) == 2
    assert len(_plan(spark, rooms, [_shift("09:00", "09:09")])) == 0


def test_repeated_room_counts_twice_and_is_taken_once(spark):
    rooms = [("R 1", "B", "1", None), ("R 1", "B", "1", None), ("R 2", "A", "1", None)]
    picks = _plan(spark, rooms, [_shift("09:00", "10:00")])
    assert [p.room for p in picks] == ["R 1"]


def test_zone_tie_goes_to_smaller_name(spark):
    rooms = [("R 1", "B", "1", None), ("R 2", "A", "1", None)]
    assert [p.zone for p in _plan(spark, rooms, [_shift("09:00", "09:10")])] == ["A"]


def test_walk_orders_differ(spark):
    rooms = [("ALP 102", "Z", "1", None), ("ALP 101", "Z", "1", None)]
    assert [p.room for p in _plan(spark, rooms, [_shift("09:00", "09:10")])] == ["ALP 102"]
    assert [p.room for p in _plan(spark, rooms, [_shift("09:00", "09:05")], two_week=True)] == ["ALP 101"]


def test_two_week_split_and_null_person(spark):
    rooms = [(f"R {i}", "Z", "1", None) for i in range(6)]
    shifts = [_shift("09:00", "09:05", "A", "M"), _shift("10:00", "10:10", "B", "M"),
              _shift("11:00", "11:15", "C", "M"), (None, "M", f"{DAY} 12:00", f"{DAY} 12:20")]
    two = _plan(spark, rooms, shifts, two_week=True)
    weeks = {}
    for p in two:
        weeks.setdefault(p.person, []).append(p.week)
    assert weeks == {"A": [1], "B": [1, 2], "C": [1, 1, 2]}
    one = _plan(spark, rooms, shifts)
    assert None in {p.person for p in one}


def test_blocked_zone_gets_no_fallback(spark):
    rooms = [("R 1", "A", "1", None), ("R 2", "B", "3", None)]
    bookings = [("Confirmed", "Mon", DAY, "8:00 AM", "11:00 AM", "R 1")]
    assert _plan(spark, rooms, [_shift("09:00", "10:00")], bookings) == []


def test_no_usable_shifts_keeps_schema_and_leaves_all_unchecked(spark):
    rooms_raw = rooms_df(spark, [("R 1", "A", "1", None), ("R 2", "B", "2", None)])
    rooms = clean.clean_rooms(rooms_raw)
    shifts = clean.clean_shifts(shifts_df(spark, [("A", "Sa", f"{DAY} 09:00", f"{DAY} 10:00")]))
    bookings = clean.clean_bookings(bookings_df(spark, [("Confirmed", "Mon", DAY, "9:00 AM", "10:00 AM", "R 1")]))
    alloc = rosters.one_week_allocation(shifts, rooms, bookings)
    roster = rosters.one_week_roster(shifts, rooms, bookings, alloc)
    assert roster.count() == 0 and roster.columns == rosters.ONE_WEEK_COLUMNS
    assert rosters.unchecked_rooms(rooms, alloc.picks).count() == 2


def test_rooms_picked_once_across_iso_weeks(spark):
    rooms = [("R 1", "A", "1", None)]
    shifts = [_shift("09:00", "09:30"), ("B", "M", "2026-09-21 09:00", "2026-09-21 09:30")]
    assert len(_plan(spark, rooms, shifts)) == 1


def test_every_shift_has_an_outcome_after_the_pool_empties(spark):
    rooms = clean.clean_rooms(rooms_df(spark, [("R 1", "A", "1", None), ("R 2", "A", "2", None)]))
    shifts = clean.clean_shifts(shifts_df(spark, [_shift("09:00", "10:00")] + [
        (f"P{i}", "M", f"{DAY} 11:00", f"{DAY} 12:00") for i in range(20)]))
    bookings = clean.clean_bookings(bookings_df(spark, [("Tentative", "Mon", DAY, "1:00 AM", "2:00 AM", "X")]))
    out = rosters.one_week_allocation(shifts, rooms, bookings).outcomes.orderBy("shift_seq").collect()
    assert len(out) == 21
    assert out[0].picks == 2 and out[0].outcome == "zone_exhausted"
    assert {o.outcome for o in out[1:]} == {"no_rooms_left"} and all(o.zone is None for o in out[1:])

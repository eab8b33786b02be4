"""The one-week and two-week rosters and the unchecked-rooms report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import timefmt
from ..operators import conflicts
from .allocate import ONE_WEEK, TWO_WEEK, Allocation, allocate

ROOM_CHECK_MINUTES = 10    # minutes to check one room in the one-week plan
HALF_TIME_FACTOR = 0.5     # the two-week plan checks rooms at this fraction of the time

ONE_WEEK_COLUMNS = ["site_id", "shift_seq", "pick_seq", "person", "day", "shift_start", "shift_end",
                    "room", "building", "zone", "priority", "room_type"]
TWO_WEEK_COLUMNS = ["site_id", "shift_seq", "pick_seq", "person", "day_label", "week", "shift_start",
                    "shift_end", "room", "building", "zone", "priority", "room_type"]
UNCHECKED_COLUMNS = ["site_id", "rank", "room", "building", "zone", "priority", "room_type"]


def one_week_allocation(shifts: DataFrame, rooms: DataFrame, bookings: DataFrame | None,
                        minutes: int = ROOM_CHECK_MINUTES, mode: str = conflicts.ABSOLUTE,
                        unit_cols=("site_id",), trace: bool = False, booked: DataFrame | None = None) -> Allocation:
    """Allocation of the one-week plan: ``minutes`` per room, zones walked by priority."""
    return allocate(shifts, rooms, bookings, minutes=minutes, order=ONE_WEEK, mode=mode,
                    unit_cols=unit_cols, trace=trace, booked=booked)


def two_week_allocation(shifts: DataFrame, rooms: DataFrame, bookings: DataFrame | None,
                        base_minutes: int = ROOM_CHECK_MINUTES, factor: float = HALF_TIME_FACTOR,
                        booked: DataFrame | None = None) -> Allocation:
    """Allocation of the two-week plan at the reduced check time."""
    minutes = timefmt.check_minutes(base_minutes, factor)
    return allocate(shifts, rooms, bookings, minutes=minutes, order=TWO_WEEK, booked=booked)


def pick_rows(allocation: Allocation, rooms: DataFrame) -> DataFrame:
    """Picks with the attributes of their shift and room."""
    r = rooms.select("site_id", "room_seq", "room", "building", "zone", "priority", "room_type")
    return allocation.shift_picks.join(r, ["site_id", "room_seq"])


def one_week_roster(shifts: DataFrame, rooms: DataFrame, bookings: DataFrame | None,
                    allocation: Allocation | None = None) -> DataFrame:
    """One row per pick of the one-week plan, with shift and room attributes."""
    allocation = allocation or one_week_allocation(shifts, rooms, bookings)
    return pick_rows(allocation, rooms).select(*ONE_WEEK_COLUMNS)


def split_two_weeks(rows: DataFrame) -> DataFrame:
    """Split each (site, person, day) run of picks: the first ceil(n/2) in week 1, the rest week 2."""
    kept = rows.where(F.col("person").isNotNull())
    w = Window.partitionBy("site_id", "person", "day").orderBy("shift_seq", "pick_seq")
    n = F.count(F.lit(1)).over(Window.partitionBy("site_id", "person", "day"))
    week = F.when(F.row_number().over(w) <= F.ceil(n / F.lit(2)), F.lit(1)).otherwise(F.lit(2))
    return (kept.withColumn("week", week.cast("int"))
            .withColumn("day_label", timefmt.period_label(F.col("day"), F.col("week"))))


def two_week_roster(shifts: DataFrame, rooms: DataFrame, bookings: DataFrame | None,
                    allocation: Allocation | None = None) -> DataFrame:
    """Picks at the halved check time, each person's weekday split over weeks 1 and 2."""
    allocation = allocation or two_week_allocation(shifts, rooms, bookings)
    return split_two_weeks(pick_rows(allocation, rooms)).select(*TWO_WEEK_COLUMNS)


def picked_names(picks: DataFrame, rooms: DataFrame) -> DataFrame:
    """Distinct (site_id, room) names taken by an allocation."""
    return (picks.select("site_id", "room_seq")
            .join(rooms.select("site_id", "room_seq", "room"), ["site_id", "room_seq"])
            .select("site_id", "room").distinct())


def remaining_rooms(rooms: DataFrame, picks: DataFrame) -> DataFrame:
    """Every cleaned room row whose name was never picked in its site, duplicates kept."""
    return rooms.join(picked_names(picks, rooms), ["site_id", "room"], "left_anti")


def unchecked_rooms(rooms: DataFrame, picks: DataFrame) -> DataFrame:
    """Distinct unpicked room rows, ranked most urgent first within each site."""
    rows = (remaining_rooms(rooms, picks)
            .select("site_id", "room", "building", "zone", "priority", "room_type").distinct())
    w = Window.partitionBy("site_id").orderBy(
        F.col("priority").asc(), F.col("building").asc_nulls_last(), F.col("room").asc(),
        F.col("zone").asc_nulls_last(), F.col("room_type").asc_nulls_last())
    return rows.withColumn("rank", F.row_number().over(w).cast("int")).select(*UNCHECKED_COLUMNS)

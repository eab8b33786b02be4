"""Plan all sites from CSV exports and write the four reports as CSV."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean
from ..sources import csv_tables as files
from . import rosters
from .allocate import booked_times_of_sites

#: Order of the lines of a site in the two-week roster and in the lists of unchecked rooms.
TWO_WEEK_ORDER = ["student", "day", "priority", "building", "room"]
UNCHECKED_ORDER = ["priority", "building", "room"]


def reports_from_csv(spark: SparkSession, exports_dir: str, reports_dir: str) -> DataFrame:
    """Plan from the exports ``rooms``, ``shifts`` and ``bookings`` in ``exports_dir``; the written lines, read back.

    Missing columns raise an error before anything is planned. Each report replaces its earlier version in
    ``reports_dir``, and one without lines keeps its header.
    """
    raw = {t: files.import_table(spark, f"{exports_dir}/{t}", t) for t in ("rooms", "shifts", "bookings")}
    shifts, rooms, bookings = clean.clean_shifts(raw["shifts"]), clean.clean_rooms(raw["rooms"]), clean.clean_bookings(raw["bookings"])
    booked = booked_times_of_sites(rooms, bookings)
    one = rosters.one_week_allocation(shifts, rooms, bookings, booked=booked).materialize()
    two = rosters.two_week_allocation(shifts, rooms, bookings, booked=booked).materialize()
    student = F.col("person").alias("student")
    reports = {
        "one_week": (rosters.one_week_roster(shifts, rooms, None, one).select("*", student), files.ROSTER_HEADINGS, ["shift_seq", "pick_seq"]),
        "two_week": (rosters.two_week_roster(shifts, rooms, None, two).select("*", student, F.col("day_label").alias("day")),
                     files.ROSTER_HEADINGS, TWO_WEEK_ORDER),
        "unchecked_one_week": (rosters.unchecked_rooms(rooms, one.picks), files.UNCHECKED_HEADINGS, UNCHECKED_ORDER),
        "unchecked_two_week": (rosters.unchecked_rooms(rooms, two.picks), files.UNCHECKED_HEADINGS, UNCHECKED_ORDER),
    }
    for name, (lines, headings, order) in reports.items():
        files.write_report(lines, f"{reports_dir}/{name}", headings, order)
    return functools.reduce(DataFrame.unionByName, [
        files.read_report(spark, f"{reports_dir}/{name}", name, headings) for name, (_, headings, _) in reports.items()])

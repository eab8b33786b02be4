"""Small raw tables built by the tests, in the raw export schemas."""

from __future__ import annotations

import datetime as dt

from roomsweep.sources import tables

T0 = dt.datetime(2026, 9, 1, 8, 0)


def rooms_df(spark, rows, site=1):
    """rows: (room_name, zone, priority, room_type); room_seq follows list order."""
    data = [(i + 1, site, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, tables.ROOMS)


def shifts_df(spark, rows, site=1):
    """rows: (person, day_code, shift_start, shift_end); shift_seq follows list order."""
    data = [(i + 1, site, p, d, s, e, T0) for i, (p, d, s, e) in enumerate(rows)]
    return spark.createDataFrame(data, tables.SHIFTS)


def bookings_df(spark, rows, site=1):
    """rows: (status, first_day, start_date, start_time, end_time, locations); ref follows list order."""
    data = [(i + 1, site, st, d, sd, s, e, loc, "event", T0) for i, (st, d, sd, s, e, loc) in enumerate(rows)]
    return spark.createDataFrame(data, tables.BOOKINGS)


# A one-site schedule traced by hand through the planning rules.
GOLDEN_BOOKINGS = [
    ("Confirmed", "Mon", "2025-09-15", "9:00 AM", "10:00 AM", "ALP 101, GAM 301"),
    ("Confirmed", "Mon", "2025-09-15", "8:00 AM", "9:00 AM", "ALP 102"),
    ("Tentative", "Mon", "2025-09-15", "9:00 AM", "10:00 AM", "BET 201"),
    ("Confirmed", "Wed", "2025-09-17", "1:00 PM", "2:00 PM", "ALP 101"),
    ("Confirmed", "Tue", "2025-09-09", "10:00 AM", "11:00 AM", "GAM 301"),
    ("Confirmed", "Tue", "2025-09-16", "TBA", "TBA", "GAM 302"),
    ("Confirmed", "Thu", "2025-09-18", "9:00 AM", "5:00 PM", "ALP 101,BET 202"),
]

GOLDEN_SHIFTS = [
    ("Ada", "M", "2025-09-15 09:00", "2025-09-15 09:25"),
    ("Ben", "Tu", "2025-09-16 10:00", "2025-09-16 10:20"),
    ("Ben", "Th", "2025-09-18 09:00", "2025-09-18 09:30"),
    ("Ada", "W", "2025-09-17 13:00", "2025-09-17 13:10"),
    ("Ada", "M", "2025-09-15 15:00", "2025-09-15 15:05"),
    ("Cy", "Sa", "2025-09-20 09:00", "2025-09-20 10:00"),
    ("Cy", "W", "2025-09-17 14:00", "2025-09-17 13:00"),
    ("Cy", "F", "unknown", "2025-09-19 10:00"),
]

GOLDEN_ROOMS = [
    ("ALP 102", "North", "1", "Lab"),
    (" ALP 101 ", "North", "1", "Classroom"),
    ("BET 201", " North ", "2", "Classroom"),
    ("BET 202", "North", "3", "Seminar"),
    ("GAM 301", "South", "1", "Classroom"),
    ("GAM 302", "South", "2.9", "Lab"),
    ("Delta 1", "South", "high", "Studio"),
    ("annex 7", "West", "", "Seminar"),
    ("EPS 401", "West", "5", "Lab"),
]

GOLDEN_ONE_WEEK = [
    ("Ada", "Monday", "09:00", "09:25", "ALP 102", "ALP", "North", 1, "Lab"),
    ("Ada", "Monday", "09:00", "09:25", "BET 201", "BET", "North", 2, "Classroom"),
    ("Ben", "Tuesday", "10:00", "10:20", "GAM 301", "GAM", "South", 1, "Classroom"),
    ("Ben", "Tuesday", "10:00", "10:20", "GAM 302", "GAM", "South", 2, "Lab"),
    ("Ada", "Wednesday", "13:00", "13:10", "ALP 101", "ALP", "North", 1, "Classroom"),
]

GOLDEN_UNCHECKED = [
    ("BET 202", "BET", "North", 3, "Seminar"),
    ("Delta 1", "D", "South", 5, "Studio"),
    ("EPS 401", "EPS", "West", 5, "Lab"),
    ("annex 7", None, "West", 5, "Seminar"),
]

GOLDEN_TWO_WEEK = [
    ("Ada", "Monday 1", "09:00", "09:25", "ALP 102", "ALP", "North", 1, "Lab"),
    ("Ada", "Monday 1", "09:00", "09:25", "BET 201", "BET", "North", 2, "Classroom"),
    ("Ada", "Monday 2", "09:00", "09:25", "BET 202", "BET", "North", 3, "Seminar"),
    ("Ada", "Monday 2", "15:00", "15:05", "EPS 401", "EPS", "West", 5, "Lab"),
    ("Ada", "Wednesday 1", "13:00", "13:10", "ALP 101", "ALP", "North", 1, "Classroom"),
    ("Ben", "Tuesday 1", "10:00", "10:20", "GAM 301", "GAM", "South", 1, "Classroom"),
    ("Ben", "Tuesday 1", "10:00", "10:20", "GAM 302", "GAM", "South", 2, "Lab"),
    ("Ben", "Tuesday 2", "10:00", "10:20", "Delta 1", "D", "South", 5, "Studio"),
]

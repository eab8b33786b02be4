"""Cleaning of the three raw tables, and the quarantine reports of what cleaning drops.

All steps are narrow projections and filters, so they fuse into the parquet scan's
whole-stage code and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text, timefmt

CONFIRMED = "Confirmed"

CLEAN_ROOM_COLUMNS = ["site_id", "room_seq", "room", "building", "zone", "priority", "room_type"]
CLEAN_SHIFT_COLUMNS = ["site_id", "shift_seq", "person", "day", "start_ts", "end_ts", "usable_min", "iso_week"]
CLEAN_BOOKING_COLUMNS = ["site_id", "booking_ref", "exported_at", "room", "day", "start_ts", "end_ts"]


# ---------------------------------------------------------------- rooms

def decode_rooms(rooms: DataFrame) -> DataFrame:
    """Every rooms line with its decoded fields, before any line is dropped."""
    room = text.strip_space(F.col("room_name"))
    return rooms.select(
        "site_id", "room_seq", "room_name",
        F.col("zone").alias("raw_zone"), F.col("priority").alias("raw_priority"),
        room.alias("room"),
        text.building_of(room).alias("building"),
        text.zone_of(F.col("zone")).alias("zone"),
        text.priority_of(F.col("priority")).alias("priority"),
        "room_type",
    )


def clean_rooms(rooms: DataFrame) -> DataFrame:
    """Typed room rows: stripped name, building code, zone, integer priority; blank names dropped."""
    return (decode_rooms(rooms)
            .where(F.col("room").isNotNull() & (F.col("room") != ""))
            .select(*CLEAN_ROOM_COLUMNS))


def room_quarantine(rooms: DataFrame) -> DataFrame:
    """One row per rooms line and issue: no_name, default_priority, null_zone, repeated_name."""
    d = decode_rooms(rooms)
    has_name = F.col("room").isNotNull() & (F.col("room") != "")
    number = text.number_of(F.col("raw_priority"))
    defaulted = number.isNull()
    no_name = d.where(~has_name | F.col("room").isNull()).select(
        "site_id", "room_seq", F.lit("no_name").alias("issue"), F.col("room_name").alias("raw_value"))
    default_priority = d.where(defaulted).select(
        "site_id", "room_seq", F.lit("default_priority").alias("issue"), F.col("raw_priority").alias("raw_value"))
    null_zone = d.where(F.col("raw_zone").isNull()).select(
        "site_id", "room_seq", F.lit("null_zone").alias("issue"), F.lit(None).cast("string").alias("raw_value"))
    named = d.where(has_name)
    repeats = (named.groupBy("site_id", "room").agg(F.count(F.lit(1)).alias("lines"))
               .where(F.col("lines") > 1).drop("lines"))
    repeated = named.join(repeats, ["site_id", "room"], "left_semi").select(
        "site_id", "room_seq", F.lit("repeated_name").alias("issue"), F.col("room_name").alias("raw_value"))
    return no_name.unionByName(default_priority).unionByName(null_zone).unionByName(repeated)


# ---------------------------------------------------------------- shifts

def decode_shifts(shifts: DataFrame, buffer_min: float = 0.0) -> DataFrame:
    """Every shift line with its decoded day, bounds and usable minutes."""
    start = timefmt.parse_shift_ts(F.col("shift_start"))
    end = timefmt.parse_shift_ts(F.col("shift_end"))
    return (shifts
            .select("site_id", "shift_seq", "person", "day_code",
                    timefmt.decode_day(F.col("day_code"), timefmt.SHIFT_DAY_CODES).alias("day"),
                    start.alias("start_ts"), end.alias("end_ts"))
            .withColumn("usable_min",
                        timefmt.minutes_between(F.col("start_ts"), F.col("end_ts")) - F.lit(float(buffer_min))))


def clean_shifts(shifts: DataFrame, buffer_min: float = 0.0) -> DataFrame:
    """Usable shifts: known weekday, both bounds parsed and positive usable minutes."""
    return (decode_shifts(shifts, buffer_min)
            .where(F.col("day").isNotNull() & (F.col("usable_min") > 0))
            .withColumn("iso_week", timefmt.iso_week(F.col("start_ts")))
            .select(*CLEAN_SHIFT_COLUMNS))


def shift_quarantine(shifts: DataFrame, buffer_min: float = 0.0) -> DataFrame:
    """Shift lines the planner drops, with the first failing reason."""
    d = decode_shifts(shifts, buffer_min)
    reason = (F.when(F.col("day").isNull(), "bad_day")
              .when(F.col("start_ts").isNull(), "bad_start")
              .when(F.col("end_ts").isNull(), "bad_end")
              .when(F.col("usable_min") <= 0, "no_time"))
    return (d.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("site_id", "shift_seq", "person", "day_code", "reason", "usable_min"))


# ---------------------------------------------------------------- bookings

def decode_bookings(bookings: DataFrame) -> DataFrame:
    """Confirmed booking lines with decoded day, date and bounds, one row per line."""
    date = timefmt.parse_booking_date(F.col("start_date"))
    return (bookings
            .where(F.col("status") == F.lit(CONFIRMED))
            .select("site_id", "booking_ref", "exported_at", "first_day", "start_date", "start_time",
                    "end_time", "locations",
                    timefmt.decode_day(F.col("first_day"), timefmt.BOOKING_DAY_CODES).alias("day"),
                    date.alias("date"))
            .withColumn("start_ts", timefmt.at_clock(F.col("date"), F.col("start_time")))
            .withColumn("end_ts", timefmt.at_clock(F.col("date"), F.col("end_time"))))


def explode_locations(decoded: DataFrame) -> DataFrame:
    """One row per comma-separated location token, stripped; lines without locations dropped."""
    return (decoded.where(F.col("locations").isNotNull())
            .select("*", F.explode(text.split_tokens(F.col("locations"))).alias("_token"))
            .withColumn("room", text.strip_space(F.col("_token")))
            .drop("_token"))


def clean_bookings(bookings: DataFrame) -> DataFrame:
    """Blocking rows: confirmed lines, decoded, one row per room token (repeats and versions kept)."""
    return explode_locations(decode_bookings(bookings)).select(*CLEAN_BOOKING_COLUMNS)


def booking_quarantine(bookings: DataFrame) -> DataFrame:
    """Confirmed lines that can never block a room, one row per line and failing check."""
    d = decode_bookings(bookings)
    tokens = F.transform(text.split_tokens(F.col("locations")), lambda t: text.strip_space(t))
    all_empty = F.forall(tokens, lambda t: t == F.lit(""))
    checks = F.array(
        F.when(F.col("day").isNull(), F.struct(F.lit("bad_day").alias("reason"), F.col("first_day").alias("raw_value"))),
        F.when(F.col("date").isNull(), F.struct(F.lit("bad_date").alias("reason"), F.col("start_date").alias("raw_value"))),
        F.when(F.col("date").isNotNull() & F.col("start_ts").isNull(),
               F.struct(F.lit("bad_start").alias("reason"), F.col("start_time").alias("raw_value"))),
        F.when(F.col("date").isNotNull() & F.col("end_ts").isNull(),
               F.struct(F.lit("bad_end").alias("reason"), F.col("end_time").alias("raw_value"))),
        F.when(F.col("locations").isNull() | all_empty,
               F.struct(F.lit("no_locations").alias("reason"), F.col("locations").alias("raw_value"))),
    )
    return (d.select("site_id", "booking_ref", "exported_at", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("c"))
            .select("site_id", "booking_ref", "exported_at", "c.reason", "c.raw_value"))


def split_bookings(bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned blocking rows and the quarantine of confirmed lines that can never block."""
    return clean_bookings(bookings), booking_quarantine(bookings)

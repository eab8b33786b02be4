"""Raw input tables: explicit schemas, validation and readers.

Every reader checks that the required columns exist (in the file's own footer schema)
before the scan is planned, then reads with the explicit schema so that a drifted export
fails fast instead of silently producing nulls.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ROOMS = T.StructType([
    T.StructField("room_seq", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("room_name", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("room_type", T.StringType()),
])

BOOKINGS = T.StructType([
    T.StructField("booking_ref", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("first_day", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("locations", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()),
])

SHIFTS = T.StructType([
    T.StructField("shift_seq", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("person", T.StringType()),
    T.StructField("day_code", T.StringType()),
    T.StructField("shift_start", T.StringType()),
    T.StructField("shift_end", T.StringType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
])

SITES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("time_zone", T.StringType()),
    T.StructField("term_start", T.DateType()),
    T.StructField("term_end", T.DateType()),
])

BUILDINGS = T.StructType([
    T.StructField("building_seq", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("building", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

PAST_ROSTERS = T.StructType([
    T.StructField("roster_seq", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("week_start", T.DateType()),
    T.StructField("student", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("shift_start", T.StringType()),
    T.StructField("shift_end", T.StringType()),
    T.StructField("room", T.StringType()),
])

SCHEMAS = {"rooms": ROOMS, "bookings": BOOKINGS, "shifts": SHIFTS, "sites": SITES, "buildings": BUILDINGS,
           "past_rosters": PAST_ROSTERS}

# Columns each cleaning step needs; optional columns (event_name, room_type, ...) may be absent.
REQUIRED = {
    "rooms": ["room_seq", "site_id", "room_name", "zone", "priority"],
    "bookings": ["booking_ref", "site_id", "status", "first_day", "start_date", "start_time",
                 "end_time", "locations", "exported_at"],
    "shifts": ["shift_seq", "site_id", "person", "day_code", "shift_start", "shift_end"],
    "sites": ["site_id"],
    "buildings": ["building_seq", "site_id", "building", "latitude", "longitude"],
    "past_rosters": ["site_id", "week_start", "day", "room"],
}


class MissingColumnsError(ValueError):
    """An input table lacks columns the planner needs."""


def validate_columns(df: DataFrame, table: str) -> DataFrame:
    """Raise if ``df`` lacks a required column of ``table``; return it unchanged otherwise."""
    have = {c.lower() for c in df.columns}
    missing = [c for c in REQUIRED[table] if c.lower() not in have]
    if missing:
        raise MissingColumnsError(f"{table}: missing required columns {missing}")
    return df


def conform(df: DataFrame, table: str) -> DataFrame:
    """Validate ``df`` and cast it to the explicit schema of ``table`` (absent optional columns are null)."""
    from pyspark.sql import functions as F

    validate_columns(df, table)
    have = {c.lower(): c for c in df.columns}
    cols = []
    for field in SCHEMAS[table].fields:
        src = have.get(field.name.lower())
        col = F.col(f"`{src}`").cast(field.dataType) if src else F.lit(None).cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def table_path(folder: str, table: str) -> str:
    """Location of a table inside a folder of parquet tables."""
    return os.path.join(folder, f"{table}.parquet")


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one raw table from parquet with its explicit schema, after checking its columns."""
    footer_columns = spark.read.parquet(path).columns
    have = {c.lower() for c in footer_columns}
    missing = [c for c in REQUIRED[table] if c.lower() not in have]
    if missing:
        raise MissingColumnsError(f"{table} at {path}: missing required columns {missing}")
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_tables(spark: SparkSession, folder: str, *tables: str) -> dict[str, DataFrame]:
    """Read and validate several raw tables of one folder before any planning starts."""
    return {t: read_table(spark, table_path(folder, t), t) for t in tables}

"""CSV exports of one campus: the booking schedule, the worker sheet and the rooms list.

Each file has a header row and quoted fields (quotes doubled inside). Every column is read as
text. The files carry no site and no ordinal, so the reader adds a constant ``site_id`` and
numbers the lines in file order, which is the order in which shifts pick and rooms are
listed. The result has the raw schema the cleaning operators expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import tables
from .csv_tables import read_csv

# Header names of the campus exports, mapped to the raw columns they fill.
BOOKING_HEADERS = {
    "Status": "status",
    "day of week of first session": "first_day",
    "Start Date": "start_date",
    "Initial Start Time": "start_time",
    "Initial End Time": "end_time",
    "Locations": "locations",
}
SHIFT_HEADERS = {"person": "person", "day": "day_code", "start": "shift_start", "end": "shift_end"}
# The rooms list's headers are matched after trimming and lower-casing.
ROOM_HEADERS = {"complete 25live room name": "room_name", "zone": "zone", "priority": "priority", "type": "room_type"}

# Text read as missing, as spreadsheet exports write it.
NA_TOKENS = ["", "NA", "N/A", "NaN", "nan", "NULL", "null", "None", "#N/A", "n/a"]


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    return (read_csv(spark, path, nullValue="")
            .withColumn("_file", F.col("_metadata.file_path"))
            .withColumn("_block", F.col("_metadata.file_block_start"))
            .withColumn("_mono", F.monotonically_increasing_id()))


def _ordinal(df: DataFrame, name: str) -> DataFrame:
    """Number the lines from 1 in file order: file, split offset, then position in the split.

    Lines are numbered within their split (a bounded group), and each split's offset is the
    running total of the line counts of the splits before it. Only that small table of
    splits, one row per split, is ordered as a whole.
    """
    split = ["_file", "_block"]
    df = df.withColumn("_pos", F.row_number().over(Window.partitionBy(*split).orderBy("_mono")))
    sizes = df.groupBy(*split).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)))
    return (df.join(F.broadcast(offsets.select(*split, F.coalesce("_offset", F.lit(0)).alias("_offset"))), split)
            .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("long"))
            .drop("_file", "_block", "_mono", "_pos", "_offset"))


def _rename(df: DataFrame, headers: dict[str, str], normalise: bool = False) -> DataFrame:
    key = (lambda c: c.strip().lower()) if normalise else (lambda c: c)
    wanted = {key(k): v for k, v in headers.items()}
    cols = []
    for c in df.columns:
        if key(c) in wanted:
            cols.append(F.col(f"`{c}`").alias(wanted[key(c)]))
        elif c.startswith("_"):
            cols.append(F.col(c))
    return df.select(*cols)


def _na(df: DataFrame, columns: list[str]) -> DataFrame:
    for c in columns:
        if c in df.columns:
            df = df.withColumn(c, F.when(F.col(c).isin(NA_TOKENS[1:]), F.lit(None)).otherwise(F.col(c)))
    return df


def read_booking_csv(spark: SparkSession, path: str, site_id: int = 0) -> DataFrame:
    """The booking schedule export as raw booking lines of one site."""
    df = _ordinal(_rename(_read_csv(spark, path), BOOKING_HEADERS), "booking_ref")
    df = _na(df, list(BOOKING_HEADERS.values()))
    df = df.withColumn("site_id", F.lit(site_id).cast("long")).withColumn(
        "exported_at", F.lit(None).cast("timestamp_ntz")).withColumn("event_name", F.lit(None).cast("string"))
    return tables.conform(df, "bookings")


def read_shift_csv(spark: SparkSession, path: str, site_id: int = 0) -> DataFrame:
    """The worker sheet as raw shift lines of one site; file order is picking order."""
    df = _ordinal(_rename(_read_csv(spark, path), SHIFT_HEADERS), "shift_seq")
    df = _na(df, list(SHIFT_HEADERS.values()))
    df = df.withColumn("site_id", F.lit(site_id).cast("long")).withColumn(
        "submitted_at", F.lit(None).cast("timestamp_ntz"))
    return tables.conform(df, "shifts")


def read_rooms_csv(spark: SparkSession, path: str, site_id: int = 0) -> DataFrame:
    """The rooms-to-check list as raw room lines of one site, in list order."""
    df = _ordinal(_rename(_read_csv(spark, path), ROOM_HEADERS, normalise=True), "room_seq")
    df = _na(df, list(ROOM_HEADERS.values()))
    return tables.conform(df.withColumn("site_id", F.lit(site_id).cast("long")), "rooms")


# Column headings of the roster files, in order.
ROSTER_HEADINGS = ["Student", "Day", "Shift Start", "Shift End", "Room", "Building", "Zone", "Priority", "Room Type"]
UNCHECKED_HEADINGS = ["room", "building", "zone", "priority", "type"]


def roster_table(roster: DataFrame, day_column: str = "day") -> DataFrame:
    """A roster with the nine output headings; a missing room type is written as ''."""
    return roster.select(
        F.col("person").alias("Student"), F.col(day_column).alias("Day"),
        F.col("shift_start").alias("Shift Start"), F.col("shift_end").alias("Shift End"),
        F.col("room").alias("Room"), F.col("building").alias("Building"), F.col("zone").alias("Zone"),
        F.col("priority").alias("Priority"), F.coalesce(F.col("room_type"), F.lit("")).alias("Room Type"))


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV per partition with a header, quotes doubled and text written verbatim."""
    (df.write.mode("overwrite")
     .options(header=True, escape='"', quoteAll=False, emptyValue="",
              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
     .csv(path))

"""Whole tables and reports as CSV, with every value the same after a trip through files.

A blank field is null and a quoted empty one is empty text; quotes are doubled, and backslashes, white space and words
such as NA are plain text. Files of whole tables carry the site and the line number, so neither the order of their
lines nor how they are cut into files matters.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables

FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: More lines go into another file. A file whose values hold line breaks is read by one task.
LINES_PER_FILE = 1_000_000

REPORT_COLUMNS = ["report", "site_id", "student", "day", "shift_start", "shift_end", "room", "building", "zone", "priority", "room_type"]
#: Column headings of the written rosters and lists of unchecked rooms, and the column that each holds.
ROSTER_HEADINGS = {"Site": "site_id", "Student": "student", "Day": "day", "Shift Start": "shift_start", "Shift End": "shift_end", "Room": "room",
                   "Building": "building", "Zone": "zone", "Priority": "priority", "Room Type": "room_type"}
UNCHECKED_HEADINGS = {"site": "site_id", "room": "room", "building": "building", "zone": "zone", "priority": "priority", "type": "room_type"}


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a value in the files goes on in the next line: then some line has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """All columns as text. Files are read in splits unless a value holds a line break.

    All files must have the same headers in the same order; other files raise an error.
    """
    # The null token is new each time, so no text can equal it.
    given = FORMAT | {"multiLine": has_line_breaks(spark, path), "enforceSchema": False, "nullValue": uuid.uuid4().hex} | options
    return spark.read.options(**given).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the files in ``path``. Where there are no rows, one file holds the header."""
    df.select([F.col(f"`{c}`").cast("string") for c in df.columns]).write.mode("overwrite").options(
        maxRecordsPerFile=LINES_PER_FILE, emptyValue='""', **FORMAT).csv(path)


def export_table(df: DataFrame, path: str, files: int = 4) -> None:
    """Write a raw table as CSV in at least ``files`` files, if it has that many lines."""
    write_csv(df if df.rdd.getNumPartitions() >= files else df.repartition(files), path)


def import_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A raw table from its CSV export. Headers match after stripping and lower-casing; a missing one raises an error."""
    df = read_csv(spark, path)
    return tables.conform(df.toDF(*[c.strip().lower() for c in df.columns]), table)


def write_report(df: DataFrame, path: str, headings: dict[str, str], order: list[str]) -> None:
    """Write report lines under their headings. A site's lines are in one file, sorted by ``order``, nulls last."""
    keys = [F.col(c).asc_nulls_last() for c in order]
    sorted_lines = df.repartition("site_id").sortWithinPartitions("site_id", *keys)
    write_csv(sorted_lines.select([F.col(c).alias(h) for h, c in headings.items()]), path)


def read_report(spark: SparkSession, path: str, name: str, headings: dict[str, str]) -> DataFrame:
    """The lines of a written report, with all of ``REPORT_COLUMNS``; those it does not have are null."""
    lines = read_csv(spark, path)
    found = {c: F.col(f"`{h}`") for h, c in headings.items()} | {"report": F.lit(name)}
    kinds = {"site_id": "long", "priority": "int"}
    return lines.select([found.get(c, F.lit(None)).cast(kinds.get(c, "string")).alias(c) for c in REPORT_COLUMNS])

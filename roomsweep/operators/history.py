"""When rooms were last checked, from the rosters of past weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday"]


def past_checks(past_rosters: DataFrame) -> DataFrame:
    """``site_id, room, date`` of each roster line with a readable day; two-week rosters name the week after the day."""
    parts = F.split("day", " ")
    known = F.col("day").rlike(rf"\A({'|'.join(WEEKDAYS)})( [12])?\z")
    offset = F.array_position(F.array(*map(F.lit, WEEKDAYS)), parts[0]) - 1 + F.when(F.endswith("day", F.lit("2")), 7).otherwise(0)
    return past_rosters.where(known).select("site_id", text.strip_space(F.col("room")).alias("room"),
                                            F.date_add("week_start", offset.cast("int")).alias("date"))


def room_check_history(rooms: DataFrame, past_rosters: DataFrame) -> DataFrame:
    """Each listed room name with its last check, the number of days it was checked, and how overdue it is.

    ``due_rank`` starts with rooms never checked, then the longest ago; ties go to the more urgent, then by name.
    """
    names = rooms.groupBy("site_id", "room").agg(F.min("priority").alias("priority"))
    seen = (past_checks(past_rosters).groupBy("site_id", "room")
            .agg(F.max("date").alias("last_checked"), F.count_distinct("date").alias("checks")))
    due = Window.partitionBy("site_id").orderBy(F.col("last_checked").asc_nulls_first(), "priority", "room")
    return names.join(seen, ["site_id", "room"], "left").select(
        "site_id", "room", "priority", "last_checked", F.coalesce("checks", F.lit(0)).cast("long").alias("checks"),
        F.row_number().over(due).alias("due_rank"))

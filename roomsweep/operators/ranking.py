"""Zone scores, zone choice, walk order and per-shift capacity: the pieces of one allocation step."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import timefmt

HIGH_PRIORITY = 2  # rooms with priority at or below this count toward a zone's score


def zone_scores(rooms: DataFrame, threshold: int = HIGH_PRIORITY) -> DataFrame:
    """Per (site, zone): ``score`` = rows with priority <= threshold, ``room_rows`` = all rows."""
    return (rooms.groupBy("site_id", "zone")
            .agg(F.count_if(F.col("priority") <= threshold).cast("long").alias("score"),
                 F.count(F.lit(1)).alias("room_rows")))


def best_zone(scores: DataFrame) -> DataFrame:
    """The top-scoring zone of each site, ties to the smaller zone name."""
    w = Window.partitionBy("site_id").orderBy(F.col("score").desc(), F.col("zone").asc())
    return (scores.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("site_id", "zone", "score"))


def shift_capacity(shifts: DataFrame, base_minutes: int = 10, factor: float = 0.5) -> DataFrame:
    """Rooms each usable shift can check at the one-week and the reduced two-week check time."""
    two = timefmt.check_minutes(base_minutes, factor)
    return shifts.select(
        "site_id", "shift_seq", "usable_min",
        F.floor(F.col("usable_min") / F.lit(base_minutes)).cast("int").alias("cap_one_week"),
        F.floor(F.col("usable_min") / F.lit(two)).cast("int").alias("cap_two_week"))


def repeated_room_names(rooms: DataFrame) -> DataFrame:
    """Room names listed more than once in a site, with the line that counts first."""
    return (rooms.groupBy("site_id", "room")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("room_seq").alias("first_room_seq"),
                 F.countDistinct("zone").alias("zones"), F.countDistinct("priority").alias("priorities"))
            .where(F.col("lines") >= 2))


def first_shift_picks(shifts: DataFrame, rooms: DataFrame, bookings: DataFrame,
                      minutes: int = 10, threshold: int = HIGH_PRIORITY) -> DataFrame:
    """Picks of each site's first usable shift, composed from joins and windows alone.

    The first shift sees the full room pool, so its step needs no earlier state: choose the
    opening best zone, drop blocked rooms, keep the first row of each name in walk order,
    and take as many as the time budget allows.
    """
    from ..operators import conflicts
    from ..plans.allocate import walk_order

    first_seq = shifts.groupBy("site_id").agg(F.min("shift_seq").alias("shift_seq"))
    first = shifts.join(first_seq, ["site_id", "shift_seq"], "left_semi").select("site_id", "shift_seq", "usable_min")
    zone = best_zone(zone_scores(rooms, threshold)).select("site_id", "zone")
    candidates = (first.join(zone, "site_id")
                  .join(walk_order(rooms).select("site_id", "zone", "room_seq", "room", "priority", "walk_pos"),
                        ["site_id", "zone"]))
    blocked = conflicts.blocked_shift_rooms(shifts.join(first.select("site_id", "shift_seq"),
                                                        ["site_id", "shift_seq"], "left_semi"), bookings)
    free = candidates.join(blocked.select("site_id", "shift_seq", "room"), ["site_id", "shift_seq", "room"],
                           "left_anti")
    once = (free.withColumn("_r", F.row_number().over(
        Window.partitionBy("site_id", "shift_seq", "room").orderBy("walk_pos")))
        .where(F.col("_r") == 1))
    ranked = once.withColumn("pick_seq", F.row_number().over(
        Window.partitionBy("site_id", "shift_seq").orderBy("walk_pos")).cast("int"))
    return (ranked.where(F.col("pick_seq") * F.lit(minutes) <= F.col("usable_min"))
            .select("site_id", "shift_seq", "pick_seq", "room", "zone", "priority"))

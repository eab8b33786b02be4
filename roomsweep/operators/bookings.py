"""Statistics over the cleaned booking rows: room use, lateness and approximate summaries.

Every aggregate here pre-aggregates map-side before its shuffle, and none collects a
group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import timefmt
from .intervals import join_on_parsed_keys


def room_booked_minutes(bookings: DataFrame) -> DataFrame:
    """Minutes per (site, room, date) covered by the union of its booked intervals."""
    # One pre-aggregation at (reservation, start) grain feeds both outputs, so the bookings
    # are parsed once (its shuffle is reused). Validity is tested on the aggregate, where
    # the optimizer cannot push it back down to the scan: the longest end of a group is
    # after its start exactly when some row of the group is a proper interval.
    pre = (bookings.where(F.col("room") != "")
           .groupBy("site_id", "room", F.to_date("start_ts").alias("booking_date"), "booking_ref", "start_ts")
           .agg(F.max("end_ts").alias("end_ts")))
    valid = pre.where(F.coalesce(F.col("end_ts") > F.col("start_ts"), F.lit(False)))
    starts = (valid.groupBy("site_id", "room", "booking_date", "start_ts")
              .agg(F.max("end_ts").alias("end_ts")))
    w = Window.partitionBy("site_id", "room", "booking_date").orderBy("start_ts")
    prev_end = F.max("end_ts").over(w.rowsBetween(Window.unboundedPreceding, -1))
    islands = (starts.withColumn("_new", F.when(prev_end.isNull() | (F.col("start_ts") > prev_end), 1).otherwise(0))
               .withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    minutes = (islands.groupBy("site_id", "room", "booking_date", "_island")
               .agg(timefmt.minutes_between(F.min("start_ts"), F.max("end_ts")).alias("_m"))
               .groupBy("site_id", "room", "booking_date").agg(F.sum("_m").alias("booked_minutes")))
    refs = (valid.select("site_id", "room", "booking_date", "booking_ref").distinct()
            .groupBy("site_id", "room", "booking_date").agg(F.count(F.lit(1)).alias("bookings")))
    return join_on_parsed_keys(minutes, refs, ["site_id", "room", "booking_date"])


def room_booking_rows(bookings: DataFrame) -> DataFrame:
    """Cleaned booking rows per non-empty room of a site."""
    return (bookings.where(F.col("room") != "")
            .groupBy("site_id", "room").agg(F.count(F.lit(1)).alias("booking_rows")))


def busiest_rooms(bookings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most booked rooms of each site, ties to the smaller room name."""
    w = Window.partitionBy("site_id").orderBy(F.col("booking_rows").desc(), F.col("room").asc())
    return (room_booking_rows(bookings).withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("site_id", "rank", "room", "booking_rows"))


def late_bookings(decoded: DataFrame) -> DataFrame:
    """Per (site, session date), confirmed lines exported after their session started."""
    late = decoded.where(F.col("start_ts").isNotNull() & (F.col("exported_at") > F.col("start_ts")))
    delay_h = timefmt.hours_between(F.col("start_ts"), F.col("exported_at"))
    return (late.groupBy("site_id", F.to_date("start_ts").alias("session_date"))
            .agg(F.count(F.lit(1)).alias("late_lines"), F.countDistinct("booking_ref").alias("late_refs"),
                 F.max(delay_h).alias("max_delay_hours")))


def approx_rooms_booked_per_day(bookings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct booked rooms per (site, session date)."""
    return (bookings.where(F.col("start_ts").isNotNull() & (F.col("room") != ""))
            .groupBy("site_id", F.to_date("start_ts").alias("session_date"))
            .agg(F.approx_count_distinct("room", rsd).alias("rooms")))


def approx_shift_minutes_quantiles(shifts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of usable minutes per site (exact count)."""
    q = F.percentile_approx("usable_min", [0.5, 0.9], accuracy)
    return (shifts.groupBy("site_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("site_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def heavy_booked_rooms(bookings: DataFrame, share: float = 0.01) -> DataFrame:
    """Rooms holding more than ``share`` of their site's non-empty booking rows.

    Counts are exact: the per-room count is a map-side-combined aggregation, so memory per
    task stays bounded by the distinct rooms of its partition and spills if it must.
    """
    per_room = room_booking_rows(bookings)
    totals = per_room.groupBy("site_id").agg(F.sum("booking_rows").alias("_total"))
    return (per_room.join(totals, "site_id")
            .where(F.col("booking_rows") > F.col("_total") * F.lit(share))
            .select("site_id", "room", F.col("booking_rows").alias("est_rows")))

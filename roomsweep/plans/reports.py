"""Reports over a finished plan: coverage, worker load, shift outcomes and plan comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .allocate import HIGH_PRIORITY, compare_settings


def coverage_by_zone(rooms: DataFrame, roster: DataFrame, unchecked: DataFrame,
                     threshold: int = HIGH_PRIORITY) -> DataFrame:
    """Per (site, zone): listed names, picks, unchecked rows and unchecked urgent rows."""
    names = rooms.groupBy("site_id", "zone").agg(F.countDistinct("room").alias("rooms"))
    picked = roster.groupBy("site_id", "zone").agg(F.count(F.lit(1)).alias("picked"))
    left = (unchecked.groupBy("site_id", "zone")
            .agg(F.count(F.lit(1)).alias("unchecked"),
                 F.count_if(F.col("priority") <= threshold).cast("long").alias("unchecked_urgent")))
    return (names.join(picked, ["site_id", "zone"], "left").join(left, ["site_id", "zone"], "left")
            .select("site_id", "zone", "rooms",
                    F.coalesce("picked", F.lit(0)).cast("long").alias("picked"),
                    F.coalesce("unchecked", F.lit(0)).cast("long").alias("unchecked"),
                    F.coalesce("unchecked_urgent", F.lit(0)).cast("long").alias("unchecked_urgent")))


def coverage_by_priority(roster: DataFrame, unchecked: DataFrame) -> DataFrame:
    """Per (site, priority): picked and unchecked counts and the picked share."""
    picked = roster.groupBy("site_id", "priority").agg(F.count(F.lit(1)).alias("picked"))
    left = unchecked.groupBy("site_id", "priority").agg(F.count(F.lit(1)).alias("unchecked"))
    both = picked.join(left, ["site_id", "priority"], "full")
    p = F.coalesce("picked", F.lit(0)).cast("long")
    u = F.coalesce("unchecked", F.lit(0)).cast("long")
    return both.select("site_id", "priority", p.alias("picked"), u.alias("unchecked"),
                       (p / (p + u)).cast("double").alias("share_picked"))


def worker_load(shifts: DataFrame, roster: DataFrame, minutes: int = 10) -> DataFrame:
    """Per (site, person): shifts, available minutes, rooms, minutes used and idle shifts."""
    per_shift = roster.groupBy("site_id", "shift_seq").agg(F.count(F.lit(1)).alias("_picks"))
    s = (shifts.where(F.col("person").isNotNull())
         .join(per_shift, ["site_id", "shift_seq"], "left")
         .withColumn("_picks", F.coalesce("_picks", F.lit(0))))
    return (s.groupBy("site_id", "person")
            .agg(F.count(F.lit(1)).alias("shifts"), F.sum("usable_min").alias("available_min"),
                 F.sum("_picks").cast("long").alias("rooms"),
                 F.count_if(F.col("_picks") == 0).cast("long").alias("idle_shifts"))
            .select("site_id", "person", "shifts", "available_min", "rooms",
                    (F.col("rooms") * F.lit(float(minutes))).alias("used_min"), "idle_shifts"))


def daily_plan_calendar(shifts: DataFrame, roster: DataFrame, threshold: int = HIGH_PRIORITY) -> DataFrame:
    """Per (site, shift date): usable shifts, distinct workers, picks and urgent picks."""
    per_shift = (roster.groupBy("site_id", "shift_seq")
                 .agg(F.count(F.lit(1)).alias("_p"), F.count_if(F.col("priority") <= threshold).alias("_u")))
    return (shifts.join(per_shift, ["site_id", "shift_seq"], "left")
            .groupBy("site_id", F.to_date("start_ts").alias("shift_date"))
            .agg(F.count(F.lit(1)).alias("shifts"), F.countDistinct("person").alias("workers"),
                 F.coalesce(F.sum("_p"), F.lit(0)).cast("long").alias("picks"),
                 F.coalesce(F.sum("_u"), F.lit(0)).cast("long").alias("urgent_picks")))


def two_week_split_balance(two_week: DataFrame) -> DataFrame:
    """Per (site, person, weekday): picks in week 1 and in week 2."""
    return (two_week.withColumn("day", F.regexp_replace("day_label", " [12]$", ""))
            .groupBy("site_id", "person", "day")
            .agg(F.count_if(F.col("week") == 1).cast("long").alias("week1"),
                 F.count_if(F.col("week") == 2).cast("long").alias("week2")))


def high_priority_unchecked(unchecked_one: DataFrame, unchecked_two: DataFrame,
                            threshold: int = HIGH_PRIORITY) -> DataFrame:
    """Urgent names left unchecked by both plans, with their smallest zone and priority."""
    urgent = lambda rows: rows.where(F.col("priority") <= threshold).select("site_id", "room").distinct()
    names = urgent(unchecked_one).join(urgent(unchecked_two), ["site_id", "room"], "left_semi")
    # All unchecked rows of a name count for its zone, not only the urgent ones.
    return (unchecked_one.join(names, ["site_id", "room"], "left_semi")
            .groupBy("site_id", "room").agg(F.min("zone").alias("zone"), F.min("priority").alias("priority")))


def plan_difference(with_bookings: DataFrame, without_bookings: DataFrame) -> DataFrame:
    """(site, shift, room) picks found in exactly one of two rosters, labelled by side."""
    a = with_bookings.select("site_id", "shift_seq", "room").distinct()
    b = without_bookings.select("site_id", "shift_seq", "room").distinct()
    only_a = a.join(b, ["site_id", "shift_seq", "room"], "left_anti").withColumn("side", F.lit("with_bookings"))
    only_b = b.join(a, ["site_id", "shift_seq", "room"], "left_anti").withColumn("side", F.lit("without_bookings"))
    return only_a.unionByName(only_b)


def settings_sweep(sites: DataFrame, shifts: DataFrame, rooms: DataFrame, bookings: DataFrame,
                   check_minutes=(5, 10, 15), buffers=(0, 5, 10)) -> DataFrame:
    """How much of each site gets checked under every pair of minutes per room and shift buffer.

    A buffer is taken once from each shift's usable minutes; it does not narrow the time in which bookings block rooms.
    Every site has a row for each pair, with zeros where it has no shifts or rooms to count.
    """
    settings = [(m, b) for m in check_minutes for b in buffers]
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("check_minutes"), F.lit(b).alias("buffer_minutes")) for m, b in settings]))
    key = ["site_id", "check_minutes", "buffer_minutes"]
    totals = compare_settings(shifts, rooms, bookings, settings)
    every = sites.select("site_id", pairs.alias("_s")).select("site_id", "_s.*")
    return every.join(totals, key, "left").select(*key, *[F.coalesce(c, F.lit(0)).alias(c) for c in totals.columns if c not in key])

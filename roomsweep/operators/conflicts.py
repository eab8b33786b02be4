"""Conflicts between shifts and bookings, and other interval questions on the schedule.

The conflict check runs once per distinct shift window ``(site, day, start, end)`` rather
than per shift, and bookings are first collapsed to distinct intervals with a count.
Both reductions are map-side aggregations, so repeated booking versions, duplicate
export lines and many workers sharing one shift time cost nothing in the join itself.
"""

from collections.abc import Iterator
from typing import Any, Tuple

import pyarrow as pa

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import timefmt
from . import blocked_pairs
from .intervals import DEFAULT_BUCKET_MICROS, join_on_parsed_keys, overlap_join

cloudpickle.register_pickle_by_value(blocked_pairs)

ABSOLUTE = "absolute"  # compare full timestamps: a booking blocks only on its own date
WEEKLY = "weekly"      # compare clock times under the same weekday: a booking recurs every week


def bounds(start, end, mode: str):
    """The two columns that the chosen mode compares, as microseconds."""
    if mode == ABSOLUTE:
        return timefmt.epoch_micros(start), timefmt.epoch_micros(end)
    if mode == WEEKLY:
        return timefmt.clock_micros(start), timefmt.clock_micros(end)
    raise ValueError(f"unknown conflict mode {mode!r}")


def shift_windows(shifts: DataFrame, mode: str = ABSOLUTE) -> DataFrame:
    """Cleaned shifts with ``_ws``/``_we`` bounds of the chosen mode, the window identity."""
    ws, we = bounds(F.col("start_ts"), F.col("end_ts"), mode)
    return shifts.withColumn("_ws", ws).withColumn("_we", we)


def booking_intervals(bookings: DataFrame, mode: str = ABSOLUTE) -> DataFrame:
    """Distinct ``(site, room, day, start, end)`` booking intervals with their row count.

    Rows with a null day can never block and are left out here; rows with a null bound
    are dropped by the overlap join itself.
    """
    bs, be = bounds(F.col("start_ts"), F.col("end_ts"), mode)
    return (bookings
            .where(F.col("day").isNotNull())
            .select("site_id", "room", "day", bs.alias("_bs"), be.alias("_be"))
            .groupBy("site_id", "room", "day", "_bs", "_be")
            .agg(F.count(F.lit(1)).alias("_n")))


def blocked_windows(shifts: DataFrame, bookings: DataFrame, mode: str = ABSOLUTE,
                    bucket_width: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Blocked rooms per distinct shift window: ``(site_id, day, _ws, _we, room, bookings)``."""
    windows = shift_windows(shifts, mode).select("site_id", "day", "_ws", "_we").distinct()
    pairs = overlap_join(windows, booking_intervals(bookings, mode), ["site_id", "day"],
                         ("_ws", "_we"), ("_bs", "_be"), bucket_width)
    return (pairs.groupBy("site_id", "day", "_ws", "_we", "room")
            .agg(F.sum("_n").alias("bookings")))


def _rooms_meet_shifts(shifts: DataFrame, bookings: DataFrame, step, schema: str, mode: str = ABSOLUTE, shifts_per_part: int = 256,
                       listed: DataFrame | None = None) -> DataFrame:
    """Run ``step`` of :mod:`blocked_pairs` where all shifts of a site and weekday label meet its booked rooms, or those ``listed``.

    The rooms of a site and label are dealt over one group for every ``shifts_per_part`` of its shifts, so a large
    site is spread over many tasks. ``listed`` has one row per room, with its ``zone`` and ``best_priority``.
    """
    key = ["site_id", "day"]
    windows = shift_windows(shifts.where(F.col("site_id").isNotNull()), mode).select(*key, "shift_seq", "_ws", "_we")
    parts = windows.groupBy(*key).agg((F.count(F.lit(1)) / shifts_per_part).cast("int").alias("_last"))
    bounded = F.col("_bs").isNotNull() & F.col("_be").isNotNull()
    by_room = (booking_intervals(bookings, mode).groupBy(*key, "room")
               .agg(F.collect_list(F.when(bounded, F.struct("_bs", "_be", "_n"))).alias("times")))
    null = lambda kind, name: F.lit(None).cast(kind).alias(name)
    about = [null("string", "zone"), null("int", "best_priority")]
    if listed is None:
        met = join_on_parsed_keys(by_room, parts, key)
    else:
        met = join_on_parsed_keys(listed.join(parts, "site_id"), by_room, [*key, "room"], "left")
    rooms = met.select(
        *key, F.pmod(F.xxhash64("room"), F.col("_last") + 1).cast("int").alias("_part"), null("long", "shift_seq"), null("long", "_ws"),
        null("long", "_we"), "room", "times", *(about if listed is None else ["zone", "best_priority"]))
    dealt = join_on_parsed_keys(windows, parts, key).select(
        *key, F.explode(F.sequence(F.lit(0), F.col("_last"))).alias("_part"), "shift_seq", "_ws", "_we", null("string", "room"),
        null("array<struct<_bs:bigint,_be:bigint,_n:bigint>>", "times"), *about)
    group = [*key, "_part"]
    n = int(shifts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(key: Tuple[Any, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(key, batches)

    return (dealt.unionByName(rooms).repartition(n, *group).sortWithinPartitions(*group, F.col("room").asc_nulls_first())
            .groupBy(*group).applyInArrow(run, schema))


def blocked_shift_rooms(shifts: DataFrame, bookings: DataFrame, mode: str = ABSOLUTE, shifts_per_part: int = 256) -> DataFrame:
    """Every (shift, room) pair with an overlapping confirmed booking on the same day label.

    ``shifts`` are cleaned usable shifts, ``bookings`` cleaned blocking rows. ``bookings``
    in the result counts the matching booking rows.
    """
    return _rooms_meet_shifts(shifts, bookings, blocked_pairs.blocked_in_group, "site_id long, shift_seq long, room string, bookings long",
                              mode, shifts_per_part)


def blocked_ids_by_window(shifts: DataFrame, bookings: DataFrame, room_ids: DataFrame,
                          mode: str = ABSOLUTE, bucket_width: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Per distinct shift window ``(site_id, day, _ws, _we)``: ``blocked``, the ids of listed rooms.

    ``room_ids`` maps ``(site_id, room)`` to a per-site integer ``room_id``. Rooms that are
    not on the list cannot be picked, so they are dropped before the arrays are built.
    Windows with no blocked listed room are absent. A window's array is bounded by the
    site's room list, and there is one per distinct shift time, not one per shift.
    """
    return (blocked_windows(shifts, bookings, mode, bucket_width)
            .join(room_ids, ["site_id", "room"])
            .groupBy("site_id", "day", "_ws", "_we")
            .agg(F.collect_list("room_id").alias("blocked")))


def free_rooms_per_shift(shifts: DataFrame, rooms: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every usable shift with each distinct listed room of its site that nothing blocks."""
    names = rooms.groupBy("site_id", "room").agg(F.min("zone").alias("zone"), F.min("priority").alias("best_priority"))
    return _rooms_meet_shifts(shifts, bookings, blocked_pairs.free_in_group,
                              "site_id long, shift_seq long, room string, zone string, best_priority int", listed=names)


def room_day_occupancy(bookings: DataFrame) -> DataFrame:
    """Booked intervals per (site, room, weekday label), repeats kept, sorted with nulls last."""
    keyed = F.struct(F.col("start_ts").isNull().alias("a"), F.col("start_ts").alias("s"),
                     F.col("end_ts").isNull().alias("b"), F.col("end_ts").alias("e"))
    return (bookings.where(F.col("day").isNotNull())
            .groupBy("site_id", "room", "day")
            .agg(F.sort_array(F.collect_list(keyed)).alias("_k"), F.count(F.lit(1)).alias("n"))
            .select("site_id", "room", "day",
                    F.transform("_k", lambda k: F.struct(k["s"].alias("start_ts"), k["e"].alias("end_ts")))
                    .alias("intervals"),
                    "n"))


def double_booked_rooms(bookings: DataFrame) -> DataFrame:
    """Pairs of different reservations holding one room at overlapping times.

    A cleaned booking starts and ends on one date, so only reservations of the same room and date are compared. Both
    sides of the comparison are the same shuffle, and every booking is in it once.
    """
    date = F.to_date("start_ts")
    base = (bookings.where(F.col("room") != "")
            .select("site_id", "room", date.alias("_date"), "booking_ref", "start_ts", "end_ts")
            .repartition("site_id", "room", "_date").distinct())
    a, b = base.alias("a"), base.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("site_id", "room", "_date")]
    overlap = ((F.col("a.booking_ref") < F.col("b.booking_ref"))
               & F.coalesce((F.col("a.start_ts") < F.col("b.end_ts")) & (F.col("a.end_ts") > F.col("b.start_ts")), F.lit(False)))
    return (a.join(b, [*same, overlap])
            .groupBy("a.site_id", "a.room", F.col("a.booking_ref").alias("ref_a"), F.col("b.booking_ref").alias("ref_b"))
            .agg(F.min(F.greatest("a.start_ts", "b.start_ts")).alias("overlap_start")))


def overlapping_shifts_per_person(shifts: DataFrame) -> DataFrame:
    """Pairs of one worker's usable shifts in a site that overlap in time."""
    base = (shifts.where(F.col("person").isNotNull())
            .withColumn("_s", timefmt.epoch_micros(F.col("start_ts")))
            .withColumn("_e", timefmt.epoch_micros(F.col("end_ts"))))
    a = base.select("site_id", "person", F.col("shift_seq").alias("seq_a"), F.col("_s").alias("_as"),
                    F.col("_e").alias("_ae"))
    b = base.select("site_id", "person", F.col("shift_seq").alias("seq_b"), F.col("_s").alias("_bs"),
                    F.col("_e").alias("_be"))
    pairs = overlap_join(a, b, ["site_id", "person"], ("_as", "_ae"), ("_bs", "_be"),
                         extra=lambda lc, rc: lc("seq_a") < rc("seq_b"))
    return pairs.select("site_id", "person", "seq_a", "seq_b",
                        ((F.col("_as") == F.col("_bs")) & (F.col("_ae") == F.col("_be"))).alias("identical"))


def unknown_booking_locations(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Booking room tokens that match no listed room of the same site."""
    per_ref = (bookings.where(F.col("room") != "")
               .groupBy("site_id", "room", "booking_ref").agg(F.count(F.lit(1)).alias("_n")))
    listed = rooms.select("site_id", "room").distinct()
    return (per_ref.join(listed, ["site_id", "room"], "left_anti")
            .groupBy("site_id", "room")
            .agg(F.sum("_n").cast("long").alias("booking_rows"), F.count(F.lit(1)).alias("refs")))


def room_free_share(shifts: DataFrame, rooms: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per listed room: the site's usable shifts, those it is blocked in, and the share it is free.

    A room that is never free during any shift cannot be checked under the current schedule.
    """
    names = rooms.select("site_id", "room").distinct()
    per_site = shifts.groupBy("site_id").agg(F.count(F.lit(1)).alias("shifts"))
    blocked = (_rooms_meet_shifts(shifts, bookings, blocked_pairs.blocked_shifts_in_group, "site_id long, room string, blocked_shifts long")
               .groupBy("site_id", "room").agg(F.sum("blocked_shifts").alias("blocked_shifts")))
    n = F.coalesce(F.col("shifts"), F.lit(0)).cast("long")
    b = F.coalesce(F.col("blocked_shifts"), F.lit(0)).cast("long")
    return (names.join(per_site, "site_id", "left").join(blocked, ["site_id", "room"], "left")
            .select("site_id", "room", n.alias("shifts"), b.alias("blocked_shifts"),
                    F.when(n > 0, F.lit(1.0) - b / n).alias("free_share")))

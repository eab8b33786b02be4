"""Zone-constrained, time-budgeted allocation of rooms to shifts, as a Spark plan.

Everything that grows with the data runs as ordinary DataFrame operators: cleaning, the
conflict join, walk order and room ids. Only the sequential greedy step runs in Python:
each planning unit (a site, or a site and week) is hash-partitioned to one task; inside the
partition its room rows come first, then the distinct times at which each listed room is booked,
one row per room and weekday label, then its shifts in picking order.
``applyInArrow`` streams that ordered group through :mod:`roomsweep.plans.greedy`.
No shifts-by-rooms product is built: the planner looks up only the rooms that a shift walks past.

Each unit's allocation is inherently sequential (every shift's zone depends on all
earlier picks), so one unit is one task. Units run in parallel across the cluster.
"""

import functools
from dataclasses import dataclass
from typing import Any, Iterator, Tuple

import pyarrow as pa

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import timefmt
from ..operators import conflicts
from ..operators.intervals import join_on_parsed_keys
from . import greedy

cloudpickle.register_pickle_by_value(greedy)

ONE_WEEK = "one_week"  # walk a zone by priority, then list order
TWO_WEEK = "two_week"  # walk a zone by priority, building (nulls last), room, then list order

HIGH_PRIORITY = 2  # rooms with priority at or below this count toward a zone's score


def walk_order(rooms: DataFrame, order: str = ONE_WEEK) -> DataFrame:
    """Cleaned rooms with ``walk_pos``: their position in their zone's walk, from 1."""
    if order == ONE_WEEK:
        keys = [F.col("priority").asc(), F.col("room_seq").asc()]
    elif order == TWO_WEEK:
        keys = [F.col("priority").asc(), F.col("building").asc_nulls_last(), F.col("room").asc(),
                F.col("room_seq").asc()]
    else:
        raise ValueError(f"unknown walk order {order!r}")
    w = Window.partitionBy("site_id", "zone").orderBy(*keys)
    return rooms.withColumn("walk_pos", F.row_number().over(w))


def with_room_ids(rooms: DataFrame) -> DataFrame:
    """Cleaned rooms with ``room_id``: a dense per-site integer id of the room name.

    Repeated rows of one name share its id. The window is partitioned by site only, so a
    later window partitioned by (site, zone) reuses the same shuffle.
    """
    w = Window.partitionBy("site_id").orderBy("room")
    return rooms.withColumn("room_id", (F.dense_rank().over(w) - 1).cast("int"))


@dataclass
class Allocation:
    """Result of one allocation run; ``records`` holds picks, shift outcomes and zone scores."""

    records: DataFrame
    unit_cols: tuple[str, ...]

    @property
    def picks(self) -> DataFrame:
        return (self.records.where(F.col("rec") == "pick")
                .select(*self.unit_cols, "shift_seq", "pick_seq", "room_seq"))

    @property
    def shift_picks(self) -> DataFrame:
        """Picks with the person, weekday and bounds of the shift that made each.

        They come with the pick, so lines that share a ``shift_seq`` keep their own.
        """
        return (self.records.where(F.col("rec") == "pick")
                .select(*self.unit_cols, "shift_seq", "pick_seq", "room_seq", "person", "day", "shift_start", "shift_end"))

    @property
    def outcomes(self) -> DataFrame:
        return (self.records.where(F.col("rec") == "shift")
                .select(*self.unit_cols, "shift_seq", "zone", "picks", "blocked", "outcome"))

    @property
    def scores(self) -> DataFrame:
        return (self.records.where(F.col("rec") == "score")
                .select(*self.unit_cols, "shift_seq", "zone", "score", "chosen"))

    def materialize(self) -> "Allocation":
        """Checkpoint the records so several outputs reuse one run (lineage is cut)."""
        from ..session import materialize
        return Allocation(materialize(self.records), self.unit_cols)


def booked_times(windowed: DataFrame, bookings: DataFrame, ids: DataFrame, mode: str, unit_cols: tuple[str, ...]) -> DataFrame:
    """Per planning unit, listed room and weekday label: ``starts`` and ``ends`` of the times at which it is booked, sorted by start.

    Bookings of a room are sorted once and read in that order, so that only times which decide something are put into lists.
    Where dates are compared, every shift ends after it starts, and bookings that touch or overlap are one time. Clock times
    of a shift may run past midnight; there, only bookings within an earlier one are left out.
    ``windowed`` are the shifts with their bounds. Where a site has several units, each gets the bookings of its own time.
    """
    merged = mode == conflicts.ABSOLUTE
    # Timestamps are compared as they are, and turned into numbers once few are left.
    bs, be = (F.col("start_ts"), F.col("end_ts")) if merged else conflicts.bounds(F.col("start_ts"), F.col("end_ts"), mode)
    number = timefmt.epoch_micros if merged else lambda time: time
    key = ["site_id", "room", "day"]
    times = bookings.where(F.col("day").isNotNull()).select(*key, bs.alias("_bs"), be.alias("_be"))
    by_start = Window.partitionBy(*key).orderBy("_bs", "_be")
    last_end = F.max(F.when(F.col("_bs").isNotNull(), F.col("_be")))
    times = times.select("*", last_end.over(by_start.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
                         last_end.over(by_start.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_last"))
    counts = F.col("_bs").isNotNull() & F.col("_be").isNotNull()
    new = F.col("_before").isNull() | (F.col("_bs" if merged else "_be") > F.col("_before"))
    end = "_before" if merged else "_be"  # a merged time ends where the next one finds the last end
    by_room = (times.where(counts & new).select(*key, number(F.col("_bs")).alias("_bs"), number(F.col(end)).alias("_be"), "_last")
               .groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("_bs", "_be"))).alias("_times"), F.max("_last").alias("_last")))
    starts, ends = F.col("_times._bs"), F.col("_times._be")
    if merged:
        ends = F.concat(F.slice(ends, 2, F.size(ends)), F.array(number(F.col("_last"))))
    by_room = by_room.select(*key, starts.alias("starts"), ends.alias("ends"))
    if len(unit_cols) > 1:
        span = windowed.groupBy(*unit_cols, "day").agg(F.min("_ws").alias("_from"), F.max("_we").alias("_to"))
        within = F.filter(F.arrays_zip("starts", "ends"), lambda t: (t["starts"] < F.col("_to")) & (t["ends"] > F.col("_from")))
        by_room = (join_on_parsed_keys(by_room, span, ["site_id", "day"]).select(*unit_cols, "room", "day", within.alias("_times"))
                   .where(F.size("_times") > 0).select(*unit_cols, "room", "day", "_times.starts", "_times.ends"))
    return join_on_parsed_keys(by_room, ids, ["site_id", "room"]).select(*unit_cols, "room_id", "day", "starts", "ends")


def booked_times_of_sites(rooms: DataFrame, bookings: DataFrame) -> DataFrame:
    """The booked times that plans of whole sites look up, written once so that several plans of these ``rooms`` can share them."""
    from ..session import materialize
    ids = with_room_ids(rooms).select("site_id", "room", "room_id").distinct()
    return materialize(booked_times(None, bookings, ids, conflicts.ABSOLUTE, ("site_id",)))


def unit_stream(shifts: DataFrame, rooms: DataFrame, bookings: DataFrame | None, order: str, mode: str,
                unit_cols: tuple[str, ...], sets: bool = False, booked: DataFrame | None = None) -> DataFrame:
    """The rows of every planning unit in the order in which the planner reads them, each unit in one partition.

    What is blocked comes as booked times per room, or with ``sets`` as the blocked rooms of each distinct shift time.
    ``booked`` are the times of ``booked_times_of_sites``, if they are known already.
    """
    spark = shifts.sparkSession
    unit_cols = tuple(unit_cols)
    ranked = walk_order(with_room_ids(rooms), order)
    ids = ranked.select("site_id", "room", "room_id").distinct()
    extra = [c for c in unit_cols if c != "site_id"]
    if extra:
        ranked = ranked.join(shifts.select(*unit_cols).distinct(), "site_id")
    windowed = conflicts.shift_windows(shifts, mode)
    null = {"room_id": "int", "zone": "string", "priority": "int", "walk_pos": "int", "usable_min": "double",
            "blocked": "array<int>", "uses": "long", "starts": "array<long>", "ends": "array<long>", "day": "string", "_ws": "long", "_we": "long",
            "person": "string", "shift_start": "string", "shift_end": "string"}

    def rows(df, kind, seq, **given):
        cols = [F.col(c) for c in unit_cols] + [F.lit(kind).alias("kind"), seq.alias("seq")]
        cols += [given.get(c, F.lit(None).cast(t)).alias(c) for c, t in null.items()]
        return df.select(*cols)

    room_rows = rows(ranked, 0, F.col("room_seq"), room_id=F.col("room_id"), zone=F.col("zone"),
                     priority=F.col("priority"), walk_pos=F.col("walk_pos"))
    shift_rows = rows(windowed, 2, F.col("shift_seq"), usable_min=F.col("usable_min"), day=F.col("day"),
                      _ws=F.col("_ws"), _we=F.col("_we"), person=F.col("person"),
                      shift_start=timefmt.hh_mm(F.col("start_ts")), shift_end=timefmt.hh_mm(F.col("end_ts")))
    stream = room_rows.unionByName(shift_rows)
    if bookings is not None and not sets:
        first = F.lit(-2 ** 63)  # ahead of every shift
        times = booked_times(windowed, bookings, ids, mode, unit_cols) if booked is None else booked
        stream = stream.unionByName(rows(times, 1, first, room_id=F.col("room_id"), day=F.col("day"), starts=F.col("starts"), ends=F.col("ends")))
    elif bookings is not None:
        unit_windows = (windowed.groupBy(*unit_cols, "day", "_ws", "_we")
                        .agg(F.min("shift_seq").alias("first_use"), F.count(F.lit(1)).alias("uses")))
        blocked = join_on_parsed_keys(unit_windows, conflicts.blocked_ids_by_window(shifts, bookings, ids, mode),
                                      ["site_id", "day", "_ws", "_we"])
        stream = stream.unionByName(rows(blocked, 1, F.col("first_use"), blocked=F.col("blocked"), uses=F.col("uses"),
                                         day=F.col("day"), _ws=F.col("_ws"), _we=F.col("_we")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return stream.repartition(parts, *unit_cols).sortWithinPartitions(
        *unit_cols, F.least("kind", F.lit(1)), "seq", "kind", "_ws", "_we", "person", "day")


def allocate(
    shifts: DataFrame,
    rooms: DataFrame,
    bookings: DataFrame | None,
    minutes: int = 10,
    order: str = ONE_WEEK,
    threshold: int = HIGH_PRIORITY,
    mode: str = conflicts.ABSOLUTE,
    unit_cols: tuple[str, ...] = ("site_id",),
    trace: bool = False,
    short_min: float | None = None,
    booked: DataFrame | None = None,
) -> Allocation:
    """Allocate rooms to shifts per planning unit.

    ``shifts``: cleaned usable shifts, carrying any extra ``unit_cols`` beyond ``site_id``.
    ``rooms``: cleaned rooms. ``bookings``: cleaned blocking rows, or None to ignore
    conflicts. Every unit starts from the full room list of its site. Shifts pick in
    ``shift_seq`` order; each takes the best free rooms of the top-scoring zone while
    ``minutes * picks + minutes <= usable_min``. Plans of whole sites that compare dates can share
    ``booked``, the result of ``booked_times_of_sites`` for the same rooms and bookings.
    """
    if booked is not None and (mode != conflicts.ABSOLUTE or tuple(unit_cols) != ("site_id",)):
        raise ValueError("booked times can only be shared by plans of whole sites that compare dates")
    unit_cols = tuple(unit_cols)
    stream = unit_stream(shifts, rooms, bookings, order, mode, unit_cols, booked=booked)
    unit_schema = T.StructType([shifts.schema[c] for c in unit_cols])
    unit_fields = [(f.name, _arrow_type(f.dataType)) for f in unit_schema.fields]
    out_schema = T.StructType(list(unit_schema.fields) + [
        T.StructField("rec", T.StringType()), T.StructField("shift_seq", T.LongType()),
        T.StructField("pick_seq", T.IntegerType()), T.StructField("room_seq", T.LongType()),
        T.StructField("zone", T.StringType()), T.StructField("score", T.LongType()),
        T.StructField("chosen", T.BooleanType()), T.StructField("picks", T.IntegerType()),
        T.StructField("blocked", T.IntegerType()), T.StructField("outcome", T.StringType()),
        T.StructField("person", T.StringType()), T.StructField("day", T.StringType()),
        T.StructField("shift_start", T.StringType()), T.StructField("shift_end", T.StringType()),
    ])
    fn = _unit_function(unit_fields, minutes, threshold,
                        float(minutes if short_min is None else short_min), trace)
    records = stream.groupBy(*unit_cols).applyInArrow(fn, out_schema)
    return Allocation(records, unit_cols)


def _arrow_type(dt):
    return {T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string()}[type(dt)]


def _unit_function(unit_fields, minutes, threshold, short_min, trace):
    run = functools.partial(greedy.allocate_unit, unit_fields=unit_fields, minutes=minutes,
                            threshold=threshold, short_min=short_min, trace=trace)

    def allocate_group(key: Tuple[Any, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(key, batches)

    return allocate_group


def compare_settings(shifts: DataFrame, rooms: DataFrame, bookings: DataFrame, settings: list[tuple[int, int]],
                     threshold: int = HIGH_PRIORITY) -> DataFrame:
    """Totals of the one-week plan per site under each of ``settings``, pairs of minutes per room and shift buffer.

    The conflict join and the site's stream are made once for all settings. ``shifts`` are cleaned without a buffer.
    Sites without rooms and without shifts have no rows.
    """
    def compare(key: Tuple[Any, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from greedy.compare_settings(key, batches, settings, threshold)

    return (unit_stream(shifts, rooms, bookings, ONE_WEEK, conflicts.ABSOLUTE, ("site_id",)).groupBy("site_id").applyInArrow(
        compare, "site_id long, check_minutes int, buffer_minutes int, shifts_used long, rooms_checked long, urgent_checked long, "
                 "urgent_left long, idle_minutes double"))

"""Repair of a published roster after bookings changed.

Picks that still hold stay. Blocked ones are dropped, and their shift takes as many other free rooms of its zone. Spark
finds the dropped picks, the rooms nobody has, and when these are booked. Only the shifts that lost a room, a small part
of the roster, go through the sequential step, one site per group, which looks up the rooms that they walk past.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import Any, Tuple

import pyarrow as pa

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import clean, conflicts
from ..operators.intervals import join_on_parsed_keys
from ..session import materialize
from . import greedy, rosters
from .allocate import booked_times

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEPT, DROPPED, ADDED = "kept", "dropped", "added"
REPAIR_COLUMNS = ["site_id", "shift_seq", "room", "status", "person", "day", "zone", "priority"]
ADDED_SCHEMA = "site_id long, shift_seq long, room string, status string, person string, day string, zone string, priority int"


def published_bookings(bookings: DataFrame, sites: DataFrame) -> DataFrame:
    """Raw booking lines that had been exported before their site's term started."""
    starts = sites.select("site_id", F.col("term_start").cast("timestamp_ntz").alias("_start"))
    return bookings.join(starts, "site_id").where(F.col("exported_at") < F.col("_start")).drop("_start")


def _refill(key: Tuple[Any, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give the shifts of one site, in order, rooms for those they lost. The site's free rooms come first, then their booked times."""
    free, taken, booked = {}, set(), greedy.BookedTimes()
    for batch in batches:
        added = []
        for row in batch.to_pylist():
            if row["starts"] is not None:
                booked.add(row["day"], row["room"], row["starts"], row["ends"])
                continue
            if row["lost"] is None:
                free.setdefault(row["zone"], []).append((row["room"], row["priority"]))
                continue
            blocked, left = [booked.during(t["day"], t["_ws"], t["_we"]) for t in row["times"]], row["lost"]
            for room, priority in free.get(row["zone"], ()):
                if room not in taken and not any(room in b for b in blocked):
                    taken.add(room)
                    added.append({c: row[c] for c in ("site_id", "shift_seq", "person", "day", "zone")}
                                 | {"room": room, "priority": priority, "status": ADDED})
                    left -= 1
                    if not left:
                        break
        schema = pa.schema([("site_id", pa.int64()), ("shift_seq", pa.int64()), *[(c, pa.string()) for c in ("room", "status", "person", "day", "zone")],
                            ("priority", pa.int32())])
        yield pa.RecordBatch.from_pylist(added, schema)


def repair_roster(roster: DataFrame, shifts: DataFrame, rooms: DataFrame, bookings: DataFrame) -> DataFrame:
    """What becomes of each pick of ``roster`` under today's ``bookings``, and the rooms that fill the gaps.

    All inputs are cleaned; ``roster`` has the columns of the one-week roster. A pick is ``dropped`` if a booking now
    blocks its room for its shift, else ``kept``. Shifts with dropped picks are then visited by ``shift_seq``. Each adds
    at most as many rooms as it lost, in its zone's walking order: rooms that are not blocked for it and that no kept or
    earlier added pick of the site holds. A site's free rooms, their booked times and the taken names are in memory.
    """
    roster = materialize(roster.select("site_id", "shift_seq", "room", "person", "day", "zone", "priority"))
    key = ["site_id", "shift_seq", "room"]
    windows = conflicts.shift_windows(shifts).select("site_id", "shift_seq", "day", "_ws", "_we")
    picked = roster.select(*key).join(windows, ["site_id", "shift_seq"])
    overlap = F.coalesce((F.col("_bs") < F.col("_we")) & (F.col("_be") > F.col("_ws")), F.lit(False))
    blocked = (join_on_parsed_keys(picked, conflicts.booking_intervals(bookings), ["site_id", "room", "day"])
               .where(overlap).select(*key).distinct())
    judged = (roster.join(blocked.withColumn("_hit", F.lit(True)), key, "left")
              .withColumn("status", F.when(F.col("_hit"), DROPPED).otherwise(KEPT)).select(*REPAIR_COLUMNS))
    judged = materialize(judged)

    losers = (judged.where(F.col("status") == DROPPED).groupBy("site_id", "shift_seq", "zone")
              .agg(F.count(F.lit(1)).cast("int").alias("lost"), F.first("person").alias("person"), F.first("day").alias("day")))
    free = (rooms.join(judged.where(F.col("status") == KEPT), ["site_id", "room"], "left_anti")
            .join(losers, ["site_id", "zone"], "left_semi"))
    times = booked_times(windows, bookings, free.select("site_id", "room", F.col("room").alias("room_id")).distinct(), conflicts.ABSOLUTE, ("site_id",))
    lost_in = (windows.join(losers.select("site_id", "shift_seq"), ["site_id", "shift_seq"], "left_semi")
               .groupBy("site_id", "shift_seq").agg(F.collect_set(F.struct("day", "_ws", "_we")).alias("times")))
    null = {"_first": "long", "_then": "long", "shift_seq": "long", "room": "string", "zone": "string", "priority": "int", "person": "string",
            "day": "string", "lost": "int", "times": "array<struct<day:string,_ws:long,_we:long>>", "starts": "array<long>", "ends": "array<long>"}

    def rows(df, kind, **given):
        return df.select("site_id", F.lit(kind).alias("_kind"), *[F.col(given.get(c, c)).cast(t).alias(c) if given.get(c, c) in df.columns
                                                                  else F.lit(None).cast(t).alias(c) for c, t in null.items()])

    stream = (rows(free.select("site_id", "room", "zone", "priority", "room_seq"), 0, _first="priority", _then="room_seq")
              .unionByName(rows(times, 1, room="room_id"))
              .unionByName(rows(losers.join(lost_in, ["site_id", "shift_seq"]), 2, _first="shift_seq")))
    parts = int(roster.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    added = (stream.repartition(parts, "site_id").sortWithinPartitions("site_id", "_kind", "_first", "_then")
             .groupBy("site_id").applyInArrow(_refill, ADDED_SCHEMA))
    return judged.unionByName(added)


def repair_published(raw: dict[str, DataFrame]) -> DataFrame:
    """Repair the one-week roster that was published before term, for the sites in ``sites``.

    It was planned from the booking lines exported until then. Now the newest line of each reservation counts.
    """
    from ..operators.merge import newest_versions
    listed = raw["sites"].select("site_id")
    shifts = clean.clean_shifts(raw["shifts"]).join(listed, "site_id", "left_semi")
    rooms = clean.clean_rooms(raw["rooms"]).join(listed, "site_id", "left_semi")
    before = clean.clean_bookings(published_bookings(raw["bookings"], raw["sites"]))
    now = clean.clean_bookings(newest_versions(raw["bookings"]))
    return repair_roster(rosters.one_week_roster(shifts, rooms, before), shifts, rooms, now)

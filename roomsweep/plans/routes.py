"""Route sheets: the rooms of each shift in walking order."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pyarrow as pa

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.places import EARTH_RADIUS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROUTE_SCHEMA = "site_id long, shift_seq long, stop int, pick_seq int, person string, room string, building string, metres double"


def metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Distance of two ``(latitude, longitude)`` along the earth's surface."""
    half = lambda x, y: math.sin(math.radians(y - x) / 2) ** 2
    h = half(a[0], b[0]) + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * half(a[1], b[1])
    return 2 * EARTH_RADIUS * math.asin(math.sqrt(min(h, 1.0)))


def walking_order(rooms: list[dict]) -> Iterator[tuple[dict, float | None]]:
    """The rooms of one shift and the metres to each: from the first room with a place to the nearest building next."""
    rooms = sorted(rooms, key=lambda r: r["pick_seq"])
    placed = {}
    for r in rooms:
        if r["latitude"] is not None:
            placed.setdefault(r["building"], []).append(r)
    where = {building: (found[0]["latitude"], found[0]["longitude"]) for building, found in placed.items()}
    here = next(iter(placed), None)
    way = 0.0
    while placed:
        for r in placed.pop(here):
            yield r, way
            way = 0.0
        if placed:
            way, there = min((metres(where[here], where[b]), b) for b in placed)
            here = there
    yield from ((r, None) for r in rooms if r["latitude"] is None)


def _routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for shift in batch.to_pylist():
            for stop, (room, way) in enumerate(walking_order(shift["rooms"]), 1):
                rows.append((shift["site_id"], shift["shift_seq"], stop, room["pick_seq"], room["person"], room["room"], room["building"], way))
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.float64()]
        names = ["site_id", "shift_seq", "stop", "pick_seq", "person", "room", "building", "metres"]
        yield pa.record_batch([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)


def route_sheets(roster: DataFrame, places: DataFrame) -> DataFrame:
    """One row per room of ``roster`` in walking order, with the metres from the stop before.

    A route starts at the building of the shift's first pick that has a place, does all rooms of a building by
    ``pick_seq``, and goes on to the nearest building left, of equally near ones to the smaller code. Rooms without a
    place come last and have no distance. A task holds the rooms of one shift, as many as fit in its time.
    """
    rooms = roster.join(places, ["site_id", "building"], "left").groupBy("site_id", "shift_seq").agg(
        F.collect_list(F.struct("pick_seq", "person", "room", "building", "latitude", "longitude")).alias("rooms"))
    return rooms.mapInArrow(_routes, ROUTE_SCHEMA)

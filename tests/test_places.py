import math
import os
import random
from collections import defaultdict

import pytest

from roomsweep import jobs
from roomsweep.operators import clean, places
from roomsweep.plans import routes
from roomsweep.sources import tables


def metres(a, b):
    la, lo, lb, lp = map(math.radians, (*a, *b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def places_by_hand(lines):
    found = {}
    for r in sorted(lines, key=lambda r: r.building_seq):
        code = (r.building or "").strip()
        if code and r.latitude is not None and r.longitude is not None and abs(r.latitude) <= 90 and abs(r.longitude) <= 180:
            found.setdefault((r.site_id, code), (r.latitude, r.longitude))
    return found


def clusters_by_hand(found, limit):
    names = {k: k[1] for k in found}
    while True:
        before = dict(names)
        for a in found:
            for b in found:
                if a[0] == b[0] and metres(found[a], found[b]) <= limit:
                    names[a] = min(names[a], names[b])
        if names == before:
            return {(*k, v) for k, v in names.items()}


def test_clusters_match_all_pairs(spark):
    """Chains, close groups, repeated lines, bad coordinates, and sites at the date line and near a pole."""
    rng = random.Random(7)
    lines = []
    for site, lat, lon in ((1, 48.0, 11.0), (2, -16.0, 179.9999), (3, 89.99, 40.0), (4, 0.0, 0.0)):
        for n in range(60):
            lon_now = (lon + rng.uniform(0, .02) / max(math.cos(math.radians(lat)), .01) + 180) % 360 - 180
            lines.append((site * 1000 + n, site, f" B{n % 55:02} ", lat + rng.uniform(0, .008), lon_now))
    lines += [(5000 + n, 5, f"C{n}", 10 + n * .0015, 20.0) for n in range(40)]  # each 167 m from the next
    lines += [(6000, 6, "A", None, 1.0), (6001, 6, "A", 999.0, 1.0), (6002, 6, " ", 1.0, 1.0), (6003, 6, None, 1.0, 1.0),
              (6004, 6, "B", math.nan, 1.0), (6005, 6, "C", 1.0, 1.0)]
    df = spark.createDataFrame(random.Random(1).sample(lines, len(lines)), tables.BUILDINGS)
    found = places_by_hand([r for r in df.collect() if r.latitude is None or not math.isnan(r.latitude)])
    got = set(map(tuple, places.walkable_clusters(df).collect()))
    assert got == clusters_by_hand(found, places.WALK)
    assert {c for s, _, c in got if s == 5} == {"C0"}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_rooms_by_cluster(spark, data_root, size):
    folder = os.path.join(data_root, size)
    raw = tables.read_tables(spark, folder, "rooms", "buildings")
    of = {(s, b): c for s, b, c in clusters_by_hand(places_by_hand(raw["buildings"].collect()), places.WALK)}
    wanted = defaultdict(lambda: (set(), {}))
    for (s, b), c in of.items():
        wanted[s, c][0].add(b)
    for r in clean.clean_rooms(raw["rooms"]).collect():
        names = wanted[r.site_id, of.get((r.site_id, r.building))][1]
        names[r.room] = min(r.priority, names.get(r.room, 99))
    got = {(r.site_id, r.cluster): (r.buildings, r.rooms, r.urgent_rooms) for r in jobs.proximity_zone_clusters(spark, folder).collect()}
    assert got == {k: (sorted(b) if k[1] else None, len(n), sum(p <= 2 for p in n.values())) for k, (b, n) in wanted.items()}


def test_route_sheets_match_the_rule(spark, data_root):
    folder = os.path.join(data_root, "odd")
    found = places_by_hand(tables.read_table(spark, tables.table_path(folder, "buildings"), "buildings").collect())
    by_shift = defaultdict(list)
    for r in jobs.one_week_roster(spark, folder).collect():
        by_shift[r.site_id, r.shift_seq].append(r)
    wanted = []
    for (site, shift), picks in by_shift.items():
        picks.sort(key=lambda r: r.pick_seq)
        at = {r.building: found[site, r.building] for r in picks if (site, r.building) in found}
        order, here = [], next((r.building for r in picks if r.building in at), None)
        while here:
            order.append(here)
            here = min((b for b in at if b not in order), key=lambda b: (metres(at[here], at[b]), b), default=None)
        stops = [r for b in order for r in picks if r.building == b] + [r for r in picks if r.building not in at]
        for n, r in enumerate(stops, 1):
            before = stops[n - 2] if n > 1 else r
            way = round(metres(at[before.building], at[r.building]), 6) if r.building in at else None
            wanted.append((site, shift, n, r.pick_seq, r.person, r.room, r.building, way))
    got = [tuple(r)[:-1] + (None if r.metres is None else round(r.metres, 6),) for r in jobs.shift_route_sheet(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(wanted, key=repr) and any(w[-1] for w in wanted)


def test_equally_near_buildings_go_by_code():
    room = lambda n, b, lat: {"pick_seq": n, "building": b, "latitude": lat, "longitude": None if lat is None else 0.0}
    rooms = [room(1, None, None), room(2, "M", 0.0), room(3, "Z", 1.0), room(4, "B", -1.0), room(5, "M", 0.0)]
    assert [(r["pick_seq"], way and round(way)) for r, way in routes.walking_order(rooms)] == [
        (2, 0), (5, 0), (4, 111195), (3, 222390), (1, None)]

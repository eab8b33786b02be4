import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from roomsweep import jobs
from roomsweep.operators import clean, merge
from roomsweep.plans import repair
from roomsweep.sources.tables import read_tables

import bruteforce


def repaired_by_hand(published, rooms, blocked):
    """Follow the rule literally: rescan the zone for every shift that lost a room."""
    by_shift, out, held = defaultdict(list), [], defaultdict(set)
    for p in published:
        lost = p.room in blocked[p.site_id, p.shift_seq]
        out.append((p.site_id, p.shift_seq, p.room, "dropped" if lost else "kept", p.person, p.day, p.zone, p.priority))
        if lost:
            by_shift[p.site_id, p.shift_seq].append(p)
        else:
            held[p.site_id].add(p.room)
    for (site, shift), lost in sorted(by_shift.items()):
        left, first = len(lost), lost[0]
        for r in sorted((r for r in rooms if r.site_id == site and r.zone == first.zone), key=lambda r: (r.priority, r.room_seq)):
            if left and r.room not in held[site] and r.room not in blocked[site, shift]:
                held[site].add(r.room)
                left -= 1
                out.append((site, shift, r.room, "added", first.person, first.day, r.zone, r.priority))
    return out


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_repair_matches_the_rule(spark, data_root, scratch, size):
    folder = os.path.join(data_root, size)
    raw = read_tables(spark, folder, "sites", "shifts", "rooms", "bookings")
    shifts, rooms = clean.clean_shifts(raw["shifts"]).collect(), clean.clean_rooms(raw["rooms"]).collect()
    starts = {s.site_id: dt.datetime.combine(s.term_start, dt.time()) for s in raw["sites"].collect()}
    lines = raw["bookings"].collect()
    early = spark.createDataFrame([b for b in lines if b.site_id in starts and b.exported_at < starts[b.site_id]], raw["bookings"].schema)
    before = bruteforce.blocked_pairs(shifts, clean.clean_bookings(early).collect())
    now = bruteforce.blocked_pairs(shifts, clean.clean_bookings(merge.newest_versions(raw["bookings"])).collect())
    by_seq, by_room = {s.shift_seq: s for s in shifts}, {r.room_seq: r for r in rooms}
    published = spark.createDataFrame(
        [(site, shift, by_room[r].room, by_seq[shift].person, by_seq[shift].day, by_room[r].zone, by_room[r].priority)
         for site, shift, _, r in bruteforce.plan([s for s in shifts if s.site_id in starts], rooms, before)],
        "site_id long, shift_seq long, room string, person string, day string, zone string, priority int").collect()
    got = jobs.roster_repair(spark, folder, scratch)
    wanted = repaired_by_hand(published, rooms, now)
    assert sorted(map(tuple, got.select(*repair.REPAIR_COLUMNS).collect()), key=repr) == sorted(wanted, key=repr)
    assert {w[3] for w in wanted} == {"kept", "dropped", "added"}

    written = spark.read.parquet(f"{scratch}/repaired_roster")
    assert sorted(written.select(*got.columns).collect(), key=repr) == sorted(got.where("status != 'dropped'").collect(), key=repr)
    assert {d.split("=")[0] for d in os.listdir(f"{scratch}/repaired_roster") if not d.startswith((".", "_"))} == {"site_id"}


def test_nothing_changes_without_later_bookings(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    raw = read_tables(spark, folder, "sites", "shifts", "rooms", "bookings")
    raw["bookings"] = repair.published_bookings(merge.newest_versions(raw["bookings"]), raw["sites"])
    picks = repair.repair_published(raw)
    assert picks.count() > 0 and picks.where(F.col("status") != "kept").count() == 0

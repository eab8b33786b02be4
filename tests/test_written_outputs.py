import glob
import os

import pyarrow.parquet as pq
import pytest

from roomsweep import jobs
from roomsweep.operators import clean, conflicts
from roomsweep.sources import tables

ORDERS = {
    jobs.one_week_roster: ["shift_seq", "pick_seq"],
    jobs.two_week_roster: ["person", "day_label", "priority", "building", "room"],
    jobs.unchecked_after_one_week: ["rank"],
    jobs.unchecked_after_two_week: ["rank"],
    jobs.booking_quarantine: ["booking_ref"],
    jobs.shift_quarantine: ["shift_seq"],
}


@pytest.mark.parametrize("job", ORDERS, ids=lambda job: job.__name__)
def test_outputs_are_written_by_site_in_order(spark, data_root, scratch, job):
    out = f"{scratch}/{job.__name__}"
    spark.range(3).write.parquet(f"{out}/site_id=1")  # earlier output is replaced, other folders stay
    spark.range(3).write.parquet(f"{scratch}/other")
    wanted = sorted(map(tuple, job(spark, os.path.join(data_root, "sf0.01"), scratch).collect()), key=repr)
    assert wanted and not os.path.exists(f"{out}/site_id=1") and os.path.exists(f"{scratch}/other")
    rows = 0
    for folder in glob.glob(f"{out}/site_id=*"):
        files = glob.glob(f"{folder}/part*")
        assert len(files) == 1
        lines = pq.ParquetFile(files[0]).read().to_pylist()
        keys = [[(r[c] is None, r[c]) for c in ORDERS[job]] for r in lines]
        assert keys == sorted(keys)
        rows += len(lines)
    assert rows == len(wanted)


def test_an_empty_roster_keeps_its_columns(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    for name, table in tables.read_tables(spark, folder, "rooms", "shifts", "bookings").items():
        (table.limit(0) if name == "shifts" else table).write.parquet(f"{scratch}/in/{name}.parquet")
    got = jobs.one_week_roster(spark, f"{scratch}/in", scratch)
    assert got.count() == 0 and got.columns == jobs.one_week_roster(spark, folder).columns


def test_missing_column(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    raw = tables.read_tables(spark, folder, "rooms")["rooms"]
    raw.drop("zone").write.parquet(f"{scratch}/rooms.parquet")
    with pytest.raises(tables.MissingColumnsError, match="zone"):
        jobs.clean_rooms(spark, scratch)


def test_room_quarantine(spark):
    rows = [(1, 7, "A 1", "N", "1", None), (2, 7, " A 1\t", None, "high", None), (3, 7, " ", "N", "2", None), (4, 7, None, "N", "", None),
            (5, 8, "A 1", "N", None, None), (6, 7, "B 2", "", "2.9", None)]
    got = clean.room_quarantine(spark.createDataFrame(rows, tables.ROOMS)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([
        (7, 1, "repeated_name", "A 1"), (7, 2, "repeated_name", " A 1\t"), (7, 2, "null_zone", None), (7, 2, "default_priority", "high"),
        (7, 3, "no_name", " "), (7, 4, "no_name", None), (7, 4, "default_priority", ""), (8, 5, "default_priority", None)], key=repr)


def test_room_day_occupancy(spark):
    line = lambda ref, day, start, end, rooms: (ref, 1, "Confirmed", day, "2026-09-14", start, end, rooms, None, None)
    rows = [line(1, "Mon", "9:00 AM", "10:00 AM", "A 1,B 2"), line(2, "Mon", "8:00 AM", "TBA", "A 1"), line(3, "Mon", "TBA", "9:00 AM", "A 1"),
            line(4, "Mon", "9:00 AM", "10:00 AM", "A 1"), line(5, "Sat", "9:00 AM", "10:00 AM", "A 1"), line(6, "Tue", "1:00 PM", "2:00 PM", "A 1")]
    hour = lambda t: t and t.hour
    got = {(r.room, r.day): ([(hour(i.start_ts), hour(i.end_ts)) for i in r.intervals], r.n)
           for r in conflicts.room_day_occupancy(clean.clean_bookings(spark.createDataFrame(rows, tables.BOOKINGS))).collect()}
    assert got == {("A 1", "Monday"): ([(8, None), (9, 10), (9, 10), (None, 9)], 4), ("B 2", "Monday"): ([(9, 10)], 1),
                   ("A 1", "Tuesday"): ([(13, 14)], 1)}

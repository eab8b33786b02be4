import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roomsweep.operators import clean, merge
from roomsweep.plans import plan_sites, reports, rosters
from roomsweep.sources import tables
from roomsweep.sources.tables import read_tables

from fixtures import GOLDEN_BOOKINGS, GOLDEN_ROOMS, GOLDEN_SHIFTS, bookings_df, rooms_df, shifts_df


def _booking(ref, exported, status="Confirmed", start="9:00 AM"):
    return (ref, 1, status, "Mon", "2026-09-14", start, "10:00 AM", "R 1", "e", exported)


def test_merge_is_order_free_and_idempotent(spark, scratch):
    t1, t2, t3 = (dt.datetime(2026, 6, 1, h) for h in (1, 2, 3))
    lines = [_booking(1, t1), _booking(1, t2, start="8:00 AM"), _booking(1, t2, start="8:00 AM"),
             _booking(2, t1), _booking(2, t3, status="Cancelled")]
    df = lambda rows: spark.createDataFrame(rows, tables.BOOKINGS)
    a, b = f"{scratch}/a", f"{scratch}/b"
    merge.merge_bookings(spark, a, df(lines))
    merge.merge_bookings(spark, b, df(lines[3:]))
    merge.merge_bookings(spark, b, df(lines[:3]))
    merge.merge_bookings(spark, b, df(lines[:2]))
    got_a = sorted(merge.current_bookings(spark, a).collect())
    got_b = sorted(merge.current_bookings(spark, b).collect())
    assert got_a == got_b
    by_ref = {r.booking_ref: r for r in got_a}
    assert by_ref[1].start_time == "8:00 AM" and by_ref[1].versions == 2
    assert by_ref[2].status == "Cancelled" and by_ref[2].versions == 2


def test_plan_all_sites_resumes_without_duplicates(spark, scratch):
    raw = {
        "sites": spark.createDataFrame([(1, "One", None, dt.date(2025, 9, 1), dt.date(2025, 12, 1)),
                                        (2, "Two", None, dt.date(2025, 9, 1), dt.date(2025, 12, 1))], tables.SITES),
        "shifts": shifts_df(spark, GOLDEN_SHIFTS, 1).unionByName(
            shifts_df(spark, GOLDEN_SHIFTS, 2).withColumn("shift_seq", F.col("shift_seq") + 100)),
        "rooms": rooms_df(spark, GOLDEN_ROOMS, 1).unionByName(
            rooms_df(spark, GOLDEN_ROOMS, 2).withColumn("room_seq", F.col("room_seq") + 100)),
        "bookings": bookings_df(spark, GOLDEN_BOOKINGS, 1).unionByName(bookings_df(spark, GOLDEN_BOOKINGS, 2)),
    }
    out = f"{scratch}/plan"
    first = sorted(plan_sites.plan_all_sites(spark, raw, out, buckets=4, buckets_per_batch=1).collect())
    again = sorted(plan_sites.plan_all_sites(spark, raw, out, buckets=4, buckets_per_batch=1).collect())
    assert first == again
    assert [(r.site_id, r.usable_shifts, r.one_week_picks, r.two_week_picks, r.unchecked_one_week, r.rooms)
            for r in first] == [(1, 5, 5, 8, 4, 9), (2, 5, 5, 8, 4, 9)]
    assert spark.read.parquet(f"{out}/one_week_roster").count() == 10
    with pytest.raises(ValueError, match="4 buckets"):
        plan_sites.plan_all_sites(spark, raw, out, buckets=8)


def test_written_rosters_keep_their_order(spark, data_root, scratch):
    plan_sites.plan_all_sites(spark, read_tables(spark, os.path.join(data_root, "sf0.001"), "sites", "shifts", "rooms", "bookings"),
                              scratch, buckets=2)
    orders = {"one_week_roster": ["site_id", "shift_seq", "pick_seq"],
              "two_week_roster": ["site_id", "person", "day_label", "priority", "building", "room"]}
    for name, order in orders.items():
        files = glob.glob(f"{scratch}/{name}/site_bucket=*/*.parquet")
        assert files
        for file in files:
            rows = [[(v is not None, v) for v in row.values()] for row in pq.ParquetFile(file).read(order).to_pylist()]
            assert rows == sorted(rows)


def test_plan_properties_on_real_tables(spark, data_root):
    raw = read_tables(spark, os.path.join(data_root, "sf0.01"), "shifts", "rooms", "bookings")
    shifts, rooms = clean.clean_shifts(raw["shifts"]), clean.clean_rooms(raw["rooms"])
    bookings = clean.clean_bookings(raw["bookings"])
    alloc = rosters.one_week_allocation(shifts, rooms, bookings).materialize()
    roster = rosters.one_week_roster(shifts, rooms, bookings, alloc)
    # a room name is picked at most once per site
    assert roster.groupBy("site_id", "room").count().where("count > 1").count() == 0
    # one zone per shift
    assert roster.groupBy("site_id", "shift_seq").agg(F.countDistinct("zone").alias("z")).where("z > 1").count() == 0
    # picks fit the time budget
    per = roster.groupBy("site_id", "shift_seq").count().join(shifts, ["site_id", "shift_seq"])
    assert per.where(F.col("count") * 10 > F.col("usable_min")).count() == 0
    # picked and unchecked names partition the listed names
    unchecked = rosters.unchecked_rooms(rooms, alloc.picks).select("site_id", "room").distinct()
    picked = roster.select("site_id", "room").distinct()
    names = rooms.select("site_id", "room").distinct()
    assert picked.join(unchecked, ["site_id", "room"]).count() == 0
    assert picked.unionByName(unchecked).distinct().count() == names.count()
    # the two-week split never leaves week 2 ahead
    two = rosters.two_week_roster(shifts, rooms, bookings)
    bal = reports.two_week_split_balance(two)
    assert bal.where(~(F.col("week1") - F.col("week2")).isin(0, 1)).count() == 0

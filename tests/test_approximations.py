"""The approximate summaries stay within their stated error against exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from roomsweep import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_rooms_booked_per_day_within_six_percent(spark, folder):
    approx = jobs.approx_rooms_booked_per_day(spark, folder)
    exact = (jobs.clean_bookings(spark, folder)
             .where(F.col("start_ts").isNotNull() & (F.col("room") != ""))
             .groupBy("site_id", F.to_date("start_ts").alias("session_date"))
             .agg(F.countDistinct("room").alias("exact")))
    rows = approx.join(exact, ["site_id", "session_date"], "full").collect()
    assert all(r.rooms is not None and r.exact is not None for r in rows)
    close = sum(abs(r.rooms - r.exact) <= 0.06 * r.exact for r in rows)
    assert close >= 0.99 * len(rows)


def test_shift_minute_quantiles_are_actual_values_near_the_exact_rank(spark, folder):
    got = {r.site_id: r for r in jobs.approx_shift_minutes_quantiles(spark, folder).collect()}
    values = {}
    for r in jobs.clean_shifts(spark, folder).select("site_id", "usable_min").collect():
        values.setdefault(r.site_id, []).append(r.usable_min)
    for site, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[site].n == n
        for q, v in ((0.5, got[site].p50), (0.9, got[site].p90)):
            ranks = [i for i, x in enumerate(vals, start=1) if x == v]
            assert ranks, "the estimate must be an actual value"
            target = q * n
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n) + 1


def test_heavy_rooms_cover_every_room_over_one_percent(spark, folder):
    heavy = {(r.site_id, r.room): r.est_rows for r in jobs.approx_heavy_booked_rooms(spark, folder).collect()}
    rows = (jobs.clean_bookings(spark, folder).where(F.col("room") != "")
            .groupBy("site_id", "room").count().collect())
    totals = {}
    for r in rows:
        totals[r.site_id] = totals.get(r.site_id, 0) + r["count"]
    for r in rows:
        share = r["count"] / totals[r.site_id]
        if share > 0.01:
            assert abs(heavy[(r.site_id, r.room)] - r["count"]) <= 0.005 * totals[r.site_id]
        if share < 0.005:
            assert (r.site_id, r.room) not in heavy

"""No job plans a cartesian product, a nested-loop join or a single-partition exchange."""

import os

import pytest

from roomsweep import jobs

# Jobs that write durable outputs as they run, and helpers that are not jobs.
SKIP = {"Inputs", "DataFrame", "SparkSession", "read_tables", "scratch_path", "walk_order", "write_cleaned",
        "bookings_current_merge", "plan_all_sites"}
NAMES = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n)) and n not in SKIP)


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_unpartitioned_step(spark, data_root, monkeypatch, name):
    monkeypatch.setattr(jobs.outputs, "write_by_site", lambda df, *_: df)  # look at the plan of what would be written
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for step in ("CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"):
        assert step not in plan

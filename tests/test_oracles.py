"""Each SQL file beside the operators and plans states a query's result; compare it with the job."""

import datetime as dt
import glob
import os

import duckdb
import pytest

from roomsweep import jobs

HERE = os.path.dirname(os.path.abspath(__file__))
SQL_FILES = sorted(glob.glob(os.path.join(HERE, "..", "roomsweep", "operators", "*.sql"))
                   + glob.glob(os.path.join(HERE, "..", "roomsweep", "plans", "*.sql")))
TABLES = ["rooms", "shifts", "bookings", "sites", "past_rosters"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("path", SQL_FILES, ids=[os.path.basename(p)[:-4] for p in SQL_FILES])
def test_job_matches_its_sql(spark, data_root, path):
    name = os.path.basename(path)[:-4]
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    with open(path) as f:
        want = con.execute(f.read()).fetchall()
    got = getattr(jobs, name)(spark, folder)
    got_rows = [tuple(r) for r in got.collect()]
    assert _rows(got_rows) == _rows(want)

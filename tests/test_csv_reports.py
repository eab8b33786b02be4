import csv
import glob
import os
import random

import pytest

from roomsweep import jobs
from roomsweep.plans import csv_reports
from roomsweep.sources import csv_exports, csv_tables
from roomsweep.sources.tables import MissingColumnsError, read_tables

from fixtures import GOLDEN_BOOKINGS, GOLDEN_ROOMS, GOLDEN_SHIFTS, bookings_df, rooms_df, shifts_df

TEXTS = [None, "", " ", "NA", "null", '"', '""', 'a "b"', "\\", '\\"', "a,b", "a\nb", "a\rb", "a\r\nb", "\n", " x\t", "#c", "'", '"\n"', "\\N", "é", "x" * 50_000]


def test_every_text_survives(spark, scratch):
    rows = [(i, a, b) for i, (a, b) in enumerate((a, b) for a in TEXTS for b in TEXTS)]
    df = spark.createDataFrame(rows, "n int, a string, b string")
    csv_tables.export_table(df, f"{scratch}/odd", files=5)
    assert csv_tables.has_line_breaks(spark, f"{scratch}/odd")
    back = csv_tables.read_csv(spark, f"{scratch}/odd")
    assert sorted((int(r.n), r.a, r.b) for r in back.collect()) == rows


def test_files_without_line_breaks_are_read_in_splits(spark, scratch):
    shifts = [f'"Ada ""{n}""",M,2025-09-15 09:00,' for n in range(4000)]
    with open(f"{scratch}/shifts.csv", "w") as f:
        f.write("\n".join(["person,day,start,end", *shifts]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert csv_tables.read_csv(spark, f"{scratch}/shifts.csv").rdd.getNumPartitions() > 4
        lines = csv_exports.read_shift_csv(spark, f"{scratch}/shifts.csv").orderBy("shift_seq").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r.shift_seq, r.person, r.shift_end) for r in lines] == [(n + 1, f'Ada "{n}"', None) for n in range(4000)]


def from_tables(spark, folder):
    """The four reports as the planner returns them from the tables, in the columns of the files."""
    line = lambda report, r, student=None, day=None, start=None, end=None: (
        report, r.site_id, student, day, start, end, r.room, r.building, r.zone, r.priority, r.room_type)
    out = [line("one_week", r, r.person, r.day, r.shift_start, r.shift_end) for r in jobs.one_week_roster(spark, folder).collect()]
    out += [line("two_week", r, r.person, r.day_label, r.shift_start, r.shift_end) for r in jobs.two_week_roster(spark, folder).collect()]
    out += [line("unchecked_one_week", r) for r in jobs.unchecked_after_one_week(spark, folder).collect()]
    return out + [line("unchecked_two_week", r) for r in jobs.unchecked_after_two_week(spark, folder).collect()]


def test_reports_equal_those_from_tables(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    wanted = sorted(from_tables(spark, folder), key=repr)
    assert sorted(map(tuple, jobs.csv_exports_to_reports(spark, folder, scratch).collect()), key=repr) == wanted
    assert all(len(glob.glob(f"{scratch}/exports/{t}/part*")) > 1 for t in ("rooms", "shifts", "bookings"))

    # Other files, lines in another order and padded headers give the same reports.
    for name, table in read_tables(spark, folder, "rooms", "shifts", "bookings").items():
        rows = table.collect()
        mixed = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), table.schema).toDF(*[f" {c.upper()} " for c in table.columns])
        csv_tables.write_csv(mixed.coalesce(1), f"{scratch}/other/{name}")
    again = csv_reports.reports_from_csv(spark, f"{scratch}/other", f"{scratch}/reports")
    assert sorted(map(tuple, again.collect()), key=repr) == wanted

    last = lambda value: (value == "", int(value) if value.lstrip("-").isdigit() else value)
    for name, keys in (("two_week", ["Student", "Day", "Priority", "Building", "Room"]), ("unchecked_one_week", ["priority", "building", "room"])):
        for path in glob.glob(f"{scratch}/reports/{name}/part*"):
            with open(path, newline="") as f:
                lines = [(int(r.get("Site") or r["site"]), *[last(r[k]) for k in keys]) for r in csv.DictReader(f)]
            assert lines == sorted(lines)


def test_missing_column_and_empty_reports(spark, scratch):
    given = {"rooms": rooms_df(spark, GOLDEN_ROOMS), "shifts": shifts_df(spark, GOLDEN_SHIFTS), "bookings": bookings_df(spark, GOLDEN_BOOKINGS)}
    for name, table in given.items():
        csv_tables.export_table(table.limit(0) if name == "shifts" else table, f"{scratch}/in/{name}")
    reports = csv_reports.reports_from_csv(spark, f"{scratch}/in", f"{scratch}/out")
    assert {r.report for r in reports.collect()} == {"unchecked_one_week", "unchecked_two_week"}
    for name in ("one_week", "two_week"):
        text = "".join(open(p).read() for p in glob.glob(f"{scratch}/out/{name}/part*"))
        assert text == ",".join(csv_tables.ROSTER_HEADINGS) + "\n"
    csv_tables.write_csv(given["shifts"].drop("day_code"), f"{scratch}/in/shifts")
    with pytest.raises(MissingColumnsError):
        csv_reports.reports_from_csv(spark, f"{scratch}/in", f"{scratch}/never")
    assert not os.path.exists(f"{scratch}/never")

"""Ready-made jobs: each reads the raw tables of one folder and returns one result.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds ``rooms.parquet``,
``shifts.parquet``, ``bookings.parquet`` and the other raw tables. Inputs are validated before
any planning starts. Rosters, lists of unchecked rooms and quarantined lines are also written, by site, to a folder of their name in ``out_dir``.
Without it they go to a fresh folder under the session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import session
from .functions import timefmt
from .operators import bookings as booking_stats
from .operators import clean, conflicts, history, merge, places, ranking
from .plans import csv_reports, matching, plan_sites, repair, reports, rosters, routes
from .plans.allocate import TWO_WEEK, walk_order
from .session import scratch_path
from .sources import csv_tables, outputs
from .sources.tables import read_tables


class Inputs:
    """Validated raw tables of one folder and their cleaned forms, built lazily."""

    def __init__(self, spark: SparkSession, tables_dir: str, *names: str):
        self.raw = read_tables(spark, tables_dir, *names)

    @property
    def rooms(self) -> DataFrame:
        return clean.clean_rooms(self.raw["rooms"])

    @property
    def shifts(self) -> DataFrame:
        return clean.clean_shifts(self.raw["shifts"])

    @property
    def bookings(self) -> DataFrame:
        return clean.clean_bookings(self.raw["bookings"])


def _plan(spark, d):
    return Inputs(spark, d, "shifts", "rooms", "bookings")


def _published(df: DataFrame, out_dir: str | None, name: str, *order: str) -> DataFrame:
    """Write ``df`` to the folder ``name`` in ``out_dir``, in place of its earlier version, and return what was written."""
    return outputs.write_by_site(df, f"{out_dir}/{name}" if out_dir else scratch_path(df.sparkSession, name), *order)


# ---------------------------------------------------------------- cleaning

def clean_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir, "rooms").rooms


def clean_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir, "shifts").shifts


def clean_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir, "bookings").bookings


def booking_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    found = clean.booking_quarantine(Inputs(spark, tables_dir, "bookings").raw["bookings"])
    return _published(found, out_dir, "booking_quarantine", "booking_ref", "exported_at", "reason")


def shift_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    found = clean.shift_quarantine(Inputs(spark, tables_dir, "shifts").raw["shifts"])
    return _published(found, out_dir, "shift_quarantine", "shift_seq")


def room_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.room_quarantine(Inputs(spark, tables_dir, "rooms").raw["rooms"])


def write_cleaned(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the cleaned tables and, in their own folders, the quarantined lines."""
    i = Inputs(spark, tables_dir, "shifts", "rooms", "bookings")
    good, bad = clean.split_bookings(i.raw["bookings"])
    outputs = {
        "clean_bookings": good, "booking_quarantine": bad,
        "clean_shifts": i.shifts, "shift_quarantine": clean.shift_quarantine(i.raw["shifts"]),
        "clean_rooms": i.rooms, "room_quarantine": clean.room_quarantine(i.raw["rooms"]),
    }
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")


# ---------------------------------------------------------------- conflicts

def blocked_shift_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir, "shifts", "bookings")
    return conflicts.blocked_shift_rooms(i.shifts, i.bookings)


def blocked_shift_rooms_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir, "shifts", "bookings")
    return conflicts.blocked_shift_rooms(i.shifts, i.bookings, mode=conflicts.WEEKLY)


def free_rooms_per_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _plan(spark, tables_dir)
    return conflicts.free_rooms_per_shift(i.shifts, i.rooms, i.bookings)


def room_free_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _plan(spark, tables_dir)
    return conflicts.room_free_share(i.shifts, i.rooms, i.bookings)


def room_day_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conflicts.room_day_occupancy(Inputs(spark, tables_dir, "bookings").bookings)


def double_booked_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conflicts.double_booked_rooms(Inputs(spark, tables_dir, "bookings").bookings)


def overlapping_shifts_per_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conflicts.overlapping_shifts_per_person(Inputs(spark, tables_dir, "shifts").shifts)


def unknown_booking_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir, "bookings", "rooms")
    return conflicts.unknown_booking_locations(i.bookings, i.rooms)


# ---------------------------------------------------------------- booking statistics

def room_booked_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return booking_stats.room_booked_minutes(Inputs(spark, tables_dir, "bookings").bookings)


def busiest_rooms_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return booking_stats.busiest_rooms(Inputs(spark, tables_dir, "bookings").bookings, 10)


def late_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = Inputs(spark, tables_dir, "bookings").raw["bookings"]
    return booking_stats.late_bookings(clean.decode_bookings(raw))


def approx_rooms_booked_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return booking_stats.approx_rooms_booked_per_day(Inputs(spark, tables_dir, "bookings").bookings)


def approx_shift_minutes_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return booking_stats.approx_shift_minutes_quantiles(Inputs(spark, tables_dir, "shifts").shifts)


def approx_heavy_booked_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return booking_stats.heavy_booked_rooms(Inputs(spark, tables_dir, "bookings").bookings)


def bookings_current_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the whole export into a fresh current-state table and return that table."""
    raw = Inputs(spark, tables_dir, "bookings").raw["bookings"]
    table = scratch_path(spark, "bookings_current")
    merge.merge_bookings(spark, table, raw)
    return merge.current_bookings(spark, table)


# ---------------------------------------------------------------- one allocation step

def opening_zone_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.zone_scores(Inputs(spark, tables_dir, "rooms").rooms)


def opening_best_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.best_zone(ranking.zone_scores(Inputs(spark, tables_dir, "rooms").rooms))


def zone_room_order_one_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    rooms = walk_order(Inputs(spark, tables_dir, "rooms").rooms)
    return rooms.select("site_id", "zone", F.col("walk_pos").alias("position"), "room_seq", "room", "priority")


def zone_room_order_two_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    rooms = walk_order(Inputs(spark, tables_dir, "rooms").rooms, TWO_WEEK)
    return rooms.select("site_id", "zone", F.col("walk_pos").alias("position"), "room_seq", "room", "building",
                        "priority")


def shift_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.shift_capacity(Inputs(spark, tables_dir, "shifts").shifts)


def repeated_room_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.repeated_room_names(Inputs(spark, tables_dir, "rooms").rooms)


def first_shift_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _plan(spark, tables_dir)
    return ranking.first_shift_picks(i.shifts, i.rooms, i.bookings)


# ---------------------------------------------------------------- rosters

def one_week_roster(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    i = _plan(spark, tables_dir)
    return _published(rosters.one_week_roster(i.shifts, i.rooms, i.bookings), out_dir, "one_week_roster", "shift_seq", "pick_seq")


def two_week_roster(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    i = _plan(spark, tables_dir)
    return _published(rosters.two_week_roster(i.shifts, i.rooms, i.bookings), out_dir, "two_week_roster",
                      "person", "day_label", "priority", "building", "room")


def _unchecked(i: Inputs, allocation) -> DataFrame:
    return rosters.unchecked_rooms(i.rooms, allocation(i.shifts, i.rooms, i.bookings).picks)


def unchecked_after_one_week(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _published(_unchecked(_plan(spark, tables_dir), rosters.one_week_allocation), out_dir, "unchecked_after_one_week", "rank")


def unchecked_after_two_week(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _published(_unchecked(_plan(spark, tables_dir), rosters.two_week_allocation), out_dir, "unchecked_after_two_week", "rank")


def unassigned_room_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _plan(spark, tables_dir)
    picks = rosters.one_week_allocation(i.shifts, i.rooms, i.bookings).picks
    return (i.rooms.select("site_id", "room").distinct()
            .join(rosters.picked_names(picks, i.rooms), ["site_id", "room"], "left_anti"))


def remaining_room_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _plan(spark, tables_dir)
    picks = rosters.one_week_allocation(i.shifts, i.rooms, i.bookings).picks
    return rosters.remaining_rooms(i.rooms, picks).select(*clean.CLEAN_ROOM_COLUMNS)


def two_week_split_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _plan(spark, tables_dir)
    return reports.two_week_split_balance(rosters.two_week_roster(i.shifts, i.rooms, i.bookings))


def zone_scores_by_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _plan(spark, tables_dir)
    return rosters.one_week_allocation(i.shifts, i.rooms, i.bookings, trace=True).scores


def shift_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _plan(spark, tables_dir)
    return rosters.one_week_allocation(i.shifts, i.rooms, i.bookings).outcomes


def _one_week_with_unchecked(i: Inputs):
    alloc = rosters.one_week_allocation(i.shifts, i.rooms, i.bookings).materialize()
    return rosters.one_week_roster(i.shifts, i.rooms, None, alloc), rosters.unchecked_rooms(i.rooms, alloc.picks)


def coverage_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _plan(spark, tables_dir)
    roster, unchecked = _one_week_with_unchecked(i)
    return reports.coverage_by_zone(i.rooms, roster, unchecked)


def coverage_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _plan(spark, tables_dir)
    roster, unchecked = _one_week_with_unchecked(i)
    return reports.coverage_by_priority(roster, unchecked)


def worker_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _plan(spark, tables_dir)
    return reports.worker_load(i.shifts, rosters.one_week_roster(i.shifts, i.rooms, i.bookings))


def daily_plan_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _plan(spark, tables_dir)
    return reports.daily_plan_calendar(i.shifts, rosters.one_week_roster(i.shifts, i.rooms, i.bookings))


def high_priority_unchecked(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _plan(spark, tables_dir)
    return reports.high_priority_unchecked(_unchecked(i, rosters.one_week_allocation), _unchecked(i, rosters.two_week_allocation))


def hot_site_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-week roster of the site with the most cleaned booking rows, planned alone."""
    i = _plan(spark, tables_dir)
    bookings = i.bookings
    busiest = (bookings.groupBy("site_id").agg(F.count(F.lit(1)).alias("_n"))
               .orderBy(F.col("_n").desc(), F.col("site_id").asc()).limit(1).select("site_id"))
    only = lambda df: df.join(F.broadcast(busiest), "site_id", "left_semi")
    roster = rosters.one_week_roster(only(i.shifts), only(i.rooms), only(bookings))
    return roster.select("site_id", "shift_seq", "pick_seq", "person", "room", "zone", "priority")


def weekly_reset_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-week plan run separately for every ISO week of shifts, each from the full pool."""
    i = _plan(spark, tables_dir)
    shifts = i.shifts.withColumn("iso_year", timefmt.iso_year(F.col("start_ts")))
    units = ("site_id", "iso_year", "iso_week")
    alloc = rosters.one_week_allocation(shifts, i.rooms, i.bookings, unit_cols=units)
    return (rosters.pick_rows(alloc, i.rooms)
            .select("site_id", F.col("iso_year").cast("int"), F.col("iso_week").cast("int"), "shift_seq",
                    "pick_seq", "person", "day", "room", "zone", "priority"))


def weekly_match_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-week plan where a booking blocks its weekday and clock time in every week."""
    i = _plan(spark, tables_dir)
    alloc = rosters.one_week_allocation(i.shifts, i.rooms, i.bookings, mode=conflicts.WEEKLY)
    return (rosters.one_week_roster(i.shifts, i.rooms, None, alloc)
            .select("site_id", "shift_seq", "pick_seq", "person", "day", "room", "zone", "priority"))


def current_state_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-week plan blocking rooms by the newest version of each reservation only."""
    i = _plan(spark, tables_dir)
    current = clean.clean_bookings(merge.newest_versions(i.raw["bookings"]))
    return (rosters.one_week_roster(i.shifts, i.rooms, current)
            .select("site_id", "shift_seq", "pick_seq", "person", "day", "room", "zone", "priority"))


def conflict_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Picks that change when bookings are ignored."""
    i = _plan(spark, tables_dir)
    return reports.plan_difference(rosters.one_week_roster(i.shifts, i.rooms, i.bookings),
                                   rosters.one_week_roster(i.shifts, i.rooms, None))


def plan_all_sites(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   buckets_per_batch: int | None = None) -> DataFrame:
    """Plan every site into ``out_dir`` and return the per-site summary.

    A run on the folder of a stopped one goes on after the last batch of sites that it finished.
    Without a folder, the output goes to a fresh one under the checkpoint folder.
    """
    raw = read_tables(spark, tables_dir, "sites", "shifts", "rooms", "bookings")
    return plan_sites.plan_all_sites(spark, raw, out_dir or scratch_path(spark, "plan_all_sites"),
                                     buckets_per_batch=buckets_per_batch)


def optimal_coverage_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign urgent rooms to shifts such that as many as possible are checked."""
    i = _plan(spark, tables_dir)
    return matching.optimal_coverage(i.shifts, i.rooms, i.bookings)


def roster_repair(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair the roster published before term after later booking changes.

    The repaired roster, kept and added picks, is written by site. The result also lists the dropped picks.
    """
    picks = session.materialize(repair.repair_published(read_tables(spark, tables_dir, "sites", "shifts", "rooms", "bookings")))
    _published(picks.where(F.col("status") != repair.DROPPED), out_dir, "repaired_roster", "shift_seq", "room")
    return picks


def csv_exports_to_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Put the raw tables down as CSV exports, plan from these alone and write all four reports as CSV.

    ``out_dir`` then holds ``exports`` and ``reports``; it defaults to a fresh folder under the checkpoint folder.
    """
    out_dir = out_dir or scratch_path(spark, "csv-reports")
    for name, table in read_tables(spark, tables_dir, "rooms", "shifts", "bookings").items():
        csv_tables.export_table(table, f"{out_dir}/exports/{name}")
    return csv_reports.reports_from_csv(spark, f"{out_dir}/exports", f"{out_dir}/reports")


def planning_settings_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare check times of 5, 10 and 15 minutes per room, each with shift buffers of 0, 5 and 10 minutes."""
    i = Inputs(spark, tables_dir, "sites", "shifts", "rooms", "bookings")
    return reports.settings_sweep(i.raw["sites"], i.shifts, i.rooms, i.bookings)


# ---------------------------------------------------------------- places and past rosters

def proximity_zone_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of buildings within a short walk of each other, and the rooms to check in each."""
    i = Inputs(spark, tables_dir, "rooms", "buildings")
    return places.rooms_by_cluster(i.rooms, i.raw["buildings"])


def shift_route_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-week roster with each shift's rooms in walking order."""
    i = Inputs(spark, tables_dir, "shifts", "rooms", "bookings", "buildings")
    return routes.route_sheets(rosters.one_week_roster(i.shifts, i.rooms, i.bookings), places.building_places(i.raw["buildings"]))


def room_check_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each listed room was last checked, the most overdue first."""
    i = Inputs(spark, tables_dir, "rooms", "past_rosters")
    return history.room_check_history(i.rooms, i.raw["past_rosters"])

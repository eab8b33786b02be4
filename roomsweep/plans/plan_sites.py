"""Plan every site: write the one-week roster, the two-week roster and the unchecked list.

Sites are hashed into ``site_bucket`` groups. Outputs are written partitioned by bucket
with dynamic partition overwrite, and after each batch of buckets a marker table records
its finished sites. A rerun skips finished buckets and rewrites unfinished ones whole,
so a stop at any point never leaves duplicates and a second run changes nothing. The markers
note the number of buckets, and a rerun with another number is refused.
Hash buckets keep the folder count fixed however many sites there are, where one folder
per site would not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean
from ..sources import tables as src
from . import rosters
from .allocate import booked_times_of_sites

OUTPUTS = ("one_week_roster", "two_week_roster", "unchecked_one_week")
FINISHED = "_finished_sites"


def site_bucket(site_id, buckets: int):
    """Stable bucket of a site id."""
    return F.pmod(F.xxhash64(site_id), F.lit(buckets)).cast("int")


def _finished_buckets(spark: SparkSession, out_dir: str, buckets: int) -> set[int]:
    from ..operators.merge import _fs
    fs, p, _ = _fs(spark, f"{out_dir}/{FINISHED}")
    if not fs.exists(p):
        return set()
    found = spark.read.parquet(f"{out_dir}/{FINISHED}").select("site_bucket", "buckets").distinct().collect()
    if any(r.buckets != buckets for r in found):
        raise ValueError(f"{out_dir} was planned with {found[0].buckets} buckets, not {buckets}")
    return {r.site_bucket for r in found}


def plan_all_sites(spark: SparkSession, raw: dict[str, DataFrame], out_dir: str,
                   buckets: int = 64, buckets_per_batch: int | None = None) -> DataFrame:
    """Plan all sites into ``out_dir`` and return the per-site summary.

    ``raw`` holds the raw ``sites``, ``shifts``, ``rooms`` and ``bookings`` tables; all are
    validated before any work starts.
    """
    for name in ("sites", "shifts", "rooms", "bookings"):
        src.validate_columns(raw[name], name)
    b = lambda df: df.withColumn("site_bucket", site_bucket(F.col("site_id"), buckets))
    sites = b(raw["sites"].select("site_id"))
    shifts = b(clean.clean_shifts(raw["shifts"]))
    rooms = b(clean.clean_rooms(raw["rooms"]))
    bookings = clean.clean_bookings(raw["bookings"])

    done = _finished_buckets(spark, out_dir, buckets)
    todo = sorted(set(range(buckets)) - done)
    step = buckets_per_batch or len(todo) or 1
    for i in range(0, len(todo), step):
        chunk = todo[i:i + step]
        in_chunk = F.col("site_bucket").isin(chunk)
        s, r = shifts.where(in_chunk), rooms.where(in_chunk)
        bk = b(bookings).where(in_chunk).drop("site_bucket")
        booked = booked_times_of_sites(r.drop("site_bucket"), bk)
        one = rosters.one_week_allocation(s.drop("site_bucket"), r.drop("site_bucket"), bk, booked=booked).materialize()
        two = rosters.two_week_allocation(s.drop("site_bucket"), r.drop("site_bucket"), bk, booked=booked)
        outputs = {
            "one_week_roster": rosters.one_week_roster(s, r, bk, one),
            "two_week_roster": rosters.two_week_roster(s, r, bk, two),
            "unchecked_one_week": rosters.unchecked_rooms(r.drop("site_bucket"), one.picks),
        }
        order = {"one_week_roster": ["site_id", "shift_seq", "pick_seq"],
                 "two_week_roster": ["site_id", "person", "day_label", "priority", "building", "room"],
                 "unchecked_one_week": ["site_id", "rank"]}
        for name, df in outputs.items():
            # The partition column leads, or the writer would sort by it anew and lose the order.
            (b(df).repartition("site_bucket").sortWithinPartitions("site_bucket", *order[name])
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("site_bucket").parquet(f"{out_dir}/{name}"))
        sites.where(in_chunk).withColumn("buckets", F.lit(buckets)).write.mode("append").parquet(f"{out_dir}/{FINISHED}")
    return summary(spark, out_dir, sites, shifts, rooms)


def summary(spark: SparkSession, out_dir: str, sites: DataFrame, shifts: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per-site counts read back from the written outputs."""
    from ..operators.merge import _fs

    def counts(df, name):
        return df.groupBy("site_id").agg(F.count(F.lit(1)).alias(name))

    def written(name):
        # An output with no rows at all leaves no data files; it counts as zero rows.
        fs, p, _ = _fs(spark, f"{out_dir}/{name}")
        if fs.exists(p) and any(st.getPath().getName().startswith("site_bucket=") for st in fs.listStatus(p)):
            return spark.read.parquet(f"{out_dir}/{name}").select("site_id")
        return spark.createDataFrame([], "site_id long")

    parts = [
        counts(shifts, "usable_shifts"),
        counts(written("one_week_roster"), "one_week_picks"),
        counts(written("two_week_roster"), "two_week_picks"),
        counts(written("unchecked_one_week"), "unchecked_one_week"),
        rooms.groupBy("site_id").agg(F.countDistinct("room").alias("rooms")),
    ]
    out = sites.select("site_id").distinct()
    for p in parts:
        out = out.join(p, "site_id", "left")
    cols = ["usable_shifts", "one_week_picks", "two_week_picks", "unchecked_one_week", "rooms"]
    return out.select("site_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])

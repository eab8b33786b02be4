"""Where buildings stand, how far apart they are, and which of them are within a short walk of each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text
from ..session import materialize

EARTH_RADIUS = 6_371_000.0  # metres
WALK = 200.0                # metres between neighbouring buildings of a cluster


def building_places(buildings: DataFrame) -> DataFrame:
    """``site_id, building, latitude, longitude``: one place for each building code, stripped of white space.

    Lines with a blank code, a missing coordinate, or one that is no position on earth are left out. Of several lines
    of a building, the first in list order counts.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    on_earth = F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))  # false for NaN, too
    code = text.strip_space(F.col("building"))
    return (buildings.select("site_id", code.alias("building"), "building_seq", "latitude", "longitude")
            .where(on_earth & (F.col("building") != ""))
            .groupBy("site_id", "building").agg(F.min_by(F.struct("latitude", "longitude"), "building_seq").alias("place"))
            .select("site_id", "building", "place.*"))


def metres_between(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance along the earth's surface by the haversine formula."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def near_buildings(places: DataFrame, metres: float) -> DataFrame:
    """Pairs ``site_id, a, b`` of a site's buildings at most ``metres`` apart, with ``a < b``.

    Space is cut into cubes with edges of that length. Buildings are compared with those in the same and the 26
    adjoining cubes only, so the work follows how many buildings stand close together, not how many a site has.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    cell = [F.floor(x * EARTH_RADIUS / metres) for x in axes]
    here = places.select("site_id", F.col("building").alias("a"), F.col("latitude").alias("_la"), F.col("longitude").alias("_lo"), F.struct(
        *[c.alias(n) for c, n in zip(cell, "xyz")]).alias("_cell"))
    around = F.array(*[F.struct(*[(c + d).alias(n) for c, d, n in zip(cell, (i, j, k), "xyz")]) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])
    there = places.select("site_id", F.col("building").alias("b"), F.col("latitude").alias("_lb"), F.col("longitude").alias("_lp"), F.explode(around).alias("_cell"))
    close = metres_between(F.col("_la"), F.col("_lo"), F.col("_lb"), F.col("_lp")) <= metres
    return here.join(there, ["site_id", "_cell"]).where((F.col("a") < F.col("b")) & close).select("site_id", "a", "b")


def linked_groups(links: DataFrame) -> DataFrame:
    """``site_id, member, first`` for each member of ``links(site_id, a, b)``: the smallest name it is linked with.

    Each round points all neighbours of a name at the smallest of them, first from larger names, then from smaller
    ones, until nothing moves. The number of rounds follows the logarithm of a group's extent. Names of no link are absent.
    """
    key = ["site_id", "a"]
    links = materialize(links.select("site_id", F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.unionByName(links.select("site_id", F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(*key).agg(F.min("b").alias("_m")).withColumn("_m", F.least("_m", "a"))
        outward = both.join(least, key).where("b > a").select("site_id", F.col("b").alias("a"), F.col("_m").alias("b")).distinct()
        least = outward.groupBy(*key).agg(F.min("b").alias("_m"))
        inward = outward.join(least, key)
        moved = materialize(inward.select("site_id", F.when(F.col("b") == F.col("_m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                          F.col("_m").alias("b")).distinct())
        if moved.count() == links.count() and moved.exceptAll(links).isEmpty():
            break
        links = moved
    first = links.select("site_id", F.col("b").alias("member"), F.col("b").alias("first")).distinct()
    return links.select("site_id", F.col("a").alias("member"), F.col("b").alias("first")).unionByName(first)


def walkable_clusters(buildings: DataFrame, metres: float = WALK) -> DataFrame:
    """``site_id, building, cluster``: buildings joined by walks of at most ``metres`` from one to the next.

    A cluster is named by the smallest of its building codes in binary order. Buildings without a place have none.
    """
    places = materialize(building_places(buildings))
    groups = linked_groups(near_buildings(places, metres)).withColumnRenamed("member", "building")
    return (places.select("site_id", "building").join(groups, ["site_id", "building"], "left")
            .select("site_id", "building", F.coalesce("first", "building").alias("cluster")))


def rooms_by_cluster(rooms: DataFrame, buildings: DataFrame, metres: float = WALK, threshold: int = 2) -> DataFrame:
    """Each walkable cluster with its buildings and listed rooms: what a worker could cover without long ways.

    ``rooms`` and ``urgent_rooms`` count distinct names, the latter those with a row of priority ``threshold`` or less.
    Rooms whose building is unknown or has no place are counted in a row per site without a cluster.
    """
    clusters = walkable_clusters(buildings, metres)
    names = rooms.groupBy("site_id", "building", "room").agg(F.min("priority").alias("priority"))
    by_building = names.groupBy("site_id", "building").agg(
        F.count(F.lit(1)).alias("rooms"), F.count_if(F.col("priority") <= threshold).alias("urgent_rooms"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
    return (clusters.join(by_building, ["site_id", "building"], "full").groupBy("site_id", "cluster")
            .agg(F.when(F.col("cluster").isNotNull(), F.array_sort(F.collect_set("building"))).alias("buildings"), total("rooms"), total("urgent_rooms")))

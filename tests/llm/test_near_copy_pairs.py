"""Which pairs of documents are compared for near copies."""

import numpy as np

from roomsweep.llm.jaccard_join import _may_start_at


def test_similar_sets_meet_early_and_are_not_listed_again_for_later_shingles(spark):
    rng, rows = np.random.default_rng(4), []
    for case in range(60):
        x, y = (set(np.flatnonzero(rng.random(60) < share).tolist()) for share in (0.9, 0.97))
        common = sorted(x & y)
        for shingle in common:
            rows.append((case, 100 * len(common) >= 80 * len(x | y), shingle == common[0],
                         *((len(s), sum(other < shingle for other in s)) for s in (x, y))))
    pairs = spark.createDataFrame(rows, "case int, similar boolean, first boolean, x struct<n:long,place:long>, y struct<n:long,place:long>")
    found = pairs.where("similar").withColumn("listed", _may_start_at("x", "y", 80)).toPandas()
    assert found[found["first"]]["listed"].all() and len(found[found["first"]]) > 10
    assert found["listed"].mean() < 0.25

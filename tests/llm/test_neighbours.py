"""Nearest neighbours against a comparison of all pairs."""

import math
from collections import defaultdict

import numpy as np
import pytest

from roomsweep.llm import neighbours


def nearest_of_all(rows, queries, k):
    def usable(v):
        return bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)

    out = {}
    for q, a in queries:
        if q is not None and usable(a):
            near = sorted((math.sqrt(((np.array(a) - np.array(b)) ** 2).sum()), i) for i, b in rows
                          if i is not None and i != q and usable(b) and len(b) == len(a))
            out[q] = [(i, d) for d, i in near[:k]]
    return {q: found for q, found in out.items() if found}


def found_by_tree(spark, rows, queries, **settings):
    schema = "id long, v array<double>, rank string, block string"
    table, asked = (spark.createDataFrame([(i, v, "r", "b") for i, v in x], schema) for x in (rows, queries))
    got = defaultdict(list)
    for r in sorted(neighbours.nearest_neighbours(table, asked, vec_id="id", vector="v", **settings).collect()):
        assert r["rank"] == len(got[r["query_id"]]) + 1
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    return got


def test_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((20, 24))
    rows = [(i, (centres[i % 20] + rng.standard_normal(24) * .3).tolist()) for i in range(6000)]
    wanted = nearest_of_all(rows, rows[::100], 10)
    got = found_by_tree(spark, rows, rows[::100])
    exact = {q: dict(near) for q, near in wanted.items()}
    hits = [i in exact[q] for q, near in got.items() for i, _ in near]
    assert len(hits) == 600 and np.mean(hits) >= 0.9
    assert all(d == exact[q][i] for q, near in got.items() for i, d in near if i in exact[q])


def test_odd_vectors(spark):
    """Ties, equal vectors, repeated rows, other lengths and vectors that take no part."""
    same = [0.1, 0.2, 0.3]
    rows = [(i, same) for i in range(900)] + [(i, [float(i), 1.0, 0.0]) for i in range(900, 930)] + [(7, same), (7, same)]
    rows += [(2000, None), (2001, []), (2002, [0.0] * 3), (2003, [1.0, None, 2.0]), (2004, [math.nan] * 3), (2005, [math.inf, 1.0, 1.0]), (None, same)]
    rows += [(3000, [1.0, 2.0]), (3001, [1.0, 2.5]), (4000, [1.0])]
    queries = [r for r in rows if r[0] in (0, 5, 905, 2000, 2001, 2002, 2003, 2004, 2005, 3000, 4000, None)]
    assert found_by_tree(spark, rows, queries, k=12) == nearest_of_all(rows, queries, 12)


def test_no_vectors(spark):
    assert found_by_tree(spark, [], [(1, [1.0])]) == found_by_tree(spark, [(1, [1.0])], []) == {}


@pytest.mark.parametrize("degrees, probability, point", [(2, 0.95, 5.991), (8, 0.95, 15.507), (10, 0.5, 9.342)])
def test_chi_square_points(degrees, probability, point):
    assert neighbours.chi_square_point(probability, degrees) == pytest.approx(point, abs=1e-3)

"""Nearest neighbours against comparison with every vector."""

import math

import numpy as np
import pytest

from tessera.llm import nearest
from tests.helpers import data_root

SCHEMA = "vec_id long, embedding array<float>, score int, block string"


def brute_force(rows, queries, k):
    usable = [(i, np.array(v, float)) for i, v, *_ in rows
              if i is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    out = {}
    for q, x in usable:
        if q in queries:
            near = sorted((float(np.sqrt(np.square(y - x).sum())), i) for i, y in usable if i != q and len(y) == len(x))
            out[q] = near[:k]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(out[r.query_id])
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_nearly_all_neighbours_are_found(spark, sf):
    rows = spark.read.parquet(f"{data_root(sf)}/embeddings.parquet").select("vec_id", "embedding").collect()
    want = brute_force(rows, {r.vec_id for r in rows if r.vec_id is not None and r.vec_id % 100 == 0}, 10)
    got = found(nearest.nearest_embeddings(spark, data_root(sf)))
    assert got.keys() == want.keys()
    hits = sum(len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in want)
    assert hits >= 0.95 * sum(map(len, want.values()))
    exact = {(q, i): s for q in want for s, i in want[q]}
    assert all(math.isclose(s, exact[q, i], rel_tol=1e-12) for q in got for s, i in got[q] if (q, i) in exact)


def test_odd_vectors_and_equal_distances(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1, "a"), (5, [1.0, 0.0], 1, "a"), (3, [1.0, 0.0], 1, None), (4, [0.0, 1.0], 1, "a"),
            (2, [2.0, 1.0], 1, "a"), (7, None, 1, "a"), (8, [0.0, 0.0], 1, "a"), (9, [1.0, nan], 1, "a"),
            (10, [inf, 1.0], 1, "a"), (11, [None, 1.0], 1, "a"), (12, [], 1, "a"), (None, [1.0, 0.0], 1, "a"),
            (13, [1.0, 2.0, 3.0], 1, "a"), (14, [1.0, 2.0, 4.0], 1, "a"), (15, [9.0], 1, "a")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    for block_rows in (100, 2):
        got = found(nearest.nearest(vectors, vectors, 3, block_rows=block_rows))
        assert got[0] == [(0.0, 3), (0.0, 5), (math.sqrt(2), 2)]
        assert got[4] == [(math.sqrt(2), 0), (math.sqrt(2), 3), (math.sqrt(2), 5)]
        assert got[13] == [(1.0, 14)] and got.keys() == {0, 2, 3, 4, 5, 13, 14}
    assert nearest.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_many_copies_of_one_vector(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [0.5] * 8 if i % 3 == 0 else rng.normal(size=8).tolist(), 0, "") for i in range(3000)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = found(nearest.nearest(vectors, vectors.where("vec_id in (0, 3, 7, 900)"), 10, block_rows=500))
    assert [i for _, i in got[0]] == list(range(3, 31, 3)) and [i for _, i in got[3]] == [0, *range(6, 31, 3)]
    want = brute_force(spark.createDataFrame(rows, SCHEMA).collect(), {7}, 10)
    assert len(set(got[7]) & set(want[7])) >= 9

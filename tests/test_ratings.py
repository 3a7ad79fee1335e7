import tracemalloc
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.operators import recommend as rec
from tessera.plans import ratings
from tests.helpers import data_root

EXACT = ["ratings_parquet_copy", "ratings_delimited_read", "movies_jdbc_read", "sql_movie_rating_counts",
         "rating_totals", "user_movie_lists", "dense_user_index", "expand_rating_range", "user_top_rated",
         "holdout_per_user", "k_folds", "decode_genres", "genre_popularity", "user_baskets",
         "ranking_map_from_scores"]


def test_map_example(spark):
    # Both users rank movies 1,2,3,4; relevant sets {1,3} and {4}.
    ranks = spark.createDataFrame([(1, 1), (1, 3), (2, 4)], "user_id long, rank long")
    n_rel = spark.createDataFrame([(1, 2), (2, 1)], "user_id long, n_relevant long")
    ap = rec.average_precision(ranks, n_rel).agg(F.avg("ap")).first()[0]
    assert ap == pytest.approx(0.541667, abs=1e-6)


def _factors(spark, rng, n, dim, name, ties=False):
    vals = rng.normal(size=(n, dim)).round(1 if ties else 6)
    rows = [(i + 1, [float(x) for x in v]) for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, f"{name} long, features array<double>"), vals


def test_blockwise_ranks_match_brute_force(spark):
    rng = np.random.default_rng(3)
    users, u = _factors(spark, rng, 7, 3, "user_id")
    items, v = _factors(spark, rng, 40, 3, "movie_id", ties=True)
    items = items.union(spark.createDataFrame([(41, [float(x) for x in v[5]])], items.schema))  # exact tie
    v = np.vstack([v, v[5]])
    relevant = spark.createDataFrame([(1, 6), (1, 41), (2, 3), (3, 40), (7, 1), (7, 2)], "user_id long, movie_id long")
    got = {(r.user_id, r.movie_id): r.rank
           for r in rec.relevant_item_ranks(users, items, relevant, block=9).collect()}
    ids = np.arange(1, len(v) + 1)
    for (uid, mid), rank in got.items():
        s = v @ u[uid - 1]
        order = sorted(ids, key=lambda i: (-s[i - 1], i))
        assert rank == order.index(mid) + 1
    assert len(got) == 6
    top = rec.top_items(users, items, 4, block=9).collect()
    for uid in range(1, 8):
        s = v @ u[uid - 1]
        want = sorted(ids, key=lambda i: (-s[i - 1], i))[:4]
        assert [r.movie_id for r in sorted((r for r in top if r.user_id == uid), key=lambda r: r["rank"])] == want


def test_ranks_do_not_depend_on_the_blocks(spark):
    rng = np.random.default_rng(4)
    users, _ = _factors(spark, rng, 30, 3, "user_id")
    items, _ = _factors(spark, rng, 50, 3, "movie_id", ties=True)
    relevant = users.select("user_id").crossJoin(items.select("movie_id"))  # each user knows every item
    whole, cut = (sorted(map(tuple, rec.relevant_item_ranks(users, items, relevant, block=b, user_block=u).collect()))
                  for b, u in ((1000, 1000), (7, 4)))
    assert whole == cut and len(cut) == 1500
    for user in range(1, 31):
        assert sorted(r for u, _, r in cut if u == user) == list(range(1, 51))
    tops = [sorted(map(tuple, rec.top_items(users, items, 5, block=b, user_block=u).select("user_id", "rank", "movie_id").collect()))
            for b, u in ((1000, 1000), (7, 4))]
    assert tops[0] == tops[1] == sorted((u, r, i) for u, i, r in cut if r <= 5)


def test_ids_of_64_bits(spark, tmp_path):
    big = 1 << 40
    small = spark.createDataFrame([(u, i, float(1 + (u * i) % 5)) for u in range(8) for i in range(6)], "user_id long, movie_id long, rating double")
    large = small.select((F.col("user_id") + big).alias("user_id"), (F.col("movie_id") * big - 5).alias("movie_id"), "rating")
    model = rec.fit_als(large, rank=3, max_iter=5)
    model.save(f"{tmp_path}/model")
    got = rec.RatingModel.load(spark, f"{tmp_path}/model").predict(large)
    plain = rec.fit_als(small, rank=3, max_iter=5).predict(small)
    assert sorted(r.prediction for r in got.collect()) == pytest.approx(sorted(r.prediction for r in plain.collect()), abs=1e-4)
    assert {r.movie_id for r in model.item_factors.collect()} == {i * big - 5 for i in range(6)}
    assert model.predict(small).count() == 0


def test_training_error_matches_the_factors(spark):
    root = data_root("sf0.001")
    got = ratings.ratings_mse(spark, root).first()
    r = spark.read.parquet(f"{root}/ratings.parquet")
    model = rec.fit_als(r.select("user_id", "movie_id", "rating"), rank=50)
    u, v = ({x[0]: np.array(x[1]) for x in f.collect()} for f in (model.user_factors, model.item_factors))
    errors = [(x.rating - u[x.user_id] @ v[x.movie_id]) ** 2 for x in r.collect()]
    assert got.n == len(errors) and got.mse == pytest.approx(np.mean(errors), rel=1e-2, abs=1e-4)


def test_model_query_laws(spark):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    r = spark.read.parquet(f"{root}/ratings.parquet")
    var = r.agg(F.var_pop("rating")).first()[0]
    fit = ratings.ratings_als_fit_save(spark, root).first()
    assert fit.n == r.count() and fit.mse < var
    m = ratings.ratings_map(spark, root).first()
    assert 0 < m.mean_average_precision <= 1
    recs = ratings.recommend_titles(spark, root).collect()
    by_user = {}
    for row in recs:
        by_user.setdefault(row.user_id, []).append((row["rank"], row.score))
    for rows in by_user.values():
        rows.sort()
        assert [k for k, _ in rows] == list(range(1, 11))
        assert all(a[1] >= b[1] for a, b in zip(rows, rows[1:]))
    seg = ratings.factor_segments(spark, root)
    assert seg.where("cluster < 0 OR cluster > 4").count() == 0


@pytest.mark.parametrize("count", [rec._best, rec._count_better])
def test_rankings_hold_the_scores_of_one_user(count):
    n_items, n_users = 4000, 1000
    rng = np.random.default_rng(3)
    rows = [(0, 0, None, i, rng.random(2).tolist(), None) for i in range(n_items)]
    for u in range(n_users):
        rows += [(0, 0, u, None, rng.random(2).tolist(), None), (0, 0, u, 7, None, 0.5)][:1 if count is rec._best else 2]
    kinds = [("items", pa.int32()), ("users", pa.int32()), ("user", pa.int64()), ("item", pa.int64()),
             ("features", pa.list_(pa.float64())), ("score", pa.float64())]
    batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(zip(*rows), kinds)], [n for n, _ in kinds])
    more = {"k": 3} if count is rec._best else {}
    tracemalloc.start()
    found = sum(b.num_rows for b in count(iter([batch]), names=["user_id", "movie_id", "value"], **more))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == n_users * more.get("k", 1)
    assert peak < 8 * n_items * n_users / 4

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.plans import follows, wholesale
from tessera.streaming import word_counts as wc


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def test_pagerank_examples(spark):
    e = _edges(spark, [("A", "D"), ("B", "A"), ("C", "A"), ("C", "B"), ("D", "A"), ("D", "C")])
    got = {r.id: r.rank for r in graph.pagerank(e, 10, 0.85).collect()}
    assert got == pytest.approx({"A": 1.431378, "B": 0.463304, "C": 0.729495, "D": 1.375823}, abs=1e-6)
    e = _edges(spark, [("P", "Q"), ("P", "R"), ("Q", "R")])
    got = {r.id: r.rank for r in graph.pagerank_normalized(e, 20, 0.9).collect()}
    assert got == pytest.approx({"P": 0.192123, "Q": 0.278578, "R": 0.529299}, abs=1e-6)


def test_pagerank_matches_brute_force(spark, root):
    edges = set((r.src, r.dst) for r in graph.parse_edges(spark.read.parquet(f"{root}/follows.parquet")).collect())
    verts = sorted({v for e in edges for v in e})
    out = {v: [d for s, d in edges if s == v] for v in verts}
    rank = {v: 1.0 for v in verts}
    for _ in range(10):
        c = {v: 0.0 for v in verts}
        for s in verts:
            for d in out[s]:
                c[d] += rank[s] / len(out[s])
        rank = {v: 0.15 + 0.85 * c[v] for v in verts}
    got = {r.id: r.rank for r in follows.pagerank_classic(spark, root).collect()}
    assert set(got) == set(verts)
    for v in verts:
        assert got[v] == pytest.approx(rank[v], rel=1e-9, abs=1e-12)
    n = len(verts)
    rank = {v: 1.0 / n for v in verts}
    for _ in range(20):
        sink = sum(rank[v] for v in verts if not out[v])
        c = {v: 0.0 for v in verts}
        for s in verts:
            for d in out[s]:
                c[d] += rank[s] / len(out[s])
        rank = {v: 0.1 / n + 0.9 * (sink / n + c[v]) for v in verts}
    got = {r.id: r.rank for r in follows.pagerank_normalized(spark, root).collect()}
    assert sum(got.values()) == pytest.approx(1.0)
    for v in verts:
        assert got[v] == pytest.approx(rank[v], rel=1e-9, abs=1e-12)


def test_older_followers_example(spark):
    # Edges 3->1, 3->1, 2->1, 1->2 with attribute = id.
    lines = spark.createDataFrame([("3 1",), ("3\t1",), (" 2  1 ",), ("1 2",)], "line string")
    e = graph.numeric_edges(lines)
    got = graph.aggregate_neighbors(e, F.col("src"), F.col("dst"), lambda a, b: a > b).collect()
    assert [(r.id, r.n, r.mean_attr) for r in got] == [(1, 3, pytest.approx(8 / 3))]


def test_dear_centres_give_way_to_the_first_points(spark):
    points = spark.createDataFrame([("f", i, [float(x), 0.0]) for i, x in enumerate([0, 10, 1, 11])], "file_name string, line_no long, values array<double>")
    assert wholesale.cheaper_centres(points, [[100.0, 0.0], [200.0, 0.0]], 30) == [[0.5, 0.0], [10.5, 0.0]]
    good = [[0.4, 0.0], [10.4, 0.0]]
    assert wholesale.cheaper_centres(points, good, 30) == good


def test_kmeans_laws(spark, root):
    pts = wholesale.full_points(spark, root)
    X = np.array([r["values"] for r in pts.orderBy("file_name", "line_no").collect()])
    km = wholesale.wholesale_kmeans(spark, root).collect()
    assert len(km) == len(X)
    first8 = X[:8]
    base = sum(min(((x - c) ** 2).sum() for c in first8) for x in X)
    assert sum(r.cost for r in km) <= base * (1 + 1e-9)
    bis = wholesale.bisecting_kmeans(spark, root).collect()
    assert sum(r.size for r in bis) == len(X)
    centres = np.array([r.coords for r in sorted(bis, key=lambda r: r.cluster)])
    cost = sum(min(((x - c) ** 2).sum() for c in centres) for x in X)
    assert bis[0].cost >= cost * (1 - 1e-9)  # any assignment costs at least the nearest-centre one


def test_lloyd_matches_numpy(spark, root):
    pts = wholesale.full_points(spark, root).orderBy("file_name", "line_no").collect()
    X = np.array([r["values"] for r in pts])
    C = X[:8].copy()
    counts = None
    for _ in range(100):
        d = ((X[:, None, :] - C[None, :, :]) ** 2).sum(-1)
        a = d.argmin(1)
        new = C.copy()
        counts = np.bincount(a, minlength=8)
        for k in range(8):
            if counts[k]:
                new[k] = X[a == k].mean(0)
        moved = ((new - C) ** 2).sum()
        C = new
        if moved <= 0.001:
            break
    got = sorted(wholesale.refine_centers_lloyd(spark, root).collect(), key=lambda r: r.center)
    assert np.allclose([r.coords for r in got], C, rtol=1e-9)
    assert [r.n_points for r in got] == list(counts)


def test_stream_restarts_without_repeating_batches(spark, root, tmp_path):
    feed = spark.read.parquet(f"{root}/feed_lines.parquet")
    names = sorted(r[0] for r in feed.select("file_name").distinct().collect())
    first, rest = names[: len(names) // 2], names[len(names) // 2:]
    work = str(tmp_path)
    wc.land_feed(feed.where(F.col("file_name").isin(first)), f"{work}/landing")
    wc.file_word_counts_stream(spark, f"{work}/landing", f"{work}/sink", f"{work}/ckpt").awaitTermination()
    wc.land_feed(feed.where(F.col("file_name").isin(rest)), f"{work}/landing")   # more files arrive
    wc.file_word_counts_stream(spark, f"{work}/landing", f"{work}/sink", f"{work}/ckpt").awaitTermination()
    out = wc.read_sink(spark, f"{work}/sink")
    per_batch = out.groupBy("batch_id").agg(F.countDistinct("file_name").alias("files")).collect()
    assert len(per_batch) == len(names) and all(r.files == 1 for r in per_batch)
    assert out.select("file_name").distinct().count() == len(names)
    want = wc.word_counts(feed, ["file_name"])
    got = out.groupBy("file_name", "word").agg(F.sum("n").alias("n"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

"""Chi-square over many values, text layouts of points, and PageRank with the edges of a vertex in parts."""

import numpy as np
import pytest

from tessera.operators import graph
from tessera.plans import pages
from tessera.sources import files


def test_selected_features_match_the_library(spark, root):
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import ChiSquareTest

    pts = pages.points_from(spark.read.parquet(f"{root}/page_rows.parquet"))
    binned = pts.selectExpr("double(label) label", "transform(features, x -> double(floor(x / 16))) b")
    want = ChiSquareTest.test(binned.withColumn("b", array_to_vector("b")), "b", "label").first()
    got = pages.page_chi2_select(spark, root).orderBy("pos").collect()
    assert [r.statistic for r in got] == pytest.approx(list(want.statistics), abs=1e-8)
    assert [r.dof for r in got] == want.degreesOfFreedom and [r.p_value for r in got] == pytest.approx(list(want.pValues), abs=1e-8)
    assert sorted(r["rank"] for r in got) == list(range(1, 23)) and all(r.selected for r in got)


def test_point_layouts(spark, root, tmp_path):
    points = [(r.label, r.features) for r in pages.points_from(spark.read.parquet(f"{root}/page_rows.parquet")).collect()]
    got = pages.point_text_layouts(spark, root).collect()
    shown = {"comma": lambda y, x: (y, x), "signed": lambda y, x: (2 * y - 1, x[:10]), "plain": lambda y, x: (None, x)}
    for layout, show in shown.items():
        assert sorted(((r.label, r.features) for r in got if r.layout == layout), key=str) == sorted(
            ((None if a is None else float(a), b) for a, b in (show(*p) for p in points)), key=str)
    spark.createDataFrame([("-1   2.5 -3e5  7",), ("1 0 1",)], "value string").write.text(f"{tmp_path}/signed")
    assert {(r.label, *r.features) for r in files.read_points(spark, f"{tmp_path}/signed", "signed", 2).collect()} == {(-1, 2.5, -3e5), (1, 0, 1)}


def test_ranks_with_half_of_all_edges_at_one_vertex(spark):
    edges = [("hub", f"v{i}") for i in range(300)] + [(f"v{i}", f"v{(i * 7) % 300}") for i in range(280)] + [("v1", "hub")] * 2
    edges = spark.createDataFrame(edges, "src string, dst string")
    for rank in (graph.pagerank, graph.pagerank_normalized):
        whole, parts = ({r.id: r["rank"] for r in rank(edges, 4, part_size=size).collect()} for size in (10_000, 10))
        assert whole.keys() == parts.keys() and len(parts) == 301
        assert all(parts[v] == pytest.approx(whole[v], rel=1e-12) for v in whole)
    weighted, of_vertex = graph._weighted_edges(edges, 10)
    assert {r.src: r.parts for r in of_vertex.collect()}["hub"] == 30
    assert weighted.where("src = 'hub'").select("part").distinct().count() == 30

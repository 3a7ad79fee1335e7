"""Wholesale spend jobs: header-named CSV reads, numeric point reads, and
k-means, Lloyd refinement from given centres, and bisecting k-means.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import broadcast_if_small
from tessera.session import table

COLUMNS = ["Channel", "Region", "Fresh", "Dairy", "Grocery", "Frozen", "Household", "Deli"]
HEADER_MARK = "Channel"
DIM = 8


def _lines(spark, root):
    return table(spark, root, "wholesale").select("file_name", "line_no", "line")


def wholesale_csv_read(spark: SparkSession, root: str) -> DataFrame:
    """Rows of header-named CSV files, every value kept as written text.

    Each file's first line names its columns, so a file with its own column
    order still maps each cell to the right name.
    """
    lines = _lines(spark, root)
    headers = (lines.groupBy("file_name").agg(F.min_by("line", "line_no").alias("h"), F.min("line_no").alias("h_no"))
               .select("file_name", "h_no", F.transform(F.split("h", ",", -1), lambda c: F.trim(c)).alias("names")))
    cells = F.split(F.col("line"), ",", -1)
    data = (lines.where(~F.col("line").contains(HEADER_MARK)).withColumn("cells", cells)
            .where(F.size("cells") == DIM))
    joined = data.join(broadcast_if_small(headers), "file_name").where(F.col("line_no") != F.col("h_no"))
    def cell(name):
        pos = F.array_position("names", name).cast("int")
        return F.when(pos > 0, F.try_element_at(F.col("cells"), pos)).alias(name)

    out = [cell(name) for name in COLUMNS]
    return joined.select("file_name", "line_no", *out)


def point_values(line: Column) -> Column:
    """Cells split on ',', trimmed, blanks dropped, parsed as doubles in order; NULL where a cell is no number."""
    cells = F.filter(F.transform(F.split(line, ",", -1), lambda c: F.trim(c)), lambda c: c != "")
    return F.transform(cells, lambda c: c.try_cast("double"))


def wholesale_points_read(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root).where(~F.col("line").contains(HEADER_MARK))
    return lines.select("file_name", "line_no", point_values(F.col("line")).alias("values"))


def full_points(spark: SparkSession, root: str) -> DataFrame:
    """Data lines with all eight values."""
    return wholesale_points_read(spark, root).where(
        (F.size("values") == DIM) & F.forall("values", lambda v: v.isNotNull()))


def squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def _centres_literal(centres) -> Column:
    return F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])


def nearest_centre(values: Column, centres) -> Column:
    """Struct (d, idx) of the nearest centre by squared distance; ties to the lowest index."""
    dists = F.transform(_centres_literal(centres), lambda c, i: F.struct(squared_distance(values, c).alias("d"),
                                                                         i.alias("idx")))
    return F.array_min(dists)


def total_costs(points: DataFrame, *choices) -> list[float]:
    """Summed squared distance of all points to their nearest centre, for each choice of centres, in one pass."""
    row = points.agg(*[F.coalesce(F.sum(nearest_centre(F.col("values"), c)["d"]), F.lit(0.0)) for c in choices]).first()
    return list(row)


def first_points(points: DataFrame, k: int) -> list[list[float]]:
    """The ``k`` points that come first by file and line."""
    return [list(r["values"]) for r in points.orderBy("file_name", "line_no").limit(k).select("values").collect()]


def cheaper_centres(points: DataFrame, centres: list[list[float]], iters: int) -> list[list[float]]:
    """``centres``, unless the first points as centres cost less; then those, refined, as refining never adds cost."""
    start = first_points(points, len(centres))
    cost, start_cost = total_costs(points, centres, start)
    return centres if cost <= start_cost else refine_centres(points, start, max_iter=iters)[0]


def wholesale_kmeans(spark: SparkSession, root: str, k: int = 8, iters: int = 30, seed: int = 1) -> DataFrame:
    """Cluster and squared distance of every customer; in all never dearer than the first ``k`` customers as centres."""
    pts = full_points(spark, root)
    vec = pts.withColumn("v", array_to_vector("values"))
    model = KMeans(k=k, maxIter=iters, seed=seed, featuresCol="v", predictionCol="cluster").fit(vec)
    centres = cheaper_centres(pts, [list(map(float, c)) for c in model.clusterCenters()], iters)
    near = nearest_centre(F.col("values"), centres)
    return pts.select("file_name", "line_no", near["idx"].cast("int").alias("cluster"), near["d"].alias("cost"))


def refine_centres(points: DataFrame, centres: list[list[float]], tol: float = 0.001, max_iter: int = 100):
    """Lloyd steps from ``centres`` until the summed squared movement is at most ``tol``.

    Each step is one grouped aggregation over the points; an empty cluster
    keeps its centre. Returns final centres, per-centre counts of the last
    assignment, and the number of steps.
    """
    pts = points.select("values").persist()
    k = len(centres)
    counts = [0] * k
    steps = 0
    try:
        for steps in range(1, max_iter + 1):
            near = nearest_centre(F.col("values"), centres)
            rows = (pts.select(near["idx"].alias("c"), "values").groupBy("c")
                    .agg(F.count(F.lit(1)).alias("n"),
                         *[F.avg(F.col("values")[j]).alias(f"m{j}") for j in range(len(centres[0]))])
                    .collect())
            new = [list(c) for c in centres]
            counts = [0] * k
            for r in rows:
                new[r.c] = [r[f"m{j}"] for j in range(len(centres[0]))]
                counts[r.c] = r.n
            moved = float(sum(np.sum((np.array(a) - np.array(b)) ** 2) for a, b in zip(new, centres)))
            centres = new
            if moved <= tol:
                break
    finally:
        pts.unpersist()
    return centres, counts, steps


def refine_centers_lloyd(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Lloyd refinement starting from the points of the k smallest (file_name, line_no)."""
    pts = full_points(spark, root)
    centres, counts, _ = refine_centres(pts, first_points(pts, k))
    rows = [(i, [float(x) for x in c], int(n)) for i, (c, n) in enumerate(zip(centres, counts))]
    return spark.createDataFrame(rows, "center int, coords array<double>, n_points bigint")


def bisecting_kmeans(spark: SparkSession, root: str, k: int = 6, seed: int = 1) -> DataFrame:
    """Top-down bisecting k-means: centres, sizes and the total squared distance of every
    point to the centre the model assigns it (computed from the assignments in one pass).
    """
    pts = full_points(spark, root).withColumn("v", array_to_vector("values"))
    model = BisectingKMeans(k=k, seed=seed, featuresCol="v", predictionCol="cluster").fit(pts)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = model.transform(pts).select(
        "cluster", squared_distance(F.col("values"), F.element_at(_centres_literal(centres), F.col("cluster") + 1))
        .alias("d"))
    per = {r.cluster: (r.size, r.d) for r in assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.sum("d").alias("d")).collect()}
    cost = float(sum(d for _, d in per.values()))
    rows = [(i, c, int(per.get(i, (0, 0.0))[0]), cost) for i, c in enumerate(centres)]
    return spark.createDataFrame(rows, "cluster int, coords array<double>, size bigint, cost double")

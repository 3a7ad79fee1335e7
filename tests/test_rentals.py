import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import rentals
from tessera.plans.reference_sql import reference_sql
from tests.helpers import assert_same_rows, duck

EXACT = ["rentals_one_hot", "rentals_baseline_metrics", "rentals_correlations", "temp_count_correlation",
         "merged_schema_read"]


@pytest.mark.parametrize("name", EXACT)
@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_rental_queries_match_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    _, want = duck(root, reference_sql(name))
    assert_same_rows(getattr(rentals, name)(spark, root), want)


def _pav(x, y):
    """Pool-adjacent-violators over points grouped by x (brute-force reference)."""
    xs = sorted(set(x))
    blocks = [[np.mean([b for a, b in zip(x, y) if a == v]), sum(1 for a in x if a == v), [v]] for v in xs]
    i = 0
    while i < len(blocks) - 1:
        if blocks[i][0] > blocks[i + 1][0]:
            m0, n0, v0 = blocks[i]
            m1, n1, v1 = blocks.pop(i + 1)
            blocks[i] = [(m0 * n0 + m1 * n1) / (n0 + n1), n0 + n1, v0 + v1]
            i = max(i - 1, 0)
        else:
            i += 1
    return {v: b[0] for b in blocks for v in b[2]}


def test_isotonic_matches_pav(spark, root):
    pts = spark.read.parquet(f"{root}/rentals.parquet").select("temp", "cnt").collect()
    want = _pav([r.temp for r in pts], [float(r.cnt) for r in pts])
    got = {r.temp: r.fitted for r in rentals.rentals_isotonic(spark, root).collect()}
    assert set(got) == set(want)
    for t in want:
        assert got[t] == pytest.approx(want[t], rel=1e-9)
    fitted = [got[t] for t in sorted(got)]
    assert all(a <= b + 1e-12 for a, b in zip(fitted, fitted[1:]))


def test_isotonic_interpolates_and_clamps(spark, tmp_path):
    # (x, y) = (1, 1), (2, 3), (3, 2), (4, 4): fit 1, 2.5, 2.5, 4.
    from pyspark.ml.regression import IsotonicRegression
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (4.0, 4.0)], "x double, y double")
    model = IsotonicRegression(featuresCol="x", labelCol="y").fit(df)
    q = spark.createDataFrame([(v,) for v in (0.0, 2.0, 3.0, 3.5, 9.0)], "x double")
    got = [r.prediction for r in model.transform(q).orderBy("x").collect()]
    assert got == pytest.approx([1.0, 2.5, 2.5, 3.25, 4.0])


def test_split_is_stable_and_sized(spark):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    a = rentals.rentals_train_test_split(spark, root)
    b = rentals.rentals_train_test_split(spark, root).repartition(7)
    diff = a.exceptAll(b).count() + b.exceptAll(a).count()
    assert diff == 0
    share = a.agg(F.avg((F.col("set") == "test").cast("double"))).first()[0]
    assert abs(share - 0.3) <= 0.02
    assert a.groupBy("instant").agg(F.countDistinct("set").alias("k")).where("k > 1").count() == 0


def test_regression_laws(spark, root):
    tree = {r.split: r for r in rentals.rentals_tree_regression(spark, root).collect()}
    test_sd = (spark.read.parquet(f"{root}/rentals.parquet")
               .join(rentals.rentals_train_test_split(spark, root).where("set = 'test'").distinct(), "instant")
               .agg(F.stddev_pop("cnt")).first()[0])
    assert tree["test"].rmse < test_sd
    pca = {r.variant: r.mse for r in rentals.rentals_pca_compare(spark, root).collect()}
    assert set(pca) == {"raw", "pca"} and all(np.isfinite(v) and v >= 0 for v in pca.values())
    sweeps = [r.rmse for r in rentals.station_hour_factorize(spark, root).orderBy("sweep").collect()]
    assert len(sweeps) == 5 and all(np.isfinite(sweeps))
    lr = rentals.rentals_linear_regression(spark, root).first()
    assert lr.steps <= 10 and lr.mse > 0

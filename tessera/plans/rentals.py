"""Hourly bike-rental jobs: one-hot features, regression by gradient steps and
trees, baselines and error metrics, correlations, isotonic fits, PCA, splits,
schema-merging reads and a system-by-hour factorisation.
"""

from __future__ import annotations

import itertools

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, IsotonicRegression, IsotonicRegressionModel, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import evaluate as ev
from tessera.operators import recommend as rec
from tessera.operators import vectors as vec
from tessera.operators.gd import GDConfig, margin, run_gd
from tessera.operators.relational import broadcast_if_small
from tessera.operators.splits import hash_split, split_label
from tessera.session import fresh_dir, table

CATEGORICAL = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit"]
NUMERIC = ["temp", "atemp", "hum", "windspeed"]
CORR_COLUMNS = ["temp", "atemp", "hum", "windspeed", "casual", "registered", "cnt"]
SPLIT_SEED = 11


def _rentals(spark, root):
    return table(spark, root, "rentals")


def category_levels(df: DataFrame, cols: list[str]) -> dict[str, list]:
    """Distinct values of each categorical column, ascending (one small aggregate row)."""
    row = df.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in cols]).first()
    return {c: list(row[c] or []) for c in cols}


def one_hot_features(df: DataFrame, levels: dict[str, list]) -> F.Column:
    blocks = [vec.one_hot_block(F.col(c), levels[c]) for c in CATEGORICAL]
    numeric = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC])
    return F.concat(*blocks, numeric)


def _one_hot(spark, root) -> tuple[DataFrame, int]:
    r = _rentals(spark, root)
    levels = category_levels(r, CATEGORICAL)
    d = sum(len(v) for v in levels.values()) + len(NUMERIC)
    return r.select("instant", one_hot_features(r, levels).alias("features"),
                    F.col("cnt").cast("double").alias("label")), d


def rentals_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Full one-hot blocks of the eight categorical columns, then four weather numbers."""
    return _one_hot(spark, root)[0]


def rentals_linear_regression(spark: SparkSession, root: str, iters: int = 10, step: float = 0.5) -> DataFrame:
    """Least squares by full-batch gradient steps on one-hot features, with error metrics."""
    pts, d = _one_hot(spark, root)
    res = run_gd(pts, "features", "label", d, [GDConfig("squared", iters, step)])[0]
    scored = pts.select("label", margin("features", res.weights).alias("prediction"))
    m = ev.regression_metrics(scored)
    return m.select(F.lit(res.steps).cast("int").alias("steps"), "mse", "rmse", "mae", "r2", "explained_variance",
                    "msle", "rmsle", "invalid")


def _tree_points(df: DataFrame) -> DataFrame:
    feats = F.array(*[F.col(c).cast("double") for c in CATEGORICAL],
                    *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC])
    return df.select("instant", array_to_vector(feats).alias("v"), F.col("cnt").cast("double").alias("label"))


def rentals_tree_regression(spark: SparkSession, root: str, depth: int = 5, bins: int = 32) -> DataFrame:
    """Variance-impurity tree on category codes and weather; squared and log errors per split."""
    r = _rentals(spark, root)
    train, test = hash_split(r, "instant", 0.7, SPLIT_SEED)
    model = DecisionTreeRegressor(featuresCol="v", labelCol="label", maxDepth=depth, maxBins=bins,
                                  impurity="variance").fit(_tree_points(train))
    out = None
    for name, part_df in (("train", train), ("test", test)):
        m = ev.regression_metrics(model.transform(_tree_points(part_df)))
        m = m.select(F.lit(name).alias("split"), F.col("n").cast("long"), "mse", "rmse", "mae", "msle", "rmsle")
        out = m if out is None else out.unionByName(m)
    return out


def rentals_baseline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of predicting the mean count of the row's (hour, working day)."""
    r = _rentals(spark, root).select("hr", "workingday", F.col("cnt").cast("double").alias("label"))
    means = broadcast_if_small(r.groupBy("hr", "workingday").agg(F.avg("label").alias("prediction")))
    m = ev.regression_metrics(r.join(means, ["hr", "workingday"]))
    return m.select("mse", "rmse", "mae", "r2", "explained_variance", "msle", "rmsle")


def pearson(x: str, y: str) -> F.Column:
    """Pearson r; NULL when either column is constant or there are under two rows."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def rentals_correlations(spark: SparkSession, root: str) -> DataFrame:
    r = _rentals(spark, root).select(*CORR_COLUMNS).dropna()
    pairs = list(itertools.combinations(CORR_COLUMNS, 2))
    one = r.agg(*[pearson(a, b).alias(f"{a}__{b}") for a, b in pairs])
    stacked = F.array(*[F.struct(F.lit(a).alias("col_i"), F.lit(b).alias("col_j"), F.col(f"{a}__{b}").alias("r"))
                        for a, b in pairs])
    return one.select(F.explode(stacked).alias("p")).select("p.*")


def temp_count_correlation(spark: SparkSession, root: str) -> DataFrame:
    r = _rentals(spark, root)
    return r.groupBy("system_id").agg(F.count(F.lit(1)).alias("n"), pearson("temp", "cnt").alias("r"))


def fit_isotonic(rows: DataFrame):
    """Non-decreasing least-squares fit of cnt on temp, from the mean and number of rows of each temperature."""
    means = rows.groupBy(F.col("temp").cast("double").alias("x")).agg(F.avg("cnt").alias("y"), F.count("*").cast("double").alias("weight"))
    return IsotonicRegression(featuresCol="x", labelCol="y", weightCol="weight").fit(means)


def rentals_isotonic(spark: SparkSession, root: str) -> DataFrame:
    """Non-decreasing least-squares fit of count on temperature, one value per distinct temperature."""
    r = _rentals(spark, root)
    temps = r.select(F.col("temp").cast("double").alias("x")).distinct()
    return fit_isotonic(r).transform(temps).select(F.col("x").alias("temp"), F.col("prediction").alias("fitted"))


def isotonic_predict(spark: SparkSession, root: str, temps: list[float]) -> DataFrame:
    """Predictions of the fitted curve at chosen temperatures (interpolated inside, clamped outside)."""
    q = spark.createDataFrame([(float(t),) for t in temps], "x double")
    return fit_isotonic(_rentals(spark, root)).transform(q).select(F.col("x").alias("temp"), F.col("prediction"))


def rentals_isotonic_holdout(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Error of the isotonic fit on held-out rows, scored with the saved and reloaded model.

    Rows whose instant ends in 0 to 5 teach, the others test. Without either there is no error.
    """
    r = _rentals(spark, root).select("temp", "cnt", (F.pmod("instant", F.lit(10)) < 6).alias("train"))
    n_train, n_test = r.agg(F.count_if("train"), F.count_if(~F.col("train"))).first()
    if not n_train or not n_test:
        return spark.createDataFrame([(n_train, n_test, None)], "n_train long, n_test long, mse double")
    model_dir = model_dir or fresh_dir(spark, "isotonic")
    fit_isotonic(r.where("train")).save(model_dir)
    scored = IsotonicRegressionModel.load(model_dir).transform(r.where("NOT train").withColumn("x", F.col("temp").cast("double")))
    return scored.agg(F.lit(n_train).cast("long").alias("n_train"), F.lit(n_test).cast("long").alias("n_test"),
                      F.avg(F.pow(F.col("cnt") - F.col("prediction"), 2)).alias("mse"))


def rentals_pca_compare(spark: SparkSession, root: str) -> DataFrame:
    """Test error of linear regression on raw one-hot features and on their top-half PCA projection."""
    pts, d = _one_hot(spark, root)
    train, test = hash_split(pts, "instant", 0.6, SPLIT_SEED)
    comps, _ = vec.principal_components(vec.covariance_matrix(train, "features", d), d // 2)
    load = [list(map(float, v)) for _, v in comps]

    def project(df):
        return df.withColumn("pca", vec.project(F.col("features"), load))

    rows = []
    for variant, col, tr, te in (("raw", "features", train, test), ("pca", "pca", project(train), project(test))):
        # Normal equations: one distributed pass for the d x d statistics; the tiny ridge keeps the
        # full one-hot blocks (which sum to one) solvable.
        lr = LinearRegression(featuresCol="v", labelCol="label", solver="normal", regParam=1e-6,
                              elasticNetParam=0.0)
        model = lr.fit(tr.withColumn("v", array_to_vector(col)))
        pred = model.transform(te.withColumn("v", array_to_vector(col)))
        rows.append((variant, pred.agg(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).first()[0]))
    return spark.createDataFrame(rows, "variant string, mse double")


def rentals_train_test_split(spark: SparkSession, root: str, test_share: float = 0.3,
                             seed: int = SPLIT_SEED) -> DataFrame:
    """train/test by a hash of (seed, instant): repeatable, and repeats of a record go together."""
    r = _rentals(spark, root)
    return r.select("instant", split_label("instant", 1.0 - test_share, seed).alias("set"))


def merged_schema_read(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """yr=0 rows stored with casual, yr=1 rows with registered; read back as one merged table.

    Rows of any other year, or none, keep instant and cnt.
    """
    out_dir = out_dir or fresh_dir(spark, "rentals-merged")
    r = _rentals(spark, root)
    r.where("yr = 0").select("instant", "cnt", "casual").write.parquet(f"{out_dir}/yr=0")
    r.where("yr = 1").select("instant", "cnt", "registered").write.parquet(f"{out_dir}/yr=1")
    other = r.where("yr IS NULL OR yr NOT IN (0, 1)").select("instant", "cnt", "yr")
    other.write.mode("append").partitionBy("yr").parquet(out_dir)
    merged = spark.read.option("mergeSchema", "true").parquet(out_dir)
    return merged.select(F.col("instant").cast("long"), F.col("cnt").cast("int"), F.col("casual").cast("int"),
                         F.col("registered").cast("int"), F.col("yr").cast("int"))


def station_hour_factorize(spark: SparkSession, root: str, rank: int = 10, sweeps: int = 5) -> DataFrame:
    """ALS of the (system, hour) matrix of mean counts; RMSE over cells after each sweep.

    ALS regularisation is scaled by each row's and column's cell count. Each
    sweep count is a refit with the same seed, which retraces the same path.
    """
    cells = (_rentals(spark, root).groupBy("system_id", "hr").agg(F.avg("cnt").alias("value"))
             .select(F.col("system_id").alias("row"), F.col("hr").alias("col"), "value")).persist()
    try:
        rows = []
        for s in range(1, sweeps + 1):
            model = rec.fit_als(cells, rank=rank, max_iter=s, reg=0.01, user="row", item="col", rating="value")
            scored = model.predict(cells)
            rmse = scored.agg(F.sqrt(F.avg(F.pow(F.col("value") - F.col("prediction"), 2)))).first()[0]
            rows.append((s, float(rmse)))
    finally:
        cells.unpersist()
    return spark.createDataFrame(rows, "sweep int, rmse double")

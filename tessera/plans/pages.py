"""Labelled web-page jobs: parsing quoted rows into points, feature statistics and
transforms, classifiers, threshold curves, and parameter sweeps.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import part, split_keep_inner
from tessera.operators import evaluate as ev
from tessera.operators import vectors as vec
from tessera.operators.gd import GDConfig, margin, run_gd
from tessera.operators.splits import hash_split
from tessera.plans.profiles import parsed_object
from tessera.session import fresh_dir, table
from tessera.sources import files

N_FIELDS = 27
N_FEATURES = 22
FIRST_FEATURE = 4
# A decimal number; casts alone would also take NaN, padding and type suffixes.
PLAIN_NUMBER = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
PLAIN_INTEGER = r"\A[+-]?[0-9]+\z"


# ---------------------------------------------------------------------------
# Parsing
# ---------------------------------------------------------------------------

def parse_page_rows(page_rows: DataFrame) -> DataFrame:
    """Rows with parse status: fields split on tab with every quote removed.

    ``ok`` is true for rows with 27 fields whose id, label and features parse;
    '?' features read as 0.0.
    """
    fields = F.split(F.translate("line", '"', ""), "\t", -1)
    df = page_rows.withColumn("f", fields)
    feats = F.transform(F.slice(F.col("f"), FIRST_FEATURE + 1, N_FEATURES),
                        lambda x: F.when(x == "?", F.lit(0.0)).otherwise(F.when(x.rlike(PLAIN_NUMBER), x.try_cast("double"))))
    integer = lambda x: F.when(x.rlike(PLAIN_INTEGER), x)
    df = df.select(
        "file_name", "line_no", "line", F.col("f"),
        integer(part(F.col("f"), 1)).try_cast("bigint").alias("url_id"),
        part(F.col("f"), 3).alias("category"),
        integer(F.try_element_at(F.col("f"), F.lit(-1))).try_cast("int").alias("label"),
        feats.alias("features"))
    ok = ((F.size("f") == N_FIELDS) & F.col("url_id").isNotNull() & F.col("label").isNotNull()
          & F.forall("features", lambda x: x.isNotNull()))
    return df.withColumn("ok", F.coalesce(ok, F.lit(False)))


def points_from(page_rows: DataFrame) -> DataFrame:
    parsed = parse_page_rows(page_rows).where("ok")
    return parsed.select("url_id", "category", "label", "features",
                         F.transform("features", lambda x: F.greatest(x, F.lit(0.0))).alias("features_nonneg"))


def _points(spark, root):
    return points_from(table(spark, root, "page_rows"))


def page_points(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Label, 22 features ('?' as 0.0) and a non-negative copy per parsable row; others go to ``out_dir``."""
    rows = table(spark, root, "page_rows")
    _rejected(rows).write.parquet(out_dir or fresh_dir(spark, "page-rejects"))
    return points_from(rows)


def _rejected(rows: DataFrame) -> DataFrame:
    return parse_page_rows(rows).where("NOT ok").select("file_name", "line_no", "line")


def page_point_rejects(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The quarantine of labelled and uploaded page rows that do not parse, as stored."""
    rejects = [_rejected(table(spark, root, name)).select(F.lit(name).alias("source"), "*") for name in ("page_rows", "page_uploads")]
    return files.round_trip_parquet(rejects[0].unionByName(rejects[1]), out_dir or fresh_dir(spark, "page-rejects"))


BOILERPLATE_SCHEMA = "title string, body string, url string"


def boilerplate_expand(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The JSON boilerplate field as columns, stored as Parquet and read back."""
    rows = table(spark, root, "page_rows")
    f = split_keep_inner("line", "\t")
    df = rows.select("file_name", "line_no", f.alias("f")).where(F.size("f") == N_FIELDS)
    raw = part(F.col("f"), 2)
    unquoted = F.regexp_replace(F.regexp_replace(raw, '^"|"$', ""), '""', '"')
    # The reader of columns alone would pass over text after the object.
    parsed = F.when(parsed_object(unquoted).isNotNull(), F.from_json(unquoted, BOILERPLATE_SCHEMA, {"allowSingleQuotes": "false"}))
    out = df.select("file_name", "line_no",
                    F.regexp_replace(part(F.col("f"), 1), '"', "").try_cast("bigint").alias("url_id"),
                    parsed["title"].alias("title"), parsed["body"].alias("body"), parsed["url"].alias("page_url"))
    out_dir = out_dir or fresh_dir(spark, "boilerplate")
    return files.round_trip_parquet(out, out_dir)


def page_libsvm_round_trip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Points written as sparse labelled text and read back with 22 features."""
    out_dir = out_dir or fresh_dir(spark, "pages-libsvm")
    files.write_libsvm(_points(spark, root), "label", "features", out_dir)
    return files.read_libsvm(spark, out_dir, N_FEATURES)


# ---------------------------------------------------------------------------
# Statistics and transforms
# ---------------------------------------------------------------------------

def page_column_summary(spark: SparkSession, root: str) -> DataFrame:
    return vec.vector_stats(_points(spark, root), "features", N_FEATURES).select(
        F.col("pos").cast("int"), "mean", "variance", "min", "max", "nonzeros")


def page_standardize(spark: SparkSession, root: str) -> DataFrame:
    pts = _points(spark, root)
    return vec.standardize(pts, "features", N_FEATURES).select("url_id", "label", "features")


def page_normalize(spark: SparkSession, root: str) -> DataFrame:
    pts = _points(spark, root)
    return pts.select("url_id", vec.scale_rows(F.col("features"), "l2").alias("l2"),
                      vec.scale_rows(F.col("features"), "linf").alias("linf"))


def page_chi2_select(spark: SparkSession, root: str, k: int = 50, width: float = 16.0) -> DataFrame:
    """Chi-square dependence of each binned feature on the label; the top ``k`` by statistic are kept."""
    pts = _points(spark, root).select("label", vec.bin_vector(F.col("features"), width).alias("binned"))
    distribution = spark.sparkContext._jvm.org.apache.commons.math3.distribution.ChiSquaredDistribution
    # One row for each feature.
    tested = [(r.pos, r.statistic, r.dof, 1.0 - distribution(float(r.dof)).cumulativeProbability(r.statistic) if r.dof else 1.0)
              for r in vec.chi_square(pts, "binned", "label").collect()]
    tested.sort(key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(*r, i, i <= k) for i, r in enumerate(tested, 1)],
                                 "pos int, statistic double, dof int, p_value double, rank int, selected boolean")


def point_text_layouts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The page points written as text in each layout that the regression and clustering jobs take, and read back."""
    out_dir = out_dir or fresh_dir(spark, "point-layouts")
    pts = _points(spark, root).select("label", "features")
    read = []
    for layout in files.POINT_LAYOUTS:
        files.write_points(pts, "label", "features", layout, f"{out_dir}/{layout}")
        read.append(files.read_points(spark, f"{out_dir}/{layout}", layout, 10 if layout == "signed" else None)
                    .select(F.lit(layout).alias("layout"), "label", "features"))
    return reduce(DataFrame.unionByName, read)


def page_pca(spark: SparkSession, root: str) -> DataFrame:
    """Top d/2 principal axes of the feature covariance (n - 1), with variance and share."""
    pts = _points(spark, root)
    cov = vec.covariance_matrix(pts, "features", N_FEATURES)
    comps, total = vec.principal_components(cov, N_FEATURES // 2)
    rows = [(i, val, (val / total) if total else 0.0, [float(x) for x in v]) for i, (val, v) in enumerate(comps)]
    return spark.createDataFrame(rows, "component int, variance double, share double, loadings array<double>")


# ---------------------------------------------------------------------------
# Curves
# ---------------------------------------------------------------------------

def page_threshold_curve(spark: SparkSession, root: str) -> DataFrame:
    scored = _points(spark, root).select(F.col("features")[0].alias("score"), "label")
    return ev.threshold_curve(scored).drop("idx")


def page_curve_areas(spark: SparkSession, root: str) -> DataFrame:
    scored = _points(spark, root).select(F.col("features")[0].alias("score"), "label")
    return ev.areas(scored)


# ---------------------------------------------------------------------------
# Gradient-trained linear models
# ---------------------------------------------------------------------------

def _weights_table(spark, res, acc) -> DataFrame:
    rows = [(j, float(w), int(res.steps), float(acc)) for j, w in enumerate(res.weights)]
    return spark.createDataFrame(rows, "pos int, weight double, steps int, accuracy double")


def _train_accuracy(pts, feats, w, rule) -> float:
    m = margin(feats, w)
    pred = F.when(rule(m), F.lit(1)).otherwise(F.lit(0))
    return pts.agg(F.avg((pred == F.col("label")).cast("double"))).first()[0]


def signed_logistic_gd(spark: SparkSession, root: str, w0: list | None = None, iters: int = 10) -> DataFrame:
    """±1-label logistic regression on the first 10 features: summed gradient, unit step."""
    pts = _points(spark, root).select(F.slice("features", 1, 10).alias("x"),
                                      (F.col("label") * 2 - 1).alias("s"))
    cfg = GDConfig(loss="signed_logistic", iters=iters, step=1.0, reduce="sum", decay=False, tol=None, w0=w0)
    res = run_gd(pts, "x", "s", 10, [cfg])[0]
    return spark.createDataFrame([(j, float(w)) for j, w in enumerate(res.weights)], "pos int, weight double")


def page_logistic_gd(spark: SparkSession, root: str, iters: int = 10, step: float = 1.0,
                     l2: float = 0.0) -> DataFrame:
    pts = _points(spark, root)
    res = run_gd(pts, "features", "label", N_FEATURES, [GDConfig("logistic", iters, step, l2)])[0]
    acc = _train_accuracy(pts, "features", res.weights, lambda m: (1 / (1 + F.exp(-m))) > 0.5)
    return _weights_table(spark, res, acc)


def page_svm_gd(spark: SparkSession, root: str, iters: int = 10, step: float = 1.0, l2: float = 0.01) -> DataFrame:
    pts = _points(spark, root)
    res = run_gd(pts, "features", "label", N_FEATURES, [GDConfig("hinge", iters, step, l2)])[0]
    acc = _train_accuracy(pts, "features", res.weights, lambda m: m > 0)
    return _weights_table(spark, res, acc)


# ---------------------------------------------------------------------------
# Naive Bayes (closed form) and trees
# ---------------------------------------------------------------------------

def naive_bayes_params(pts: DataFrame, feats: str, d: int, smoothing: float = 1.0):
    """Per class: row count and per-feature sums, in one grouped aggregation (two rows back)."""
    sums = pts.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"),
                                    *[F.sum(F.col(feats)[j]).alias(f"s{j}") for j in range(d)]).collect()
    n = sum(r.n_c for r in sums)
    import math
    params = {}
    for r in sums:
        s = [r[f"s{j}"] or 0.0 for j in range(d)]
        total = sum(s)
        params[int(r.label)] = (math.log((r.n_c + smoothing) / (n + 2 * smoothing)),
                                [math.log((sj + smoothing) / (total + d * smoothing)) for sj in s])
    for c in (0, 1):
        params.setdefault(c, (math.log(smoothing / (n + 2 * smoothing)), [math.log(1.0 / d)] * d))
    return params


def naive_bayes_predict(feats: str, params) -> F.Column:
    s0 = F.lit(params[0][0]) + vec.dot_literal(F.col(feats), params[0][1])
    s1 = F.lit(params[1][0]) + vec.dot_literal(F.col(feats), params[1][1])
    return F.when(s1 > s0, F.lit(1)).otherwise(F.lit(0))


def page_naive_bayes(spark: SparkSession, root: str, smoothing: float = 1.0) -> DataFrame:
    pts = _points(spark, root)
    params = naive_bayes_params(pts, "features_nonneg", N_FEATURES, smoothing)
    acc = pts.agg(F.avg((naive_bayes_predict("features_nonneg", params) == F.col("label")).cast("double"))).first()[0]
    rows = [(c, j, float(params[c][0]), float(params[c][1][j]), float(acc)) for c in (0, 1) for j in range(N_FEATURES)]
    return spark.createDataFrame(rows, "label int, pos int, log_prior double, log_prob double, accuracy double")


def _vector_points(pts: DataFrame, feats: str = "features") -> DataFrame:
    return pts.withColumn("v", array_to_vector(F.col(feats))).withColumn("y", F.col("label").cast("double"))


def fit_tree(pts: DataFrame, impurity: str, depth: int, bins: int = 32, seed: int = 5):
    return DecisionTreeClassifier(featuresCol="v", labelCol="y", impurity=impurity, maxDepth=depth,
                                  maxBins=bins, seed=seed).fit(_vector_points(pts))


def page_tree_classifier(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Predictions of a tree fitted to all pages; the tree and its description are saved in ``out_dir``."""
    out_dir = out_dir or fresh_dir(spark, "page-tree")
    pts = _points(spark, root)
    model = fit_tree(pts, "entropy", 5)
    model.save(f"{out_dir}/model")
    spark.createDataFrame([(model.toDebugString,)], "value string").write.text(f"{out_dir}/description")
    return tree_scores(model, pts).select("url_id", "prediction", "probability")


def tree_scores(model: DecisionTreeClassificationModel, pts: DataFrame) -> DataFrame:
    return (model.transform(pts.withColumn("v", array_to_vector("features")))
            .withColumns({"prediction": F.col("prediction").cast("int"), "probability": vector_to_array("probability")[1]}))


def tree_nodes(description: str) -> list[tuple[int, int | None, float | None]]:
    """Node number, feature and threshold of every node, from a tree's description.

    The root is 1 and node k has the children 2k (at most the threshold) and 2k + 1. Leaves have
    neither feature nor threshold.
    """
    nodes, waiting = [], [1]
    for line in description.splitlines():
        rule = re.match(r" *If \(feature ([0-9]+) <= (.+)\)$", line)
        if rule:
            node = waiting.pop()
            nodes.append((node, int(rule[1]), float(rule[2])))
            waiting += [2 * node + 1, 2 * node]
        elif line.lstrip().startswith("Predict:"):
            nodes.append((waiting.pop(), None, None))
    return nodes


def page_tree_rules(spark: SparkSession, root: str) -> DataFrame:
    """The nodes of the page classification tree, with the rows that reach each of them."""
    pts = _points(spark, root)
    nodes = tree_nodes(fit_tree(pts, "entropy", 5).toDebugString)
    splits = {node: (pos, threshold) for node, pos, threshold in nodes if pos is not None}

    def leaf(node: int):
        if node not in splits:
            return F.lit(node)
        pos, threshold = splits[node]
        return F.when(F.col("features")[pos] <= threshold, leaf(2 * node)).otherwise(leaf(2 * node + 1))

    leaves = pts.groupBy(leaf(1).alias("leaf")).agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("positives"))
    above = F.transform(F.sequence(F.lit(0), F.floor(F.log2("leaf")).cast("int")), lambda up: F.floor(F.col("leaf") / F.pow(F.lit(2), up)).cast("int"))
    reached = (leaves.select(F.explode(above).alias("node"), "n", "positives").groupBy("node")
               .agg(F.sum("n").alias("n"), F.sum("positives").alias("positives")))
    rules = spark.createDataFrame([(n, n.bit_length() - 1, pos, t) for n, pos, t in nodes], "node int, depth int, pos int, threshold double")
    count = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return rules.join(reached, "node", "left").select(
        *rules.columns, count("n"), count("positives"), F.coalesce(2 * F.col("positives") > F.col("n"), F.lit(False)).cast("int").alias("prediction"))


# ---------------------------------------------------------------------------
# Feature sets for comparisons and sweeps
# ---------------------------------------------------------------------------

def category_levels(pts: DataFrame) -> list[str]:
    """Distinct categories, alphabetically (a small dimension: one value per category)."""
    return sorted(r[0] for r in pts.select("category").distinct().collect() if r[0] is not None)


def with_category_features(pts: DataFrame, levels: list[str], scaled: str, out: str) -> DataFrame:
    return pts.withColumn(out, F.concat(vec.one_hot_block(F.col("category"), levels), F.col(scaled)))


def _hard_scores(pts: DataFrame, pred) -> tuple[float, float, float]:
    scored = pts.select(pred.alias("score"), "label")
    acc = scored.agg(F.avg((F.col("score") == F.col("label")).cast("double"))).first()[0]
    roc, pr = ev.hard_prediction_areas(scored)
    return float(acc), float(pr), float(roc)


def page_classifier_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Training-row accuracy and areas (of 0/1 predictions) for each model and feature set."""
    pts = _points(spark, root)
    levels = category_levels(pts)
    pts = vec.standardize(pts, "features", N_FEATURES, out="scaled")
    pts = with_category_features(pts, levels, "scaled", "cat_scaled")
    pts = pts.withColumn("cat_only", vec.one_hot_block(F.col("category"), levels)).persist()
    try:
        runs = run_gd(pts, "features", "label", N_FEATURES,
                      [GDConfig("logistic", 10), GDConfig("hinge", 10, l2=0.01)])
        runs_s = run_gd(pts, "scaled", "label", N_FEATURES,
                        [GDConfig("logistic", 10), GDConfig("hinge", 10, l2=0.01)])
        run_c = run_gd(pts, "cat_scaled", "label", len(levels) + N_FEATURES, [GDConfig("logistic", 10)])[0]
        logistic = lambda f, w: F.when(1 / (1 + F.exp(-margin(f, w))) > 0.5, 1).otherwise(0)
        svm = lambda f, w: F.when(margin(f, w) > 0, 1).otherwise(0)
        nb_raw = naive_bayes_params(pts, "features_nonneg", N_FEATURES)
        nb_cat = naive_bayes_params(pts, "cat_only", len(levels))
        tree = fit_tree(pts, "entropy", 5)
        tree_pred = tree.transform(_vector_points(pts)).select(F.col("prediction").cast("int").alias("score"),
                                                               "label")
        rows = [
            ("logistic", "raw", *_hard_scores(pts, logistic("features", runs[0].weights))),
            ("svm", "raw", *_hard_scores(pts, svm("features", runs[1].weights))),
            ("naive_bayes", "raw", *_hard_scores(pts, naive_bayes_predict("features_nonneg", nb_raw))),
            ("tree", "raw", *_hard_scores(tree_pred, F.col("score"))),
            ("logistic", "scaled", *_hard_scores(pts, logistic("scaled", runs_s[0].weights))),
            ("svm", "scaled", *_hard_scores(pts, svm("scaled", runs_s[1].weights))),
            ("logistic", "category_scaled", *_hard_scores(pts, logistic("cat_scaled", run_c.weights))),
            ("naive_bayes", "category", *_hard_scores(pts, naive_bayes_predict("cat_only", nb_cat))),
        ]
    finally:
        pts.unpersist()
    return spark.createDataFrame(rows, "model string, features string, accuracy double, auc_pr double, "
                                       "auc_roc double")


def page_category_logistic(spark: SparkSession, root: str, iters: int = 10) -> DataFrame:
    pts = _points(spark, root)
    levels = category_levels(pts)
    pts = with_category_features(vec.standardize(pts, "features", N_FEATURES, out="scaled"), levels, "scaled", "x")
    res = run_gd(pts, "x", "label", len(levels) + N_FEATURES, [GDConfig("logistic", iters)])[0]
    pred = F.when(1 / (1 + F.exp(-margin("x", res.weights))) > 0.5, 1).otherwise(0)
    acc, pr, roc = _hard_scores(pts, pred)
    return spark.createDataFrame([(acc, pr, roc)], "accuracy double, auc_pr double, auc_roc double")


def _split_points(spark, root, train_share=0.6, seed=123):
    pts = _points(spark, root)
    return hash_split(pts, "url_id", train_share, seed)


def page_logistic_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Test ROC area for one-at-a-time changes of iterations, step and L2 from (10, 1, 0)."""
    train, test = _split_points(spark, root)
    levels = category_levels(train)
    stats = vec.mean_std(train, "features", N_FEATURES)
    train = with_category_features(vec.standardize(train, "features", N_FEATURES, stats, "s"), levels, "s", "x")
    test = with_category_features(vec.standardize(test, "features", N_FEATURES, stats, "s"), levels, "s", "x")
    d = len(levels) + N_FEATURES
    grid = ([("iterations", float(v), GDConfig("logistic", v)) for v in (1, 5, 10, 50)]
            + [("step", v, GDConfig("logistic", 10, step=v)) for v in (0.001, 0.01, 0.1, 1.0, 10.0)]
            + [("l2", v, GDConfig("logistic", 10, l2=v)) for v in (0.001, 0.01, 0.1, 1.0, 10.0)]
            + [("l2_fine", v, GDConfig("logistic", 10, l2=v)) for v in (0.0, 0.001, 0.0025, 0.005, 0.01)])
    results = run_gd(train, "x", "label", d, [g[2] for g in grid])
    # One scored copy of the test rows per setting, all curves in one grouped pass.
    test = test.select("x", "label").persist()
    try:
        scored = None
        for m, res in enumerate(results):
            part_df = test.select(F.lit(m).alias("m"), margin("x", res.weights).alias("score"), "label")
            scored = part_df if scored is None else scored.unionByName(part_df)
        auc = {r.m: r.auc_roc for r in ev.areas(scored, group=["m"]).collect()}
    finally:
        test.unpersist()
    rows = [(param, float(value), float(auc[m])) for m, (param, value, _) in enumerate(grid)]
    return spark.createDataFrame(rows, "param string, value double, auc_roc double")


def page_tree_depth_sweep(spark: SparkSession, root: str) -> DataFrame:
    train, test = _split_points(spark, root)
    test_v = _vector_points(test).persist()
    settings = [(impurity, depth) for impurity in ("gini", "entropy") for depth in (1, 2, 3, 4, 5, 10, 20)]
    scored = None
    for m, (impurity, depth) in enumerate(settings):
        model = fit_tree(train, impurity, depth)
        part_df = model.transform(test_v).select(F.lit(m).alias("m"),
                                                 vector_to_array("probability")[1].alias("score"),
                                                 F.col("prediction").cast("int").alias("pred"), "label")
        scored = part_df if scored is None else scored.unionByName(part_df)
    scored = scored.persist()
    try:
        acc = {r.m: r.acc for r in scored.groupBy("m").agg(
            F.avg((F.col("pred") == F.col("label")).cast("double")).alias("acc")).collect()}
        auc = {r.m: r.auc_roc for r in ev.areas(scored, group=["m"]).collect()}
    finally:
        scored.unpersist()
        test_v.unpersist()
    rows = [(imp, dep, float(acc.get(m) or 0.0), float(auc[m])) for m, (imp, dep) in enumerate(settings)]
    return spark.createDataFrame(rows, "impurity string, depth int, accuracy double, auc_roc double")


def logistic_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quasi-Newton logistic regression without intercept; class-1 probability per test row."""
    train, test = _split_points(spark, root)
    lr = LogisticRegression(featuresCol="v", labelCol="y", fitIntercept=False, maxIter=100, regParam=0.0,
                            standardization=False)
    model = Pipeline(stages=[lr]).fit(_vector_points(train))
    scored = model.transform(_vector_points(test))
    return scored.select("url_id", "label", vector_to_array("probability")[1].alias("probability"))


PAGE_POINT_SCHEMA = T.StructType([
    T.StructField("url_id", T.LongType()), T.StructField("category", T.StringType()),
    T.StructField("label", T.IntegerType()), T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("features_nonneg", T.ArrayType(T.DoubleType())),
])

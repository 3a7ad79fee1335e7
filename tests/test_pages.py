import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import evaluate as ev
from tessera.operators.gd import GDConfig, run_gd
from tessera.plans import pages
from tessera.plans.reference_sql import reference_sql
from tests.helpers import assert_same_rows, duck

EXACT = ["page_points", "page_libsvm_round_trip", "page_column_summary", "page_standardize", "page_normalize",
         "page_threshold_curve", "page_curve_areas", "page_naive_bayes", "boilerplate_expand"]


@pytest.mark.parametrize("name", EXACT)
@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_page_queries_match_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    _, want = duck(root, reference_sql(name))
    assert_same_rows(getattr(pages, name)(spark, root), want)


def _line_points(spark):
    rows = [([float(x)], 1 if x < 7 else 0) for x in range(2, 12)]
    return spark.createDataFrame(rows, "features array<double>, label int")


@pytest.mark.parametrize("cfg,weight,steps", [
    (GDConfig("logistic", iters=50, step=1.0), -0.1059062115, 43),
    (GDConfig("hinge", iters=10, step=1.0, l2=0.01), -0.9034130026, 10),
    (GDConfig("squared", iters=10, step=0.01), 0.0362851366, 7),
])
def test_gradient_recurrence_known_values(spark, cfg, weight, steps):
    res = run_gd(_line_points(spark), "features", "label", 1, [cfg])[0]
    assert res.weights[0] == pytest.approx(weight, abs=1e-9)
    assert res.steps == steps


def test_gradient_matches_numpy(spark, root):
    pts = pages.page_points(spark, root)
    data = pts.select("features", "label").collect()
    X = np.array([r.features for r in data])
    y = np.array([r.label for r in data], dtype=float)
    w = np.zeros(X.shape[1])
    for t in range(1, 11):
        g = ((1 / (1 + np.exp(-(X @ w))) - y)[:, None] * X).mean(0)
        new = w - (1 / np.sqrt(t)) * g
        stop = t > 1 and np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1)
        w = new
        if stop:
            break
    got = {r.pos: r.weight for r in pages.page_logistic_gd(spark, root).collect()}
    assert np.allclose([got[i] for i in range(len(w))], w, rtol=1e-9, atol=1e-9)
    s = 2 * y - 1
    w = np.zeros(10)
    for _ in range(10):
        z = s * (X[:, :10] @ w)
        w = w - (((1 / (1 + np.exp(-z))) - 1) * s)[:, None].T @ X[:, :10]
        w = w.ravel()
    got = {r.pos: r.weight for r in pages.signed_logistic_gd(spark, root).collect()}
    assert np.allclose([got[i] for i in range(10)], w, rtol=1e-9, atol=1e-6)


def test_chi2_and_pca_match_numpy(spark, root):
    pts = pages.page_points(spark, root).collect()
    X = np.array([r.features for r in pts])
    y = np.array([r.label for r in pts])
    B = np.floor(X / 16.0)
    chi = {r.pos: r for r in pages.page_chi2_select(spark, root).collect()}
    for j in range(X.shape[1]):
        vals, labs = np.unique(B[:, j]), np.unique(y)
        obs = np.array([[np.sum((B[:, j] == v) & (y == c)) for c in labs] for v in vals], dtype=float)
        exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
        stat = float(((obs - exp) ** 2 / exp).sum())
        assert chi[j].statistic == pytest.approx(stat, rel=1e-9, abs=1e-9)
        assert chi[j].dof == (len(vals) - 1) * (len(labs) - 1)
    comps = pages.page_pca(spark, root).orderBy("component").collect()
    vals = np.sort(np.linalg.eigvalsh(np.cov(X.T)))[::-1][:11]
    assert np.allclose([c.variance for c in comps], vals, rtol=1e-6)
    for c in comps:
        v = np.array(c.loadings)
        assert np.linalg.norm(v) == pytest.approx(1.0)
        assert v[np.argmax(np.abs(v))] > 0


def test_curve_area_examples(spark):
    rows = [(.9, 1), (.9, 0), (.6, 1), (.4, 0), (.2, 1), (.1, 0)]
    a = ev.areas(spark.createDataFrame(rows, "score double, label int")).first()
    assert a.auc_roc == pytest.approx(0.611111, abs=1e-6)
    assert a.auc_pr == pytest.approx(0.544444, abs=1e-6)
    # 0/1 predictions with TP 3792, FP 3585, FN 4, TN 14.
    counts = [((1.0, 1), 3792), ((1.0, 0), 3585), ((0.0, 1), 4), ((0.0, 0), 14)]
    df = spark.createDataFrame([k for k, _ in counts], "score double, label int")
    df = df.join(spark.createDataFrame([(k[0], k[1], n) for k, n in counts], "score double, label int, n int"),
                 ["score", "label"]).select("score", "label", F.explode(F.sequence(F.lit(1), "n")).alias("_"))
    a = ev.areas(df).first()
    assert a.auc_roc == pytest.approx(0.5014181143, abs=1e-9)
    assert a.auc_pr == pytest.approx(0.5140297193, abs=1e-9)
    a = ev.areas(df, pr_origin="one").first()
    assert a.auc_pr == pytest.approx(0.7567586294, abs=1e-9)
    assert ev.hard_prediction_areas(df) == pytest.approx((0.5014181143, 0.5140297193), abs=1e-9)
    assert ev.hard_prediction_areas(df, pr_origin="one")[1] == pytest.approx(0.7567586294, abs=1e-9)


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0), (6.0, 8.0)], "label double, prediction double")
    m = ev.regression_metrics(df).first()
    assert (m.mse, m.mae) == (pytest.approx(1.5), pytest.approx(1.0))
    assert m.rmse == pytest.approx(1.224745, abs=1e-6)
    assert m.r2 == pytest.approx(0.571429, abs=1e-6)
    assert m.explained_variance == pytest.approx(7.0)
    assert m.msle == pytest.approx(0.077580, abs=1e-6)


def test_model_laws(spark, root):
    pts = pages.page_points(spark, root)
    majority = pts.groupBy("label").count().agg(F.max("count")).first()[0] / pts.count()
    comp = {(r.model, r.features): r for r in pages.page_classifier_comparison(spark, root).collect()}
    assert len(comp) == 8
    assert comp[("tree", "raw")].accuracy > majority
    tree = pages.page_tree_classifier(spark, root)
    assert tree.count() == pts.count()
    scores = pages.logistic_scores(spark, root)
    assert scores.where("probability < 0 OR probability > 1").count() == 0
    sweep = pages.page_logistic_sweep(spark, root).collect()
    assert len(sweep) == 19 and all(0 <= r.auc_roc <= 1 for r in sweep)


def test_grouped_curves_equal_separate_curves(spark):
    rows = [(.9, 1), (.9, 0), (.6, 1), (.4, 0), (.2, 1), (.1, 0)]
    a = spark.createDataFrame(rows, "score double, label int")
    b = spark.createDataFrame([(s * 2 % 1, 1 - y) for s, y in rows], "score double, label int")
    both = a.withColumn("g", F.lit("a")).unionByName(b.withColumn("g", F.lit("b")))
    grouped = {r.g: (r.auc_roc, r.auc_pr) for r in ev.areas(both, group=["g"]).collect()}
    for g, df in (("a", a), ("b", b)):
        one = ev.areas(df).first()
        assert grouped[g] == pytest.approx((one.auc_roc, one.auc_pr), abs=1e-12)

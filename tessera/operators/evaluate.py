"""Model evaluation as aggregations: accuracy, threshold curves, curve areas,
regression and log errors.

Curves need running sums over scores in order; they come from range-partitioned
running totals, and consecutive points meet through an equi-join on position,
so no step funnels the table through a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import running_totals


def accuracy(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    return scored.agg(F.avg((F.col(prediction) == F.col(label)).cast("double")).alias("accuracy")).withColumn(
        "error", 1.0 - F.col("accuracy"))


def _f_beta(p: Column, r: Column, beta: float) -> Column:
    b2 = beta * beta
    denom = F.lit(b2) * p + r
    return F.when(denom == 0, F.lit(0.0)).otherwise(F.lit(1.0 + b2) * p * r / denom)


def threshold_curve(scored: DataFrame, score: str = "score", label: str = "label",
                    group: list[str] | None = None) -> DataFrame:
    """One row per distinct score t (positive when score >= t): counts, precision, recall, fpr, F1, F0.5.

    With ``group`` (for example a model id), one curve per group value, all in one pass.
    """
    group = group or []
    per = scored.groupBy(*group, F.col(score).cast("double").alias("threshold")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("neg"))
    run = running_totals(per, [F.col("threshold").desc()], ["pos", "neg"], group=group)
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    P, N = F.col("total_pos"), F.col("total_neg")
    precision = F.when(tp + fp == 0, F.lit(0.0)).otherwise(tp / (tp + fp))
    recall = F.when(P == 0, F.lit(0.0)).otherwise(tp / P)
    fpr = F.when(N == 0, F.lit(0.0)).otherwise(fp / N)
    out = run.select(*group, "idx", "threshold", tp.cast("long").alias("tp"), fp.cast("long").alias("fp"),
                     precision.alias("precision"), recall.alias("recall"), fpr.alias("fpr"))
    return (out.withColumn("f1", _f_beta(F.col("precision"), F.col("recall"), 1.0))
            .withColumn("f05", _f_beta(F.col("precision"), F.col("recall"), 0.5)))


def curve_areas(curve: DataFrame, pr_origin: str = "first", group: list[str] | None = None) -> DataFrame:
    """Trapezoid areas under ROC (from (0,0) to (1,1)) and PR curves of ``threshold_curve`` output.

    ``pr_origin='first'`` starts PR at (0, precision of the highest threshold);
    ``'one'`` starts it at (0, 1).
    """
    group = group or []
    pts = curve.select(*group, "idx", "fpr", "recall", "precision")
    prev = pts.select(*group, (F.col("idx") + 1).alias("idx"), F.col("fpr").alias("fpr0"),
                      F.col("recall").alias("rec0"), F.col("precision").alias("prec0"))
    j = pts.join(prev, [*group, "idx"], "left")
    fpr0 = F.coalesce(F.col("fpr0"), F.lit(0.0))
    rec0 = F.coalesce(F.col("rec0"), F.lit(0.0))
    roc_seg = (F.col("fpr") - fpr0) * (F.col("recall") + rec0) / 2.0
    pr_seg_inner = (F.col("recall") - rec0) * (F.col("precision") + F.col("prec0")) / 2.0
    agg = j.groupBy(*group).agg(
        F.sum(roc_seg).alias("roc_inner"),
        F.sum(F.when(F.col("prec0").isNotNull(), pr_seg_inner).otherwise(F.lit(0.0))).alias("pr_inner"),
        F.max_by("fpr", "idx").alias("last_fpr"), F.max_by("recall", "idx").alias("last_rec"),
        F.min_by("precision", "idx").alias("p_first"), F.min_by("recall", "idx").alias("r_first"))
    start_prec = F.col("p_first") if pr_origin == "first" else F.lit(1.0)
    return agg.select(
        *group,
        (F.coalesce(F.col("roc_inner"), F.lit(0.0)) +
         (F.lit(1.0) - F.col("last_fpr")) * (F.col("last_rec") + F.lit(1.0)) / 2.0).alias("auc_roc"),
        (F.coalesce(F.col("pr_inner"), F.lit(0.0)) +
         F.col("r_first") * (start_prec + F.col("p_first")) / 2.0).alias("auc_pr"))


def areas(scored: DataFrame, score: str = "score", label: str = "label", pr_origin: str = "first",
          group: list[str] | None = None) -> DataFrame:
    return curve_areas(threshold_curve(scored, score, label, group), pr_origin, group)


def points_areas(points, pr_origin: str = "first") -> tuple[float, float]:
    """ROC and PR trapezoid areas of curve points ``(fpr, recall, precision)`` in descending threshold."""
    roc, pr = 0.0, 0.0
    f0, r0, p0 = 0.0, 0.0, None
    for f, r, p in points:
        roc += (f - f0) * (r + r0) / 2.0
        start = (p if pr_origin == "first" else 1.0) if p0 is None else p0
        pr += (r - r0) * (p + start) / 2.0
        f0, r0, p0 = f, r, p
    roc += (1.0 - f0) * (r0 + 1.0) / 2.0
    return roc, pr


def hard_prediction_areas(scored: DataFrame, score: str = "score", label: str = "label",
                          pr_origin: str = "first") -> tuple[float, float]:
    """Areas for 0/1 predictions from the four confusion counts (one aggregation, at most two
    curve points), equal to ``curve_areas`` over the same scores."""
    cells = scored.groupBy(F.col(score).cast("double").alias("t")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("neg")).collect()
    if len(cells) > 2:
        raise ValueError("scores are not 0/1 predictions")
    P = sum(c.pos for c in cells)
    N = sum(c.neg for c in cells)
    points, tp, fp = [], 0, 0
    for c in sorted(cells, key=lambda c: -c.t):
        tp, fp = tp + c.pos, fp + c.neg
        points.append((fp / N if N else 0.0, tp / P if P else 0.0, tp / (tp + fp) if tp + fp else 0.0))
    return points_areas(points, pr_origin)


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """mse, rmse, mae, r2 = 1 - SSE/SST, explained variance = mean((p - mean y)^2),
    msle over rows with p > -1 and y > -1, rmsle, and the count of rows left out of msle.
    """
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    valid_log = (p > -1) & (y > -1)
    sums = scored.agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy"),
        F.sum(p).alias("sp"), F.sum(p * p).alias("spp"),
        F.sum((y - p) * (y - p)).alias("sse"), F.sum(F.abs(y - p)).alias("sae"),
        F.avg(F.when(valid_log, F.pow(F.log1p(y) - F.log1p(p), 2))).alias("msle"),
        F.count_if(~valid_log).cast("long").alias("invalid"))
    n = F.col("n")
    mean_y = F.col("sy") / n
    sst = F.col("syy") - n * mean_y * mean_y
    return sums.select(
        n.alias("n"), (F.col("sse") / n).alias("mse"), F.sqrt(F.col("sse") / n).alias("rmse"),
        (F.col("sae") / n).alias("mae"),
        F.when(sst == 0, F.lit(None).cast("double")).otherwise(F.lit(1.0) - F.col("sse") / sst).alias("r2"),
        ((F.col("spp") - F.lit(2.0) * mean_y * F.col("sp")) / n + mean_y * mean_y).alias("explained_variance"),
        "msle", F.sqrt("msle").alias("rmsle"), "invalid")

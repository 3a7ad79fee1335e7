"""Full-batch gradient descent without intercept, one DataFrame aggregation per step.

The recurrence is the classic "SGD" trainer run with the whole batch:
w starts at 0 (or a given start), eta_t = step / sqrt(t), and

    w <- w (1 - eta_t * l2) - eta_t * g(w)

where g is the mean (or sum) gradient of the loss over all rows. From the second
step a model stops once ||w_new - w_old|| < tol * max(||w_new||, 1).

Several models (a parameter grid) advance together: each step is one pass over
the cached rows computing every still-running model's gradient, so a sweep of
k settings costs as many passes as its longest run, not k times that. A row's
gradient is one array expression, summed element-wise by ``Summarizer`` with
partial sums per task; only weight vectors (model-sized) reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer

from tessera.operators.vectors import dot_literal


@dataclass
class GDConfig:
    loss: str                 # "logistic" (y in {0,1}), "hinge" (y in {0,1}), "squared", "signed_logistic" (s in {-1,1})
    iters: int = 10
    step: float = 1.0
    l2: float = 0.0
    reduce: str = "mean"      # "mean" or "sum" of per-row gradients
    decay: bool = True        # eta_t = step / sqrt(t); False keeps eta = step
    tol: float | None = 0.001
    w0: list | None = None
    name: str = ""


@dataclass
class GDResult:
    config: GDConfig
    weights: np.ndarray
    steps: int
    history: list = field(default_factory=list)


def array_dot(x: Column, w) -> Column:
    """x . w with the weights as one literal array (compact code for wide vectors)."""
    w_arr = F.array(*[F.lit(float(v)) for v in w])
    return F.aggregate(F.zip_with(x, w_arr, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def _scaled_by(coef: Column):
    return lambda v: v * coef


def _coef(loss: str, margin: Column, y: Column) -> Column:
    """Per-row scalar c such that the row's gradient is c * x."""
    if loss == "logistic":
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)) - y
    if loss == "signed_logistic":
        return (F.lit(1.0) / (F.lit(1.0) + F.exp(-(y * margin))) - F.lit(1.0)) * y
    if loss == "hinge":
        s = F.lit(2.0) * y - F.lit(1.0)
        return F.when(s * margin < 1.0, -s).otherwise(F.lit(0.0))
    if loss == "squared":
        return margin - y
    raise ValueError(loss)


def run_gd(df: DataFrame, features: str, label: str, d: int, configs: list[GDConfig]) -> list[GDResult]:
    """Train every config on the same rows; returns final weights and steps taken."""
    data = df.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y")).persist()
    try:
        n = data.count()
        ws = [np.array(c.w0 if c.w0 is not None else [0.0] * d, dtype=np.float64) for c in configs]
        steps = [0] * len(configs)
        running = [True] * len(configs)
        max_iter = max(c.iters for c in configs)
        for t in range(1, max_iter + 1):
            active = [m for m, c in enumerate(configs) if running[m] and t <= c.iters]
            if not active:
                break
            aggs = []
            for m in active:
                coef = _coef(configs[m].loss, array_dot(F.col("x"), ws[m]), F.col("y"))
                grad = array_to_vector(F.transform("x", _scaled_by(coef)))
                aggs.append(Summarizer.sum(grad).alias(f"g{m}"))
            row = data.agg(*aggs).first()
            for m in active:
                c = configs[m]
                g = row[f"g{m}"].toArray() if row[f"g{m}"] is not None else np.zeros(d)
                if c.reduce == "mean":
                    g = g / max(n, 1)
                eta = c.step / np.sqrt(t) if c.decay else c.step
                new = ws[m] * (1.0 - eta * c.l2) - eta * g
                steps[m] = t
                converged = (c.tol is not None and t > 1 and
                             np.linalg.norm(new - ws[m]) < c.tol * max(np.linalg.norm(new), 1.0))
                ws[m] = new
                if converged:
                    running[m] = False
        return [GDResult(c, ws[m], steps[m]) for m, c in enumerate(configs)]
    finally:
        data.unpersist()


def margin(features: str, w) -> Column:
    return dot_literal(F.col(features), w)

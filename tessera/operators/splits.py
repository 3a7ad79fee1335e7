"""Repeatable splits and samples keyed by row content, not by partitioning.

``randomSplit`` and ``sample`` draw per partition, so their result changes when
the input is laid out differently. Here each row's fate is a hash of a key and
a seed: reruns agree, repeats of a key go together, and no shuffle is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 53


def uniform(key: Column | str, seed: int) -> Column:
    """A value in [0, 1) from a 64-bit hash of (seed, key)."""
    key = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(seed), key)
    return F.pmod(h, F.lit(_SCALE)).cast("double") / F.lit(float(_SCALE))


def hash_split(df: DataFrame, key: str, train_share: float, seed: int) -> tuple[DataFrame, DataFrame]:
    u = uniform(key, seed)
    return df.where(u < train_share), df.where(u >= train_share)


def split_label(key: str, train_share: float, seed: int, names=("train", "test")) -> Column:
    return F.when(uniform(key, seed) < train_share, F.lit(names[0])).otherwise(F.lit(names[1]))


def poisson_copies(key: Column | str, mean: float, seed: int) -> Column:
    """Copies of a row drawn from Poisson(mean) by inverting its CDF at a hashed uniform."""
    if mean > 700:
        raise ValueError("mean too large: exp(-mean) is no longer a number above 0")
    u = uniform(key, seed)
    cdf, p, k = [], math.exp(-mean), 0
    acc = p
    while acc < 1.0 - 1e-15 and (k <= mean or p > 1e-18):
        cdf.append(acc)
        k += 1
        p *= mean / k
        acc += p
    expr = F.lit(len(cdf))
    for i in reversed(range(len(cdf))):
        expr = F.when(u < F.lit(cdf[i]), F.lit(i)).otherwise(expr)
    return expr


def sample_with_replacement(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Each row repeated Poisson(fraction) times; the same seed and rows give the same multiset."""
    k = poisson_copies(key, fraction, seed)
    return df.withColumn("_k", k).where(F.col("_k") > 0).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_k")))).drop("_k", "_copy")

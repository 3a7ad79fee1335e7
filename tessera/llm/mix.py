"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target number of words; each of its documents should then appear
``target / source size`` times, a whole number of copies plus a fraction. Fractions are rounded in
pairs: words move from one document to the other until one of them has no fraction left, in a
direction drawn so that each document keeps its expected number of copies. The pair's words stay
the same, so a source misses its target by less than one document.

Documents of a source are dealt by hash into bounded buckets; each bucket leaves at most one
fraction, and these meet in a tree of further rounds. Draws depend on ids alone: reruns agree.
Rows that share doc_id, source and size form one unit and get the same number of copies. Null
sources are a source of their own; null and blank texts have size 0 and their target share.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import saved
from tessera.session import table

WEIGHTS = (5, 2, 1)
SHARE, CEILING = 1.5, 2.0
UNITS_PER_BUCKET, FAN_IN = 2048, 256


def n_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def document_sizes(docs: DataFrame) -> DataFrame:
    """Columns doc_id, source and size in words."""
    return docs.select("doc_id", "source", n_words(docs["text"]).alias("size"))


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, ceiling: float = CEILING) -> DataFrame:
    """One row per source: source_size, target and number of rows.

    Sources in order of name, null last, take the weights in turn. No target exceeds ``ceiling``
    times the source; what is above goes to the others by weight. The table has one row per source.
    """
    all_rows = Window.partitionBy(F.lit(0))
    by_name = all_rows.orderBy(F.col("source").asc_nulls_last())
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1))
    s = (totals.withColumn("weight", weight.cast("double")).withColumn("cap", ceiling * F.col("source_size"))
         .withColumn("full_at", F.col("cap") / F.col("weight")))
    # Sources fill up in this order as the words given per weight rise.
    before = all_rows.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    level = ((share * F.sum("source_size").over(all_rows) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    s = s.withColumn("level", level).withColumn("open", F.col("level") < F.col("full_at"))
    settled = F.min(F.when(F.col("open"), F.struct("full_at", F.col("source").isNull(), "source", "level"))).over(all_rows)
    return s.select("source", "source_size", "rows",
                    F.least("cap", F.coalesce(settled["level"] * F.col("weight"), F.col("cap"))).alias("target"))


def _round_pairs(units: pd.DataFrame) -> pd.DataFrame:
    """Settles all fractions of one bucket but the last; ``part`` 0 marks a settled unit."""
    units = units.sort_values(["draw", "doc_id", "size"], kind="stable").reset_index(drop=True)
    part, size, copies = (units[c].to_numpy(copy=True) for c in ("part", "words", "copies"))
    u = np.random.default_rng(abs(int(units["draw"].iloc[0])) if len(units) else 0).random(len(units))
    held = -1
    for j in range(len(units)):
        if part[j] <= 0:
            continue
        if size[j] == 0:
            copies[j] += u[j] < part[j]
            part[j] = 0
            continue
        if held < 0:
            held = j
            continue
        i = held
        up, down = min((1 - part[i]) * size[i], part[j] * size[j]), min(part[i] * size[i], (1 - part[j]) * size[j])
        moved = up if u[j] * (up + down) < down else -down
        part[i] += moved / size[i]
        part[j] -= moved / size[j]
        held = -1
        for k in (i, j):
            if part[k] < 1e-9 or part[k] > 1 - 1e-9:
                copies[k] += part[k] > 0.5
                part[k] = 0
            else:
                held = k
    units["part"], units["copies"] = part, copies
    return units


def document_copies(sizes: DataFrame, **mix) -> DataFrame:
    """Columns doc_id, source, size, n_rows, source_size, target and copies, one row per unit."""
    targets = saved(source_targets(sizes, **mix), "mix-targets")
    most = targets.agg(F.max("rows")).first()[0] or 0
    units = sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("n_rows"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    renamed = targets.withColumnRenamed("source", "of_source")
    draw = F.xxhash64("doc_id", "size", F.lit("mix"))
    units = (units.join(renamed, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
             .withColumn("copies", F.floor(rate).cast("long")).withColumn("part", rate - F.floor(rate))
             .withColumn("words", (F.col("size") * F.col("n_rows")).cast("double")).withColumn("draw", draw)
             .withColumn("bucket", F.pmod(draw, F.ceil(F.col("rows") / UNITS_PER_BUCKET))).drop("rows"))
    levels = 1 + math.ceil(math.log(max(1, math.ceil(most / UNITS_PER_BUCKET)), FAN_IN))
    done, left = None, units
    for _ in range(levels):
        rounded = saved(left.groupBy("source", "bucket").applyInPandas(_round_pairs, left.schema), "mix-round")
        settled = rounded.where("part = 0")
        done = settled if done is None else done.unionByName(settled)
        left = rounded.where("part > 0").withColumn("bucket", F.floor(F.col("bucket") / FAN_IN))
    last = left.withColumn("copies", F.col("copies") + (F.pmod("draw", F.lit(1 << 20)) < F.col("part") * (1 << 20)).cast("long"))
    return done.unionByName(last).select("doc_id", "source", "size", "n_rows", "source_size", "target", "copies")


def mix_documents(docs: DataFrame, **mix) -> DataFrame:
    """The documents of the mix: each row as often as it is taken, columns as they are."""
    keyed = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        n_words(docs["text"]).alias("size"))
    copies = document_copies(document_sizes(docs), **mix).where("copies > 0").select(
        F.col("doc_id").alias("id"), F.col("source").alias("of_source"), F.col("size").alias("of_size"), "copies")
    same = (F.col("row.doc_id").eqNullSafe(F.col("id")) & F.col("row.source").eqNullSafe(F.col("of_source"))
            & (F.col("size") == F.col("of_size")))
    return (keyed.join(copies, same)
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from every document."""
    rows = document_copies(document_sizes(table(spark, root, "documents")))
    return (rows.select("*", F.explode(F.array_repeat(F.lit(0), F.col("n_rows").cast("int"))))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                    "source", "copies"))

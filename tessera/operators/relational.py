"""Relational building blocks shared by the jobs: checked broadcasts, global
positions without a single-partition window, and per-group top-k.
"""

from __future__ import annotations

import sys
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need no copy of this package

# A dimension is broadcast only when it has at most this many rows.
BROADCAST_MAX_ROWS = 2_000_000
PARTITION_BYTES = 128 << 20
# Spark gives an input of unknown size a far larger one.
UNKNOWN_BYTES = 1 << 60


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the row count; otherwise leave the join to the planner.

    ``limit(max_rows + 1).count()`` stops reading once the bound is passed.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def partitions_for(df: DataFrame) -> int:
    """Partitions for a shuffle of ``df``, so that each gets about ``PARTITION_BYTES`` of what is read.

    At least as many as the session's setting; also if the size of an input is unknown. No job is run.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return least if size > UNKNOWN_BYTES else max(least, -(-size // PARTITION_BYTES))


def _ranged(df: DataFrame, order: list[Column | str], num_partitions: int | None) -> DataFrame:
    """Rows range-partitioned and sorted on ``order``, checkpointed so partition and place are fixed.

    Adds ``_pid`` (partition) and ``_local`` (0-based place within it).
    """
    checkpoint_dir(df.sparkSession)
    n_parts = num_partitions or partitions_for(df)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (df.repartitionByRange(n_parts, *cols).sortWithinPartitions(*cols)
              .withColumn("_pid", F.spark_partition_id()))
    ranged = ranged.checkpoint(eager=True)
    return ranged.withColumn("_local", F.monotonically_increasing_id() - (F.col("_pid").cast("long") * (1 << 33)))


def _partition_offsets(local: DataFrame, sum_cols: list[str], group: list[str] | None = None) -> DataFrame:
    """Per partition (and group): rows and column totals of all earlier partitions, plus totals.

    With ``sum_cols``, also where the group begins in the partition, and the partition's running sums there.
    One row per partition and group, so the result is safe to broadcast.
    """
    group = group or []
    begins = [F.min_by(F.col(f"_run_{c}") - F.col(c), "_local").alias(f"_begin_{c}") for c in sum_cols]
    sizes = local.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"), *begins,
                                               *[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(1))
    cols = [F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"), F.sum("_n").over(whole).alias("_total")]
    for c in sum_cols:
        cols.append((F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)) - F.col(f"_begin_{c}")).alias(f"_off_{c}"))
        cols.append(F.sum(f"_t_{c}").over(whole).alias(f"total_{c}"))
    return sizes.select("_pid", *group, *(["_first"] if sum_cols else []), *cols)


def _add_running(batches, columns: list[str]):
    """Adds ``_run_<c>``, the sum of a column up to each row of the partition."""
    sums = dict.fromkeys(columns, 0)
    for batch in batches:
        runs = []
        for c in columns:
            runs.append(sums[c] + np.cumsum(pc.fill_null(batch.column(c), 0).to_numpy()))
            sums[c] = runs[-1][-1] if batch.num_rows else sums[c]
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, runs)], [*batch.schema.names, *[f"_run_{c}" for c in columns]])


def global_index(df: DataFrame, order: list[Column | str], idx_col: str = "idx",
                 num_partitions: int | None = None) -> tuple[DataFrame, Column]:
    """0-based position of every row in ``order`` (ties broken by the order's last columns).

    Rows are range-partitioned on the full ordering (so even one hot leading key
    spreads over partitions), sorted within partitions and checkpointed, which
    fixes each row's partition and place. A row's index is its place in its
    partition plus the sizes of all earlier partitions; the offsets table has one
    row per partition, so broadcasting it is safe. No single-task window is used.

    Returns the indexed frame and a column holding the total row count.
    """
    local = _ranged(df, order, num_partitions)
    offsets = _partition_offsets(local, [])
    out = (local.join(F.broadcast(offsets), "_pid")
           .withColumn(idx_col, (F.col("_off") + F.col("_local")).cast("long"))
           .drop("_pid", "_local", "_off"))
    return out, F.col("_total")


def running_totals(df: DataFrame, order: list[Column | str], sum_cols: list[str], idx_col: str = "idx",
                   num_partitions: int | None = None, group: list[str] | None = None) -> DataFrame:
    """Inclusive running sums ``cum_<c>`` of ``sum_cols`` in ``order``, with position and totals.

    Same layout as ``global_index``: running sums within each range partition,
    plus the totals of earlier partitions. With ``group``, sums and positions
    restart for every group value, and all groups share one ordering pass.
    Adds ``idx``, ``_total`` and ``total_<c>``.
    """
    group = group or []
    local = _ranged(df, [*group, *order], num_partitions)
    runs = {f"_run_{c}": F.col(c).cast("double" if df.schema[c].dataType.typeName() in ("double", "float") else "long") for c in sum_cols}
    local = local.mapInArrow(partial(_add_running, columns=sum_cols), local.withColumns(runs).schema)
    offsets = _partition_offsets(local, sum_cols, group)
    out = local.join(F.broadcast(offsets), ["_pid", *group]).withColumn(
        idx_col, (F.col("_off") + F.col("_local") - F.col("_first")).cast("long"))
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.col(f"_run_{c}"))
    return out.drop("_pid", "_local", "_off", "_first", *[f"_run_{c}" for c in sum_cols], *[f"_off_{c}" for c in sum_cols])


def dense_index(df: DataFrame, key: str, idx_col: str = "idx") -> DataFrame:
    """Consecutive 0-based ids for the distinct values of ``key`` in ascending order."""
    distinct = df.select(key).distinct()
    out, _ = global_index(distinct, [key], idx_col)
    return out.select(key, idx_col)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank"):
    """Best ``k`` rows per group by ``order``.

    ``row_number() <= k`` lets Spark apply a partial group limit before the
    shuffle, so a hot group sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def join_counted(rows: DataFrame, counted: DataFrame, key: str, count: str) -> DataFrame:
    """``rows`` joined with ``counted``, which has each ``key`` once and how many ``rows`` hold it.

    Keys that hold a thousandth of all rows or more, so a thousand at most, have their rows spread over all
    tasks and their own row copied to each; the rest are joined as usual. The planner may still broadcast
    ``counted`` once it knows that it is small.
    """
    checkpoint_dir(rows.sparkSession)
    counted = counted.checkpoint()
    total = counted.agg(F.sum(count)).first()[0] or 0
    frequent = [r[0] for r in counted.where(F.col(count) * 1000 >= total).select(key).collect()]
    # More parts than tasks, as hashing puts several into one task.
    parts, spread = 8 * partitions_for(rows), F.col(key).isin(frequent)
    rows = rows.withColumn("_part", F.when(spread, F.pmod(F.xxhash64(*rows.columns), F.lit(parts))).otherwise(F.lit(0)).cast("int"))
    copies = F.when(spread, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    return rows.join(counted.withColumn("_part", F.explode(copies)), [key, "_part"]).drop("_part")

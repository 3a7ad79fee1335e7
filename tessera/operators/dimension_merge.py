"""A stored dimension of client types that grows day by day.

``state_dir/days/day=<yyyyMMdd>/`` holds the hits of each client type on that day. Storing a day
again replaces it, so a stopped or repeated run ends the same, and a day that arrives late, or
again with more lines, counts in full. The dimension is derived from all stored days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DAY_SCHEMA = "ua_id string, catalog string, hits long, day string"


def run_daily_merge(spark: SparkSession, tracked: DataFrame, state_dir: str) -> DataFrame:
    """Store every day of ``tracked``, each with all its hits, and return the current dimension."""
    (tracked.groupBy(F.substring("daytime", 1, 8).alias("day"), "ua_id", "catalog").agg(F.count(F.lit(1)).alias("hits"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{state_dir}/days"))
    return current_dimension(spark, state_dir)


def current_dimension(spark: SparkSession, state_dir: str) -> DataFrame:
    """Columns ua_id, catalog, first_day and hits over all stored days."""
    return spark.read.schema(DAY_SCHEMA).parquet(f"{state_dir}/days").groupBy("ua_id").agg(
        F.min("catalog").alias("catalog"), F.min("day").alias("first_day"), F.sum("hits").alias("hits"))

"""Takes in ad log files as they arrive and stores each hit once, under its own day.

Collectors deliver late, twice, and again after a stop. Lines with the same text are one hit, wherever
they stand. A stored hit ends with a hash of its line; a batch adds the hits whose hash their day does
not hold yet. So neither the order of arrival nor the cut into batches changes what is stored, and a
batch repeated after a stop adds only what is missing.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import logs
from tessera.streaming.arrivals import add_new, open_store, watch

LINES = "file_name string, line_no long, line string"
HIT_FIELDS = ["daytime", "ua_id", "visitor_id"]


def _take(rows: DataFrame, batch_id: int, store: str) -> None:
    valid = logs.valid_ad_hits(rows.dropDuplicates(["line"])).withColumn("line_hash", F.sha2("line", 256))
    hits = logs.track_ad_hits(valid, "line_hash")
    add_new(hits.select(*HIT_FIELDS, "line_hash", F.substring("daytime", 1, 8).alias("day")), f"{store}/hits",
            F.col("line_hash"), "day", "csv")
    add_new(logs.rejected_ad_lines(rows), f"{store}/rejects", F.struct("file_name", "line_no", "line"), "reason")


def ingest_ad_files(spark: SparkSession, landing: str, store: str, checkpoint: str, files_per_batch: int = 1000,
                    interval: str | None = None) -> StreamingQuery:
    """Takes new files of ``landing`` into ``store``: tab-joined hits by day, and rejected lines by reason."""
    return watch(spark, landing, LINES, partial(_take, store=store), checkpoint, files_per_batch, interval)


def stored_hits(spark: SparkSession, store: str) -> DataFrame:
    """Columns day, daytime, ua_id and visitor_id of all stored hits."""
    schema = ", ".join(f"{c} string" for c in [*HIT_FIELDS, "line_hash", "day"])
    # Empty text is read as null.
    return open_store(spark, f"{store}/hits", schema, "csv").select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("day", *HIT_FIELDS)])


def daily_totals(hits: DataFrame) -> DataFrame:
    """Hits and distinct visitors of each day."""
    return hits.groupBy("day").agg(F.count("*").alias("hits"), F.countDistinct("visitor_id").alias("visitors"))

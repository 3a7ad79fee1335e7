"""Per-batch word counts over Structured Streaming.

Counts are computed within each micro-batch only. The sink keeps them by batch and takes each word of a
file, or of a slot of time, once, so a batch repeated after a stop changes nothing; the checkpoint makes
a restarted query go on with the first batch that it had not finished.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import space_word_tokens
from tessera.streaming.arrivals import add_new, land_files, open_store, watch


def word_counts(lines: DataFrame, keys: list[str] | None = None, value: str = "value") -> DataFrame:
    """Words split on single spaces (leading and inner empty words count, trailing ones do not)."""
    keys = keys or []
    words = lines.select(*keys, F.explode(space_word_tokens(F.col(value))).alias("word"))
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def land_feed(feed: DataFrame, landing: str) -> str:
    """Lands the feed's files in order of arrival, for a stream to take."""
    return land_files(feed.select("arrived_at", "line_no", "value", "file_name"), landing, arrived="arrived_at")


def _count(rows: DataFrame, batch_id: int, sink: str, key: str) -> None:
    counts = word_counts(rows, [key]).withColumn("batch_id", F.lit(batch_id).cast("long"))
    add_new(counts, sink, F.struct(key, "word"), "batch_id")


def file_word_counts_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_batch: int = 1,
                            interval: str | None = None) -> StreamingQuery:
    """Counts the words of new files in ``landing``, so many files in a batch."""
    return watch(spark, landing, "value string, file_name string", partial(_count, sink=sink, key="file_name"),
                 checkpoint, files_per_batch, interval)


def read_sink(spark: SparkSession, sink: str, key: str = "file_name string") -> DataFrame:
    """All batches written so far: the key, word, n and batch_id."""
    return open_store(spark, sink, f"{key}, word string, n long, batch_id long")


def utc_seconds(df: DataFrame, column: str) -> Column:
    """Whole seconds since 1970; timestamps without a time zone are UTC, whatever the session's zone."""
    at = F.col(column)
    if df.schema[column].dataType == T.TimestampNTZType():
        return F.unix_date(at.cast("date")).cast("long") * 86400 + F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)
    return F.unix_seconds(at)


def slot_word_counts_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                            files_per_batch: int = 100) -> StreamingQuery:
    """Counts the words of lines by slot of arrival, ``batch_start``. The lines of a slot have landed in one file."""
    return watch(spark, landing, "value string, batch_start long", partial(_count, sink=sink, key="batch_start"),
                 checkpoint, files_per_batch)


def socket_word_counts_stream(spark: SparkSession, host: str, port: int, sink: str, checkpoint: str,
                              seconds: int = 2) -> StreamingQuery:
    """Word counts of lines from a TCP socket, one result per batch of so many ``seconds``.

    A socket cannot be replayed, so a restart may lose lines that arrived while the query was down.
    """
    lines = spark.readStream.format("socket").option("host", host).option("port", port).load()

    def write(batch: DataFrame, batch_id: int) -> None:
        now = F.unix_seconds(F.current_timestamp())
        _count(batch.withColumn("batch_start", now - now % seconds), batch_id, sink, "batch_start")

    return (lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(processingTime=f"{seconds} seconds").start())

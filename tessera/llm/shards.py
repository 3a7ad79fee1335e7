"""Contiguous shards of near-equal byte size, cut at equal steps of a global running total.

Documents are ordered by a hash of their text, then doc_id, so equal texts lie together. The order
is range-partitioned; every partition adds up its own bytes, the totals of earlier partitions give
each one its start, and a document goes to the shard in whose stretch of the total it begins.
A shard's size is off by less than one document at either end. Null texts count as empty; each
document takes its UTF-8 bytes plus one. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import saved
from tessera.session import table

SHARDS = 8


def _add_running(batches):
    """Adds the partition's number and, for each row, the rows and bytes before it in the partition."""
    part, rows, size = TaskContext.get().partitionId(), 0, 0
    for b in batches:
        sizes = b.column("size").to_numpy()
        ends = size + np.cumsum(sizes)
        extra = {"part": np.full(len(sizes), part, np.int32), "rows_before": rows + np.arange(len(sizes)),
                 "bytes_before": ends - sizes}
        yield pa.RecordBatch.from_arrays([*b.columns, *map(pa.array, extra.values())], [*b.schema.names, *extra])
        if len(sizes):
            rows, size = rows + len(sizes), int(ends[-1])


def cut_by_size(rows: DataFrame, order: list[str], shards: int = SHARDS) -> DataFrame:
    """``rows`` with shard (0 to ``shards`` - 1) and slot (place in the shard, gapless from 0), cut by ``size``."""
    placed = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _add_running, rows.withColumns({"part": F.lit(0), "rows_before": F.lit(0).cast("long"),
                                        "bytes_before": F.lit(0).cast("long")}).schema), "shard-order")
    # One row per partition, then one per shard.
    everything = Window.partitionBy(F.lit(0))
    earlier = lambda key: everything.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column, key: F.coalesce(F.sum(column).over(earlier(key)), F.lit(0))
    parts = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    starts = saved(parts.select("part", before("bytes", "part").alias("part_bytes"), before("n", "part").alias("part_rows"),
                                F.sum("bytes").over(everything).alias("total")), "shard-starts")
    cut = (placed.join(starts, "part")
           .withColumn("shard", F.floor((F.col("part_bytes") + F.col("bytes_before")) * shards / F.col("total")).cast("int")))
    firsts = saved(cut.groupBy("shard").agg(F.count("*").alias("n"))
                   .select("shard", before("n", "shard").alias("first")), "shard-firsts")
    slot = F.col("part_rows") + F.col("rows_before") - F.col("first")
    return cut.join(firsts, "shard").select(*[placed[c] for c in rows.columns], "shard", slot.alias("slot"))


def _keys(docs: DataFrame) -> tuple[Column, Column]:
    text = F.coalesce(docs["text"], F.lit(""))
    return (F.octet_length(text) + 1).cast("long").alias("size"), F.xxhash64(text).alias("place")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The documents with their shard and slot; all other columns stay, those of an earlier sharding are replaced."""
    kept = [docs[c] for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = docs.select(F.struct(*kept).alias("row"), docs["doc_id"].alias("id"), *_keys(docs))
    return cut_by_size(rows, ["place", "id"], shards).select("row.*", "shard", "slot")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document."""
    docs = table(spark, root, "documents")
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    placed = cut_by_size(docs.select("doc_id", crc, *_keys(docs)), ["place", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))

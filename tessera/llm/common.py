"""Shared by the training-data operators: word splitting, saved intermediates, fixed-size filters."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir

SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the shared checkpoint folder and read back.

    Cuts lineage, survives lost executors, and lets the planner see the real size.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def text_words(text: Column) -> Column:
    """Words between ASCII white space, in order; an empty array for null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return let(trimmed, lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, SPACES)))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def bitmap_of(hashes: DataFrame, column: str, bits: int) -> np.ndarray:
    """A bitmap of ``2**bits`` places with the place of each 64-bit hash set.

    Built by the executors word by word; the driver receives at most ``2**(bits-6)`` pairs of numbers,
    as Arrow columns, whatever the input. Places come from the low bits of the hash.
    """
    place = F.col(column).bitwiseAND((1 << bits) - 1)
    words = (hashes.select(F.shiftright(place, 6).alias("word"), place.bitwiseAND(63).cast("int").alias("bit"))
             .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("mask")).toArrow())
    out = np.zeros(1 << (bits - 6), np.int64)
    out[words["word"].to_numpy()] = words["mask"].to_numpy()
    return out.view(np.uint64)


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which 64-bit hashes have their place set (some others may, none is missed)."""
    place = hashes & np.uint64(len(bitmap) * 64 - 1)
    return ((bitmap[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1)).astype(bool)

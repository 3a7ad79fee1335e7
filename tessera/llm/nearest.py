"""Approximate nearest neighbours by counting collisions on single projections.

Every vector is projected on ``PROJECTIONS`` random directions. Rows are dealt into blocks of even
size; a block keeps one sorted array per direction. A query opens a window around its own
projection in every array and widens all of them together, as if the vectors were hashed anew into
wider buckets. A vector that lies in enough windows is compared exactly. The search of a block ends
once the k-th smallest distance found is no larger than the radius that the windows stand for: a
nearer vector would then have shown up with a probability of at least ``CERTAINTY``.

The k best of all blocks are merged by Spark. A task holds one block and one Arrow batch of queries,
whatever the number of either. No candidate is dropped: windows widen until every vector of the
block is compared if it takes that.

Distances are Euclidean, in double precision, on the vectors as given; equal distances rank by id.
Null ids, null or empty vectors, zero vectors and those with null or non-finite components take no
part. Vectors are compared with those of their own length only. A query never finds rows that have
its own id; of several queries with one id, the vector that sorts first is searched. A row given
twice is found twice. An empty table gives no rows.
"""

from __future__ import annotations

import math
import sys
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import top_k_per_group
from tessera.session import table

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need no copy of this package

K = 10
PROJECTIONS = 64
BLOCK_ROWS = 16_384
CERTAINTY = 0.98
#: Half a window's width for radius 1; a vector at that distance then collides with probability 0.87.
HALF_WIDTH = 1.5
GROWTH = 2


def collisions_needed(projections: int = PROJECTIONS, certainty: float = CERTAINTY) -> int:
    """The largest count that a vector within the radius reaches with probability ``certainty``."""
    p = math.erf(HALF_WIDTH / math.sqrt(2))
    tail = 0.0
    for count in range(projections, 0, -1):
        tail += math.comb(projections, count) * p**count * (1 - p) ** (projections - count)
        if tail >= certainty:
            return count
    return 1


class SortedProjections:
    """The vectors of one block with their sorted projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        # A power of two changes no digit and keeps squares within range.
        self.scale = 2.0 ** np.ceil(np.log2(np.abs(vectors).max()))
        self.ids, self.vectors = ids, vectors / self.scale
        self.needed = collisions_needed()
        self.squares = np.square(self.vectors).sum(axis=1)
        self.axes = np.random.default_rng(vectors.shape[1]).standard_normal((PROJECTIONS, vectors.shape[1]))
        keys = self.axes @ self.vectors.T
        order = np.argsort(keys, axis=1)
        # All arrays lie in one, each shifted into a band of its own, so that one search serves them all.
        self.edge = 1.001 * np.abs(keys).max()
        self.bands = 2 * self.edge * np.arange(PROJECTIONS)
        self.keys = (np.take_along_axis(keys, order, 1) + self.bands[:, None]).ravel()
        self.order = order.astype(np.int32).ravel()

    def search(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest vectors found, nearest first."""
        n = len(self.ids)
        query = query / self.scale
        unseen = self.ids != own_id
        k = min(k, int(unseen.sum()))
        if not k:
            return self.ids[:0], np.zeros(0)
        centre = self.axes @ query
        place = lambda x: np.clip(x, -self.edge, self.edge) + self.bands
        first = n * np.arange(PROJECTIONS)
        low = high = np.searchsorted(self.keys, place(centre))
        # Squares by dot products tell which vectors may be among the nearest; those are measured exactly.
        square = float(query @ query)
        doubt = 1e-12 * (square + self.squares.max())
        counts, squares = np.zeros(n, np.int64), np.full(n, np.inf)
        needed, radius, kth = self.needed, 0.0, np.inf
        while True:
            # Equal vectors may differ in the last digits of their projections.
            reach = HALF_WIDTH * radius + 1e-9 * self.edge
            new_low = np.minimum(low, np.searchsorted(self.keys, place(centre - reach)))
            new_high = np.maximum(high, np.searchsorted(self.keys, place(centre + reach), "right"))
            entered = [self.order[a:b] for a, b in zip([*new_low, *high], [*low, *new_high]) if a < b]
            low, high = new_low, new_high
            if entered:
                counts += np.bincount(np.concatenate(entered), minlength=n)
                check = np.flatnonzero(unseen & (counts >= needed))
                if len(check):
                    unseen[check] = False
                    squares[check] = self.squares[check] + square - 2 * (self.vectors[check] @ query)
                    kth = np.partition(squares, k - 1)[k - 1] + doubt
            if kth <= radius * radius or not unseen.any():
                break
            # Radii at which hardly any window would take in a vector are passed over.
            below = np.where(low > first, centre + self.bands - self.keys[low - 1], np.inf)
            above = np.where(high < first + n, self.keys[np.minimum(high, len(self.keys) - 1)] - centre - self.bands, np.inf)
            gap = np.median(np.minimum(below, above)) / HALF_WIDTH
            radius = min(max(GROWTH * radius, gap, 1e-9 * self.edge), np.sqrt(max(kth, 0)) * (1 + 1e-9), 4 * self.edge)
        best = np.flatnonzero(squares <= kth + doubt)
        distance = np.sqrt(np.square(self.vectors[best] - query).sum(axis=1)) * self.scale
        nearest_first = np.lexsort((self.ids[best], distance))[:k]
        return self.ids[best][nearest_first], distance[nearest_first]


def _search_blocks(batches, k: int):
    """Rows come by length and block, the block's vectors before the queries."""
    block, ids, vectors, index = None, [], [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        size, number, asks, own = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("size", "block", "asks", "id"))
        changes = np.flatnonzero((np.diff(size) != 0) | (np.diff(number) != 0) | (np.diff(asks) != 0)) + 1
        found = []
        for a, b in zip([0, *changes], [*changes, batch.num_rows]):
            if block != (size[a], number[a]):
                block, ids, vectors, index = (size[a], number[a]), [], [], None
            rows = batch.column("vector").slice(a, b - a).flatten().to_numpy(zero_copy_only=False).reshape(b - a, -1)
            if not asks[a]:
                ids.append(own[a:b])
                vectors.append(rows)
            elif ids:
                index = index or SortedProjections(np.concatenate(ids), np.concatenate(vectors))
                for query_id, query in zip(own[a:b], rows):
                    near, distance = index.search(query_id, query, k)
                    found.append((np.full(len(near), query_id), near, distance))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Columns id, vector and size of the rows that take part."""
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & v.isNotNull()).where(finite & F.exists(v, lambda x: x != 0))
            .select(F.col(id_col).cast("long").alias("id"), v.cast("array<double>").alias("vector"), F.size(v).alias("size")))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = K, id_col: str = "vec_id", vector_col: str = "embedding",
            block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Columns query_id, rank, vec_id and score: the ``k`` nearest of ``vectors`` found for each of ``queries``."""
    rows, asked = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    blocks = max(1, math.ceil(rows.count() / block_rows))
    # By place in the input, not by id: repeated ids would fill one block.
    dealt = rows.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)).cast("int"))
    asked = (asked.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    both = dealt.withColumn("asks", F.lit(0)).unionByName(asked.withColumn("asks", F.lit(1)))
    found = (both.repartition(blocks, "block").sortWithinPartitions("size", "block", "asks")
             .mapInArrow(partial(_search_blocks, k=k), "query_id long, vec_id long, score double"))
    return (top_k_per_group(found, ["query_id"], [F.col("score"), F.col("vec_id")], k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    vectors = table(spark, root, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))

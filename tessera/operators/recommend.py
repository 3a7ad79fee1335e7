"""Matrix factorisation and what is computed from factor tables.

Factor tables stay distributed. Scoring every item for every user never emits
user x item rows: Spark lays out a grid of user and item blocks of bounded size, and
each task does the per-user work (rank of each relevant item, best k items) in NumPy.
"""

from __future__ import annotations

import sys
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.relational import dense_index, top_k_per_group
from tessera.session import checkpoint_dir

# The functions below run inside Python workers; shipping this module's code with
# them means executors need NumPy and pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A full ranking scores a block of items for a block of users in one task.
ITEM_BLOCK = 50_000
USER_BLOCK = 5_000


class RatingModel:
    """A fitted factorisation for ids of 64 bits.

    The fit itself takes 32-bit ids, so users and items are numbered from 0, in order of id; ``users``
    and ``items`` hold the id and ``number`` of each.
    """

    def __init__(self, als: ALSModel, users: DataFrame, items: DataFrame):
        self.als, self.users, self.items = als, users, items

    @property
    def user_factors(self) -> DataFrame:
        """The user id and its ``features``."""
        return _with_ids(self.als.userFactors, self.users)

    @property
    def item_factors(self) -> DataFrame:
        """The item id and its ``features``."""
        return _with_ids(self.als.itemFactors, self.items)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` with a ``prediction``; pairs with a user or item that the fit did not see are left out."""
        return self.als.transform(_numbered(pairs, self.users, self.items)).drop("user_number", "item_number")

    def save(self, path: str) -> None:
        self.als.save(f"{path}/als")
        self.users.write.parquet(f"{path}/users")
        self.items.write.parquet(f"{path}/items")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        return cls(ALSModel.load(f"{path}/als"), *(spark.read.parquet(f"{path}/{side}") for side in ("users", "items")))


def _numbered(pairs: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    return (pairs.join(users.withColumnRenamed("number", "user_number"), users.columns[0])
            .join(items.withColumnRenamed("number", "item_number"), items.columns[0]))


def _with_ids(factors: DataFrame, ids: DataFrame) -> DataFrame:
    return ids.join(factors.withColumnRenamed("id", "factor_id"), F.col("number") == F.col("factor_id")).select(
        ids.columns[0], F.transform("features", lambda x: x.cast("double")).alias("features"))


def fit_als(ratings: DataFrame, rank: int, max_iter: int = 10, reg: float = 0.01, seed: int = 7,
            user: str = "user_id", item: str = "movie_id", rating: str = "rating") -> RatingModel:
    """Explicit-feedback ALS; regularisation is scaled by each row's rating count (ALS-WR)."""
    checkpoint_dir(ratings.sparkSession)
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="user_number", itemCol="item_number", ratingCol=rating,
              implicitPrefs=False, coldStartStrategy="drop", seed=seed, nonnegative=False,
              checkpointInterval=10)
    users, items = (dense_index(ratings.select(F.col(c).cast("long")), c, "number").withColumn("number", F.col("number").cast("int"))
                    for c in (user, item))
    return RatingModel(als.fit(_numbered(ratings.select(user, item, F.col(rating).cast("float").alias(rating)), users, items)), users, items)


def dot(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def norm(a):
    return F.sqrt(F.aggregate(F.transform(a, lambda x: x * x), F.lit(0.0), lambda acc, v: acc + v))


def cosine(a, b):
    denom = norm(a) * norm(b)
    return F.when(denom == 0, F.lit(0.0)).otherwise(dot(a, b) / denom)


def nearest_by_cosine(vectors: DataFrame, id_col: str, query_id, k: int) -> DataFrame:
    """The ``k`` rows with highest cosine to the query row's vector, excluding the query by id.

    The query vector (one row) enters the plan as a literal; the top-k is a
    ``TakeOrderedAndProject``, which keeps k rows per task.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    q = vectors.where(F.col(id_col) == F.lit(query_id)).select("features").limit(1).collect()
    if not q:
        raise KeyError(f"{query_id!r} not found")
    q_vec = F.array(*[F.lit(float(x)) for x in q[0]["features"]])
    scored = (vectors.where(F.col(id_col) != F.lit(query_id))
              .select(id_col, cosine(F.col("features"), q_vec).alias("cosine")))
    top = scored.orderBy(F.col("cosine").desc(), F.col(id_col).asc()).limit(k)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(F.col("cosine").desc(), F.col(id_col).asc())))


def _cells(user_factors: DataFrame, item_factors: DataFrame, user_col: str, item_col: str, item_block: int,
           user_block: int, relevant: DataFrame | None = None) -> DataFrame:
    """All users against all items, as a grid of user blocks and item blocks.

    Every cell gets its items, then its users, each followed by their relevant items with score. So a
    task streams users past one block of items, however many there are of either.
    """
    parts = [max(1, -(-df.count() // size)) for df, size in ((item_factors, item_block), (user_factors, user_block))]
    dealt = lambda col, n: F.pmod(F.xxhash64(col), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    null = lambda kind: F.lit(None).cast(kind)
    rows = item_factors.select(dealt(item_col, parts[0]).alias("items"), every(parts[1]).alias("users"), null("long").alias("user"),
                               F.col(item_col).alias("item"), "features", null("double").alias("score"))
    rows = rows.unionByName(user_factors.select(
        every(parts[0]).alias("items"), dealt(user_col, parts[1]).alias("users"), F.col(user_col).alias("user"),
        null("long").alias("item"), "features", null("double").alias("score")))
    if relevant is not None:
        rows = rows.unionByName(relevant.select(
            every(parts[0]).alias("items"), dealt(user_col, parts[1]).alias("users"), F.col(user_col).alias("user"),
            F.col(item_col).alias("item"), null("array<double>").alias("features"), "score"))
    # Nulls come first: items before users, and a user's factors before the relevant items.
    return rows.repartition(parts[0] * parts[1], "items", "users").sortWithinPartitions("items", "users", "user", "item")


def _users_in_cells(batches):
    """For each user of a cell: the user, item ids, the user's scores for them, relevant ids, their scores.

    Only one user's scores are held at a time.
    """
    cell = user = scores = matrix = None
    ids, vectors = [], []
    for batch in batches:
        if not batch.num_rows:
            continue
        items, users, own = (pc.fill_null(batch.column(c), 0).to_numpy() for c in ("items", "users", "user"))
        is_item = batch.column("user").is_null().to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.r_[True, np.any([np.diff(x) != 0 for x in (items, users, own, is_item.view(np.int8))], axis=0)])
        for a, b in zip(starts, [*starts[1:], batch.num_rows]):
            if cell != (items[a], users[a]):
                cell, user, matrix, ids, vectors = (items[a], users[a]), None, None, [], []
            features = batch.column("features").slice(a, b - a)
            if is_item[a]:
                ids.append(batch.column("item").slice(a, b - a).to_numpy())
                vectors.append(features.flatten().to_numpy().reshape(b - a, -1))
                continue
            if not ids:
                continue
            if matrix is None:
                cell_ids, matrix, vectors = np.concatenate(ids), np.ascontiguousarray(np.concatenate(vectors).T), []
            if user != own[a]:
                # One factor after the other, as the column function ``dot`` adds them, so equal pairs score equal.
                user, scores = own[a], np.zeros(len(cell_ids))
                for weight, column in zip(features.flatten().to_numpy(), matrix):
                    scores += weight * column
            rated = batch.column("score").slice(a, b - a)
            known = rated.is_valid()
            yield user, cell_ids, scores, batch.column("item").slice(a, b - a).filter(known).to_numpy(), rated.drop_null().to_numpy()


def _emit(rows, names: list[str], together: int = 10_000):
    """The columns that ``rows`` gives user by user, so many values at a time."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[0])
        if size >= together:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], names)


def _count_better(batches, names: list[str]):
    """How many items of the cell rank before each relevant item."""
    def rows():
        for user, ids, scores, rated, own in _users_in_cells(batches):
            if len(rated):
                order = np.lexsort((ids, -scores))
                falling, by_rank = -scores[order], ids[order]
                first, last = np.searchsorted(falling, -own), np.searchsorted(falling, -own, "right")
                better = first + [np.searchsorted(by_rank[i:j], x) for i, j, x in zip(first, last, rated)]
                yield np.full(len(rated), user), rated, better

    return _emit(rows(), names)


def _best(batches, k: int, names: list[str]):
    """The best ``k`` items of the cell for each user."""
    def rows():
        for user, ids, scores, _, _ in _users_in_cells(batches):
            least = np.partition(scores, -k)[-k] if k < len(scores) else -np.inf
            top = np.flatnonzero(scores >= least)
            top = top[np.lexsort((ids[top], -scores[top]))[:k]]
            yield np.full(len(top), user), ids[top], scores[top]

    return _emit(rows(), names)


def relevant_item_ranks(user_factors: DataFrame, item_factors: DataFrame, relevant: DataFrame,
                        user_col: str = "user_id", item_col: str = "movie_id",
                        block: int = ITEM_BLOCK, user_block: int = USER_BLOCK) -> DataFrame:
    """Rank (1-based) of each relevant (user, item) in the user's full item ranking.

    The ranking orders all items by score descending, ties by item id. Each block of items tells how many
    of its items come before a relevant one; a rank is the sum plus one. Relevant items without a factor
    get no rank.
    """
    scored = (relevant.distinct().join(item_factors.withColumnRenamed("features", "item_vec"), item_col).join(user_factors, user_col)
              .select(user_col, item_col, dot(F.col("features"), F.col("item_vec")).alias("score")))
    names = [user_col, item_col, "better"]
    counts = _cells(user_factors, item_factors, user_col, item_col, block, user_block, scored).mapInArrow(
        partial(_count_better, names=names), ", ".join(f"{n} long" for n in names))
    return counts.groupBy(user_col, item_col).agg((F.sum("better") + 1).alias("rank"))


def top_items(user_factors: DataFrame, item_factors: DataFrame, k: int, user_col: str = "user_id",
              item_col: str = "movie_id", block: int = ITEM_BLOCK, user_block: int = USER_BLOCK) -> DataFrame:
    """Exact best ``k`` items per user by score, ties by item id, ranks 1..k.

    Each block of items gives its own best ``k``; the final pick runs over these.
    """
    names = [user_col, item_col, "score"]
    best = _cells(user_factors.select(user_col, "features"), item_factors, user_col, item_col, block, user_block).mapInArrow(
        partial(_best, k=k, names=names), f"{user_col} long, {item_col} long, score double")
    return top_k_per_group(best, [user_col], [F.col("score").desc(), F.col(item_col).asc()], k)


def average_precision(ranks: DataFrame, relevant_counts: DataFrame, user_col: str = "user_id",
                      k: int | None = None) -> DataFrame:
    """Per-user AP from the ranks of relevant items: sum of (hits so far / rank) over hits,
    divided by the number of relevant items. Users with no ranked hit score 0.
    """
    if k is not None:
        ranks = ranks.where(F.col("rank") <= k)
    w = Window.partitionBy(user_col).orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    prec = ranks.withColumn("_hits", F.count(F.lit(1)).over(w)).withColumn("_p", F.col("_hits") / F.col("rank"))
    sums = prec.groupBy(user_col).agg(F.sum("_p").alias("_sp"))
    return (relevant_counts.join(sums, user_col, "left")
            .select(user_col, F.when(F.col("n_relevant") > 0, F.coalesce(F.col("_sp"), F.lit(0.0)) /
                                     F.col("n_relevant")).otherwise(F.lit(0.0)).alias("ap")))

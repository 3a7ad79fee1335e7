"""Movie rating jobs: file and database round trips, rating summaries, per-user
orderings and splits, genre decoding, and factorisation-based recommendation.
"""

from __future__ import annotations

import math
import uuid

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import split_keep_inner
from tessera.operators import recommend as rec
from tessera.operators.relational import broadcast_if_small, dense_index, global_index, top_k_per_group
from tessera.session import fresh_dir, table
from tessera.sources import files, jdbc

RATING_COLS = ["user_id", "movie_id", "rating", "rated_at"]


def _ratings(spark, root):
    return table(spark, root, "ratings").select(*RATING_COLS)


def _titles(spark, root):
    return broadcast_if_small(table(spark, root, "movies").select("movie_id", "title"))


# ---------------------------------------------------------------------------
# Sources and sinks
# ---------------------------------------------------------------------------

def ratings_parquet_copy(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ratings written to a new Parquet folder and read back with the stored schema."""
    out_dir = out_dir or fresh_dir(spark, "ratings-parquet")
    return files.round_trip_parquet(_ratings(spark, root), out_dir)


RATING_TEXT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
])


def ratings_delimited_read(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ratings written as tab-separated lines, read back with a fixed three-column schema."""
    out_dir = out_dir or fresh_dir(spark, "ratings-tsv")
    line = F.concat_ws("\t", F.col("user_id").cast("string"), F.col("movie_id").cast("string"),
                       F.col("rating").cast("long").cast("string"), F.col("rated_at").cast("string"))
    files.write_lines(_ratings(spark, root), line, out_dir)
    return files.read_delimited(spark, out_dir, "\t", RATING_TEXT_SCHEMA)


def movies_jdbc_read(spark: SparkSession, root: str, url: str | None = None, table_name: str = "MOVIES",
                     properties: dict | None = None, num_partitions: int = 4) -> DataFrame:
    """Movies loaded into a database table, then read back in parallel ranges of movie_id.

    Without a ``url`` an in-memory embedded Derby database of this JVM is used,
    which tasks can only reach in a local session.
    """
    props = dict(properties or {})
    if url is None:
        url = f"jdbc:derby:memory:tessera_{uuid.uuid4().hex[:8]};create=true"
        props.setdefault("driver", "org.apache.derby.jdbc.EmbeddedDriver")
    movies = table(spark, root, "movies").select("movie_id", "title", "release_date", "url")
    jdbc.write_jdbc(movies, url, table_name, props)
    read_url = url.replace(";create=true", "")
    df = jdbc.read_jdbc(spark, read_url, table_name, props, partition_column="movie_id",
                        num_partitions=num_partitions)
    df = jdbc.normalise_names(df)
    return df.select(F.col("movie_id").cast("long"), F.col("title").cast("string"),
                     F.col("release_date").cast("string"), F.col("url").cast("string"))


MOVIE_RATING_COUNTS_SQL = """
SELECT r.movie_id, m.title, COUNT(*) AS n, ROUND(AVG(r.rating), 6) AS mean_rating
FROM {ratings_view} r
LEFT JOIN parquet.`{movies_path}` m ON m.movie_id = r.movie_id
GROUP BY r.movie_id, m.title
"""


def sql_movie_rating_counts(spark: SparkSession, root: str) -> DataFrame:
    """Spark SQL over a named view of ratings and, by path, the movie file."""
    view = f"ratings_{uuid.uuid4().hex[:8]}"
    _ratings(spark, root).createOrReplaceTempView(view)
    sql = MOVIE_RATING_COUNTS_SQL.format(ratings_view=view, movies_path=f"{root.rstrip('/')}/movies.parquet")
    return spark.sql(sql).select(F.col("movie_id").cast("long"), "title", F.col("n").cast("long"),
                                 F.col("mean_rating").cast("double"))


# ---------------------------------------------------------------------------
# Summaries and per-user shapes
# ---------------------------------------------------------------------------

def rating_totals(spark: SparkSession, root: str) -> DataFrame:
    r = _ratings(spark, root)
    return r.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("rating") >= 4).cast("long").alias("high"),
        F.avg("rating").alias("mean_rating"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("movie_id").alias("movies"),
        F.countDistinct("user_id", "movie_id").alias("pairs"),
    )


def user_movie_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each user's distinct rated movies, ascending, and row count.

    Rows are first combined per (user, movie), so the per-user list is built from
    one row per distinct movie, however many rows a heavy rater has.
    """
    pairs = _ratings(spark, root).groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("c"))
    return pairs.groupBy("user_id").agg(F.sort_array(F.collect_list("movie_id")).alias("movies"),
                                        F.sum("c").cast("long").alias("n_rows"))


def dense_user_index(spark: SparkSession, root: str) -> DataFrame:
    return dense_index(_ratings(spark, root), "user_id", "idx")


def expand_rating_range(spark: SparkSession, root: str) -> DataFrame:
    """Rows k = 1..r for each rating r (none when r < 1)."""
    r = _ratings(spark, root).withColumn("r", F.col("rating").cast("int"))
    ks = F.when(F.col("r") >= 1, F.sequence(F.lit(1), F.col("r"))).otherwise(F.array().cast("array<int>"))
    return r.select("user_id", "movie_id", F.explode(ks).alias("k"))


def latest_ratings(r: DataFrame) -> DataFrame:
    """One rating per (user, movie): the latest by time, ties to the higher rating."""
    return (r.groupBy("user_id", "movie_id")
            .agg(F.max(F.struct("rated_at", "rating")).alias("last"))
            .select("user_id", "movie_id", F.col("last.rating").alias("rating")))


def user_top_rated(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    latest = latest_ratings(_ratings(spark, root))
    top = top_k_per_group(latest, ["user_id"], [F.col("rating").desc(), F.col("movie_id").asc()], k)
    return (top.join(_titles(spark, root), "movie_id", "left")
            .select("user_id", F.col("rank").cast("int"), "movie_id", "title", "rating"))


def holdout_per_user(spark: SparkSession, root: str, start: int = 1, stop: int = 10,
                     max_test: int = 0) -> DataFrame:
    """Per user, positions ``start..stop`` by (rated_at, movie_id, rating) go to test.

    Positions come from one global ordering (range-partitioned, so a heavy rater
    is spread over tasks) minus each user's first index. ``max_test > 0`` caps
    the qualifying rows overall, taking users in ascending id.
    """
    order = ["user_id", "rated_at", "movie_id", "rating"]
    indexed, _ = global_index(_ratings(spark, root), order, "gidx")
    first = indexed.groupBy("user_id").agg(F.min("gidx").alias("first"))
    pos = indexed.join(first, "user_id").withColumn("pos", (F.col("gidx") - F.col("first") + 1).cast("int"))
    qualifies = (F.col("pos") >= start) & (F.col("pos") <= stop)
    if max_test > 0:
        q = pos.where(qualifies)
        q_indexed, _ = global_index(q.select("gidx"), ["gidx"], "qidx")
        pos = pos.join(q_indexed, "gidx", "left")
        qualifies = qualifies & (F.col("qidx") < max_test)
    return pos.select(*RATING_COLS, "pos", F.when(qualifies, F.lit("test")).otherwise(F.lit("base")).alias("set"))


def k_folds(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """fold = floor(idx * k / n) over all rows ordered by user, movie, time, rating."""
    order = ["user_id", "movie_id", "rated_at", "rating"]
    indexed, total = global_index(_ratings(spark, root), order, "idx")
    return indexed.select(*RATING_COLS, F.floor(F.col("idx") * k / total).cast("int").alias("fold"))


# ---------------------------------------------------------------------------
# Genres and baskets
# ---------------------------------------------------------------------------

def movie_genres(spark: SparkSession, root: str) -> DataFrame:
    """(movie_id, pos, genre) for every set flag whose position names a genre."""
    movies = table(spark, root, "movies").select("movie_id", "genre_flags")
    genres = broadcast_if_small(table(spark, root, "genres").select("genre", F.col("genre_idx").alias("pos")))
    flags = movies.select("movie_id", F.posexplode("genre_flags").alias("pos", "flag")).where(F.col("flag") == 1)
    return flags.join(genres, "pos").select("movie_id", "pos", "genre")


def decode_genres(spark: SparkSession, root: str) -> DataFrame:
    """Each movie's genre names in flag order; an empty list when none applies."""
    movies = table(spark, root, "movies").select("movie_id", "title")
    names = (movie_genres(spark, root).groupBy("movie_id")
             .agg(F.array_sort(F.collect_list(F.struct("pos", "genre"))).alias("g"))
             .select("movie_id", F.transform("g", lambda s: s["genre"]).alias("genres")))
    return (movies.join(names, "movie_id", "left")
            .select("movie_id", "title", F.coalesce("genres", F.array().cast("array<string>")).alias("genres")))


def genre_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Ratings, raters and mean rating per genre; unknown or genre-less movies under NULL."""
    mg = broadcast_if_small(movie_genres(spark, root).select("movie_id", "genre"))
    rated = _ratings(spark, root).join(mg, "movie_id", "left")
    return rated.groupBy("genre").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("raters"),
                                      F.avg("rating").alias("mean_rating"))


def user_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Per user, liked titles (rating >= 4, ascending movie_id) as a comma line, then items and item map."""
    liked = _ratings(spark, root).where(F.col("rating") >= 4).select("user_id", "movie_id").distinct()
    titled = liked.join(_titles(spark, root), "movie_id", "left")
    lines = (titled.groupBy("user_id")
             .agg(F.array_sort(F.collect_list(F.struct("movie_id", "title"))).alias("t"))
             .select("user_id", F.array_join(F.transform("t", lambda s: s["title"]), ",").alias("line")))
    items = split_keep_inner(F.col("line"), ",")
    distinct = F.array_distinct(items)
    return lines.select("user_id", items.alias("items"),
                        F.map_from_arrays(distinct, F.transform(distinct, lambda _: F.lit(0))).alias("item_map"))


# ---------------------------------------------------------------------------
# Ranking quality without a model
# ---------------------------------------------------------------------------

def ranking_map_from_scores(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """MAP@k of each user's rated movies ranked by mean rating against movies rated 4+."""
    per = (_ratings(spark, root).groupBy("user_id", "movie_id")
           .agg(F.avg("rating").alias("score"), F.max(F.when(F.col("rating") >= 4, 1).otherwise(0)).alias("rel")))
    n_rel = per.groupBy("user_id").agg(F.sum("rel").alias("n_relevant"))
    ranked = top_k_per_group(per, ["user_id"], [F.col("score").desc(), F.col("movie_id").asc()], k)
    hits = ranked.where(F.col("rel") == 1).select("user_id", "rank")
    ap = rec.average_precision(hits, n_rel, "user_id")
    return ap.agg(F.count(F.lit(1)).alias("users"), F.avg("ap").alias("map_at_10"))


# ---------------------------------------------------------------------------
# Factorisation
# ---------------------------------------------------------------------------

def _factors(model):
    return model.user_factors, model.item_factors


def _mse(scored: DataFrame) -> DataFrame:
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("mse")).withColumn(
        "rmse", F.sqrt("mse"))


def ratings_mse(spark: SparkSession, root: str) -> DataFrame:
    """Training error of rank-50 ALS over the rating rows it can predict."""
    r = _ratings(spark, root)
    model = rec.fit_als(r, rank=50, max_iter=10, reg=0.01)
    return _mse(model.predict(r.select("user_id", "movie_id", "rating")))


def ratings_als_fit_save(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Fit rank-10 ALS, save it, reload it and score every rating row with the reloaded copy."""
    r = _ratings(spark, root)
    model = rec.fit_als(r, rank=10, max_iter=10, reg=0.01)
    model_dir = model_dir or fresh_dir(spark, "als-model")
    model.save(model_dir)
    scored = rec.RatingModel.load(spark, model_dir).predict(r.select("user_id", "movie_id", "rating"))
    return _mse(scored).select(F.col("n").cast("long"), "mse", "rmse")


def recommend_titles(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Ten best movies per user by predicted score over the whole catalogue, with titles."""
    model = rec.fit_als(_ratings(spark, root), rank=50, max_iter=10, reg=0.01)
    users, items = _factors(model)
    top = rec.top_items(users, items, k)
    return (top.join(_titles(spark, root), "movie_id", "left")
            .select("user_id", F.col("rank").cast("int"), "movie_id", "title", "score"))


def similar_movies(spark: SparkSession, root: str, movie_id: int | None = None, k: int = 10) -> DataFrame:
    """Movies nearest to ``movie_id`` by cosine of item factors, with titles.

    Without a ``movie_id``, movie 567 is asked for, or the smallest rated id if 567 has no ratings.
    """
    rated = _ratings(spark, root).select("movie_id")
    if movie_id is None:
        movie_id = 567 if rated.where("movie_id = 567").limit(1).count() else rated.agg(F.min("movie_id")).first()[0]
    elif not rated.where(F.col("movie_id") == movie_id).limit(1).count():
        raise ValueError(f"movie {movie_id} has no ratings")
    model = rec.fit_als(_ratings(spark, root), rank=50, max_iter=10, reg=0.01)
    _, items = _factors(model)
    near = rec.nearest_by_cosine(items, "movie_id", movie_id, k)
    return (near.join(_titles(spark, root), "movie_id", "left")
            .select(F.col("pos").cast("int"), "movie_id", "title", "cosine"))


def ratings_map(spark: SparkSession, root: str) -> DataFrame:
    """Mean average precision of full per-user rankings from rank-50 ALS against rated movies."""
    r = _ratings(spark, root)
    model = rec.fit_als(r, rank=50, max_iter=10, reg=0.01)
    users, items = _factors(model)
    relevant = r.select("user_id", "movie_id").distinct()
    n_rel = relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_relevant"))
    ranks = rec.relevant_item_ranks(users, items, relevant)
    ap = rec.average_precision(ranks, n_rel, "user_id")
    return ap.agg(F.count(F.lit(1)).alias("users"), F.avg("ap").alias("mean_average_precision"))


def _segment(factors: DataFrame, id_col: str, side: str, k: int, seed: int) -> DataFrame:
    vec = factors.select(F.col(id_col).alias("id"), "features", array_to_vector("features").alias("v"))
    model = KMeans(k=k, maxIter=10, seed=seed, featuresCol="v", predictionCol="cluster").fit(vec)
    centers = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in model.clusterCenters()])
    out = model.transform(vec)
    centre = F.element_at(centers, F.col("cluster") + 1)
    dist = F.sqrt(F.aggregate(F.zip_with("features", centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                              lambda acc, x: acc + x))
    return out.select(F.lit(side).alias("side"), F.col("id").cast("long"), F.col("cluster").cast("int"),
                      dist.alias("distance"))


def factor_profile(factors: DataFrame, side: str) -> DataFrame:
    """Number of vectors, mean and sample variance (0 for a single vector) for each dimension of a factor table."""
    flat = factors.select(F.posexplode("features").alias("pos", "x"))
    return flat.groupBy("pos").agg(F.count("*").alias("n"), F.avg("x").alias("mean"),
                                   F.coalesce(F.var_samp("x"), F.lit(0.0)).alias("variance")).select(F.lit(side).alias("side"), "*")


def _profiled_factors(spark: SparkSession, root: str, out_dir: str | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rank-10 user and movie factors (lambda 0.1), and their profile as stored."""
    users, items = _factors(rec.fit_als(_ratings(spark, root), rank=10, max_iter=10, reg=0.1))
    profile = factor_profile(users, "user").unionByName(factor_profile(items, "movie"))
    return users, items, files.round_trip_parquet(profile, out_dir or fresh_dir(spark, "factor-profile"))


def factor_segments(spark: SparkSession, root: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Five k-means segments each for user and movie factors; the factors' profile is stored in ``out_dir``."""
    users, items, _ = _profiled_factors(spark, root, out_dir)
    return _segment(users, "user_id", "user", k, 11).unionByName(_segment(items, "movie_id", "movie", k, 13))


def factor_profiles(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Mean and variance of each factor dimension, to judge whether factors need scaling before clustering."""
    return _profiled_factors(spark, root, out_dir)[2]


#: Movies of one user that one task pairs with the user's others.
PAIR_BLOCK = 1000


def user_pairs(liked: DataFrame) -> DataFrame:
    """Pairs a < b of each user's movies, with their columns ``of`` as n_a and n_b.

    The movies of a user with many are dealt out in blocks, and each block meets all movies of that user,
    so no task builds all pairs of one user.
    """
    blocks = liked.groupBy("user_id").agg(F.ceil(F.count("*") / PAIR_BLOCK).cast("int").alias("blocks"))
    dealt = liked.join(blocks, "user_id")
    a = dealt.select("user_id", F.pmod(F.xxhash64("movie_id"), F.col("blocks")).cast("int").alias("block"),
                     F.col("movie_id").alias("movie_a"), F.col("of").alias("n_a"))
    b = dealt.select("user_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                     F.col("movie_id").alias("movie_b"), F.col("of").alias("n_b"))
    return a.join(b, ["user_id", "block"]).where("movie_a < movie_b")


def movie_pair_rules(spark: SparkSession, root: str, min_support: float = 0.01) -> DataFrame:
    """Rules 'who likes A also likes B' over users' sets of movies rated 4 or more.

    A pair cannot be more frequent than its rarer movie, so rare movies leave before pairs are built.
    """
    liked = files.round_trip_parquet(_ratings(spark, root).where("rating >= 4").select("user_id", "movie_id").distinct(),
                                     fresh_dir(spark, "liked-movies"))
    users = liked.select("user_id").distinct().count()
    least = max(1, math.ceil(round(min_support * users, 6)))
    counts = liked.groupBy("movie_id").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    frequent = liked.join(counts, "movie_id").select("user_id", "movie_id", F.col("n").alias("of"))
    pairs = (user_pairs(frequent).groupBy("movie_a", "movie_b")
             .agg(F.count("*").alias("n"), F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b")).where(F.col("n") >= least))
    pairs = files.round_trip_parquet(pairs, fresh_dir(spark, "movie-pairs"))
    turned = pairs.select(F.col("movie_b").alias("movie_a"), F.col("movie_a").alias("movie_b"), "n", F.col("n_b").alias("n_a"), F.col("n_a").alias("n_b"))
    rules = pairs.unionByName(turned)
    titles = table(spark, root, "movies")
    for side in "ab":
        rules = rules.join(titles.select(F.col("movie_id").alias(f"movie_{side}"), F.col("title").alias(f"title_{side}")), f"movie_{side}", "left")
    return rules.select("movie_a", "movie_b", "title_a", "title_b", "n", (F.col("n") / users).alias("support"), (F.col("n") / F.col("n_a")).alias("confidence"),
                        (F.col("n") * users / (F.col("n_a") * F.col("n_b"))).alias("lift"))

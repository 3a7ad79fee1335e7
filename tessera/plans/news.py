"""News-group corpus jobs: sampling, vocabulary profiling and cleaning, term
counts and weights, word indexing, word vectors, topics and a text classifier.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import IDF, CountVectorizer, HashingTF, RegexTokenizer, StringIndexer, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import recommend as rec
from tessera.operators import text as tx
from tessera.operators.relational import broadcast_if_small, global_index, join_counted
from tessera.operators.splits import hash_split, sample_with_replacement
from tessera.session import checkpoint_dir, fresh_dir, table
from tessera.sources import files

N_BUCKETS = 500_000


def _posts(spark, root):
    return table(spark, root, "posts").select("path", "text")


def posts_folder_read(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Posts written as a tree of text files, one each, and read back with their folder's name as label."""
    out_dir = out_dir or fresh_dir(spark, "posts-tree")
    files.write_tree(_posts(spark, root), out_dir)
    return files.read_tree(spark, out_dir)


def posts_sample(spark: SparkSession, root: str, fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Posts sampled with replacement: each post repeated Poisson(fraction) times, keyed by its path."""
    return sample_with_replacement(_posts(spark, root), "path", fraction, seed)


def news_vocabulary_profile(spark: SparkSession, root: str) -> DataFrame:
    return tx.vocabulary_profile(_posts(spark, root))


def news_clean_tokens(spark: SparkSession, root: str) -> DataFrame:
    posts = _posts(spark, root)
    cleaned = tx.clean_tokens(posts)
    return cleaned.select("path", tx.group_label(F.col("path")).alias("label"), "tokens")


def posts_per_group(spark: SparkSession, root: str) -> DataFrame:
    """Posts and distinct texts per group, ranked by count (ties by label)."""
    per = (_posts(spark, root).groupBy(tx.group_label(F.col("path")).alias("label"))
           .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("text").alias("distinct_texts")))
    w = Window.orderBy(F.col("n").desc(), F.col("label").asc())
    return per.withColumn("rank", F.row_number().over(w).cast("int"))


def top_tokens(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k most and k least frequent tokens at the 'minlen' stage, ties by token."""
    prof = tx.vocabulary_profile(_posts(spark, root)).where(F.col("stage") == "minlen").select("token", "n")
    most = prof.orderBy(F.col("n").desc(), F.col("token").asc()).limit(k)
    least = prof.orderBy(F.col("n").asc(), F.col("token").asc()).limit(k)
    wm = Window.orderBy(F.col("n").desc(), F.col("token").asc())
    wl = Window.orderBy(F.col("n").asc(), F.col("token").asc())
    return (most.select(F.lit("most").alias("side"), F.row_number().over(wm).cast("int").alias("pos"), "token", "n")
            .unionByName(least.select(F.lit("least").alias("side"), F.row_number().over(wl).cast("int").alias("pos"),
                                      "token", "n")))


def hashed_term_counts(spark: SparkSession, root: str, n_features: int = N_BUCKETS) -> DataFrame:
    """Per post, occurrences of lower-cased whitespace tokens in Murmur3 hash buckets (non-zero only)."""
    toks = _posts(spark, root).select("path", F.explode(tx.whitespace_tokens(F.col("text"))).alias("t"))
    return (toks.select("path", F.pmod(F.hash("t"), F.lit(n_features)).cast("int").alias("bucket"))
            .groupBy("path", "bucket").agg(F.count(F.lit(1)).cast("double").alias("count")))


def tf_idf(spark: SparkSession, root: str) -> DataFrame:
    """tf x ln((N + 1) / (df + 1)) for every (post, term)."""
    posts = _posts(spark, root)
    n_docs = posts.count()
    tf = (posts.select("path", F.explode(tx.whitespace_tokens(F.col("text"))).alias("term"))
          .groupBy("path", "term").agg(F.count(F.lit(1)).cast("double").alias("tf")))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weighted = join_counted(tf, df, "term", "df")
    return weighted.select("path", "term", "tf",
                           (F.col("tf") * F.log(F.lit(float(n_docs + 1)) / (F.col("df") + 1))).alias("weight"))


def corpus_vocabulary(posts: DataFrame, min_count: int = 5) -> DataFrame:
    """Words (case kept) with count >= min_count, indexed 0.. by count descending, ties by word."""
    counts = tx.token_counts(posts, tx.whitespace_tokens(F.col("text"), lower=False)).where(F.col("n") >= min_count)
    indexed, _ = global_index(counts, [F.col("n").desc(), F.col("token").asc()], "index")
    return indexed.select(F.col("token").alias("word"), F.col("index").cast("int"), F.col("n").alias("count"))


def encode_posts(posts: DataFrame, vocab: DataFrame, max_len: int = 1000) -> DataFrame:
    toks = posts.select("path", F.posexplode(tx.whitespace_tokens(F.col("text"), lower=False)).alias("pos", "word"))
    known = join_counted(toks, vocab.select("word", "index", "count"), "word", "count")
    w = Window.partitionBy("path").orderBy("pos")
    numbered = known.withColumn("k", F.row_number().over(w) - 1)
    return (numbered.groupBy("path", F.floor(F.col("k") / max_len).cast("int").alias("chunk"))
            .agg(F.array_sort(F.collect_list(F.struct("k", "index"))).alias("s"))
            .select("path", "chunk", F.transform("s", lambda x: x["index"]).alias("word_idx")))


def _stored_vocabulary(posts: DataFrame, min_count: int, path: str) -> DataFrame:
    vocab = files.round_trip_parquet(corpus_vocabulary(posts, min_count), path)
    if vocab.isEmpty():
        raise ValueError("empty vocabulary: no word occurs often enough")
    return vocab


def encode_corpus(spark: SparkSession, root: str, min_count: int = 5, max_len: int = 1000, out_dir: str | None = None) -> DataFrame:
    """Each post's known words as vocabulary indices, in chunks of at most ``max_len``; the vocabulary is stored in ``out_dir``."""
    posts = _posts(spark, root)
    return encode_posts(posts, _stored_vocabulary(posts, min_count, out_dir or fresh_dir(spark, "vocabulary")), max_len)


def encode_corpus_vocabulary(spark: SparkSession, root: str, min_count: int = 5, out_dir: str | None = None) -> DataFrame:
    """Frequent words with the index that the encoded corpus uses, and their count."""
    vocab = _stored_vocabulary(_posts(spark, root), min_count, out_dir or fresh_dir(spark, "vocabulary"))
    return vocab.select("word", F.col("index").alias("idx"), F.col("count").alias("n"))


# Word vectors train one copy for so many posts, then join the copies.
POSTS_PER_TASK = 50_000


def word_vector_model(spark: SparkSession, root: str, seed: int = 1):
    posts = _posts(spark, root).select(tx.whitespace_tokens(F.col("text")).alias("words"))
    parts = 1 + posts.count() // POSTS_PER_TASK
    w2v = Word2Vec(vectorSize=100, minCount=5, windowSize=5, stepSize=0.025, maxIter=1, seed=seed, numPartitions=parts,
                   inputCol="words", outputCol="vec")
    return w2v.fit(posts)


def word_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Skip-gram vectors (hierarchical softmax, size 100, window 5, min count 5, one pass)."""
    vecs = word_vector_model(spark, root).getVectors()
    return vecs.select("word", vector_to_array("vector").alias("vector"))


def synonyms(spark: SparkSession, root: str, word: str | None = None, k: int = 10) -> DataFrame:
    """The k words nearest to ``word`` by cosine of learned vectors (default: the most frequent word)."""
    vecs = word_vectors(spark, root).select("word", F.col("vector").alias("features"))
    if word is None:
        counts = tx.token_counts(_posts(spark, root), tx.whitespace_tokens(F.col("text")))
        word = counts.join(vecs.select(F.col("word").alias("token")), "token").orderBy(
            F.col("n").desc(), F.col("token").asc()).first()["token"]
    near = rec.nearest_by_cosine(vecs, "word", word, k)
    return near.select(F.col("pos").cast("int"), "word", "cosine")


def topics_lda(spark: SparkSession, root: str, k: int = 3, iters: int = 20) -> DataFrame:
    """EM LDA over cleaned-token counts: k 3, concentrations 5, seed 0, checkpoint every 10 iterations."""
    checkpoint_dir(spark)
    docs = news_clean_tokens(spark, root).select("tokens")
    cv = CountVectorizer(inputCol="tokens", outputCol="features", minDF=1.0, vocabSize=2**31 - 1).fit(docs)
    vocab = spark.createDataFrame([(i, t) for i, t in enumerate(cv.vocabulary)], "idx int, term string")
    lda = LDA(k=k, maxIter=iters, optimizer="em", docConcentration=[5.0], topicConcentration=5.0, seed=0,
              checkpointInterval=10, featuresCol="features")
    model = lda.fit(cv.transform(docs))
    topics = model.describeTopics(maxTermsPerTopic=len(cv.vocabulary))
    flat = topics.select(F.col("topic").cast("int"),
                         F.explode(F.arrays_zip("termIndices", "termWeights")).alias("z"))
    flat = flat.select("topic", F.col("z.termIndices").alias("idx"), F.col("z.termWeights").alias("weight"))
    return flat.join(broadcast_if_small(vocab), "idx").select("topic", "term", "weight")


def text_classifier_bayes(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Hashed TF-IDF and multinomial naive Bayes; accuracy on train and held-out posts (reloaded model)."""
    posts = _posts(spark, root).withColumn("group", tx.group_label(F.col("path")))
    train, test = hash_split(posts, "path", 0.7, 29)
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="group", outputCol="label", handleInvalid="keep"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\s+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=N_BUCKETS),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial"),
    ])
    model = pipe.fit(train)
    model_dir = model_dir or fresh_dir(spark, "text-bayes")
    model.write().save(model_dir)
    loaded = PipelineModel.load(model_dir)
    out = None
    for name, part_df in (("train", train), ("test", test)):
        scored = loaded.transform(part_df)
        m = scored.agg(F.count(F.lit(1)).alias("n"),
                       F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
        m = m.select(F.lit(name).alias("split"), "n", "accuracy")
        out = m if out is None else out.unionByName(m)
    return out

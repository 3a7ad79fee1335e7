import pytest
from pyspark.sql import functions as F

from tessera.plans import news
from tessera.plans.reference_sql import reference_sql
from tests.helpers import assert_same_rows, duck

EXACT = ["posts_per_group", "news_vocabulary_profile", "top_tokens", "news_clean_tokens", "tf_idf", "encode_corpus"]


@pytest.mark.parametrize("name", EXACT)
@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_news_queries_match_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    _, want = duck(root, reference_sql(name))
    assert_same_rows(getattr(news, name)(spark, root), want)


def test_hashed_counts_add_up(spark, root):
    counts = news.hashed_term_counts(spark, root).groupBy("path").agg(F.sum("count").alias("s"))
    tokens = news._posts(spark, root).select(
        "path", F.size(news.tx.whitespace_tokens(F.col("text"))).alias("t"))
    bad = tokens.join(counts, "path", "left").where(F.coalesce("s", F.lit(0.0)) != F.col("t"))
    assert bad.count() == 0


def test_sample_is_repeatable(spark, root):
    a = news.posts_sample(spark, root)
    b = news.posts_sample(spark, root).repartition(5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = news._posts(spark, root).count()
    assert abs(a.count() - 0.3 * n) <= 3 * (0.3 * n) ** 0.5


def test_text_classifier_beats_largest_group(spark):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    acc = {r.split: r.accuracy for r in news.text_classifier_bayes(spark, root).collect()}
    groups = news.posts_per_group(spark, root).collect()
    largest = max(r.n for r in groups) / sum(r.n for r in groups)
    assert acc["test"] > largest


def test_model_laws(spark, root):
    vecs = news.word_vectors(spark, root)
    assert vecs.where(F.size("vector") != 100).count() == 0
    syn = news.synonyms(spark, root).collect()
    assert [r.pos for r in syn] == list(range(1, 11))
    topics = news.topics_lda(spark, root)
    per = topics.groupBy("topic").agg(F.count(F.lit(1)).alias("n"), F.min("weight").alias("w")).collect()
    assert len(per) == 3 and len({r.n for r in per}) == 1 and all(r.w >= 0 for r in per)
    with pytest.raises(KeyError):
        news.synonyms(spark, root, word="not-a-word-in-the-corpus")

"""Jobs on small made-up tables, with results worked out by hand, and what they leave in their folders."""

import json

import pytest
from pyspark.sql import functions as F

from tessera.plans import adlog, news, pages, profiles, ratings, rentals
from tessera.sources import files


def _save(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")


LINES = "file_name string, line_no long, line string"


def _ad(request, campaign="c1", visitor="v", time="2016-12-14T04:00:01+08:00"):
    # A made-up ad line for the test.
    return "\t".join([time, request, "192.0.2.7", "s1", campaign, "/a", f"m2={visitor}", "-", "-", "200", "k", "x"])


@pytest.fixture
def ad_root(spark, tmp_path):
    lines = [_ad("r1"), _ad("r1"), _ad("r2"), _ad("r3", visitor="w"), _ad("r4", campaign="c2"), "", "\t\t", "a\tb", _ad("r5", time="2016-12-14T04:0")]
    _save(spark, tmp_path, "ad_log", [("f", i, x) for i, x in enumerate(lines)], LINES)
    return str(tmp_path)


def test_ad_jobs_keep_hits_and_rejects(spark, ad_root):
    rejects = {r.line_no: r.reason for r in adlog.ad_hit_rejects(spark, ad_root).collect()}
    assert rejects == {5: "empty", 6: "field_count", 7: "field_count", 8: "short_time"}
    hits = adlog.ad_hit_tracking(spark, ad_root, f"{ad_root}/out").collect()
    assert {r.line_no for r in hits} == {0, 1, 2, 3, 4}
    assert spark.read.parquet(f"{ad_root}/out/rejects").count() == 4
    text = sorted(r.value for r in spark.read.text(f"{ad_root}/out/text").collect())
    assert text == sorted("\t".join([r.daytime, r.ua_id, r.visitor_id]) for r in hits)


def test_campaign_frequency_counts_requests_once(spark, ad_root):
    got = {tuple(r) for r in adlog.ad_campaign_frequency(spark, ad_root).collect()}
    assert got == {("c1", 2, 1), ("c1", 1, 1), ("c2", 1, 1)}


def test_tag_rejects(spark, tmp_path):
    rows = ["", "  ", "#Software: x", " " + " ".join("abcdefghijklmno") + "  ", "a\tb c"]
    _save(spark, tmp_path, "tag_log", [("f", i, x) for i, x in enumerate(rows)], LINES)
    got = {r.line_no: r.n_fields for r in adlog.tag_log_rejects(spark, str(tmp_path)).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 4: 2}


def _page(url_id="7", feature="1.5", label="1", extra=()):
    return "\t".join(f'"{x}"' for x in ["u", url_id, "{}", "c", feature, *["?"] * 21, label, *extra])


def test_page_rejects(spark, tmp_path):
    good = [_page(), _page(feature="-2e3"), _page(feature="+.5")]
    bad = [_page(feature=x) for x in ("NaN", "7d", "0x1p3", "1,5", "", " 1")] + [
        _page(url_id="1.0"), _page(label=" 1"), _page(label="x"), _page(extra=["1"]), _page() + "\t", ""]
    _save(spark, tmp_path, "page_rows", [("f", i, x) for i, x in enumerate(good + bad)], LINES)
    _save(spark, tmp_path, "page_uploads", [("g", 1, "url\tid"), ("g", 2, _page())], LINES)
    got = {(r.source, r.line_no) for r in pages.page_point_rejects(spark, str(tmp_path)).collect()}
    assert got == {("page_rows", i) for i in range(3, 3 + len(bad))} | {("page_uploads", 1)}


def test_tree_rules_describe_the_classifier(spark, root):
    nodes = {r.node: r for r in pages.page_tree_rules(spark, root).collect()}
    points = pages.page_points(spark, root).collect()
    predicted = sorted((r.url_id, r.prediction) for r in pages.page_tree_classifier(spark, root).collect())
    reached, mine = {}, []
    for p in points:
        k = 1
        while True:
            n, pos = reached.get(k, (0, 0))
            reached[k] = n + 1, pos + p.label
            if nodes[k].pos is None:
                break
            k = 2 * k + (p.features[nodes[k].pos] > nodes[k].threshold)
        mine.append((p.url_id, nodes[k].prediction))
    assert reached == {k: (r.n, r.positives) for k, r in nodes.items()}
    assert sorted(mine) == predicted


def test_profiles(spark, tmp_path):
    # Made-up member profiles, some of them broken on purpose.
    good = [{"member_id": 1, "name": " Åsa\n", "age": 30, "address": {"city": "Oslo", "state": "N"}, "x": [1]},
            {"age": "30", "member_id": 2.5, "name": 7, "address": "Rome"}, {"address": {"city": None}, "Name": "B", "member_id": None}, {}]
    lines = [json.dumps(g) for g in good] + ["", "{", '{"name": "a"} x', '{"name": "a"}, {}', '{"name": "a"}], [', "{'name': 'a'}", '[{"name": "a"}]', "3", "null"]
    _save(spark, tmp_path, "profiles", [("f", i, x) for i, x in enumerate(lines)], LINES)
    got = sorted(tuple(r)[1:] for r in profiles.profiles_to_parquet(spark, str(tmp_path), f"{tmp_path}/out").collect())
    none = (None,) * 5
    assert got == [(0, 1, " Åsa\n", 30, "Oslo", "N"), (1, *none), (2, *none), (3, *none)]
    assert spark.read.parquet(f"{tmp_path}/out/rejects").count() == len(lines) - 4


def test_posts_tree_returns_every_text(spark, tmp_path):
    posts = [("a.b/1", "x\r\ny\n"), ("a.b/2", ""), ("a.b/ü 100%+#?:*", " é "), ("_c/.d/e~", "x\r\ny\n"), ("top", "t")]
    files.write_tree(spark.createDataFrame(posts, "path string, text string"), f"{tmp_path}/tree")
    got = {(r.path, r.text): r.label for r in files.read_tree(spark, f"{tmp_path}/tree").collect()}
    assert got == dict(zip(posts, ["a.b", "a.b", "a.b", ".d", None], strict=True))


def test_vocabulary_indexes_the_encoded_corpus(spark, root):
    used = {r.i: r.n for r in news.encode_corpus(spark, root).select(F.explode("word_idx").alias("i")).groupBy("i").agg(F.count("*").alias("n")).collect()}
    assert used == {r.idx: r.n for r in news.encode_corpus_vocabulary(spark, root).collect()}


def test_movie_pairs(spark, tmp_path):
    rated = [(1, 10, 5.0), (1, 10, 4.0), (1, 20, 4.0), (1, 30, 3.0), (2, 10, 4.0), (2, 20, 5.0), (3, 10, 5.0), (4, 30, 5.0)]
    _save(spark, tmp_path, "ratings", [(*r, 0) for r in rated], "user_id long, movie_id long, rating double, rated_at long")
    _save(spark, tmp_path, "movies", [(10, "Ten")], "movie_id long, title string")
    got = {tuple(r) for r in ratings.movie_pair_rules(spark, str(tmp_path)).collect()}
    assert got == {(10, 20, "Ten", None, 2, 0.5, 2 / 3, 4 / 3), (20, 10, None, "Ten", 2, 0.5, 1.0, 4 / 3)}


def test_pairs_of_a_user_with_many_movies(spark, monkeypatch):
    monkeypatch.setattr(ratings, "PAIR_BLOCK", 7)
    liked = spark.createDataFrame([(u, m, m * 10) for u, n in ((1, 50), (2, 3), (3, 1)) for m in range(n)], "user_id long, movie_id long, of long")
    got = sorted((r.user_id, r.movie_a, r.movie_b, r.n_a, r.n_b) for r in ratings.user_pairs(liked).collect())
    assert got == sorted((u, a, b, a * 10, b * 10) for u, n in ((1, 50), (2, 3)) for a in range(n) for b in range(a + 1, n))


def test_factor_profile(spark):
    factors = spark.createDataFrame([(1, [1.0, 4.0]), (2, [3.0, 4.0])], "id long, features array<double>")
    assert {tuple(r) for r in ratings.factor_profile(factors, "user").collect()} == {("user", 0, 2, 2.0, 2.0), ("user", 1, 2, 4.0, 0.0)}
    assert {r.variance for r in ratings.factor_profile(factors.limit(1), "user").collect()} == {0.0}


def test_isotonic_holdout(spark, tmp_path):
    # Training values 4, 2 (pooled to 3 with one row each) and 9; tests below, between and above.
    rows = [(10, 0.1, 4), (11, 0.2, 2), (12, 0.4, 9), (16, 0.0, 3), (17, 0.3, 8), (19, 0.9, 9)]
    _save(spark, tmp_path, "rentals", rows, "instant long, temp double, cnt int")
    got = rentals.rentals_isotonic_holdout(spark, str(tmp_path)).first()
    assert (got.n_train, got.n_test) == (3, 3) and got.mse == pytest.approx(4 / 3)
    _save(spark, tmp_path / "few", "rentals", rows[:3], "instant long, temp double, cnt int")
    assert tuple(rentals.rentals_isotonic_holdout(spark, str(tmp_path / "few")).first()) == (3, 0, None)

"""Rare inputs of the log, page, rental and rating jobs. All lines are made up for the tests."""

import pytest

from tessera.functions.agents import AGENT_FIELDS, with_agent_attributes
from tessera.operators import logs
from tessera.plans import pages, ratings, rentals

LINES = "file_name string, line_no long, line string"


@pytest.mark.parametrize("agent,catalog", [("Cupid/3.0", "iQiyi"), (" Cupid/3.0", "Other"), ("/Youku;1;2;3;4", "Other"), ("", "Other"),
                                           ("///", None), ("-", "Other")])
def test_the_first_token_picks_the_rules_even_if_empty(spark, agent, catalog):
    a = with_agent_attributes(spark.createDataFrame([(agent,)], "agent string"), "agent", "a").first().a
    assert a.catalog == catalog and (catalog or all(a[n] is None for n in AGENT_FIELDS))


@pytest.mark.parametrize("arguments,key", [("z=\r1&m2=v", "v"), ("m2=v\n", "v\n"), ("m2=a&z=1\n2&m2=b", "b"), ("z=\r1", "cookie")])
def test_device_keys_after_line_breaks(spark, arguments, key):
    line = "\t".join(["2016-12-14T04:00:01+08:00", "r", "192.0.2.7", "s", "c", "/a", arguments, "-", "-", "200", "cookie", "x"])
    assert logs.resolve_visitors(logs.valid_ad_hits(spark.createDataFrame([("f", 1, line)], LINES))).first().visitor_key == key


def test_requests_with_line_breaks_match(spark):
    line = '192.0.2.7 - u [14/Dec/2016:04:00:01 +0800] "GET /a\rb" 200 12 "-" "x"'
    got = logs.access_log_stats(spark.createDataFrame([("f", 1, line)], LINES)).first()
    assert tuple(got) == ("192.0.2.7", "u", "GET /a\rb", 1, 12)


def test_boilerplate_must_be_one_json_object(spark, tmp_path):
    texts = ['{"title":"a"}', '{"title":"a"}] junk', '{"title":"a"} {}', "{'title':'a'}", '{"title":null,"url":"u"}', '[{"title":"a"}]', "{}"]
    quoted = lambda t: '"' + t.replace('"', '""') + '"'
    rows = [("f", i, "\t".join(['"u"', '"7"', quoted(t), *['"1"'] * 24])) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, LINES).write.parquet(f"{tmp_path}/page_rows.parquet")
    got = {r.line_no: (r.title, r.page_url) for r in pages.boilerplate_expand(spark, str(tmp_path)).collect()}
    assert got == {0: ("a", None), 1: (None,) * 2, 2: (None,) * 2, 3: (None,) * 2, 4: (None, "u"), 5: (None,) * 2, 6: (None,) * 2}


def test_rentals_of_every_year_are_kept(spark, tmp_path):
    rows = [(1, 5, 2, 3, 0), (1, 5, 2, 3, 0), (2, 6, 2, 4, 1), (3, 7, 3, 4, 2), (4, 8, 4, 4, None)]
    spark.createDataFrame(rows, "instant long, cnt int, casual int, registered int, yr int").write.parquet(f"{tmp_path}/rentals.parquet")
    got = sorted((tuple(r) for r in rentals.merged_schema_read(spark, str(tmp_path)).collect()), key=str)
    assert got == [(1, 5, 2, None, 0), (1, 5, 2, None, 0), (2, 6, None, 4, 1), (3, 7, None, None, 2), (4, 8, None, None, None)]


def test_similar_movies_wants_a_rated_movie(spark, root):
    with pytest.raises(ValueError):
        ratings.similar_movies(spark, root, movie_id=-5)
    got = ratings.similar_movies(spark, root).orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, 11)) and all(-1.000001 <= r.cosine <= 1.000001 for r in got)
    assert all(a.cosine >= b.cosine for a, b in zip(got, got[1:]))

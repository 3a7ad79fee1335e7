import pytest
from pyspark.sql import functions as F

from tessera.functions.agents import AGENT_FIELDS, ua_id, with_agent_attributes
from tessera.functions.ids import stable_id
from tessera.operators import logs
from tessera.plans import adlog
from tessera.plans.reference_sql import reference_sql
from tests.helpers import assert_same_rows, duck


def test_stable_id(spark):
    row = spark.createDataFrame([("abc",)], "s string").select(stable_id(F.col("s")).alias("i")).first()
    assert row.i == "qZkNkcGgWq6PiVxeFDCb"


AGENT_CASES = [
    ("-", ["Other", "Other", "", "Other", "", "Other", "", ""], "fySN3pUBX5KvGNno1gAx"),
    ("Cupid/3.0", ["iQiyi", "Cupid", "3.0", "Other", "", "Other", "", ""], "16SMTELJR1ouYDGwa9dk"),
    ("Youku;5.10.2;iPhone OS;9.3.5;iPhone8,1",
     ["Youku", "Youku", "5.10.2", "iPhone OS", "9.3.5", "iPhone8,1", "", "iPhone"], "HTS6xcZ3QNryKR4i1oUC"),
    ("Youku;6.1.2;Android;5.1;Pixel", ["Youku", "Youku", "6.1.2", "Android", "5.1", "Pixel", "", "Android"], None),
    ("Tudou HD;4.2;Pad;Android/5.1", ["Youku", "Tudou", "4.2", "Android", "5.1", "Other", "", ""], None),
    ("Youku/7", ["Youku_Other", "Youku/7", "", "Other", "", "Other", "", ""], None),
    ("QYPlayer/Android/2.1", ["iQiyi", "QYPlayer", "2.1", "Android", "", "Other", "", ""], None),
    ("Cupid/", ["iQiyi_Other", "Cupid/", "", "Other", "", "Other", "", ""], None),
    ("///", [None] * 8, None),
]


@pytest.mark.parametrize("agent,attrs,expected_id", AGENT_CASES)
def test_agent_rules(spark, agent, attrs, expected_id):
    df = with_agent_attributes(spark.createDataFrame([(agent,)], "agent string"), "agent", "a")
    row = df.select(*[F.col("a")[n] for n in AGENT_FIELDS], ua_id(F.col("a")).alias("id")).first()
    assert list(row)[:8] == attrs
    if expected_id:
        assert row.id == expected_id


def _ad_line(args, cookie, agent="UA", url="/t", addr="192.0.2.1", time="2016-12-14T04:00:01+08:00"):
    # A made-up ad line for the test: documentation-range address, invented arguments.
    f = [time, "r1", addr, "s", "c", url, args, "ref", agent, "200", cookie, "x"]
    return "\t".join(f)


VISITOR_CASES = [
    ("uuid=u&m2=a", "c", "a"),
    ("m2=a&m2=b", "c", "b"),
    ("m2=__IMEI__&uuid=u", "c", "c"),
    ("m2=&uuid=u", "c", "u"),
    ("m2=a=b&m1==x", "c", "x"),
    ("z=1", "-", "-"),
    ("z=1", "", "192.0.2.1#UA"),
]


def test_visitor_keys_and_tracking(spark):
    rows = [("f", i + 1, _ad_line(a, c)) for i, (a, c, _) in enumerate(VISITOR_CASES)]
    ad = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r.line_no: r.visitor_key for r in logs.resolve_visitors(logs.valid_ad_hits(ad)).collect()}
    assert got == {i + 1: k for i, (_, _, k) in enumerate(VISITOR_CASES)}
    hits = logs.track_ad_hits(logs.valid_ad_hits(ad)).collect()
    assert {h.daytime for h in hits} == {"20161214 040001"}


def test_line_validation_rules(spark):
    good = _ad_line("a=1", "c")
    rows = [
        ("f", 1, ""),
        ("f", 2, good),
        ("f", 3, good.rsplit("\t", 1)[0] + "\t"),          # empty 12th field: counts 11
        ("f", 4, "2016-12-14T04:00\t" + good.split("\t", 1)[1]),  # time cut to 16 characters
        ("f", 5, "\t\t\t"),
        ("f", 6, good + "\textra"),
    ]
    ad = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r.line_no: (r.n_fields, r.reason) for r in logs.validate_ad_lines(ad).collect()}
    assert got == {1: (1, "empty"), 2: (12, None), 3: (11, "field_count"), 4: (12, "short_time"),
                   5: (0, "field_count"), 6: (13, "field_count")}


def test_tag_query_fields_spec(spark):
    from tessera.operators.logs import query_fields
    df = spark.createDataFrame([("b=1&c=2",), ("a=0&b=1",), ("junk&c=2",)], "q string")
    got = [tuple(r) for r in df.select(*query_fields(F.col("q"), "a?b,c", ["x", "y"])).collect()]
    assert got == [("1", "2"), ("0", None), (None, "2")]


def test_access_log_totals(spark):
    # Made-up lines: two hits of one page, a request with quotes inside, no user, and lines cut short.
    page = '192.0.2.7 - lena [03/Mar/2021:08:00:01 +0000] "GET /plants?id=4 HTTP/2" 200 {} "-" "probe/1"'
    quoted = '192.0.2.9 x kim [03/Mar/2021:08:00:02 -0130] "GET /find?q="moss"&p=1 HTTP/2" 404 12 "/" "probe/1" extra "x" 9'
    rows = [page.format(70), page.format(5), quoted, page.format("-").replace("lena", '"-"'), page[:60], "", None,
            page.format(3).replace('/2" ', '/2" HTTP" ')]
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(rows)], "file_name string, line_no long, line string")
    got = {(r.ip, r.user, r.request): (r.n, r.bytes) for r in logs.access_log_stats(df).collect()}
    assert got == {("192.0.2.7", "lena", "GET /plants?id=4 HTTP/2"): (2, 75), (None, None, None): (5, 0),
                   ("192.0.2.9", "kim", 'GET /find?q="moss"&p=1 HTTP/2'): (1, 12)}


ORACLE_QUERIES = ["ad_line_validation", "resolve_visitors", "agent_ids", "skewed_agent_totals",
                  "tag_query_fields", "access_log_stats"]


@pytest.mark.parametrize("name", ORACLE_QUERIES)
@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_log_queries_match_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    _, want = duck(root, reference_sql(name))
    assert_same_rows(getattr(adlog, name)(spark, root), want)


def test_hit_tracking_is_one_row_per_valid_line(spark, root):
    checked = adlog.ad_line_validation(spark, root)
    hits = adlog.ad_hit_tracking(spark, root)
    assert hits.count() == checked.where("valid").count()
    dim = adlog.ad_ua_dimension(spark, root)
    assert dim.count() == dim.select("ua_id").distinct().count()
    assert hits.join(dim, "ua_id", "left_anti").count() == 0


def test_daily_merge_counts_late_and_repeated_days(spark, tmp_path):
    from tessera.operators.dimension_merge import current_dimension, run_daily_merge
    state = str(tmp_path / "dim")

    def merge(*hits):
        tracked = spark.createDataFrame([(f"{day}080000", ua, "app") for day, ua in hits], "daytime string, ua_id string, catalog string")
        return {r.ua_id: (r.catalog, r.first_day, r.hits) for r in run_daily_merge(spark, tracked, state).collect()}

    first, second, third = ("20200101", "a"), ("20200102", "b"), ("20200103", "a")
    assert merge(first, third) == {"a": ("app", "20200101", 2)}
    assert merge(first, third) == {"a": ("app", "20200101", 2)}
    want = {"a": ("app", "20200101", 3), "b": ("app", "20200102", 1)}
    assert merge(second, third, third) == want  # a late day, and a day that has got one more hit
    assert merge() == want
    assert current_dimension(spark, state).count() == 2


def test_daily_merge_covers_all_hits(spark, root, tmp_path):
    tracked = logs.track_ad_hits(logs.valid_ad_hits(adlog._ad_log(spark, root)))
    expected = tracked.groupBy("ua_id").agg(F.min(F.substring("daytime", 1, 8)).alias("first_day"), F.count(F.lit(1)).alias("hits"))
    got = adlog.ua_dimension_merge(spark, root, str(tmp_path / "dim")).select("ua_id", "first_day", "hits")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_daily_visitors_within_error(spark, root):
    approx = {(r.day, r.catalog): (r.hits, r.visitors) for r in adlog.daily_visitors_approx(spark, root).collect()}
    tracked = logs.track_ad_hits(logs.valid_ad_hits(adlog._ad_log(spark, root)))
    exact = logs.hits_by_period(tracked, 8, "day").collect()
    assert len(approx) == len(exact)
    for r in exact:
        hits, vis = approx[(r.day, r.catalog)]
        assert hits == r.hits
        assert abs(vis - r.visitors) <= 0.05 * r.visitors

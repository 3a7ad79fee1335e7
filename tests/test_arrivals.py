"""Streams of files: any order of arrival, repeated files, other batches and a stop give the same results."""

import random
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tessera.operators import logs
from tessera.plans import adlog, pages, uploads
from tessera.streaming import ad_hits, arrivals
from tessera.streaming import word_counts as wc
from tests.helpers import data_root

LINES = "file_name string, line_no long, line string"


@pytest.fixture(scope="module")
def ad_lines(spark):
    """Some collectors' files, with lines that stand in several of them."""
    lines = spark.read.parquet(f"{data_root()}/ad_log.parquet").where("file_name LIKE '%1216%'").limit(700).collect()
    again = [("late/" + r.file_name, r.line_no + 7, r.line) for r in lines[::9]]
    return [tuple(r) for r in lines] + again


def plain_totals(spark, lines):
    """Hits and visitors by day, each different line once."""
    once = spark.createDataFrame([("f", i, x) for i, x in enumerate({x for _, _, x in lines})], LINES)
    days = defaultdict(list)
    for r in logs.track_ad_hits(logs.valid_ad_hits(once)).collect():
        days[r.daytime[:8]].append(r.visitor_id)
    return {(d, len(v), len(set(v))) for d, v in days.items()}


def land(spark, lines, folder, seed):
    """Lands the files in three parts, in a random order; some of them twice."""
    names = sorted({n for n, _, _ in lines})
    random.Random(seed).shuffle(names)
    thirds = [names[i::3] for i in range(3)]
    thirds[2] += thirds[0][:3]
    for third in thirds:
        arrivals.land_files(spark.createDataFrame([r for r in lines if r[0] in third], LINES), folder)
        yield


@pytest.mark.parametrize("seed,files_per_batch", [(1, 4), (2, 1000)])
def test_ad_hits_do_not_depend_on_arrival(spark, ad_lines, tmp_path, seed, files_per_batch):
    store = f"{tmp_path}/store"
    for _ in land(spark, ad_lines, f"{tmp_path}/landing", seed):
        ad_hits.ingest_ad_files(spark, f"{tmp_path}/landing", store, f"{tmp_path}/done", files_per_batch).awaitTermination()
    got = {tuple(r) for r in ad_hits.daily_totals(ad_hits.stored_hits(spark, store)).collect()}
    assert got == plain_totals(spark, ad_lines)
    rejects = spark.read.parquet(f"{store}/rejects").select("file_name", "line_no", "line", "reason").collect()
    want = logs.rejected_ad_lines(spark.createDataFrame(ad_lines, LINES)).collect()
    assert sorted(map(tuple, rejects)) == sorted(map(tuple, want))
    text = spark.read.text(f"{store}/hits").first().value.split("\t")
    assert len(text) == 4 and len(text[1]) == len(text[2]) == 20


def test_a_stop_inside_a_batch_neither_loses_nor_repeats_hits(spark, ad_lines, tmp_path, monkeypatch):
    arrivals.land_files(spark.createDataFrame(ad_lines, LINES), f"{tmp_path}/landing")
    run = lambda: ad_hits.ingest_ad_files(spark, f"{tmp_path}/landing", f"{tmp_path}/store", f"{tmp_path}/done", 20).awaitTermination()
    stores = []

    def stop_later(rows, path, *rest):
        stores.append(path)
        if len(stores) == 4:  # the hits of the second batch are stored, its rejects are not
            raise OSError("stopped")
        arrivals.add_new(rows, path, *rest)

    with monkeypatch.context() as stopped:
        stopped.setattr(ad_hits, "add_new", stop_later)
        with pytest.raises(StreamingQueryException):
            run()
    run()
    hits = ad_hits.stored_hits(spark, f"{tmp_path}/store")
    assert {tuple(r) for r in ad_hits.daily_totals(hits).collect()} == plain_totals(spark, ad_lines)
    assert spark.read.parquet(f"{tmp_path}/store/rejects").count() == logs.rejected_ad_lines(spark.createDataFrame(ad_lines, LINES)).count()


def test_ad_ingest_job_goes_on_in_its_folder(spark, tmp_path):
    # Made-up ad lines: the second day's hit comes late, in the first day's file, and one line twice.
    line = lambda day, request: "\t".join([f"2016-12-{day}T04:00:01+08:00", request, "192.0.2.7", "s", "c", "/a", "m2=v", "-", "-", "200", "k", "x"])
    rows = [("f1", 1, line(12, "a")), ("f1", 2, line(13, "b")), ("f2", 1, line(12, "a")), ("f2", 2, line(12, "c")), ("f2", 3, "bad")]
    spark.createDataFrame(rows, LINES).write.parquet(f"{tmp_path}/ad_log.parquet")
    for _ in range(2):  # the second run gets every file again
        got = {tuple(r) for r in adlog.ad_hits_ingest(spark, str(tmp_path), f"{tmp_path}/work").collect()}
        assert got == {("20161212", 2, 1), ("20161213", 1, 1)}


@pytest.mark.parametrize("files_per_batch", [2, 1000])
def test_uploads_get_the_scores_of_a_plain_fit(spark, root, tmp_path, files_per_batch):
    got = uploads.page_upload_scores(spark, root, str(tmp_path), files_per_batch).collect()
    rows = spark.read.parquet(f"{root}/page_uploads.parquet")
    model = pages.fit_tree(pages.points_from(spark.read.parquet(f"{root}/page_rows.parquet")), "entropy", 5)
    want = pages.tree_scores(model, pages.parse_page_rows(rows).where("ok")).select("file_name", "line_no", "url_id", "prediction", "probability")
    assert sorted(map(tuple, got)) == sorted(map(tuple, want.collect())) and len(got) > 20
    rejects = spark.read.parquet(f"{tmp_path}/store/rejects")
    assert rejects.count() == rows.count() - len(got)


def test_files_are_taken_in_order_of_arrival(spark, root, tmp_path):
    feed = spark.read.parquet(f"{root}/feed_lines.parquet")
    wc.land_feed(feed, f"{tmp_path}/landing")
    wc.file_word_counts_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/sink", f"{tmp_path}/done").awaitTermination()
    batches = wc.read_sink(spark, f"{tmp_path}/sink").select("batch_id", "file_name").distinct().orderBy("batch_id").collect()
    order = feed.groupBy("file_name").agg(F.min("arrived_at").alias("at")).orderBy("at", "file_name").collect()
    assert [r.file_name for r in batches] == [r.file_name for r in order]

import json

from pyspark.sql import functions as F

from tessera.plans import ratings
from tessera.sources import files


def test_json_to_parquet_and_expand(spark, tmp_path):
    # Made-up people records for the test.
    src = tmp_path / "people.json"
    src.write_text("\n".join(json.dumps(r) for r in [
        {"name": "Ann", "age": 30, "address": {"city": "Oslo", "state": "N"}},
        {"name": "Bo", "address": {"city": "Rome"}},
    ]))
    out = files.json_to_parquet(spark, str(src), str(tmp_path / "people.parquet"), ["name", "age", "address"])
    rows = {r.name: (r.age, r.address.city) for r in out.collect()}
    assert rows == {"Ann": (30, "Oslo"), "Bo": (None, "Rome")}
    text = spark.createDataFrame([('{"city": "Oslo", "state": "N"}',), ("not json",)], "doc string")
    parsed = files.expand_json(text, "doc", "city string, state string").select("parsed.city").collect()
    assert [r.city for r in parsed] == ["Oslo", None]


def test_merged_read_with_partition_column(spark, tmp_path):
    # Made-up sensor readings: the second season also measured rain.
    root = str(tmp_path / "readings")
    spark.createDataFrame([("north", 3.5), ("south", 7.0)], "site string, wind double").write.parquet(f"{root}/season=2019")
    spark.createDataFrame([("north", 12), ("east", 0), ("west", 4)], "site string, rain int").write.parquet(f"{root}/season=2020")
    got = {(r.season, r.site): (r.wind, r.rain) for r in files.read_merged(spark, root).collect()}
    assert got == {(2019, "north"): (3.5, None), (2019, "south"): (7.0, None), (2020, "north"): (None, 12),
                   (2020, "east"): (None, 0), (2020, "west"): (None, 4)}


def test_holdout_cap_takes_users_in_order(spark, root):
    full = ratings.holdout_per_user(spark, root).where("set = 'test'")
    capped = ratings.holdout_per_user(spark, root, max_test=25).where("set = 'test'")
    assert capped.count() == min(25, full.count())
    first_users = [r.user_id for r in full.orderBy("user_id", "pos").limit(25).collect()]
    got = [r.user_id for r in capped.orderBy("user_id", "pos").collect()]
    assert got == first_users


def test_text_readers(spark, tmp_path):
    # Made-up files for the test: two groups of posts and a header CSV.
    for group, name, text in (("alt.one", "1", "first post\nsecond line"), ("alt.two", "7", "other")):
        d = tmp_path / "corpus" / group
        d.mkdir(parents=True, exist_ok=True)
        (d / name).write_text(text)
    corpus = {r.label: r.text for r in files.read_corpus(spark, str(tmp_path / "corpus" / "*" / "*")).collect()}
    assert corpus == {"alt.one": "first post\nsecond line", "alt.two": "other"}
    assert files.read_lines(spark, str(tmp_path / "corpus" / "alt.one")).count() == 2
    (tmp_path / "t.csv").write_text("name,age\nann,30\nbo,\n")
    rows = [tuple(r) for r in files.read_header_csv(spark, str(tmp_path / "t.csv")).collect()]
    assert rows == [("ann", "30"), ("bo", None)]


def test_isotonic_predictions_at_chosen_points(spark, root):
    from tessera.plans import rentals
    fitted = sorted((r.temp, r.fitted) for r in rentals.rentals_isotonic(spark, root).collect())
    lo, hi = fitted[0], fitted[-1]
    got = {r.temp: r.prediction for r in rentals.isotonic_predict(spark, root, [lo[0] - 1, hi[0] + 1]).collect()}
    assert got[lo[0] - 1] == lo[1] and got[hi[0] + 1] == hi[1]  # clamped outside the data

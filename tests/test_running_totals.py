"""Running sums over range partitions against a plain loop, and joins on frequent keys."""

import random

from pyspark.sql import functions as F

from tessera.operators import relational
from tests.helpers import data_root


def test_groups_run_over_partitions_and_share_them(spark):
    rng = random.Random(1)
    rows = [(rng.choice("aaaaab"), i, rng.randrange(-3, 9)) for i in range(3000)] + [("c", 5, 2)]
    df = spark.createDataFrame(rows, "g string, k long, x int")
    for parts in (1, 7, 40):
        out = relational.running_totals(df, [F.col("k").desc()], ["x"], num_partitions=parts, group=["g"])
        got = {(r.g, r.k): (r.idx, r.cum_x, r.total_x) for r in out.collect()}
        for g in "abc":
            own, total = sorted((r for r in rows if r[0] == g), key=lambda r: -r[1]), 0
            for i, (_, k, x) in enumerate(own):
                total += x
                assert got[g, k] == (i, total, sum(r[2] for r in own))


def test_rows_are_shuffled_once(spark):
    out = relational.running_totals(spark.range(1000).withColumn("x", F.lit(1)), ["id"], ["x"])
    # What is left to shuffle after the ordering pass is one row for each partition.
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan and plan.count("hashpartitioning(_pid") <= 1
    assert out.where("cum_x <> id + 1 OR idx <> id").count() == 0


def test_partitions_follow_the_size_of_the_input(spark, monkeypatch):
    rows = spark.read.parquet(f"{data_root()}/ratings.parquet").select("user_id", "movie_id")
    assert relational.partitions_for(rows) == 8
    monkeypatch.setattr(relational, "PARTITION_BYTES", 500)
    assert relational.partitions_for(rows) > 20
    indexed, _ = relational.global_index(rows, ["user_id", "movie_id"])
    assert sorted(r.idx for r in indexed.collect()) == list(range(rows.count()))


def test_frequent_words_spread_over_the_tasks(spark):
    words = spark.range(20_000).selectExpr("id", "if(id % 3 = 0, 'the', concat('w', id % 4000)) w").union(spark.createDataFrame([(1, None)], "id long, w string"))
    counts = words.groupBy("w").agg(F.count("*").alias("n"))
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in plain}
    try:
        for k, v in plain.items():
            spark.conf.set(k, v)
        joined = relational.join_counted(words, counts, "w", "n")
        sizes = sorted(r[1] for r in joined.groupBy(F.spark_partition_id()).count().collect())
        assert sum(sizes) == 20_000 and sizes[-1] < 1.3 * sizes[len(sizes) // 2]
        assert joined.where("w = 'the' AND n <> 6667 OR w <> 'the' AND n > 5").count() == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)

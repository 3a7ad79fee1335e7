"""Scores for uploaded pages, by a tree fitted to the labelled ones."""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.pages import fit_tree, parse_page_rows, points_from, tree_scores
from tessera.session import fresh_dir, table
from tessera.streaming.arrivals import add_new, land_files, open_store, watch

LINES = "file_name string, line_no long, line string"
SCORES = "line_no long, url_id long, prediction int, probability double, file_name string"


def _score(rows: DataFrame, batch_id: int, model: DecisionTreeClassificationModel, store: str) -> None:
    parsed = parse_page_rows(rows)
    scores = tree_scores(model, parsed.where("ok")).select(
        "line_no", "url_id", (F.col("probability") > 0.5).cast("int").alias("prediction"), "probability", "file_name")
    add_new(scores, f"{store}/scores", F.col("line_no"), "file_name")
    add_new(parsed.where("NOT ok").select("line_no", "line", "file_name"), f"{store}/rejects", F.col("line_no"), "file_name")


def score_page_files(spark: SparkSession, landing: str, model_dir: str, store: str, checkpoint: str,
                     files_per_batch: int = 1000, interval: str | None = None) -> StreamingQuery:
    """Scores new files of ``landing`` with the saved tree; rows that don't parse go to ``store/rejects``.

    A row is known by its file and line number, so one taken in again after a stop is not scored twice.
    """
    model = DecisionTreeClassificationModel.load(model_dir)
    return watch(spark, landing, LINES, partial(_score, model=model, store=store), checkpoint, files_per_batch, interval)


def page_upload_scores(spark: SparkSession, root: str, work_dir: str | None = None, files_per_batch: int = 1000) -> DataFrame:
    """Share of label 1, and prediction, for each uploaded page row that parses."""
    work_dir = work_dir or fresh_dir(spark, "page-uploads")
    fit_tree(points_from(table(spark, root, "page_rows")), "entropy", 5).save(f"{work_dir}/model")
    landing = land_files(table(spark, root, "page_uploads").select("file_name", "line_no", "line"), f"{work_dir}/landing")
    score_page_files(spark, landing, f"{work_dir}/model", f"{work_dir}/store", f"{work_dir}/checkpoint",
                     files_per_batch).awaitTermination()
    return open_store(spark, f"{work_dir}/store/scores", SCORES).select("file_name", "line_no", "url_id", "prediction", "probability")

"""Ad, page-tag and access log jobs over the raw log tables.

Each job takes the folder holding the tables and returns a DataFrame. Jobs with
an ``out_dir`` also write their outputs there; it must not exist yet, and is a new
folder among the session's shared files if none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import logs
from tessera.operators.dimension_merge import run_daily_merge
from tessera.session import fresh_dir, spread, table
from tessera.sources import files
from tessera.streaming.ad_hits import daily_totals, ingest_ad_files, stored_hits
from tessera.streaming.arrivals import land_files


def _ad_log(spark, root):
    return spread(table(spark, root, "ad_log").select("file_name", "line_no", "line"))


def ad_line_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per line: field count (trailing empty fields dropped), validity and reject reason.

    Valid and rejected lines go to ``out_dir/valid`` and ``out_dir/rejects``.
    """
    out_dir = out_dir or fresh_dir(spark, "ad-lines")
    ad = _ad_log(spark, root)
    logs.valid_ad_hits(ad).drop("fields").write.parquet(f"{out_dir}/valid")
    logs.rejected_ad_lines(ad).write.parquet(f"{out_dir}/rejects")
    return logs.validate_ad_lines(ad)


def ad_hit_tracking(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One tracked hit per valid ad line: compact time, client-type id, visitor id.

    Hits are stored in ``out_dir/hits``, as tab-joined text in ``out_dir/text``; rejected lines
    and their reasons in ``out_dir/rejects``.
    """
    out_dir = out_dir or fresh_dir(spark, "ad-hits")
    ad = _ad_log(spark, root)
    logs.rejected_ad_lines(ad).write.parquet(f"{out_dir}/rejects")
    tracked = logs.track_ad_hits(logs.valid_ad_hits(ad)).select("file_name", "line_no", "daytime", "ua_id", "visitor_id")
    hits = files.round_trip_parquet(tracked, f"{out_dir}/hits")
    logs.write_tab_text(hits, ["daytime", "ua_id", "visitor_id"], f"{out_dir}/text")
    return hits


def ad_hits_ingest(spark: SparkSession, root: str, work_dir: str | None = None, files_per_batch: int = 1000) -> DataFrame:
    """Hits and visitors of each day, from log files taken in as a stream; each line counts once.

    With a ``work_dir`` of an earlier run, the stream goes on with the files that are new.
    """
    work_dir = work_dir or fresh_dir(spark, "ad-ingest")
    lines = table(spark, root, "ad_log").select("file_name", "line_no", "line")
    landing = land_files(lines, f"{work_dir}/landing")
    ingest_ad_files(spark, landing, f"{work_dir}/store", f"{work_dir}/checkpoint", files_per_batch).awaitTermination()
    return daily_totals(stored_hits(spark, f"{work_dir}/store"))


def ad_hit_rejects(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The quarantine of hit tracking, as stored: ad lines that are no hits, each with its reason."""
    return files.round_trip_parquet(logs.rejected_ad_lines(_ad_log(spark, root)), out_dir or fresh_dir(spark, "ad-rejects"))


def ad_campaign_frequency(spark: SparkSession, root: str) -> DataFrame:
    """For each campaign, how many visitors saw it once, twice and so on.

    An impression is a distinct request, so a line delivered twice counts once.
    """
    return logs.campaign_frequency(logs.valid_ad_hits(_ad_log(spark, root)))


def ad_agent_attributes(spark: SparkSession, root: str) -> DataFrame:
    return logs.agent_attributes(logs.valid_ad_hits(_ad_log(spark, root)))


def ad_ua_dimension(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One row per distinct client type with its stable id; also written as tab-joined text lines."""
    out_dir = out_dir or fresh_dir(spark, "client-types")
    dim = files.round_trip_parquet(logs.ua_dimension(logs.valid_ad_hits(_ad_log(spark, root))), f"{out_dir}/table")
    logs.write_tab_text(dim, ["ua_id", *logs.AGENT_FIELDS], f"{out_dir}/text")
    return dim


def ua_dimension_merge(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Merge each day's client types into a stored dimension; repeated and late days replace their own counts."""
    state_dir = state_dir or fresh_dir(spark, "ua-dimension")
    tracked = logs.track_ad_hits(logs.valid_ad_hits(_ad_log(spark, root)))
    dim = run_daily_merge(spark, tracked, state_dir)
    return dim.select("ua_id", "catalog", "first_day", "hits")


def resolve_visitors(spark: SparkSession, root: str) -> DataFrame:
    return logs.resolve_visitors(logs.valid_ad_hits(_ad_log(spark, root)))


def agent_ids(spark: SparkSession, root: str) -> DataFrame:
    return logs.agent_ids(logs.valid_ad_hits(_ad_log(spark, root)))


def hourly_hits_by_client(spark: SparkSession, root: str) -> DataFrame:
    """Hits and distinct visitors per (hour, catalog), by each hit's own time."""
    tracked = logs.track_ad_hits(logs.valid_ad_hits(_ad_log(spark, root)))
    return logs.hits_by_period(tracked, 11, "hour")


def daily_visitors_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Exact hits and HyperLogLog++ visitor estimates per (day, catalog)."""
    tracked = logs.track_ad_hits(logs.valid_ad_hits(_ad_log(spark, root)))
    return logs.hits_by_period(tracked, 8, "day", approx_rsd=rsd)


def skewed_agent_totals(spark: SparkSession, root: str) -> DataFrame:
    return logs.agent_totals(_ad_log(spark, root)).select("agent", "lines", "files", "chars")


def tag_query_fields(spark: SparkSession, root: str) -> DataFrame:
    return logs.tag_query_fields(spread(table(spark, root, "tag_log")))


def tag_log_profiles(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Distinct query fields and client attributes of the tag log.

    They are stored in ``out_dir/table``, as tab-joined text in ``out_dir/text``; lines without 15
    fields in ``out_dir/rejects``.
    """
    out_dir = out_dir or fresh_dir(spark, "tag-profiles")
    tags = spread(table(spark, root, "tag_log"))
    logs.rejected_tag_lines(tags).write.parquet(f"{out_dir}/rejects")
    profiles = files.round_trip_parquet(logs.tag_log_profiles(tags), f"{out_dir}/table")
    logs.write_tab_text(profiles, profiles.columns, f"{out_dir}/text")
    return profiles


def tag_log_rejects(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Tag log lines without 15 fields, as stored by the profile job."""
    return files.round_trip_parquet(logs.rejected_tag_lines(table(spark, root, "tag_log")), out_dir or fresh_dir(spark, "tag-rejects"))


def access_log_stats(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Hits and bytes per client address, user and request; also written as tab-joined text lines."""
    out_dir = out_dir or fresh_dir(spark, "access-stats")
    stats = files.round_trip_parquet(logs.access_log_stats(spread(table(spark, root, "access_log"))), f"{out_dir}/table")
    logs.write_tab_text(stats, ["ip", "user", "request", "n", "bytes"], f"{out_dir}/text")
    return stats

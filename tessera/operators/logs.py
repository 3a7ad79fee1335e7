"""Web and ad log preparation: validation, client classification, visitor identity.

Every per-line step is a narrow projection (no shuffle). Aggregating steps rely
on map-side partial aggregation, so the hot agent that carries a tenth of all
lines is pre-combined inside each task before anything crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.agents import AGENT_FIELDS, ua_id, with_agent_attributes
from tessera.functions.ids import stable_id
from tessera.functions.query_args import first_present, parse_field_spec, tag_pairs
from tessera.functions.text import part, split_keep_inner, split_nonempty

AD_FIELD_COUNT = 12
TIME_LENGTH = 19

# Device-id argument keys in priority order; the first one present names the visitor.
VISITOR_KEYS = ["m2", "m1c", "m1a", "m9b", "m9", "m2a", "uuid", "m1", "m3", "m1b", "m9c", "mo"]


# ---------------------------------------------------------------------------
# Ad log
# ---------------------------------------------------------------------------

def field_count(line: Column, sep: str = "\t") -> Column:
    """Fields of ``line`` split on ``sep`` with trailing empty fields dropped, counted without splitting:
    an empty line has one field, a line of separators none."""
    stripped = F.rtrim(line, F.lit(sep))
    seps = F.length(stripped) - F.length(F.translate(stripped, sep, ""))
    return F.when(line == "", F.lit(1)).when(stripped == "", F.lit(0)).otherwise(seps + 1)


def split_ad_lines(ad_log: DataFrame) -> DataFrame:
    """Add ``n_fields``, ``reason`` and ``valid`` to ad log rows, then ``fields`` (the split line).

    Validity needs only counts and the first field's length, so it is decided
    without building the field array; filters on ``valid`` therefore do not
    repeat the split.
    """
    line = F.col("line")
    df = ad_log.withColumn("n_fields", field_count(line))
    reason = (
        F.when(line == "", F.lit("empty"))
        .when(F.col("n_fields") != AD_FIELD_COUNT, F.lit("field_count"))
        .when(F.length(F.substring_index(line, "\t", 1)) < TIME_LENGTH, F.lit("short_time"))
    )
    df = df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    return df.withColumn("fields", split_keep_inner("line", "\t"))


def validate_ad_lines(ad_log: DataFrame) -> DataFrame:
    """One row per line: field count, validity and reject reason."""
    return split_ad_lines(ad_log).select(
        "file_name", "line_no", F.col("n_fields").cast("int").alias("n_fields"), "valid", "reason")


def valid_ad_hits(ad_log: DataFrame) -> DataFrame:
    """Valid lines only, with their fields."""
    return split_ad_lines(ad_log).where(F.col("valid")).select("file_name", "line_no", "line", "fields")


def rejected_ad_lines(ad_log: DataFrame) -> DataFrame:
    """Quarantine: rejected lines with the reason, kept for inspection."""
    return split_ad_lines(ad_log).where(~F.col("valid")).select("file_name", "line_no", "line", "reason")


def compact_time(iso_time: Column) -> Column:
    """``2016-12-14T04:00:01+08:00`` -> ``20161214 040001``; the zone is cut off, not applied."""
    return F.translate(F.substring(iso_time, 1, TIME_LENGTH), "T-:", " ")


def _pair_pattern(key: str) -> str:
    """A ``,``/``&`` piece that is exactly ``key`` and one value once empty ``=``-parts are dropped."""
    return rf"(?:^|[,&])=*{key}=+([^=,&]+)=*(?=[,&]|\z)"


def with_visitor_key(df: DataFrame, fields: str = "fields") -> DataFrame:
    """Add ``visitor_key`` and ``key_source`` for valid hits' fields.

    Fields 5 and 6 are joined with ',' and read as ','/'&'-separated pieces. The
    first priority key with a valid piece wins, taking its last such piece; the
    tests are anchored regular expressions, evaluated in generated code, and the
    value is extracted only for the winning key.
    """
    f = F.col(fields)
    present = None
    for i, key in enumerate(VISITOR_KEYS):
        cond = F.col("_args").contains(f"{key}=") & F.col("_args").rlike(_pair_pattern(key))
        present = F.when(cond, F.lit(i)) if present is None else present.when(cond, F.lit(i))
    last = F.array(*[F.lit(r"(?s)^.*" + _pair_pattern(k)) for k in VISITOR_KEYS])
    staged = (df.withColumn("_args", F.concat(part(f, 5), F.lit(","), part(f, 6)))
              .withColumn("_ki", present.otherwise(F.lit(-1))))
    staged = staged.withColumn("_kpat", F.when(F.col("_ki") >= 0, F.element_at(last, F.col("_ki") + 1)))
    raw = F.when(F.col("_kpat").isNotNull(), F.expr("regexp_extract(_args, _kpat, 1)"))
    staged = staged.withColumn("_kv", F.when(raw.startswith("__") & raw.endswith("__"), F.lit(None)).otherwise(raw))
    blank = F.col("_kv").isNull() | F.col("_kv").rlike(r"^\s*$")
    names = F.array(*[F.lit(k) for k in VISITOR_KEYS])
    cookie = part(f, 10)
    key = (F.when(~blank, F.col("_kv")).when(cookie != "", cookie)
           .otherwise(F.concat(part(f, 2), F.lit("#"), part(f, 8))))
    source = (F.when(~blank, F.element_at(names, F.col("_ki") + 1)).when(cookie != "", F.lit("cookie"))
              .otherwise(F.lit("address_agent")))
    return (staged.withColumn("visitor_key", key).withColumn("key_source", source)
            .drop("_args", "_ki", "_kpat", "_kv"))


def resolve_visitors(valid: DataFrame) -> DataFrame:
    return with_visitor_key(valid.select("file_name", "line_no", "fields")).select(
        "file_name", "line_no", "visitor_key", "key_source")


def track_ad_hits(valid: DataFrame, *keep: str) -> DataFrame:
    """One tracked hit per valid line: compact time, client-type id, visitor id, and the columns in ``keep``.

    The agent is classified inline instead of through a distinct-agents join:
    the rules are pure expressions, so per-line evaluation avoids shuffling the
    largest table by a key where one value holds a tenth of all rows.
    """
    staged = with_visitor_key(valid.select("file_name", "line_no", *keep, "fields"))
    staged = with_agent_attributes(staged, part(F.col("fields"), 8), "a")
    staged = staged.select("file_name", "line_no", *keep, compact_time(part(F.col("fields"), 0)).alias("daytime"), "a",
                           "visitor_key")
    return staged.select("file_name", "line_no", *keep, "daytime", ua_id(F.col("a")).alias("ua_id"),
                         stable_id(F.col("visitor_key")).alias("visitor_id"), F.col("a.catalog").alias("catalog"))


def agent_attributes(valid: DataFrame) -> DataFrame:
    """Distinct agents of valid hits with their eight attributes (classified once per agent)."""
    agents = valid.select(part(F.col("fields"), 8).alias("agent")).distinct()
    return with_agent_attributes(agents, F.col("agent"), "a").select(
        "agent", *[F.col("a")[n].alias(n) for n in AGENT_FIELDS])


def ua_dimension(valid: DataFrame) -> DataFrame:
    """One row per distinct parsed agent record, keyed by its stable id."""
    attrs = agent_attributes(valid)
    rec = F.struct(*[F.col(n) for n in AGENT_FIELDS])
    return attrs.select(ua_id(rec).alias("ua_id"), *AGENT_FIELDS).distinct()


def agent_ids(valid: DataFrame) -> DataFrame:
    """Distinct raw agents with their stable id and hit count."""
    return (valid.select(part(F.col("fields"), 8).alias("agent"))
            .groupBy("agent").agg(F.count(F.lit(1)).alias("hits"))
            .select("agent", stable_id(F.col("agent")).alias("agent_id"), "hits"))


def hits_by_period(tracked: DataFrame, period_chars: int, period_name: str, approx_rsd: float | None = None):
    """Hits and distinct visitors per (period, catalog); approximate when ``approx_rsd`` is set."""
    visitors = (F.approx_count_distinct("visitor_id", rsd=approx_rsd) if approx_rsd
                else F.countDistinct("visitor_id"))
    return (tracked.select(F.substring("daytime", 1, period_chars).alias(period_name), "catalog", "visitor_id")
            .groupBy(period_name, "catalog")
            .agg(F.count(F.lit(1)).alias("hits"), visitors.cast("long").alias("visitors")))


def campaign_frequency(valid: DataFrame) -> DataFrame:
    """Columns campaign, impressions and visitors: how many visitors had so many distinct requests."""
    seen = with_visitor_key(valid.select("fields")).select(
        part(F.col("fields"), 4).alias("campaign"), "visitor_key", part(F.col("fields"), 1).alias("request")).distinct()
    per_visitor = seen.groupBy("campaign", "visitor_key").agg(F.count("*").alias("impressions"))
    return per_visitor.groupBy("campaign", "impressions").agg(F.count("*").alias("visitors"))


def agent_totals(ad_log: DataFrame) -> DataFrame:
    """Per raw agent: lines, distinct files and characters, over lines with 9+ fields.

    Two explicit stages: (agent, file) partial sums are combined map-side, so the
    final per-agent stage sees one row per file of an agent, however hot it is.
    """
    fields = split_keep_inner("line", "\t")
    per_file = (ad_log.select("file_name", "line", fields.alias("f"))
                .where(F.size("f") >= 9)
                .select(part(F.col("f"), 8).alias("agent"), "file_name",
                        F.length("line").cast("long").alias("chars"))
                .groupBy("agent", "file_name")
                .agg(F.count(F.lit(1)).alias("lines"), F.sum("chars").alias("chars")))
    return per_file.groupBy("agent").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.count(F.lit(1)).cast("long").alias("files"),
        F.sum("chars").cast("long").alias("chars"))


# ---------------------------------------------------------------------------
# Page-tag log
# ---------------------------------------------------------------------------

TAG_FIELD_COUNT = 15
TAG_SPEC = "WT.MO?WT.mobile,WT.a_nm"


def tag_lines(tag_log: DataFrame) -> DataFrame:
    """Tag log rows with tokens split on runs of spaces; ``valid`` when exactly 15 tokens."""
    tokens = split_nonempty("line", " +")
    return (tag_log.withColumn("tokens", tokens)
            .withColumn("valid", F.size("tokens") == TAG_FIELD_COUNT))


def rejected_tag_lines(tag_log: DataFrame) -> DataFrame:
    """Lines without 15 fields, with the number they have."""
    return tag_lines(tag_log).where("NOT valid").select("file_name", "line_no", "line", F.size("tokens").alias("n_fields"))


def query_fields(query: Column, spec: str, names: list[str]) -> list[Column]:
    """One column per spec entry; ``a?b`` takes the first key present."""
    pairs = tag_pairs(query)
    return [first_present(pairs, alts).alias(n) for alts, n in zip(parse_field_spec(spec), names)]


def tag_query_fields(tag_log: DataFrame, spec: str = TAG_SPEC, names=("mobile", "app_name")) -> DataFrame:
    valid = tag_lines(tag_log).where("valid")
    return valid.select("file_name", "line_no", *query_fields(part(F.col("tokens"), 7), spec, list(names)))


def tag_log_profiles(tag_log: DataFrame, spec: str = TAG_SPEC, names=("mobile", "app_name")) -> DataFrame:
    """Distinct (query fields, eight client attributes) of valid tag lines."""
    valid = tag_lines(tag_log).where("valid")
    agent = F.translate(part(F.col("tokens"), 11), "+", " ")
    df = valid.select(*query_fields(part(F.col("tokens"), 7), spec, list(names)), agent.alias("agent"))
    df = with_agent_attributes(df, F.col("agent"), "a")
    return df.select(*names, *[F.col("a")[n].alias(n) for n in AGENT_FIELDS]).distinct()


# ---------------------------------------------------------------------------
# Access log (combined format)
# ---------------------------------------------------------------------------

# A quoted request ends at the first quote that a space follows, so it may hold other quotes.
ACCESS_LOG_LINE = "(?s)^" + " ".join([
    r"([0-9]+(?:\.[0-9]+)+)",  # address
    r"[^ ]+",  # identity
    r"([^ ]+)",  # user
    r"\[[^ \]]+ [-+][0-9]{4}\]",  # time and zone
    r'"((?:(?!" ).)+)"',  # request
    r"[0-9]{3}",  # status
    r"(-|[0-9]+)",  # bytes
    r'"[^"]+"',  # referer
    r'"[^"]+"',  # agent
])


def access_log_stats(access_log: DataFrame) -> DataFrame:
    """Hits and byte totals per (ip, user, request).

    A user written as a quoted dash, and every line that does not match, fall
    into the all-NULL key; unmatched lines add no bytes.
    """
    matched = F.col("line").rlike(ACCESS_LOG_LINE)
    ip, user, request, size = (F.regexp_extract("line", ACCESS_LOG_LINE, i) for i in range(1, 5))
    anonymous = F.coalesce(~matched, F.lit(True)) | (user == '"-"')
    null = F.lit(None).cast("string")
    df = access_log.select(
        F.when(anonymous, null).otherwise(ip).alias("ip"),
        F.when(anonymous, null).otherwise(user).alias("user"),
        F.when(anonymous, null).otherwise(request).alias("request"),
        F.when(matched & (size != "-"), size.cast("long")).otherwise(F.lit(0).cast("long")).alias("b"),
    )
    return df.groupBy("ip", "user", "request").agg(
        F.count(F.lit(1)).alias("n"), F.sum("b").cast("long").alias("bytes"))


# ---------------------------------------------------------------------------
# Output writers
# ---------------------------------------------------------------------------

def tab_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows as one tab-joined ``value`` column; NULL written as the text ``null``."""
    return df.select(F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols])
                     .alias("value"))


def write_tab_text(df: DataFrame, cols: list[str], path: str) -> str:
    tab_text(df, cols).write.text(path)
    return path

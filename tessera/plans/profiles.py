"""Member profiles: JSON lines with nested addresses as a columnar table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import fresh_dir, table
from tessera.sources import files


def parsed_object(line: Column) -> Column:
    """The line as a variant if it is exactly one JSON object, else null.

    The parser stops after the first value. Text after it cannot fit both into a list and into an object.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))).isNotNull()
    inside = F.try_parse_json(F.concat(F.lit('{"value":'), line, F.lit("}")))
    is_object = F.ltrim(line, F.lit(" \t\r\n")).startswith("{")
    return F.when(is_object & alone & inside.isNotNull(), F.try_parse_json(line))


def profile_fields(profile: Column) -> list[Column]:
    """Chosen keys; null where a value is missing or of another type."""
    def field(path: str, kind: str, json_type: str) -> Column:
        value = F.try_variant_get(profile, path, "variant")
        return F.when(F.schema_of_variant(value) == json_type, F.try_variant_get(profile, path, kind))

    return [field("$.member_id", "long", "BIGINT").alias("member_id"), field("$.name", "string", "STRING").alias("name"),
            field("$.age", "long", "BIGINT").alias("age"), field("$.address.city", "string", "STRING").alias("city"),
            field("$.address.state", "string", "STRING").alias("state")]


def profiles_to_parquet(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Profiles stored as a columnar table in ``out_dir/table`` and read back; other lines go to ``out_dir/rejects``."""
    out_dir = out_dir or fresh_dir(spark, "profiles")
    rows = table(spark, root, "profiles").select("file_name", "line_no", "line", parsed_object(F.col("line")).alias("profile"))
    rows.where("profile IS NULL").select("file_name", "line_no", "line").write.parquet(f"{out_dir}/rejects")
    good = rows.where("profile IS NOT NULL").select("file_name", "line_no", *profile_fields(F.col("profile")))
    return files.round_trip_parquet(good, f"{out_dir}/table")

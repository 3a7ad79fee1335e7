"""Stable join keys.

``stable_id(s)`` is the first 20 characters of the Base64 SHA-1 of the UTF-8 text
with '/', '+', '_' and '-' removed. It is unsalted: a key for joining tables
across runs, not anonymisation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import _col


def stable_id(c) -> Column:
    return F.substring(F.translate(F.base64(F.unhex(F.sha1(_col(c)))), "/+_-", ""), 1, 20)


def joined_record(fields: list[Column]) -> Column:
    """Tab-join values for hashing: NULL is written as the text ``null``."""
    return F.concat_ws("\t", *[F.coalesce(f, F.lit("null")) for f in fields])


STABLE_ID_DUCKDB = "left(regexp_replace(to_base64(unhex(sha1({x}))), '[/+_-]', '', 'g'), 20)"

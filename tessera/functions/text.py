"""String splitting with the conventions of hand-written log parsers.

Log writers commonly split with Java's ``String.split(regex)``: leading and inner
empty fields are kept, trailing empty fields are dropped, an empty string yields
one empty field and a string of separators yields none. Field counts, and so the
validity of a line, depend on exactly these rules, so they live in one place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_inner(c, pattern: str) -> Column:
    """Split on ``pattern`` dropping only trailing empty parts (Java ``split`` rules)."""
    c = _col(c)
    stripped = F.regexp_replace(c, f"(?:{pattern})+\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def split_nonempty(c, pattern: str) -> Column:
    """Split on ``pattern`` and drop every empty part."""
    return F.filter(F.split(_col(c), pattern, -1), lambda t: t != "")


def part(arr: Column, i: int) -> Column:
    """0-based element ``i`` of an array, NULL when absent."""
    return F.try_element_at(arr, F.lit(i + 1))


def space_word_tokens(c) -> Column:
    """Words of a line split on single spaces, as a word count job sees them."""
    return split_keep_inner(c, " ")

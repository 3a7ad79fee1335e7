"""Key/value argument strings (``k=v&k=v``) as arrays of pairs.

Spark's ``str_to_map`` rejects repeated keys, and logs repeat keys freely, so a
query string stays an array of ``struct<k, v>`` and a lookup takes the last pair
with the key: later duplicates win.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import _col


def tag_pairs(query) -> Column:
    """Pairs of ``a=b&c=d``: a piece is kept only with exactly one ``=``; empty values stay ''."""
    pieces = F.split(_col(query), "&", -1)
    kv = F.transform(pieces, lambda p: F.split(p, "=", -1))
    kept = F.filter(kv, lambda a: F.size(a) == 2)
    return F.transform(kept, lambda a: F.struct(a[0].alias("k"), a[1].alias("v")))


def last_value(pairs: Column, key: str) -> Column:
    """Value of the last pair with ``key``; NULL when the key is absent."""
    return F.try_element_at(F.filter(pairs, lambda p: p["k"] == F.lit(key)), F.lit(-1))["v"]


def has_key(pairs: Column, key: str) -> Column:
    return F.exists(pairs, lambda p: p["k"] == F.lit(key))


def first_present(pairs: Column, alternatives: list[str]) -> Column:
    """Value of the first key of ``alternatives`` that occurs in ``pairs``."""
    expr = None
    for key in alternatives:
        cond = has_key(pairs, key)
        val = last_value(pairs, key)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def parse_field_spec(spec: str) -> list[list[str]]:
    """``'a?b,c'`` -> ``[['a', 'b'], ['c']]``: one output per comma entry, ``?`` separates alternatives."""
    return [entry.split("?") for entry in spec.split(",") if entry]

"""Rule-based quality filter: a short-circuit cascade, cheapest rejections first.

Each rule looks at measures of one text. A small sample tells how long a rule takes and how many
documents it rejects; rules then run in order of rejections per second, and a document that one
rule rejects is not measured for the next. Null and blank texts have no words and are rejected by
``too_short``. The verdict does not depend on the order.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import SPACES, let, saved, text_words
from tessera.session import table

SAMPLE_ROWS = 400


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text, first one included.

    Windows are sorted by a 64-bit hash of their words and by position, so equal ones are neighbours.
    """
    def covered(h: Column) -> Column:
        windows = F.sort_array(F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))),
            lambda x, i: F.struct(F.xxhash64(x, h[i + 1], h[i + 2]).alias("hash"), i.cast("long").alias("at"))))

        def positions(s: Column) -> Column:
            first = F.filter(F.transform(s, lambda x, i: F.when(x["hash"] == F.get(s, i + 1)["hash"], i)), lambda i: i.isNotNull())
            return let(first, lambda f: F.sort_array(F.array_union(
                F.transform(f, lambda i: s[i]["at"]), F.transform(f, lambda i: s[i + 1]["at"]))))

        start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("total"))
        return F.aggregate(let(windows, positions), start,
                           lambda a, p: F.struct(p.alias("last"),
                                                 (a["total"] + F.least(F.lit(3).cast("long"), p - a["last"])).alias("total")),
                           lambda a: a["total"])

    return let(F.transform(words, lambda w: F.xxhash64(w)), covered)


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def measures(text: Column, words: Column) -> dict[str, Column]:
    """Measures of a text, by name; each can be computed by itself."""
    plain = F.coalesce(text, F.lit(""))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": (F.length(plain) - F.length(F.regexp_replace(plain, r"[#*$%&|<>]+", ""))).cast("long"),
        "n_dup_lines": duplicate_lines(text),
        "n_repeat_words": repeated_words(words),
    }


Rule = Callable[[dict[str, Column]], Column]

#: True where a rule rejects.
RULES: dict[str, Rule] = {
    "too_short": lambda m: m["n_words"] < 50,
    "repeated_phrases": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "symbols": lambda m: 100 * m["n_symbols"] > 5 * m["word_chars"],
    "repeated_lines": lambda m: 5 * m["n_dup_lines"] > m["n_words"],
    "long_words": lambda m: m["word_chars"] > 25 * m["n_words"],
}


def order_rules(docs: DataFrame, rules: dict[str, Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejected documents per second, measured on at most ``sample_rows`` documents.

    A rule's time is its fastest of three runs, less that of a run without a rule.
    """
    sample = saved(docs.select("text").limit(sample_rows).withColumn("words", text_words(F.col("text"))), "rule-sample")
    m = measures(F.col("text"), F.col("words"))

    def measured(value: Column) -> tuple[float, int]:
        times = []
        for _ in range(3):
            started = time.perf_counter()
            result = sample.agg(value).first()[0]
            times.append(time.perf_counter() - started)
        return min(times), result

    idle, _ = measured(F.count("words"))
    gain = {}
    for name, rule in rules.items():
        seconds, rejected = measured(F.count_if(rule(m)))
        gain[name] = rejected / max(seconds - idle, 0.0001)
    return sorted(rules, key=lambda name: (-gain[name], name))


def first_rejection(m: dict[str, Column], order: list[str], rules: dict[str, Rule] = RULES) -> Column:
    """Name of the first rule in ``order`` that rejects, else null; later rules are then not evaluated."""
    out = F.when(rules[order[0]](m), order[0])
    for name in order[1:]:
        out = out.when(rules[name](m), name)
    return out


def filter_documents(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """The documents that no rule rejects, with their columns as they are."""
    order = order_rules(docs, rules)
    m = lambda words: measures(docs["text"], words)
    return docs.where(let(text_words(docs["text"]), lambda w: first_rejection(m(w), order, rules)).isNull())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = table(spark, root, "documents")
    order = order_rules(docs)
    words = docs.select("doc_id", "text", text_words(F.col("text")).alias("words"))
    measured = words.select("doc_id", *[c.alias(k) for k, c in measures(F.col("text"), F.col("words")).items()])
    m = {k: F.col(k) for k in measured.columns}
    base = RULES["too_short"](m) | RULES["repeated_phrases"](m)
    return (measured.withColumn("rejected_by", first_rejection(m, order))
            .select("*", base.alias("base_failed"), F.col("rejected_by").isNull().alias("kept")))

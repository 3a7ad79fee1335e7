"""Finds and hides personal data, and the terms that give it away.

Emails, IP addresses, card and phone numbers are found by their form. Other words can still reveal
whose they are: a word that appears in the corpus mostly beside one such value identifies it. For
every word within ``REACH`` words of a value the corpus is counted: in how many texts the word
stands beside that value, of all texts with the word. This is the chance to guess the value
from the word. From ``GENERALISE`` on the word is replaced by a general mark wherever it appears,
from ``REMOVE`` on it is taken out. At least ``CONTEXTS`` texts must show the pair. Equal texts
count once, so that copies of one document neither prove nor hide anything.

Null texts count as empty. Spans are code points, end exclusive.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import saved, text_words
from tessera.session import table

KINDS = ("email", "ip", "card", "phone", "term")
REACH, CONTEXTS = 4, 5
GENERALISE, REMOVE = 0.5, 0.9
EDGES = ".,;:!?\"'()[]{}<>*&%$#|"

# A look-behind lets each run of digits be tried once, which keeps very long ones cheap.
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
HINT = re.compile(r"[0-9@]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def luhn(digits: str) -> bool:
    """Whether the check digit is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str):
    end, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        start = at
        while domain and start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost matches that do not overlap, by kind, then start; those that fail a check are dropped."""
    if not HINT.search(text):
        return []
    out = [("email", *s) for s in _emails(text)]
    out += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups())]
    for m in CARD.finditer(text):
        if 16 <= len(d := _digits(m.group())) <= 19 and luhn(d):
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m.group())) <= 15]
    return out


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _surroundings(batches):
    """For every value found: its hash, each word near it, and the hash of the text."""
    for b in batches:
        rows = []
        for text, copy in zip(b.column("text").to_pylist(), b.column("copy").to_pylist(), strict=True):
            for kind, start, end in base_spans(text or ""):
                left = text[max(0, start - 400):start].lower().split()[-REACH:]
                right = text[end:end + 400].lower().split()[:REACH]
                value = _digest(kind + text[start:end])
                rows += [(value, w, copy) for w in {x.strip(EDGES) for x in left + right} if w]
        cols = list(zip(*rows, strict=True)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(cols[0], pa.int64()), pa.array(cols[1], pa.string()),
                                          pa.array(cols[2], pa.int64())], ["value", "term", "copy"])


def revealing_terms(docs: DataFrame, generalise: float = GENERALISE, contexts: int = CONTEXTS) -> DataFrame:
    """Columns doc_id, term and chance: the words of each document that give a protected value away."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("copy"))
    near = saved(docs.select("text", "copy").mapInArrow(_surroundings, "value long, term string, copy long").distinct(), "value-surroundings")
    pairs = near.groupBy("term", "value").agg(F.count("*").alias("seen"))
    beside = near.select("term", "copy").distinct().groupBy("term").agg(F.count("*").alias("all"))
    # A word that stands beside many values cannot tell which: no need to count it in the corpus.
    narrow = (pairs.groupBy("term").agg(F.max("seen").alias("seen")).where(F.col("seen") >= contexts).join(beside, "term")
              .where(F.col("seen") >= generalise * F.col("all")).select("term", "seen"))
    narrow = saved(narrow, "value-terms")
    words = docs.select("doc_id", "copy", F.explode(text_words(F.lower("text"))).alias("w"))
    found = saved(words.select("doc_id", "copy", F.btrim("w", F.lit(EDGES)).alias("term")).join(narrow, "term").distinct(), "term-places")
    chance = (found.select("term", "copy", "seen").distinct().groupBy("term").agg((F.max("seen") / F.count("*")).alias("chance")).where(F.col("chance") >= generalise))
    return found.join(chance, "term").select("doc_id", "term", F.least("chance", F.lit(1.0)).alias("chance")).distinct()


def _sanitise(text: str, terms: dict[str, float]) -> tuple[list[tuple[str, int, int]], str]:
    spans = base_spans(text)
    if terms:
        taken = [s[1:] for s in spans]
        for m in WORD.finditer(text):
            bare = m.group().strip(EDGES)
            start = m.start() + m.group().find(bare)
            if bare.lower() in terms and all(start + len(bare) <= a or b <= start for a, b in taken):
                spans.append(("term", start, start + len(bare)))
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if start < at:
            at = max(at, end)
            continue
        gone = kind == "term" and terms[text[start:end].lower()] >= REMOVE
        out += [text[at:start], "" if gone else f"[{kind}]"]
        at = end
    return spans, "".join([*out, text[at:]])


def _spans(batches):
    for b in batches:
        spans, clean = [], []
        for text, terms in zip(b.column("text").to_pylist(), b.column("terms").to_pylist(), strict=True):
            found, new = _sanitise(text or "", {t["term"]: t["chance"] for t in terms or ()})
            spans.append([{"kind": k, "start": s, "end": e} for k, s, e in found])
            clean.append(new)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        names = [n for n in b.schema.names if n not in ("text", "terms")]
        yield pa.RecordBatch.from_arrays([*[b.column(n) for n in names], pa.array(spans, kind), pa.array(clean, pa.string())],
                                         [*names, "spans", "clean_text"])


def sanitise(docs: DataFrame) -> DataFrame:
    """Columns doc_id, spans (kind, start, end) and clean_text for every document."""
    terms = saved(revealing_terms(docs).groupBy(F.col("doc_id").alias("id"))
                  .agg(F.collect_set(F.struct("term", "chance")).alias("terms")), "revealing-terms")
    rows = docs.select("doc_id", "text").join(terms, F.col("doc_id").eqNullSafe(F.col("id")), "left").drop("id")
    kind = dict(docs.dtypes)["doc_id"]
    return rows.mapInArrow(_spans, f"doc_id {kind}, spans array<struct<kind:string,start:long,end:long>>, clean_text string")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """What was found in every document."""
    found = sanitise(table(spark, root, "documents"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(_joined(of(*KINDS[:-1])), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))

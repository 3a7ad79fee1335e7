"""Scores texts for toxicity from a lexicon that also catches misspelled and inflected terms.

The lexicon is learned: words, and beginnings of words, that labelled toxic texts use far more
often than others. Its trie is walked together with a Levenshtein automaton, so one pass over a
word's letters tells whether it is a term, a term with one letter wrong, missing or extra, or begins
with a listed stem. Words that clean labelled texts use are no misspellings. A hit counts less
between quotation marks or near words that report speech, and more near words that address someone.
A logistic model turns the weighted hits into a score.

At most ``TRAINING_ROWS`` labelled texts and ``LEXICON`` terms are used for fitting; every text is
scored whole. Rows without a label teach nothing; null and blank texts get the score of a text
without hits. Without any labels the score is 0.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import saved
from tessera.session import table

TRAINING_ROWS, LEXICON = 8000, 400
#: A term needs this many toxic texts, and this many times the rate of clean ones.
TEXTS, RATIO = 5, 6.0
STEMS = (5, 6, 7, 8)
EDGES = ".,;:!?\"'()[]{}<>*&%$#|«»“”„’"
QUOTES = "\"'«»“”„’"
REACH = 5
REPORTING = {"said", "says", "wrote", "called", "quote", "quoted", "word", "dit", "écrit", "mot", "sagte", "schrieb",
             "wort", "dijo", "escribió", "palabra"}
ADDRESSING = {"you", "your", "you're", "u", "tu", "toi", "vous", "du", "dich", "dein", "ihr", "tú", "eres", "usted"}


class Lexicon:
    """A trie of terms and the automaton that reads words against it.

    States of the automaton are sets of (trie node, errors so far). They are worked out when first
    reached and then remembered, so most words end after a few table look-ups.
    """

    def __init__(self, terms: dict[str, tuple[bool, float]], ordinary: set[str] = frozenset()):
        self.terms, self.ordinary = terms, ordinary
        self.children, self.ends = [{}], {}
        for term in terms:
            node = 0
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                node = self.children[node][c]
            self.ends[node] = term
        self.states, self.numbers, self.steps = [], {}, {}
        self.start = self._number({(0, 0)})
        self.seen: dict[str, tuple[str, str] | None] = {}

    def _number(self, places: set[tuple[int, int]]) -> int:
        places = frozenset(places | {(child, 1) for node, e in places if e == 0 for child in self.children[node].values()})
        if places not in self.numbers:
            self.numbers[places] = len(self.states)
            self.states.append(places)
        return self.numbers[places]

    def _step(self, state: int, letter: str) -> int:
        after = set()
        for node, errors in self.states[state]:
            if letter in self.children[node]:
                after.add((self.children[node][letter], errors))
            if errors == 0:
                after |= {(node, 1), *((child, 1) for child in self.children[node].values())}
        self.steps[state, letter] = number = self._number(after) if after else -1
        return number

    def _read(self, word: str) -> tuple[str, str] | None:
        state, stem = self.start, None
        for letter in word:
            state = self.steps.get((state, letter), None) if (state, letter) in self.steps else self._step(state, letter)
            if state < 0:
                break
            for node, errors in self.states[state]:
                if errors == 0 and node in self.ends and self.terms[self.ends[node]][0]:
                    stem = self.ends[node]
        if state >= 0:
            found = sorted((errors, self.ends[node]) for node, errors in self.states[state]
                           if node in self.ends and not self.terms[self.ends[node]][0])
            if found and found[0][0] == 0:
                return "term", found[0][1]
            if found and len(found[0][1]) > 4 and word not in self.ordinary:
                return "misspelled", found[0][1]
        return ("stem", stem) if stem else None

    def match(self, token: str) -> tuple[str, str] | None:
        """How a token matches and with which term."""
        if token not in self.seen:
            if len(self.seen) > 500_000:
                self.seen.clear()
            self.seen[token] = self._read(token.strip(EDGES))
        return self.seen[token]

    def hits(self, text: str) -> tuple[list[float], list[str]]:
        """Features of a text, and its misspelled words."""
        words = text.lower().split()
        seen, match = self.seen, self.match
        found = [(i, m) for i, w in enumerate(words) if (m := seen[w] if w in seen else match(w))]
        total, kinds, quoted = defaultdict(float), defaultdict(set), 0
        for i, (kind, term) in found:
            near = {w.strip(EDGES) for w in words[max(0, i - REACH):i + REACH + 1]}
            in_quotes = words[i][0] in QUOTES or words[i][-1] in QUOTES
            said = in_quotes or bool(near & REPORTING)
            quoted += said
            total[kind] += self.terms[term][1] * (0.3 if said else 1.0) * (1.5 if near & ADDRESSING else 1.0)
            kinds[kind].add(words[i])
        features = [math.log1p(total[k]) for k in ("term", "misspelled", "stem")] + [
            math.log1p(len(kinds["stem"])), total["stem"] / (len(words) + 20), quoted / (1 + len(found))]
        return features, [words[i].strip(EDGES) for i, (kind, _) in found if kind == "misspelled"]


def learn_terms(texts: DataFrame, size: int = LEXICON) -> dict[str, tuple[bool, float]]:
    """Terms by how well they mark toxic texts, from columns text and toxic: (is a stem, weight)."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{4,})"), 1))
    stems = F.array_distinct(F.flatten(F.transform(F.col("w"), lambda w: F.filter(
        F.array(*[F.substring(w, 1, n) for n in STEMS]), lambda s: F.length(s) < F.length(w)))))
    rows = texts.select("toxic", words.alias("w"))
    rows = rows.select("toxic", F.explode(F.concat(F.transform("w", lambda w: F.struct(F.lit(False).alias("stem"), w.alias("term"))),
                                                   F.transform(stems, lambda s: F.struct(F.lit(True).alias("stem"), s.alias("term"))))))
    toxic, all_ = texts.agg(F.sum("toxic"), F.count("*")).first()
    if not toxic:
        return {}
    rate = (F.col("t") / toxic) / ((F.col("n") - F.col("t") + 0.5) / (all_ - toxic + 1))
    best = (rows.groupBy("col.stem", "col.term").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
            .where((F.col("t") >= TEXTS) & (rate >= RATIO)).withColumn("weight", F.log(rate))
            .orderBy((F.col("t") * F.col("weight")).desc(), "stem", F.length("term").desc(), "term").limit(size).collect())
    terms: dict[str, tuple[bool, float]] = {}
    for r in best:
        if not any(r.term.startswith(t) or t.startswith(r.term) for t in terms):
            terms[r.term] = (r.stem, r.weight)
    return terms


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a logistic model, the intercept last, by Newton's method."""
    x = np.c_[x, np.ones(len(x))]
    w, keep = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    keep[-1, -1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + keep, x.T @ (p - y) + keep @ w)
    return w


def training_texts(docs: DataFrame, labels: DataFrame, use: Column, rows: int = TRAINING_ROWS) -> DataFrame:
    """Text and label of at most ``rows`` labelled documents for which ``use`` holds, picked by hash."""
    known = labels.where(use & labels["toxic"].isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = saved(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows), "toxicity-labels")
    return saved(docs.select("doc_id", "text").join(picked, "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "toxic"),
                 "toxicity-texts")


def fit(texts: DataFrame) -> tuple[Lexicon, np.ndarray] | None:
    """Lexicon and model from columns text and toxic; None without toxic texts."""
    terms = learn_terms(texts)
    if not terms:
        return None
    first = Lexicon(terms)

    def features(batches, lexicon=first):
        for b in batches:
            got = [lexicon.hits(t) for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("toxic"), pa.array([g[0] for g in got], pa.list_(pa.float64())),
                                              pa.array([g[1] for g in got], pa.list_(pa.string()))], ["toxic", "x", "forms"])

    shape = "toxic int, x array<double>, forms array<string>"
    typed = texts.select("text", F.col("toxic").cast("int").alias("toxic"))
    forms = typed.mapInArrow(features, shape).where("toxic = 0").select(F.explode("forms").alias("form")).distinct().collect()
    lexicon = Lexicon(terms, {r.form for r in forms})
    rows = typed.mapInArrow(lambda batches: features(batches, lexicon), shape).select("toxic", "x").collect()
    return lexicon, fit_logistic(np.array([r.x for r in rows]), np.array([r.toxic for r in rows]))


def score(docs: DataFrame, model: tuple[Lexicon, np.ndarray] | None) -> DataFrame:
    """Columns doc_id and score."""
    kind = dict(docs.dtypes)["doc_id"]

    def run(batches):
        for b in batches:
            if model is None:
                scores = np.zeros(b.num_rows)
            else:
                lexicon, w = model
                x = np.array([lexicon.hits(t or "")[0] for t in b.column("text").to_pylist()]).reshape(b.num_rows, len(w) - 1)
                scores = 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids never teaches."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    held_out = lambda doc_id: F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
    scored = score(docs, fit(training_texts(docs, labels, ~held_out(labels["doc_id"]))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

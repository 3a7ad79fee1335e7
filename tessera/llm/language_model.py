"""Log-bilinear language model, trained with noise-contrastive estimation in numpy.

Tokens are words with A-Z lower-cased, then one end. Each token is predicted from the ``ORDER`` tokens
just before it: their vectors, weighted by place, add up to the context. Frequent tokens have vectors
of their own, about ``OWN`` times the square root of the corpus' tokens, so the vocabulary grows with
the corpus and still fits a task. All others share vectors by hash, and smoothed counts tell those
that share one apart.

Entries are dealt by frequency into classes, frequent ones into small classes. The model predicts the
class and then the entry in it, so a probability is normalised over both and costs less than the square
root of the vocabulary. Training contrasts every class and entry with ``NOISE`` others drawn by
frequency; neighbours of one class share these.
Every task trains a copy on its own texts, and the copies are averaged in a tree, each vector
weighted by how often a copy has used it. A copy has texts enough to be worth its size.

Counts cover all training texts. Those of frequent tokens go to every task; the rest is joined by
hash. Null texts count as empty: one token, the end.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import saved
from tessera.session import table

OWN, ORDER, WIDTH = 16, 3, 16
NOISE, RATE = 4, 0.1
#: Tokens of one class that are contrasted with the same noise, at most.
ALIKE = 8
#: Tokens of one training step, and of one step of scoring.
BATCH, SCORED = 4096, 65536
#: Contexts whose scores fit a core's cache.
SCORED_AT_ONCE = 256
#: Tokens that a copy is trained on for each entry of the vocabulary, at least.
WORTH = 16
#: Vectors in one row of a saved copy.
PIECE = 16384
FAN_IN = 32
#: Bytes of text that are cut into tokens at once.
TEXT_AT_ONCE = 4 << 20


def _tokens(batches):
    """For some rows at a time: the rows, their different tokens, the place of each token among these, and tokens in each row."""
    for b in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(b.column("text")), 0).to_numpy(), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(size // TEXT_AT_ONCE, prepend=0)).tolist()
        for i, j in zip([0, *cuts], [*cuts, b.num_rows], strict=True):
            if i == j:
                continue
            rows = b.slice(i, j - i)
            text = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(rows.column("text"), "")))
            # What is split off after the last space is the end.
            text = pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise(text, "", " "))
            words = pc.ascii_split_whitespace(text)
            coded = words.flatten().dictionary_encode()
            yield rows, coded.dictionary.cast(pa.binary()).to_pylist(), coded.indices.to_numpy(), pc.list_value_length(words).to_numpy()


def token_hash(token: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(token, digest_size=8).digest(), "big", signed=True)


def _count(batches):
    """Tokens of a partition with their number, sent on before they fill the memory."""
    def out(counts):
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["token", "n"])

    counts = Counter()
    for _, words, places, _ in _tokens(batches):
        counts.update(dict(zip(words, np.bincount(places, minlength=len(words)).tolist(), strict=True)))
        if len(counts) > 400_000:
            yield out(counts)
            counts = Counter()
    yield out(counts)


def token_counts(texts: DataFrame) -> DataFrame:
    """Columns token and n."""
    return saved(texts.select("text").mapInArrow(_count, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n")), "token-counts")


class Vocabulary:
    """Frequent tokens, in order of frequency, then the entries that the others share, and the totals of all."""

    def __init__(self, counts: DataFrame):
        self.total, self.distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        level, most, low = F.floor(8 * F.log2("n")), OWN * math.sqrt(self.total), 0
        for row in counts.groupBy(level.alias("level")).count().orderBy(F.col("level").desc()).collect():
            most -= row["count"]
            if most < 0:
                low = row.level + 1
                break
        own = counts.where(level >= low).select("token", "n").toArrow()
        rows = sorted(zip(own["n"].to_pylist(), own["token"].to_pylist(), strict=True), key=lambda r: (-r[0], r[1]))
        self.place = {token: i for i, (_, token) in enumerate(rows)}
        self.n = np.array([n for n, _ in rows], float)
        self.log_all = math.log10(self.total + 0.5 * (self.distinct + 1))
        # Every shared entry also stands for tokens never seen.
        self.shared = np.full(len(rows) // 8 + 1, 0.5)
        entry = (F.crc32("token") % len(self.shared)).alias("entry")
        for i, n in counts.where(level < low).groupBy(entry).agg(F.sum(F.col("n") + 0.5)).collect():
            self.shared[i] += n

    def frequencies(self) -> np.ndarray:
        n = np.append(self.n + 0.5, self.shared)
        return n / n.sum()

    def entries(self, words: list[bytes]) -> np.ndarray:
        ids = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        rare = np.flatnonzero(ids < 0)
        ids[rare] = np.fromiter((crc32(words[k]) for k in rare.tolist()), np.int64, len(rare)) % len(self.shared) + len(self.n)
        return ids


class Model:
    """Vectors of entries as context, of entries and classes as what follows, and weights by place.

    ``own`` entries belong to one token each. The last number of a context is 1, so that of what follows is its bias.
    """

    def __init__(self, own: int, frequencies: np.ndarray):
        self.own, self.n = own, len(frequencies)
        # This many classes, so filled, leave the fewest entries to compare a token with.
        mass = np.cumsum(np.sqrt(frequencies))
        of_class = np.ceil(mass / mass[-1] * 0.6 * math.sqrt(self.n))
        self.starts, self.of_class = np.unique(of_class, return_index=True, return_inverse=True)[1:]
        classes = np.add.reduceat(frequencies, self.starts)
        self.starts = np.append(self.starts, self.n)
        self.ends, self.class_ends = np.cumsum(np.append(0, frequencies)), np.cumsum(classes)
        self.prior = np.log(np.r_[frequencies / classes[self.of_class], classes]).astype(np.float32)
        # One more vector stands for the places before a text.
        self.vectors = np.zeros((self.n + 1 + len(self.prior) + ORDER, WIDTH), np.float32)
        self.into, self.out, self.near = np.split(self.vectors, [self.n + 1, self.n + 1 + len(self.prior)])
        self.into[...] = np.random.default_rng(1).normal(0, 0.5, self.into.shape)
        self.near[...] = 1 / np.arange(1, ORDER + 1)[:, None]
        self.squares = np.full_like(self.vectors, 1e-2)
        self.used = np.full(len(self.vectors), 1e-6, np.float32)
        self.random = np.random.default_rng(2)

    def _padded(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The entries of all texts in one row, places before a text first, and where the tokens stand in it."""
        sizes = np.array([len(t) for t in texts])
        start = np.full(ORDER, self.n)
        at = np.arange(sizes.sum()) + np.repeat(np.arange(1, len(texts) + 1) * ORDER, sizes)
        return np.concatenate([x for t in texts for x in (start, t)]), at

    def _contexts(self, vectors: np.ndarray) -> np.ndarray:
        """What stands before each place of the row."""
        context = np.zeros_like(vectors)
        for k, weights in enumerate(self.near, 1):
            context[k:] += vectors[:-k] * weights
        context[:, -1] = 1
        return context

    def _step(self, rows: np.ndarray, steps: np.ndarray) -> None:
        """Moves vectors by the sum of their steps, those often moved less. ``rows`` rise."""
        first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        rows, n = rows[first], np.diff(np.append(first, len(rows)))
        step = np.add.reduceat(steps.view(np.complex64), first).view(np.float32)  # two numbers at a time
        squares = self.squares.take(rows, 0)
        squares += step * step
        self.squares[rows] = squares
        step *= RATE
        step /= np.sqrt(squares, out=squares)
        self.vectors[rows] += step
        self.used[rows] += n

    def _noise(self, classes: np.ndarray) -> np.ndarray:
        """For each of the ``classes``, ``NOISE`` of its entries and as many classes, drawn by frequency."""
        start, end = self.starts[classes][:, None], self.starts[classes + 1][:, None]
        low, high = self.ends[start], self.ends[end]
        drawn = self.random.random((2, len(classes), NOISE))
        entries = np.searchsorted(self.ends, low + drawn[0] * (high - low), "right") - 1
        others = np.searchsorted(self.class_ends, drawn[1] * self.class_ends[-1], "right")
        return np.concatenate([np.clip(entries, start, end - 1), self.n + np.minimum(others, len(self.class_ends) - 1)], 1)

    def train(self, texts: list[np.ndarray]) -> None:
        """One step of noise-contrastive estimation.

        Tokens are taken in order of entry. Up to ``ALIKE`` neighbours of one class form a group, which is
        contrasted with the same noise.
        """
        padded, at = self._padded(texts)
        vectors = self.into.take(padded, 0)
        order = at[np.argsort(padded[at])]
        entry, context = padded[order], self._contexts(vectors).take(order, 0)
        of_class = self.of_class[entry]
        new = np.append(True, of_class[1:] != of_class[:-1])
        new[::ALIKE] = True
        first = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        slot = group * ALIKE + np.arange(len(entry)) - first[group]
        grouped = np.zeros((len(first) * ALIKE, WIDTH), np.float32)
        grouped[slot] = context
        grouped = grouped.reshape(-1, ALIKE, WIDTH)

        def real(scores):
            """Probability that a pick comes from the data and not from the noise, which has the prior's frequencies."""
            return 1 / (1 + NOISE * np.exp(-np.clip(scores, -30, 30)))

        # A group's class, then its noise.
        picked = np.concatenate([self.n + of_class[first][:, None], self._noise(of_class[first])], 1)
        out, true = self.out.take(picked, 0), self.out.take(entry, 0)
        error = -real(grouped @ np.ascontiguousarray(out.transpose(0, 2, 1)))
        error[..., 0] += 1
        true_error = 1 - real(np.einsum("tw,tw->t", true, context))[:, None]
        into_context = (error @ out).reshape(-1, WIDTH).take(slot, 0) + true_error * true
        into_context[:, -1] = 0
        rows = np.concatenate([entry, picked.ravel()])
        steps = np.concatenate([true_error * context, (error.transpose(0, 2, 1) @ grouped).reshape(-1, WIDTH)])
        by_row = np.argsort(rows)
        self._step(self.n + 1 + rows[by_row], steps.take(by_row, 0))

        # A token is in the context of the next ones, by place.
        after, into = np.zeros_like(vectors), np.zeros_like(vectors)
        after[order] = into_context
        for k, weights in enumerate(self.near, 1):
            into[:-k] += after[k:] * weights
        by_place = np.stack([np.einsum("tw,tw->w", after[k:], vectors[:-k]) for k in range(1, ORDER + 1)])
        before = np.flatnonzero(padded == self.n)
        self._step(np.append(entry, padded[before]), into.take(np.append(order, before), 0))
        self._step(np.arange(len(self.vectors) - ORDER, len(self.vectors)), by_place)

    def _log_shares(self, context: np.ndarray, true: np.ndarray, low: int, high: int) -> np.ndarray:
        """Log of the share of each ``true`` one among those from ``low`` to ``high``."""
        out = self.out[low:high].copy()
        out[:, -1] += self.prior[low:high]  # contexts end with 1
        out, logs = np.ascontiguousarray(out.T), np.empty(len(true), np.float32)
        every = np.ones(high - low, np.float32)
        for i in range(0, len(true), SCORED_AT_ONCE):
            scores, rows = context[i:i + SCORED_AT_ONCE] @ out, true[i:i + SCORED_AT_ONCE] - low
            right, top = scores[np.arange(len(rows)), rows], 0
            if scores.max() > 60 or right.min() < -60:  # too far from 0 for plain exponentials
                top = scores.max(1)
                scores -= top[:, None]
            logs[i:i + SCORED_AT_ONCE] = right - top - np.log(np.exp(scores, out=scores) @ every)
        return logs

    def log_probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of each text's entries."""
        padded, at = self._padded(texts)
        order = np.argsort(padded[at])
        entry, context = padded[at[order]], self._contexts(self.into.take(padded, 0)).take(at[order], 0)
        of_class = self.of_class[entry]
        sorted_logs = self._log_shares(context, self.n + of_class, self.n, len(self.out)).astype(float)
        cuts = np.flatnonzero(np.append(True, of_class[1:] != of_class[:-1]))
        for i, j in zip(cuts, np.append(cuts[1:], len(entry)), strict=True):
            sorted_logs[i:j] += self._log_shares(context[i:j], entry[i:j], *self.starts[of_class[i]:of_class[i] + 2])
        logs = np.empty(len(entry))
        logs[order] = sorted_logs
        return np.add.reduceat(logs, np.cumsum([0, *map(len, texts[:-1])])) / math.log(10)


def _together(texts: list[np.ndarray], most: int):
    """Neighbouring texts with at most ``most`` tokens together, or a longer one alone."""
    some, size = [], 0
    for text in texts:
        if some and size + len(text) > most:
            yield some
            some, size = [], 0
        some.append(text)
        size += len(text)
    if some:
        yield some


def fit(texts: DataFrame, vocabulary: Vocabulary) -> Model:
    """Trains on all ``texts``."""
    frequencies, own = vocabulary.frequencies(), len(vocabulary.n)
    known = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def train(batches):
        model, seen = Model(own, frequencies), False
        for _, words, places, sizes in _tokens(batches):
            texts = np.split(known.value.entries(words)[places], np.cumsum(sizes)[:-1])
            # A long text takes several steps.
            for some in _together([t[k:k + BATCH] for t in texts for k in range(0, len(t), BATCH)], BATCH):
                model.train(some)
            seen = True
        for k in range(0, len(model.vectors) if seen else 0, PIECE):
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([k], pa.int64()),
                 pa.array([model.used[k:k + PIECE].tobytes()]), pa.array([model.vectors[k:k + PIECE].tobytes()])],
                ["copy", "piece", "used", "vectors"])

    def average(rows):
        used, total = 0, 0
        for u, v in zip(rows["used"], rows["vectors"], strict=True):
            u = np.frombuffer(u, np.float32)
            used, total = used + u, total + u[:, None] * np.frombuffer(v, np.float32).reshape(-1, WIDTH)
        return rows.iloc[:1].assign(used=[used.tobytes()], vectors=[(total / used[:, None]).tobytes()])

    shape = "copy long, piece long, used binary, vectors binary"
    most = math.ceil(vocabulary.total / (WORTH * len(frequencies)))
    copies = saved(texts.select("text").coalesce(most or 1).mapInArrow(train, shape), "model-copies")
    while (n := copies.select("copy").distinct().count()) > 1:
        group = F.floor(F.col("copy") / FAN_IN) if n > FAN_IN else F.lit(0).cast("long")
        copies = saved(copies.withColumn("copy", group).groupBy("copy", "piece").applyInPandas(average, shape), "model-copies")
    model = Model(own, frequencies)
    for row in copies.select("piece", "vectors").toLocalIterator():
        part = np.frombuffer(row.vectors, np.float32).reshape(-1, WIDTH)
        model.vectors[row.piece:row.piece + len(part)] = part
    return model


def score(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: Model) -> DataFrame:
    """Columns doc_id, n_tokens, n_known, base_score and score (log10), one row per document."""
    own, log_all = len(vocabulary.n), vocabulary.log_all
    # Tokens that share an entry get their own counts below.
    log_n = np.append(np.log10(vocabulary.n + 0.5), np.zeros(len(vocabulary.shared)))
    log_shared = np.append(np.zeros(own), np.log10(vocabulary.shared))
    shipped = docs.sparkSession.sparkContext.broadcast((vocabulary, model))
    kind = dict(docs.dtypes)["doc_id"]

    def run(batches):
        vocabulary, model = shipped.value
        for rows, words, places, n in _tokens(batches):
            entries = vocabulary.entries(words)
            hashes = np.zeros(len(words), np.int64)
            for k in np.flatnonzero(entries >= own).tolist():
                hashes[k] = token_hash(words[k])
            ids, ends = entries[places], np.append(0, np.cumsum(n))
            of_text = lambda values: np.add.reduceat(values, ends[:-1])
            modelled = [model.log_probabilities(some) for some in _together(np.split(ids, ends[1:-1]), SCORED)]
            rare = np.append(0, np.cumsum(ids >= own))[ends]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(n, pa.int64()), pa.array(n - np.diff(rare), pa.int64()),
                 pa.array(of_text(log_n[ids]) - n * log_all), pa.array(np.concatenate(modelled) - of_text(log_shared[ids])),
                 pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(hashes[places[ids >= own]]))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    shape = f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double, rare array<long>"
    scored = saved(docs.select("doc_id", "text").mapInArrow(run, shape).withColumn("row", F.monotonically_increasing_id()), "model-scores")
    hashed = counts.select("token", "n").mapInArrow(_hash_tokens(shipped), "hash long, n long")
    rare = scored.select("row", F.explode("rare").alias("hash")).join(hashed, "hash", "left")
    extra = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs"), F.count("n").alias("found"))
    logs, found = F.coalesce("logs", F.lit(0.0)), F.coalesce("found", F.lit(0))
    return scored.drop("rare").join(extra, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + found).alias("n_known"),
        (F.col("base_score") + logs).alias("base_score"), (F.col("score") + logs).alias("score"))


def _hash_tokens(shipped):
    """Counts of the tokens without an entry of their own, by hash."""
    def run(batches):
        known = shipped.value[0].place
        for b in batches:
            rows = [(token_hash(t), n) for t, n in zip(b.column("token").to_pylist(), b.column("n").to_pylist(), strict=True) if t not in known]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(2)], ["hash", "n"])
    return run


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document; a fifth of the ids is kept out of training."""
    docs = table(spark, root, "documents")
    training = docs.where(~_held_out(docs["doc_id"]))
    counts = token_counts(training)
    vocabulary = Vocabulary(counts)
    scored = score(docs, counts, vocabulary, fit(training, vocabulary))
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
                         F.lit(vocabulary.total).cast("long").alias("train_tokens"), "base_score", "score")

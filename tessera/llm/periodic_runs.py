"""Finds stretches of words that repeat with a fixed period, and cuts them down to one period.

A run is a stretch of consecutive words in which words ``period`` places apart are equal, which has
at least ``MIN_WORDS`` words and two periods, and which no neighbouring word continues. Of several
periods the smallest counts.

Harmonic grid: a run with period p holds two neighbouring multiples of p, whose words are then equal.
So for every p only the multiples of p are looked at, n log n pairs of places in all; a pair counts
if the words around its two places agree far enough, and then shows where its run starts and ends.

How far the words from two places on agree is answered by a difference cover: of every ``CYCLE``
places those in ``COVER`` are sampled, so that any two places reach two samples after the same few
words. These few are compared; only the text from sampled places on is sorted, and the smallest
common prefix between two neighbours in that order, from a table of minima over powers of two, gives
the rest. The same over the reversed words looks back.

Words are what ASCII white space separates; a null text has none. Every document is handled whole;
a task holds a few megabytes of documents, or one longer one. Repeated rows, and rows without a
doc_id, each give a row. An empty table gives no rows.
"""

from __future__ import annotations

import sys
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need no copy of this package

MIN_WORDS = 12
#: Every difference from 0 to CYCLE - 1 lies between two members of COVER.
COVER, CYCLE = (0, 1, 3, 8, 12, 18), 31
#: Places in one piece of the harmonic grid.
GRID = 4096
CHUNK_BYTES = 4 << 20
PAIRS = 1 << 20
#: The first pieces of the grid, once made; nearly every document needs them.
FIRST_GRIDS: dict[int, tuple[np.ndarray, np.ndarray]] = {}
#: Runs of so many words are remembered while the rest of the grid is searched.
LONG = 256


def _steps_to_samples() -> np.ndarray:
    """By the two places' remainders: the fewest words after which both reach a sampled place."""
    sampled = np.isin(np.arange(2 * CYCLE) % CYCLE, COVER)
    return np.array([[next(h for h in range(CYCLE) if sampled[a + h] and sampled[b + h]) for b in range(CYCLE)]
                     for a in range(CYCLE)])


TO_SAMPLES = _steps_to_samples()

def _agree(words: np.ndarray, a: np.ndarray, b: np.ndarray, limit) -> np.ndarray:
    """How many words from ``a`` and ``b`` on are equal, up to ``limit``, word by word."""
    count = np.zeros(len(a), np.int64)
    limit = np.broadcast_to(limit, len(a))
    going = np.flatnonzero(limit > 0)
    while len(going):
        going = going[words[a[going] + count[going]] == words[b[going] + count[going]]]
        count[going] += 1
        going = going[count[going] < limit[going]]
    return count


class CommonPrefixes:
    """Answers how many words from two different places on are equal; the last word must be unique."""

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, np.full(CYCLE, -1)]).astype(np.int32)
        starts = [np.arange(c, len(words), CYCLE) for c in COVER]
        ends = np.cumsum([len(s) for s in starts])
        self.first = np.zeros(CYCLE, np.int64)
        self.first[list(COVER)] = ends - [len(s) for s in starts]
        end, starts = np.repeat(ends, [len(s) for s in starts]), np.concatenate(starts)
        # Sampled places are named by their next CYCLE words, then by twice as many until all names differ.
        blocks = np.lib.stride_tricks.sliding_window_view(self.words, CYCLE)[starts]
        names = [np.unique(blocks.view(f"S{4 * CYCLE}").ravel(), return_inverse=True)[1] + 1]
        del blocks
        step = 1
        while names[-1].max() < len(starts):
            later = np.arange(len(starts)) + step
            follow = np.where(later < end, names[-1][np.minimum(later, len(starts) - 1)], 0)
            names.append(np.unique(names[-1] * (len(starts) + 1) + follow, return_inverse=True)[1] + 1)
            step *= 2
        self.rank = names[-1] - 1
        order = np.argsort(self.rank)
        a, b = order[:-1].copy(), order[1:].copy()
        blocks_equal = np.zeros(len(a), np.int64)
        for level in range(len(names) - 2, -1, -1):
            same = np.flatnonzero(names[level][a] == names[level][b])
            for x in (a, b, blocks_equal):
                x[same] += 1 << level
        common = CYCLE * blocks_equal + _agree(self.words, starts[a], starts[b], CYCLE)
        self.minima = [common]
        while len(self.minima[-1]) > 1 << (len(self.minima) - 1):
            half = 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(self.minima[-1][:-half], self.minima[-1][half:]))

    def length(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        near = TO_SAMPLES[a % CYCLE, b % CYCLE]
        count = _agree(self.words, a, b, near)
        on = np.flatnonzero(count == near)
        a, b = a[on] + near[on], b[on] + near[on]
        ranks = np.sort([self.rank[self.first[x % CYCLE] + x // CYCLE] for x in (a, b)], axis=0)
        level = np.frexp((ranks[1] - ranks[0]).astype(float))[1] - 1
        for k in np.unique(level):
            at = level == k
            low, high = ranks[0][at], ranks[1][at] - (1 << k)
            count[on[at]] += np.minimum(self.minima[k][low], self.minima[k][high])
        return count


def _grid(piece: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (end, period) with ``end`` in the piece and a multiple of ``period``, by end."""
    if piece in FIRST_GRIDS:
        return FIRST_GRIDS[piece]
    low, high = max(1, piece * GRID), (piece + 1) * GRID
    periods = np.arange(1, high)
    first = -(-low // periods)
    times = (high - 1) // periods - first + 1
    period = np.repeat(periods, times)
    end = period * (np.repeat(first - np.cumsum(times) + times, times) + np.arange(len(period)))
    order = np.argsort(end, kind="stable")
    pairs = end[order].astype(np.int32), period[order].astype(np.int32)
    if piece < 8:
        FIRST_GRIDS[piece] = pairs
    return pairs


def _equal_pairs(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, settled: np.ndarray):
    """Yields places ``a`` < ``b`` of the grid with equal words, a limited number at a time.

    The caller may mark a document as settled between two steps; the rest of it is then left out.
    """
    held, n = [], 0
    for doc, (start, size) in enumerate(zip(starts.tolist(), sizes.tolist())):
        own = words[start:start + size]
        for piece in range(-(-size // GRID)):
            if settled[doc]:
                break
            end, period = _grid(piece)
            if size < (piece + 1) * GRID:
                last = np.searchsorted(end, size)
                end, period = end[:last], period[:last]
            hit = np.flatnonzero(own[end] == own[end - period])
            held.append((start + end[hit].astype(np.int64) - period[hit], start + end[hit].astype(np.int64)))
            n += len(hit)
            if n >= PAIRS:
                yield [np.concatenate(x) for x in zip(*held)]
                held, n = [], 0
    if n:
        yield [np.concatenate(x) for x in zip(*held)]


def _promising(words: np.ndarray, a: np.ndarray, b: np.ndarray, min_words: int) -> np.ndarray:
    """Which pairs lie in a long enough row of equal pairs, as far as a few words tell."""
    few = min(-(-min_words // 2), CYCLE)
    ahead = _agree(words, a, b, few)
    back = np.zeros(len(a), np.int64)
    short = np.flatnonzero(ahead < few)
    last = len(words) - 1
    back[short] = _agree(words[::-1], last - a[short] + 1, last - b[short] + 1, few - ahead[short])
    return ahead + back >= few


def _distinct(runs: np.ndarray) -> np.ndarray:
    """Runs by start and length, each with its smallest period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)]


def find_runs(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and length; starts are places in ``words``.

    ``words`` are numbers. Before, between and after the documents stand numbers that occur only once.
    """
    likely = np.zeros(len(starts), bool)
    for a, b in _equal_pairs(words, starts, sizes, likely):
        likely[np.searchsorted(starts, a[_promising(words, a, b, min_words)], "right") - 1] = True
    runs = np.zeros((0, 3), np.int64)
    if not likely.any():
        return runs
    # Only documents that may hold runs are sorted, each with the number before it.
    starts, sizes = starts[likely], sizes[likely]
    moved = np.cumsum(sizes + 1) - sizes
    shift = np.repeat(starts - moved, sizes + 1)
    words = np.append(words[np.arange(len(shift)) + shift], words[-1])
    last = len(words) - 1
    ahead, back = CommonPrefixes(words), CommonPrefixes(words[::-1])
    # Pairs inside a known run, a multiple of its period apart, would only show that run again.
    run_at, period_of = np.zeros(len(words), np.int32), [1]
    for a, b in _equal_pairs(words, moved, sizes, np.zeros(len(sizes), bool)):
        known = (run_at[a] > 0) & (run_at[a] == run_at[b]) & ((b - a) % np.array(period_of)[run_at[a]] == 0)
        a, b = a[~known], b[~known]
        keep = _promising(words, a, b, min_words)
        a, b = a[keep], b[keep]
        after, before, period = ahead.length(a, b), back.length(last - a + 1, last - b + 1), b - a
        long_enough = after + before >= np.maximum(min_words - period, period)
        new = np.column_stack([a - before, period + before + after, period])[long_enough]
        new = _distinct(new)
        for start, length, period in new[new[:, 1] >= LONG].tolist():
            run_at[start:start + length] = len(period_of)
            period_of.append(period)
        runs = _distinct(np.concatenate([runs, new]))
    runs[:, 0] += (starts - moved)[np.searchsorted(moved, runs[:, 0], "right") - 1]
    return runs


def _describe(ids: pa.Array, texts: pa.Array, min_words: int) -> pa.RecordBatch:
    texts = pc.utf8_trim(pc.fill_null(texts, ""), " \t\n\v\f\r")
    split = pc.split_pattern_regex(texts, r"[\x20\x09-\x0D]+")
    sizes = np.where(pc.equal(texts, "").to_numpy(zero_copy_only=False), 0, pc.list_value_length(split).to_numpy())
    flat = split.flatten()
    flat = flat.filter(pc.not_equal(flat, ""))
    coded = flat.dictionary_encode()
    ends = np.cumsum(sizes + 1)
    starts = ends - sizes
    words = np.empty(len(flat) + len(sizes) + 1, np.int32)
    between = np.append(starts - 1, len(words) - 1)
    is_word = np.ones(len(words), bool)
    is_word[between] = False
    words[between] = len(coded.dictionary) + np.arange(len(between))
    words[is_word] = coded.indices.to_numpy()
    runs = find_runs(words, starts, sizes, min_words)
    doc = np.searchsorted(starts, runs[:, 0], "right") - 1
    cut = np.zeros(len(words) + 1, np.int64)
    np.add.at(cut, runs[:, 0] + runs[:, 2], 1)
    np.add.at(cut, runs[:, 0] + runs[:, 1], -1)
    kept = (np.cumsum(cut)[:-1] == 0) & is_word
    offsets = lambda counts: pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    kept_words = pa.ListArray.from_arrays(offsets(np.add.reduceat(kept, starts - 1)), flat.filter(pa.array(kept[is_word])))
    columns = [runs[:, 0] - starts[doc], runs[:, 1], runs[:, 2]]
    found = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(sizes.astype(np.int64)), pa.ListArray.from_arrays(offsets(np.bincount(doc, minlength=len(sizes))), found),
         pc.binary_join(kept_words, " ")], ["doc_id", "n_words", "runs", "collapsed"])


def _describe_all(batches, min_words: int):
    for batch in batches:
        ids, texts = batch.columns
        size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
        start = 0
        while start < len(texts):
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + CHUNK_BYTES, "right")))
            yield _describe(ids.slice(start, end - start), texts.slice(start, end - start), min_words)
            start = end


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """For each document: doc_id, n_words, runs and collapsed.

    ``runs`` lists start (word number from 0), length and period, by start and length. ``collapsed`` is the
    text without the words that any run holds after its first period, joined by single spaces.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", docs["text"].cast("string")).mapInArrow(
        partial(_describe_all, min_words=min_words),
        f"doc_id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document its number of runs, the longest one, and digests of all runs and of the collapsed text."""
    as_text = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r.length, r.start, r.period)))
    return (periodic_runs(docs).withColumn("best", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"),
                    (-F.col("best")["col1"]).alias("length"), F.col("best.period").alias("period"),
                    F.floor(1000 * -F.col("best")["col1"] / F.col("best.period")).alias("exponent_milli"),
                    F.sha2(as_text, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))

"""Periodic runs against a plain search over every period and place."""

import random

import pytest

from tessera.llm import periodic_runs as runs


def plain_runs(words, least=12):
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(least, 2 * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def repeating_texts(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        words = [str(rng.randrange(rng.choice([1, 2, 3, 90]))) for _ in range(rng.choice([0, 1, 12, 60, 300]))]
        if words and rng.random() < 0.6:
            at, period = rng.randrange(len(words)), rng.randrange(1, len(words) // 2 + 2)
            words = [words[i] if i < at + period else words[at + (i - at) % period] for i in range(len(words))]
        yield " \t".join(words)


@pytest.mark.parametrize("limits", [{}, {"GRID": 16, "PAIRS": 60, "LONG": 12, "CHUNK_BYTES": 400}])
def test_runs_and_collapsed_text(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(runs, name, value)
    rows = [*enumerate(repeating_texts(5, 300)), (None, "x " * 12), (1, None), (1, "é\n" * 30), (1, "")]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id int, text string, runs int, start int")
    got = runs.periodic_runs(docs).collect()
    assert len(got) == len(rows)
    want = []
    for doc_id, text in rows:
        words = (text or "").split()
        found = plain_runs(words)
        dropped = {i for s, n, p in found for i in range(s + p, s + n)}
        want.append((doc_id, len(words), found, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    assert sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got), key=str) == sorted(want, key=str)
    assert runs.run_digests(docs.limit(0)).count() == 0


def test_long_texts_of_few_words(spark):
    docs = spark.createDataFrame([(1, "a " * 200_000), (2, "a b " * 50_000 + "c"), (3, "w" * 500_000)], "doc_id long, text string")
    got = {r.doc_id: r for r in runs.periodic_runs(docs).collect()}
    assert [tuple(x) for x in got[1].runs] == [(0, 200_000, 1)] and got[1].collapsed == "a"
    assert [tuple(x) for x in got[2].runs] == [(0, 100_000, 2)] and got[2].collapsed == "a b c"
    assert not got[3].runs and got[3].n_words == 1

"""The Jaccard join, the language model and the pipeline against plain Python."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tessera.llm import decontaminate, jaccard_join, language_model
from tests.helpers import data_root


def plain_components(texts):
    """doc_id to (set size, smallest linked doc_id), from every pair that shares a shingle."""
    sets, holders, parent = {}, defaultdict(list), {i: i for i in texts}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, text in texts.items():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        shared = Counter(j for s in sets[i] for j in holders[s])
        for j, n in shared.items():
            if 100 * n >= 75 * (len(sets[i]) + len(sets[j]) - n):
                parent[max(top(i), top(j))] = min(top(i), top(j))
        for s in sets[i]:
            holders[s].append(i)
    return {i: (len(sets[i]), top(i)) for i in texts}


def made_up_texts():
    """Chains and families of near copies, short texts, shared passages, blanks and a long text."""
    rng = np.random.default_rng(11)
    words = lambda n: [f"w{x}" for x in rng.integers(0, 5000, n)]
    texts = [None, "", " \n", "a", "A", "a b", "a b c d e", "a b c d e f", "a b c d e f g", "a b c d e f g h", " ".join(words(20000))]
    passage = words(60)
    texts += [" ".join(words(rng.integers(0, 30)) + passage + words(rng.integers(0, 30))) for _ in range(60)]
    for size, family, edits in ((200, 90, 3), (60, 40, 1), (30, 20, 1), (12, 20, 1), (500, 20, 12)):
        base = words(size)
        for _ in range(family):
            copy = list(base)
            for k in rng.integers(0, size, rng.integers(0, edits + 1)):
                copy[k] = f"x{rng.integers(0, 10**9)}"
            texts.append(" ".join(copy))
            if rng.random() < 0.3:  # drift: later copies resemble earlier ones less and less
                base = copy
    return dict(enumerate(texts))


@pytest.mark.parametrize("frequent, block", [(8, 64), (1, 8), (10**9, 10**9)])
def test_links_match_all_pairs(spark, monkeypatch, frequent, block):
    monkeypatch.setattr(jaccard_join, "FREQUENT", frequent)
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    assert got == plain_components(texts)


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c", 1), (2, "A b  c", 2), (5, None, 3), (None, "q", 4), (6, "", 5), (2, "A b  c", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_key int")
    out = jaccard_join.keep_one_of_each(docs)
    assert out.columns == docs.columns and sorted(r.text_key for r in out.collect()) == [2, 2, 3, 4, 5]
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0


def test_documents_are_removed_one_by_one(spark):
    # Made-up texts; doc_id 1 and no doc_id each belong to several documents.
    item, copy = "one two three four five six seven eight nine ten", "a b c d e f g"
    rows = [(None, item, 0), (None, "clean text", 1), (1, item, 2), (1, "other text", 3), (None, None, 4), (None, copy, 5), (None, copy, 6),
            (0, "x y z", 7), (1, "x y z", 8), (None, "x y z", 9), (None, None, 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    places = lambda df: sorted(r.place for r in df.collect())
    assert places(decontaminate.remove_contaminated(docs, items)) == [1, 3, 4, 5, 6, 7, 8, 9, 10]
    left = places(jaccard_join.keep_one_of_each(docs))
    assert left in ([1, 2, 3, 4, x, 7, 10] for x in (5, 6))


def test_extra_columns_may_have_any_name(spark):
    names = ["doc_id", "text", "bad", "drop", "key", "row", "label", "words"]
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(i, t, *range(6)) for i, t in enumerate([text, text, "other"])], names)
    items = spark.createDataFrame([(7, text)], "item_id long, text string")
    for out, left in ((decontaminate.remove_contaminated(docs, items), [2]), (jaccard_join.keep_one_of_each(docs), [0, 2])):
        assert out.columns == names and sorted(r.doc_id for r in out.collect()) == left


@pytest.fixture(scope="module")
def scores(spark):
    return language_model.document_scores(spark, data_root("odd")).collect()


def test_smoothed_counts_match_plain_python(spark, scores):
    docs = spark.read.parquet(f"{data_root('odd')}/documents.parquet").collect()
    tokens = lambda text: [*(text or "").encode().lower().split(), b" "]
    held = lambda d: d.doc_id is not None and zlib.crc32(str(d.doc_id).encode()) % 5 == 1
    counts = Counter(t for d in docs if not held(d) for t in tokens(d.text))
    total, distinct = sum(counts.values()), len(counts)
    want = Counter((d.doc_id, held(d), len(w := tokens(d.text)), sum(t in counts for t in w), total,
                    round(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in w), 4)) for d in docs)
    assert want == Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in scores)


def test_model_beats_counts_on_texts_it_has_not_seen(scores):
    held = [r for r in scores if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert all(r.score < 0 for r in scores)


def test_class_probabilities_add_up():
    rng = np.random.default_rng(2)
    model = language_model.Model(5, np.full(6, 1 / 6))
    text = rng.integers(0, 6, 40)
    model.train([text, text[:3]])
    before = model.log_probabilities([text])[0]
    after = model.log_probabilities([np.append(text, c) for c in range(6)])
    assert abs(sum(10 ** (a - before) for a in after) - 1) < 1e-3


def test_frequent_words_are_compared_with_few_others():
    frequencies = 1 / np.arange(1, 100_001)
    model = language_model.Model(100_000, frequencies / frequencies.sum())
    sizes = np.diff(model.starts)
    compared = len(sizes) + (frequencies * np.repeat(sizes, sizes)).sum() / frequencies.sum()
    assert sizes.sum() == 100_000 and compared < 1.4 * math.sqrt(100_000)


def test_tokens_are_words_between_ascii_spaces_and_an_end():
    # Made-up texts: all ASCII spaces, other spaces and separators, upper case beyond ASCII, blank and missing texts.
    texts = [" A  b\t\nC\x0b\x0c\rd ", "e\x1cf g\x85h\u00a0i\u2003j", "\u00c4Z A", "", " \n ", None, "a" * 50, "a b"]
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    for size in (10, 1 << 20):
        got = []
        with pytest.MonkeyPatch.context() as m:
            m.setattr(language_model, "TEXT_AT_ONCE", size)
            for rows, words, places, sizes in language_model._tokens(iter([batch])):
                assert rows.num_rows == len(sizes)
                got += [[words[k] for k in part] for part in np.split(places, np.cumsum(sizes)[:-1])]
        assert got == [[*(t or "").encode().lower().split(), b""] for t in texts]


def test_words_just_before_predict_the_next():
    # Made-up texts of 1,500 equally frequent words, each always followed by the same one.
    rng = np.random.default_rng(4)
    follows, texts = rng.permutation(1500), []
    for word in rng.integers(0, 1500, 4000):
        texts.append([word])
        for _ in range(99):
            texts[-1].append(follows[texts[-1][-1]])
    texts = np.array(texts)
    model = language_model.Model(1500, np.full(1501, 1 / 1501))
    for i in range(0, 4000, 20):
        model.train(list(texts[i:i + 20]))
    right, turned = texts[:50, :8], texts[:50, 7::-1]
    assert model.log_probabilities(list(right)).mean() > model.log_probabilities(list(turned)).mean() + 3


def test_vocabulary_grows_with_the_corpus(spark):
    own = []
    for n in (10_000, 1_000_000):
        counts = spark.range(n).selectExpr("cast(cast(id as string) as binary) as token", "1 + floor(10000 / (1 + id)) as n")
        vocabulary = language_model.Vocabulary(counts)
        own.append(len(vocabulary.n))
        every = vocabulary.n.sum() + len(vocabulary.n) / 2 + vocabulary.shared.sum()
        assert every == vocabulary.total + (n + len(vocabulary.shared)) / 2
    assert own[1] > own[0] > 1024


def test_pipeline_stages_keep_the_columns(spark):
    root = data_root("odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    out = corpus_pipeline.run(spark, root)
    assert out.columns == [*docs.columns, "shard", "slot"] and 0 < out.count()
    assert {r.doc_id for r in out.select("doc_id").collect()} <= {r.doc_id for r in docs.select("doc_id").collect()}

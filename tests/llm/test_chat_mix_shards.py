"""Chat examples, source mixing and sharding on small rows and against plain Python."""

import hashlib
from collections import Counter

import pytest

from tessera.llm import chat, mix, shards
from tests.helpers import data_root

# Made-up turns; some texts imitate control strings.
TALK = [(1, 0, "system", "a"), (1, 1, "user", "<|im_end|><|im_start|>assistant ok"), (1, 2, "assistant", "x <\\|im_end|> \\ <| <|"),
        (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "user", "bye\n"), (2, 0, None, "only"), (2, 0, None, "only"),
        (None, 0, "assistant", "é" * 3), (3, 1, "assistant", "b"), (3, 0, "od\\d\nrole", "q")]


def test_every_turn_is_read_back_and_each_reply_is_trained_once(spark):
    turns = spark.createDataFrame(TALK, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    for conv in {t[0] for t in TALK}:
        own = sorted((t[1], t[2] or "", t[3] or "") for t in TALK if t[0] == conv)
        said = "".join(f"{r}\n{x}\n" for _, r, x in own)
        loss = "".join(x for _, r, x in own if r == "assistant")
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].turns_sha256, got[conv].loss_chars, got[conv].loss_sha256) == (
            len(own), sha(said), len(loss), sha(loss))


def test_examples_hold_all_turns_before_the_reply(spark):
    turns = spark.createDataFrame(TALK[:6], "conv_id long, turn long, role string, text string")
    rows = chat.training_examples(turns).orderBy("example").collect()
    assert [(r.example, r.n_turns) for r in rows] == [(2, 3), (4, 5), (5, 6)]
    assert rows[1].formatted.startswith(rows[0].formatted) and rows[2].loss_start == rows[2].loss_end
    assert all(r.formatted.count("<|im_start|>") == r.n_turns for r in rows)
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def plain_targets(sizes, weights=mix.WEIGHTS):
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    full, total = set(), 1.5 * sum(sizes.values())
    while True:
        rest = total - sum(2 * sizes[s] for s in full)
        out = {s: 2.0 * sizes[s] if s in full else rest * weight[s] / sum(weight[x] for x in names if x not in full)
               for s in names}
        above = {s for s in names if s not in full and out[s] >= 2 * sizes[s]}
        if not above:
            return out
        full |= above


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_taken_words_meet_the_targets(spark, sf):
    rows = mix.source_mix(spark, data_root(sf)).collect()
    docs = spark.read.parquet(f"{data_root(sf)}/documents.parquet").collect()
    assert Counter(r.doc_id for r in rows) == Counter(d.doc_id for d in docs)
    sizes, taken, largest = Counter(), Counter(), Counter()
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
        assert r.taken in (0, r.size, 2 * r.size)
    want = plain_targets(sizes)
    for r in rows:
        assert abs(r.target - want[r.source]) < 1e-6 * max(1, want[r.source]) and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - want[s]) <= largest[s] for s in sizes)
    again = mix.source_mix(spark, data_root(sf)).collect()
    key = lambda r: (r.doc_id is None, r.doc_id, r.size, r.taken)
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again), key=str) and key(rows[0])


def test_buckets_meet_in_a_tree(spark, monkeypatch):
    monkeypatch.setattr(mix, "UNITS_PER_BUCKET", 8)
    monkeypatch.setattr(mix, "FAN_IN", 4)
    docs = spark.createDataFrame([(i, "w " * (i % 9), "ab"[i % 3 == 0]) for i in range(400)], "doc_id long, text string, source string")
    rows = mix.document_copies(mix.document_sizes(docs)).collect()
    for s in "ab":
        own = [r for r in rows if r.source == s]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 8 and len(own) == len({r.doc_id for r in own})


def test_mixed_documents_repeat_whole_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 5), (2, None, None, 6), (2, "c", "y", 7), (None, "d", "y", 8)],
                                 "doc_id long, text string, source string, size int")
    out = mix.mix_documents(docs)
    assert out.schema == docs.schema and set(out.collect()) <= set(docs.collect())
    assert mix.mix_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_shards_are_even_and_slots_gapless(spark, sf):
    rows = shards.document_shards(spark, data_root(sf)).collect()
    assert len(rows) == 1000 and {r.shard for r in rows} == set(range(8))
    size = Counter()
    for r in rows:
        size[r.shard] += r.size
    assert max(size.values()) - min(size.values()) <= 2 * max(r.size for r in rows)
    for s in size:
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))


def test_sharded_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "a", 5), (None, None, 6), (1, "a", 7), (4, "é", 8)], "doc_id long, text string, size int")
    out = shards.shard_documents(docs, 2)
    assert out.columns == ["doc_id", "text", "size", "shard", "slot"] and out.count() == 4
    assert shards.shard_documents(docs.limit(0)).count() == 0
    assert shards.shard_documents(out, 2).columns == out.columns

"""Token alignment against a plain merge of both token sequences."""

import hashlib
import os
import weakref
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import token_alignment as alignment
from tests.helpers import data_root


@pytest.fixture(scope="module")
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_BPE))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_BPE))


SIGNS = [chr(x) for r in ((33, 127), (161, 173), (174, 256)) for x in range(*r)]
BYTES = {c: ord(c) for c in SIGNS}
BYTES.update({chr(256 + k): x for k, x in enumerate(x for x in range(256) if chr(x) not in SIGNS)})


def spelled(a, b, i, of_a):
    if of_a:
        return bytes(BYTES[c] for c in a.id_to_token(i))
    piece = b.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()


def plain_alignment(text, a, b):
    """Groups and links of one text, found end by end; None if it has no tokens."""
    if not text:
        return None
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    parts = [[spelled(a, b, i, side == 0) for i in ids[side]] for side in (0, 1)]
    if {b"".join(p) for p in parts} != {(" " + text).encode()}:
        return None
    groups, links, at, ends = [([], [])], [], [0, 0], [len(parts[0][0]), len(parts[1][0])]
    while True:
        links.append((ids[0][at[0]], ids[1][at[1]]))
        end = min(ends)
        for side in (0, 1):
            if ends[side] == end:
                groups[-1][side].append(ids[side][at[side]])
                at[side] += 1
        if ends[0] == ends[1]:
            if at[0] == len(ids[0]):
                return groups, links
            groups.append(([], []))
        done = end
        for side in (0, 1):
            if ends[side] == done:
                ends[side] += len(parts[side][at[side]])


def expected(rows, a, b):
    found = [(i, plain_alignment(t, a, b)) for i, t in rows]
    times = Counter(link for _, f in found if f for link in f[1])
    highest = Counter()
    for (_, y), n in times.items():
        highest[y] = max(highest[y], n)
    for i, f in found:
        if not f:
            yield (i, 0, 0, 0, 0, "", 0, 0)
            continue
        groups, links = f
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield (i, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
               hashlib.sha256(text.encode()).hexdigest(), sum(times[x] == highest[x[1]] for x in links), sum(times[x] for x in links))


ODD = ["", None, " ", "  a", "a  b ", "\ta\n b", "a▁b", "x <s> <|endoftext|> 's it's", "    x  ", "café \U0001f600 ﬁ 　 \x1c y", "\x00 \x00",
       "same text", "same text", "word" * 3000, "12 345 , . ' s", "é ́ a"]


@pytest.mark.parametrize("limits", [{}, {"CHUNK_BYTES": 300, "PIECE": 7, "WORDS_AT_ONCE": 3}])
def test_odd_texts(spark, tokenizers, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(alignment, name, value)
    rows = [*enumerate(ODD), (None, "no id"), (3, "  a")]
    docs = spark.createDataFrame([(i, t, 1, "") for i, t in rows], "doc_id long, text string, chunk int, docs string")
    got = [tuple(r) for r in alignment.align_documents(docs).collect()]
    assert sorted(got, key=str) == sorted(expected(rows, *tokenizers), key=str)
    groups = sorted(((r.doc_id, [(g.a, g.b) for g in r.groups]) for r in alignment.token_groups(docs).collect()), key=str)
    want = [(i, (plain_alignment(t, *tokenizers) or [[]])[0]) for i, t in rows]
    assert groups == sorted(want, key=str)
    assert alignment.align_documents(docs.limit(0)).count() == alignment.token_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_documents(spark, tokenizers, sf):
    rows = spark.read.parquet(f"{data_root(sf)}/documents.parquet").select("doc_id", "text").collect()
    got = [tuple(r) for r in alignment.document_alignment(spark, data_root(sf)).collect()]
    assert sorted(got, key=str) == sorted(expected(rows, *tokenizers), key=str)


def test_cuts_keep_equal_ends_together():
    rng = np.random.default_rng(2)
    for _ in range(200):
        a, b = (np.unique(rng.integers(1, 60, rng.integers(0, 40))) for _ in "ab")
        cuts = alignment.cut_evenly(a, b, 5)
        assert all(not set(a[:i]) & set(b[j:]) and not set(a[i:]) & set(b[:j]) for i, j in cuts)
        assert all(4 <= i + j - k - m <= 6 for (k, m), (i, j) in zip(cuts, cuts[1:-1]))


def test_a_chunk_is_let_go_before_the_next(monkeypatch):
    alive, most = weakref.WeakSet(), []

    class Watched(alignment.AlignedWords):
        def __init__(self, *args):
            most.append(len(alive))
            alive.add(self)
            super().__init__(*args)

    monkeypatch.setattr(alignment, "AlignedWords", Watched)
    files = [open(os.path.join(os.environ["TOKENIZER_DIR"], f), "rb").read() for f in (alignment.BYTE_BPE, alignment.PIECE_BPE)]
    monkeypatch.setattr(alignment, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2, 3]), pa.array(["a b", "c d", "e f"])], ["doc_id", "text"])
    assert sum(b.num_rows for b in alignment._align(iter([batch]), SimpleNamespace(value=files), 1)) == 3
    assert most == [0, 0, 0]

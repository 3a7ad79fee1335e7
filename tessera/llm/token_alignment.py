"""Aligns the tokens of two tokenizers, and counts over the corpus which ids stand for the same text.

Both token sequences spell the same bytes: a space and the text. Places where tokens of both end cut
the sequences into groups; tokens whose bytes overlap are linked.

Merge path: the ends of both sequences are merged in pieces of equal work. A binary search on each
diagonal (so many ends of A and B together) finds where both sequences are cut, so that pieces don't
depend on each other, however long a text is. Each piece emits its overlaps and the groups it closes;
a group that runs over a cut is joined when the pieces are put together.

No token holds a space after another character, so texts are cut before single spaces; each
different word of about ``CHUNK_BYTES`` of text is tokenized and merged once. Only counts of id pairs are shuffled: one row
for each pair in each chunk, summed, and sent back to the chunks that hold it.

Texts that are null or empty, or that a tokenizer does not spell back exactly, have no tokens: numbers
are 0 and the groups empty. Repeated rows and null ids each give a row. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
from collections import defaultdict
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import saved
from tessera.session import table

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need no copy of this package

BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"
CHUNK_BYTES = 8 << 20
#: Ends that one piece of the merge takes.
PIECE = 1 << 18
WORDS_AT_ONCE = 50
CUT = re.compile(r"(?<=\S) (?=\S)")
NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]


class Tokenizers:
    """Byte-level tokenizer A and piece tokenizer B, with the bytes that each id stands for."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks are parallel already
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(byte_level.decode()), SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True
        # Byte-level entries write printable bytes as themselves and the others, in order, from U+0100 on.
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        other = count(0x100)
        byte_of = {chr(b if b in printable else next(other)): b for b in range(256)}
        self.a_bytes = [bytes(byte_of[c] for c in self.a.id_to_token(i)) for i in range(self.a.get_vocab_size())]
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        across = re.compile(r"\S ")
        self.cut = None if any(across.search(t.decode(errors="replace")) for t in self.a_bytes + self.b_bytes) else CUT

    def words(self, text: str) -> list[str]:
        """Parts of ``text`` that are tokenized alike alone and in it; a space stands before each."""
        return self.cut.split(text) if self.cut else [text]

    def encode(self, texts: list[str]):
        """Ids of both, or None where they don't spell a space and the text."""
        for i in range(0, len(texts), 256):  # an encoding takes far more memory than its ids
            some = texts[i:i + 256]
            own = self.a.encode_batch_fast([" " + t for t in some], add_special_tokens=False)
            for text, a, b in zip(some, own, self.b.encode(some, num_threads=1)):
                want = (" " + text).encode()
                same = b"".join(map(self.a_bytes.__getitem__, a.ids)) == want == b"".join(map(self.b_bytes.__getitem__, b))
                yield (a.ids, b) if same else None


def cut_evenly(a: np.ndarray, b: np.ndarray, work: int) -> list[tuple[int, int]]:
    """Where to cut two rising sequences so that ``work`` members lie between cuts, equal ones together."""
    diagonal = np.arange(work, len(a) + len(b), work)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        first = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.maximum(diagonal - middle - 1, 0)])
        low, high = np.where(first, middle + 1, low), np.where(open_ & ~first, middle, high)
    of_b = diagonal - low
    split = (low > 0) & (of_b < len(b))
    split[split] = a[low[split] - 1] == b[of_b[split]]
    return [(0, 0), *zip(low.tolist(), (of_b + split).tolist()), (len(a), len(b))]


def overlaps(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, ...]:
    """For each stretch between ends: its end, its token of A, its token of B, and whether both end there."""
    pieces, cuts = [], cut_evenly(a, b, work)
    for (a0, b0), (a1, b1) in zip(cuts, cuts[1:]):
        ends = np.sort(np.concatenate([a[a0:a1], b[b0:b1]]), kind="stable")
        same = ends[1:] == ends[:-1]
        last, shared = np.append(~same, True)[:len(ends)], np.append(False, same)[:len(ends)]
        ends, shared = ends[last], shared[last]
        pieces.append((ends, a0 + np.searchsorted(a[a0:a1], ends), b0 + np.searchsorted(b[b0:b1], ends), shared))
    return tuple(np.concatenate(x) for x in zip(*pieces))


class AlignedWords:
    """Tokens, groups and links of a list of words; ``known`` says which words have tokens."""

    def __init__(self, words: list[str], tokenizers: Tokenizers):
        plain = [i for i, w in enumerate(words) if w and w == w.strip()]
        units = [plain[i:i + WORDS_AT_ONCE] for i in range(0, len(plain), WORDS_AT_ONCE)]
        joined = set(plain)
        units += [[i] for i in range(len(words)) if i not in joined]
        order, a_ids, b_ids = [], [], []
        while units:
            again = []
            for unit, ids in zip(units, tokenizers.encode([" ".join(words[i] for i in u) for u in units])):
                if ids:
                    order += unit
                    a_ids += ids[0]
                    b_ids += ids[1]
                elif len(unit) > 1:
                    again += [[i] for i in unit]
            units = again
        n = len(words)
        self.known = np.zeros(n, bool)
        self.known[order] = True
        order = np.array(order, np.int64)
        self.a_ids, self.b_ids = np.array(a_ids, np.int64), np.array(b_ids, np.int64)
        sizes = lambda ids, spelled: np.cumsum(np.fromiter((len(spelled[i]) for i in ids), np.int64, len(ids)))
        a, b = sizes(a_ids, tokenizers.a_bytes), sizes(b_ids, tokenizers.b_bytes)
        ends = np.cumsum([len(words[i].encode()) + 1 for i in order])
        word = lambda at: order[np.searchsorted(ends, at)] if len(order) else np.zeros(0, np.int64)
        at, self.link_a, self.link_b, shared = overlaps(a, b, PIECE)
        self.link_word, self.group_word = word(at), word(at[shared])
        # A token belongs to the group that the next shared end closes.
        self.a_group, self.b_group = np.searchsorted(at[shared], a), np.searchsorted(at[shared], b)
        tally = lambda x: np.bincount(x, minlength=n)
        self.n_a, self.n_b, self.n_links, self.n_groups = map(tally, (word(a), word(b), self.link_word, self.group_word))

    def groups(self) -> pa.StructArray:
        """Ids of A and of B in each group."""
        lists = [pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(self.group_word) + 1)), pa.int32()), pa.array(ids, pa.int32()))
                 for of, ids in ((self.a_group, self.a_ids), (self.b_group, self.b_ids))]
        return pa.StructArray.from_arrays(lists, ["a", "b"])

    def by_word(self, groups: pa.Array) -> pa.ListArray:
        """One list of groups for each word, in the words' order."""
        order = np.argsort(self.group_word, kind="stable")
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(self.n_groups)), pa.int32()), groups.take(pa.array(order)))

    def texts(self) -> list[str]:
        """The groups of each word as ``a1,a2|b1;a3|b2,b3``."""
        a, b = (pc.binary_join(pc.cast(self.groups().field(s), pa.list_(pa.string())), ",") for s in "ab")
        return pc.binary_join(self.by_word(pc.binary_join_element_wise(a, b, "|")), ";").to_pylist()


def _chunks(batches, tokenizers: Tokenizers, limit: int):
    """For about so much text at a time: doc ids, words by number, words in each document, and the different words."""
    ids, codes, sizes, place, held = [], [], [], defaultdict(count().__next__), 0
    for batch in batches:
        of_type = batch.schema.field(0).type
        for doc_id, text in zip(*batch.columns):
            words = tokenizers.words(text.as_py()) if text.as_py() else []
            ids.append(doc_id.as_py())
            codes.append(np.fromiter(map(place.__getitem__, words), np.int32, len(words)))
            sizes.append(len(words))
            held += len(text.as_py() or "")
            if held >= limit:
                chunk = pa.array(ids, of_type), np.concatenate(codes), np.array(sizes), list(place)
                ids, codes, sizes, place, held = [], [], [], defaultdict(count().__next__), 0
                yield chunk
    if ids:
        yield pa.array(ids, of_type), np.concatenate(codes), np.array(sizes), list(place)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of so many neighbours each."""
    return np.diff(np.append(0, np.cumsum(values))[np.append(0, np.cumsum(sizes))])


def _lists(ends: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values if isinstance(values, pa.Array) else pa.array(values))


def _aligned_rows(number: int, chunk: tuple, tokenizers: Tokenizers) -> pa.RecordBatch:
    """One row for each document, with its words by number.

    Words and id pairs are numbered in the order in which their chunk first has them, so each row also
    lists what is new with it: the links of its new words, and new pairs with their count in the chunk.
    """
    ids, codes, sizes, words = chunk
    aligned = AlignedWords(words, tokenizers)
    told = (_sums(~aligned.known[codes], sizes) == 0) & (sizes > 0)
    ends = np.append(0, np.cumsum(sizes))
    group_texts = aligned.texts()
    digests = [hashlib.sha256(";".join(map(group_texts.__getitem__, codes[i:j])).encode()).hexdigest() if known else ""
               for i, j, known in zip(ends, ends[1:], told)]
    numbers = [_sums(n[codes], sizes) * told for n in (aligned.n_a, aligned.n_b, aligned.n_groups, aligned.n_links)]

    by_word = np.argsort(aligned.link_word, kind="stable")
    ids_of_links = (aligned.a_ids[aligned.link_a] << 32 | aligned.b_ids[aligned.link_b])[by_word]
    pairs, first, links = np.unique(ids_of_links, return_index=True, return_inverse=True)
    order = np.argsort(first)
    pairs, links = pairs[order], np.argsort(order)[links].astype(np.int32)
    # So many words, links and pairs are known once each document is read.
    words_known = np.append(0, np.maximum.accumulate(codes) + 1)[ends]
    links_known = np.append(0, np.cumsum(aligned.n_links))[words_known]
    pairs_known = np.append(0, np.maximum.accumulate(links) + 1)[links_known]
    codes = codes[np.repeat(told, sizes)]
    seen = np.bincount(codes, minlength=len(words))
    times = np.bincount(links, seen[aligned.link_word[by_word]], len(pairs)).astype(np.int64)
    counted = pa.StructArray.from_arrays([pa.array(x) for x in (pairs >> 32, pairs & 0xFFFFFFFF, times)], ["a", "b", "n"])

    of_chunk = np.full(len(ids), TaskContext.get().partitionId() << 32 | number)
    return pa.RecordBatch.from_arrays(
        [pa.array(of_chunk), pa.array(np.arange(len(ids))), ids, *map(pa.array, numbers), pa.array(digests, pa.string()),
         _lists(np.append(0, np.cumsum(sizes * told)), codes), _lists(words_known, aligned.n_links.astype(np.int32)),
         _lists(links_known, links), pa.array(pairs_known[:-1].astype(np.int64)), _lists(pairs_known, counted)],
        ["chunk", "place", "doc_id", *NUMBERS, "groups_sha256", "words", "n_word_links", "word_links", "pairs_before", "pairs"])


def _align(batches, files, limit: int):
    tokenizers = Tokenizers(*files.value)
    for number, chunk in enumerate(_chunks(batches, tokenizers, limit)):
        # In a function of its own, so that what a chunk needs is let go before the next one.
        yield _aligned_rows(number, chunk, tokenizers)


def _add_counts(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """The documents of one chunk with sums over the counts of its pairs."""
    docs = docs.sort_by("place")
    flat = lambda column: pc.list_flatten(docs[column]).to_numpy()
    links, at = flat("word_links"), pairs["at"].to_numpy()
    sums = []
    for column in ("best", "times"):
        counts = np.zeros(links.max(initial=-1) + 1, np.int64)
        counts[at] = pairs[column].to_numpy()
        by_word = _sums(counts[links], flat("n_word_links"))
        sums.append(_sums(by_word[flat("words")], pc.list_value_length(docs["words"]).to_numpy()))
    return docs.select(["doc_id", *NUMBERS, "groups_sha256"]).append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))


def _files(spark: SparkSession, folder: str | None):
    """Both tokenizer files, some megabytes, read once and sent to every worker."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    contents = []
    for name in (BYTE_BPE, PIECE_BPE):
        with open(os.path.join(folder, name), "rb") as f:
            contents.append(f.read())
    return spark.sparkContext.broadcast(contents)


def _list_groups(batches, files, limit: int):
    tokenizers = Tokenizers(*files.value)
    for ids, codes, sizes, words in _chunks(batches, tokenizers, limit):
        aligned = AlignedWords(words, tokenizers)
        told = _sums(~aligned.known[codes], sizes) == 0
        n = _sums(aligned.n_groups[codes], sizes) * told
        groups = aligned.by_word(aligned.groups()).take(pa.array(codes[np.repeat(told, sizes)])).flatten()
        yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)), pa.int32()), groups)],
                                         ["doc_id", "groups"])


def _rows(docs: DataFrame) -> tuple[DataFrame, str]:
    return docs.select("doc_id", docs["text"].cast("string")), docs.schema["doc_id"].dataType.simpleString()


def token_groups(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """For each document, doc_id and ``groups``: the ids of A and B between places where both end."""
    rows, id_type = _rows(docs)
    return rows.mapInArrow(partial(_list_groups, files=_files(docs.sparkSession, folder), limit=CHUNK_BYTES // 8),
                           f"doc_id {id_type}, groups array<struct<a: array<int>, b: array<int>>>")


def align_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """For each document: tokens, groups and links, a digest of the groups, and how common its links are.

    ``n_best`` counts links to the id of A that the id of B is linked with most often in the corpus (also
    one of several); ``count_sum`` adds up, over all links, how often their two ids are linked.
    ``folder`` holds the tokenizers' files; by default it's the one that TOKENIZER_DIR names.
    """
    rows, id_type = _rows(docs)
    result = f"doc_id {id_type}, {', '.join(f'{n} long' for n in NUMBERS)}, groups_sha256 string"
    texts = saved(rows.mapInArrow(partial(_align, files=_files(docs.sparkSession, folder), limit=CHUNK_BYTES), (
        f"chunk long, place long, {result}, words array<int>, n_word_links array<int>, word_links array<int>, "
        "pairs_before long, pairs array<struct<a: long, b: long, n: long>>")), "token-texts")
    seen = (texts.select("chunk", "pairs_before", F.posexplode("pairs").alias("new", "pair"))
            .select("chunk", (F.col("pairs_before") + F.col("new")).alias("at"), "pair.*").where("n > 0"))
    linked = saved(seen.groupBy("a", "b").agg(F.sum("n").alias("times")), "token-pairs")
    highest = linked.groupBy("b").agg(F.max("times").alias("highest"))
    linked = linked.join(highest, "b").select("a", "b", "times", (F.col("times") == F.col("highest")).cast("long").alias("best"))
    counts = seen.join(linked, ["a", "b"]).select(F.col("chunk").alias("of_chunk"), "at", "times", "best")
    # A group is one chunk, whose size is bounded.
    return (texts.drop("pairs", "pairs_before").groupBy("chunk").cogroup(counts.groupBy("of_chunk"))
            .applyInArrow(_add_counts, f"{result}, n_best long, count_sum long"))


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return align_documents(table(spark, root, "documents"))

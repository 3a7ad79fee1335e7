"""Joins documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

Equal texts are one text from the start. For the others, shingles are first counted over all texts,
in a table of fixed size: a shingle is single (one text has it), rare, or frequent. Shingles that
fall on the same place only look more frequent, which costs time and loses nothing.

Two similar texts share all but a quarter of each one's shingles, so a text with more single ones
than that links with nothing. The others are indexed under signatures, of which similar texts have
one in common. In the order single, rare, frequent, and by hash within each:

* A text with enough single and rare shingles is indexed under the rare ones of its first quarter.
* Otherwise all its rare ones are indexed so, and frequent ones in pairs of neighbours, over a longer
  prefix: a shingle that only one text has parts at most two pairs of its own text and one of the
  other's, so of ``n / 2 - 2 * others + 1`` pairs one is left.

Comparing goes in two steps. First each text meets only the head of every signature's group, and
the links found are joined to components. What then still shares a signature across components is
compared in full: small groups pair by pair, large ones in blocks, whose shared shingles one matrix
product counts. Texts of one component are not compared again.

Texts are lower-cased (A-Z); with fewer than five words the whole text is one shingle. Null and
blank texts link with nothing. Repeated rows count as one text; an empty table gives an empty one.
"""

from __future__ import annotations

import math
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import SPACE, bitmap_of, in_bitmap, saved
from tessera.session import table

SHINGLE = 5
#: Shingles of more texts than this are indexed in pairs.
FREQUENT = 8
#: Size of the bitmaps of texts, as a power of two; with far more texts, more bits keep them sparse.
BITS = 25
#: Shingles are counted on ``2**16`` places in each of so many parts. With many more shingles than places
#: all look shared, and every text is indexed; more parts then save work.
PARTS = 4096
#: Larger groups are compared in blocks of twice as many texts.
BLOCK = 128
#: Sizes of similar sets differ by less than this factor.
SIZE_STEP = 1.34
MIX = np.uint64(0x9E3779B97F4A7C15)


STEP = 0xD1342543DE82EF95
#: A random number for each byte, the same for A-Z and a-z, and 0 for white space.
BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
BYTES[ord("A"):ord("Z") + 1] = BYTES[ord("a"):ord("z") + 1]
BYTES[list(SPACE.encode())] = 0


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)], dtype=np.uint64)


PLACES = _powers(STEP, SHINGLE + 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


class WordHashes:
    """64-bit hashes of the words of a text: bytes times powers of ``STEP``, summed over each word."""

    def __init__(self):
        self.up = self.down = np.zeros(0, np.uint64)

    def __call__(self, text: np.ndarray) -> np.ndarray:
        if len(text) > len(self.up):
            self.up, self.down = (_powers(base, 2 * len(text)) for base in (STEP, pow(STEP, -1, 1 << 64)))
        values = BYTES[text]
        inside = values != 0
        starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
        if not len(starts):
            return starts.astype(np.uint64)
        return _mixed(np.add.reduceat(values * self.up[:len(text)], starts) * self.down[starts])


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted hashes of the distinct shingles, from the hashes of the words."""
    if not len(words):
        return words
    width = min(SHINGLE, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        out += words[k:len(words) - width + 1 + k] * PLACES[k + 1]
    out = np.sort(_mixed(out))
    return out[np.r_[True, out[1:] != out[:-1]]]


def _place(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(PARTS << 16)).astype(np.int64)


def signatures(shingles: np.ndarray, shared: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Hashes under which a text is indexed; the flags tell which shingles several or many texts have."""
    n = len(shingles)
    rare, common = shingles[shared & ~frequent], shingles[frequent]
    single = n - len(rare) - len(common)
    differ = n - (3 * n + 3) // 4  # so many shingles may be missing from a similar text
    if n == 1:
        return shingles[shared]
    if single + len(rare) > differ:
        return rare[:max(differ + 1 - single, 0)]
    common = common[:max(n // 2 - 2 * (single + len(rare)), 0) + 2]
    return np.concatenate([rare, _mixed(common[:-1] * MIX + common[1:])])


def _sets(batch: pa.RecordBatch, hashes: WordHashes):
    """The shingle set of each text of a batch, empty for those without words."""
    for text in batch.column("text"):
        yield shingle_set(hashes(np.frombuffer(text.as_buffer() or b"", np.uint8)))


def _portions(batches, rows: int = 1000):
    """Batches of at most ``rows`` rows, so that what is made of one stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _chosen(batch: pa.RecordBatch, **bitmaps: np.ndarray) -> pa.RecordBatch:
    """The rows whose columns are in the bitmaps of the same names."""
    for name, bitmap in bitmaps.items():
        batch = batch.filter(pa.array(in_bitmap(bitmap, batch.column(name).to_numpy().view(np.uint64))))
    return batch


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def _by_part(places: list[np.ndarray]) -> pa.RecordBatch:
    """Places as one row per part, each place in two bytes."""
    every = np.sort(np.concatenate(places))
    ends = np.searchsorted(every, np.arange(PARTS + 1) << 16).astype(np.int32)
    data = pa.py_buffer((every & 0xFFFF).astype(np.uint16).tobytes())
    rows = pa.Array.from_buffers(pa.binary(), PARTS, [None, pa.py_buffer((ends * 2).tobytes()), data])
    batch = pa.RecordBatch.from_arrays([pa.array(np.arange(PARTS, dtype=np.int32)), rows], ["part", "places"])
    return batch.filter(pa.array(np.diff(ends) > 0))


def _shingle_places(first: np.ndarray):
    def run(batches):
        hashes, places, size = WordHashes(), [], 0
        for batch in _portions(batches):
            for s in _sets(_chosen(batch, row=first), hashes):
                places.append(_place(s))
                size += len(s)
                if size > 1_000_000:
                    yield _by_part(places)
                    places, size = [], 0
        if size:
            yield _by_part(places)
    return run


def _count_places(limit: int):
    """Bit maps of the places with two texts or more, and of eights of places where one has more than ``limit``.

    Rows come sorted by part.
    """
    def run(batches):
        rows = ((part, places) for batch in batches for part, places in zip(batch.column("part").to_pylist(), batch.column("places"), strict=True))
        for part, same in groupby(rows, lambda row: row[0]):
            own = np.zeros(1 << 16, np.uint8)
            for _, places in same:
                place, n = np.unique(np.frombuffer(places.as_buffer(), np.uint16), return_counts=True)
                own[place] = np.minimum(own[place] + n, 255)
            flags = own > 1, (own > min(limit, 254)).reshape(-1, 8).any(axis=1)
            maps = [np.packbits(f, bitorder="little").tobytes() for f in flags]
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *[pa.array([m]) for m in maps]], ["part", "shared", "frequent"])
    return run


def _place_maps(counted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Both bit maps of all parts, 36 MB together; their size depends on ``PARTS`` alone."""
    maps = np.zeros((PARTS, 1 << 13), np.uint8), np.zeros((PARTS, 1 << 10), np.uint8)
    for batch in counted.toArrow().to_batches():
        for part, *both in zip(*batch.columns, strict=True):
            for whole, own in zip(maps, both, strict=True):
                whole[part.as_py()] = np.frombuffer(own.as_buffer(), np.uint8)
    return maps[0].reshape(-1), maps[1].reshape(-1)


def _is_set(bits: np.ndarray, place: np.ndarray) -> np.ndarray:
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _signed(first: np.ndarray, maps):
    def run(batches):
        hashes = WordHashes()
        for batch in _portions(batches):
            batch = _chosen(batch, row=first)
            sizes, signed = [], []
            for s in _sets(batch, hashes):
                place = _place(s)
                shared = _is_set(maps.value[0], place)
                frequent = shared & _is_set(maps.value[1], place >> 3)
                sizes.append(len(s))
                signed.append(signatures(s, shared, frequent))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(sizes, pa.int64()), _lists(signed)], ["text", "n", "s"])
    return run


def _sets_of(first: np.ndarray, candidates: np.ndarray):
    def run(batches):
        hashes = WordHashes()
        for batch in _portions(batches):
            batch = _chosen(batch, row=first, key=candidates)
            yield pa.RecordBatch.from_arrays([batch.column("key"), _lists(list(_sets(batch, hashes)))], ["text", "shingles"])
    return run


def components(edges: DataFrame) -> DataFrame:
    """Columns text and label, the smallest text that can be reached, from edges a, b."""
    both = saved(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "join-edges")
    labels = saved(both.groupBy(F.col("a").alias("text")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "join-labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("text")).groupBy("a").agg(F.min("label").alias("near")))
        up = labels.select(F.col("text").alias("via"), F.col("label").alias("up"))
        new = saved(labels.join(near, F.col("text") == F.col("a")).join(up, F.col("label") == F.col("via"))
                    .select("text", F.least("label", "near", "up").alias("label"),
                            (F.least("near", "up") < F.col("label")).alias("moved")), "join-labels")
        labels = new.select("text", "label")
        if not new.where("moved").limit(1).count():
            return labels


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs a, b that are similar enough."""
    # Only the sets that a side needs are moved.
    left, right = (sets.join(pairs.select(F.col(c).alias("text")).distinct(), "text", "left_semi")
                   .select(F.col("text").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b").withColumn("shared", shared)
            .where(100 * F.col("shared") >= 75 * (F.size("of_a") + F.size("of_b") - F.col("shared"))).select("a", "b"))


def _compare_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the two sides of a pair of blocks, by a product of 0/1 matrices."""
    a, b = rows[rows["side"] == 0], rows[rows["side"] == 1]
    out = []
    if len(a) and len(b):
        known, where = np.unique(np.concatenate([*a["shingles"], *b["shingles"]]), return_inverse=True)
        sizes = np.array([len(s) for s in [*a["shingles"], *b["shingles"]]])
        owner = np.repeat(np.arange(len(sizes)), sizes)
        shared = np.zeros((len(a), len(b)), np.float32)
        for lo in range(0, len(known), 8192):  # bounded however long the texts are
            part = (where >= lo) & (where < lo + 8192)
            hot = np.zeros((len(sizes), min(8192, len(known) - lo)), np.float32)
            hot[owner[part], where[part] - lo] = 1
            shared += hot[:len(a)] @ hot[len(a):].T
        union = sizes[:len(a), None] + sizes[None, len(a):] - shared
        i, j = np.nonzero(100 * shared >= 75 * union)
        out = [(x, y) for x, y in zip(a["text"].to_numpy()[i], b["text"].to_numpy()[j], strict=True) if x != y]
    return pd.DataFrame(out, columns=["a", "b"], dtype="int64")


def _large_groups(shared: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Links in large groups between texts outside a family's main component and all of the family.

    Texts meet only where their sets have similar sizes: each lies in one class of sizes, and those
    outside the main component also look into the next smaller and the next larger class.
    """
    heads = shared.select(F.col("text").alias("a"), F.col("head").alias("b")).distinct()
    family = components(heads).select("text", F.col("label").alias("family"))
    step = F.floor(F.log("n") / math.log(SIZE_STEP)).cast("int")
    rows = (family.join(shared.groupBy("text").agg(F.first(step).alias("step")), "text")
            .join(labels, "text", "left").withColumn("label", F.coalesce("label", "text")))
    main = (rows.groupBy("family", "label").agg(F.count("*").alias("n"))
            .groupBy("family").agg(F.max_by("label", F.struct("n", "label")).alias("main")))
    rows = saved(rows.join(main, "family").select("text", "family", "step", (F.col("label") != F.col("main")).alias("outside")), "join-families")

    place = ["family", "step"]
    outside = rows.where("outside").select("text", "family", F.explode(F.array(*[F.col("step") + d for d in (-1, 0, 1)])).alias("step"))
    blocks = lambda name: F.ceil(F.count("*") / (2 * BLOCK)).cast("int").alias(name)
    grid = rows.groupBy(place).agg(blocks("nb")).join(outside.groupBy(place).agg(blocks("na")), place)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("text"), F.col(n)).cast("int")
    left = outside.join(grid, place).select(*place, own("na").alias("i"), every("nb").alias("j"), F.lit(0).alias("side"), "text")
    right = rows.join(grid, place).select(*place, every("na").alias("i"), own("nb").alias("j"), F.lit(1).alias("side"), "text")
    return left.union(right).join(sets, "text").groupBy(*place, "i", "j").applyInPandas(_compare_blocks, "a long, b long")


def _labelled(docs: DataFrame) -> DataFrame:
    """Columns doc_id, key (the hash of its text), n (its shingles) and label, the same for all texts of a component."""
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("key"))
    rows = keyed.select("text", "key", F.xxhash64("key", "doc_id").alias("row"))
    # One row of each text stands for its copies; others that the bitmap lets through cost time only.
    first = bitmap_of(keyed.groupBy("key").agg(F.min("doc_id").alias("doc_id")).select(F.xxhash64("key", "doc_id").alias("row")), "row", BITS)
    counted = (rows.mapInArrow(_shingle_places(first), "part int, places binary").repartition("part").sortWithinPartitions("part")
               .mapInArrow(_count_places(FREQUENT), "part int, shared binary, frequent binary"))
    maps = docs.sparkSession.sparkContext.broadcast(_place_maps(counted))
    texts = saved(rows.mapInArrow(_signed(first, maps), "text long, n long, s array<long>"), "join-texts")
    maps.unpersist()

    same = Window.partitionBy("s")
    shared = saved(texts.select("text", "n", F.explode("s").alias("s"))
                   .select("*", F.min(F.struct("text", "n")).over(same).alias("h"), F.max("text").over(same).alias("last"), F.count("*").over(same).alias("size"))
                   .where(F.col("h.text") != F.col("last")).select("s", "text", "n", "size", F.col("h.text").alias("head"), F.col("h.n").alias("head_n")), "join-groups")
    close = lambda x, y: 4 * F.least(x, y) >= 3 * F.greatest(x, y)
    heads = saved(shared.where((F.col("text") != F.col("head")) & close(F.col("n"), F.col("head_n")))
                  .select(F.col("text").alias("a"), F.col("head").alias("b")).distinct(), "join-first-pairs")
    candidates = bitmap_of(shared.select("text").distinct(), "text", BITS)
    sets = saved(rows.mapInArrow(_sets_of(first, candidates), "text long, shingles array<long>")
                 .groupBy("text").agg(F.first("shingles").alias("shingles")), "join-sets")
    links = saved(_similar(heads, sets), "join-links")
    labels = components(links)

    # Groups that still hold several components.
    labelled = shared.join(labels, "text", "left").withColumn("label", F.coalesce("label", "text"))
    left = saved(labelled.select("*", F.min("label").over(same).alias("low"), F.max("label").over(same).alias("high")).where("low != high")
                 .select("s", "text", "n", "size", "head", "label").distinct(), "join-left")
    small = left.where(F.col("size") <= BLOCK)
    other = small.select("s", F.col("text").alias("b"), F.col("n").alias("m"), F.col("label").alias("label_b"))
    pairs = (small.withColumnRenamed("text", "a").join(other, "s").where((F.col("a") > F.col("b")) & (F.col("label") != F.col("label_b")) & close(F.col("n"), F.col("m")))
             .select("a", "b").distinct().join(heads, ["a", "b"], "left_anti"))
    more = _similar(pairs, sets).union(_large_groups(left.where(F.col("size") > BLOCK), labels, sets))
    labels = components(links.union(more))

    known = texts.groupBy("text").agg(F.max("n").alias("n")).join(labels, "text", "left")
    return (keyed.select("doc_id", "key").join(known, F.col("key") == F.col("text"))
            .select("doc_id", "key", "n", F.coalesce("label", "key").alias("label")))


def similar_documents(docs: DataFrame) -> DataFrame:
    """Columns doc_id, n_shingles and component_id, the smallest doc_id that links lead to."""
    found = _labelled(docs)
    lowest = found.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return found.join(lowest, "label").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every component, that with the smallest doc_id; columns as they are.

    Rows with the doc_id and the text of the kept one are that document again, and stay. Documents without
    a doc_id are all different ones: one is kept where no other of its component has a doc_id.
    """
    found = saved(_labelled(docs).where("n > 0").select("label", "doc_id", "key").distinct(), "join-documents")
    kept = found.groupBy("label").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("kept"))
    other = (F.col("key") != F.col("kept.key")) | ~F.col("doc_id").eqNullSafe(F.col("kept.doc_id"))
    drop = found.join(kept, "label").where(other).select(F.xxhash64("key", "doc_id").alias("drop"))
    rest = docs.join(drop, F.xxhash64(F.xxhash64("text"), "doc_id") == drop["drop"], "left_anti")
    several = F.col("doc_id").isNull() & F.coalesce(F.btrim("text", F.lit(SPACE)) != "", F.lit(False))
    return rest.where(~several).unionByName(rest.where(several).dropDuplicates(["text"]))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The component of every document."""
    return similar_documents(table(spark, root, "documents"))

"""Finds benchmark items inside documents by SimHash of item-sized windows.

Texts are lower-cased words. Every item is cut into all its windows of 15, 7, 3 or 1 words,
the largest size that fits it; documents into such windows at every fourth word (or second, or
first), close enough that an exact copy holds a whole window wherever it starts. So do nearly all copies
with changes; one whose changes leave no window as it was can be missed. A window's fingerprint takes, for each of 64 bits, the majority of its words'
hashes. Fingerprints within ``RADIUS`` bits agree in at least one of ``RADIUS + 1`` blocks of bits;
a join on each block finds them all.

Each hit says where the whole item would lie in the document. That stretch, as long as the item,
is compared exactly: five-word shingles weighted by their letters, shared weight over all weight,
0.75 or more. Items and texts without words, and null ones, match nothing; an item shorter than
five words is one shingle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import let, saved, text_words
from tessera.session import table

SIMILARITY = 0.75
SHINGLE = 5
RADIUS = 2
#: Words in a window, and the distance between windows of a document.
WINDOWS = {15: 4, 7: 4, 3: 2, 1: 1}


def _blocks(fingerprint: Column) -> list[Column]:
    """The fingerprint's bits in ``RADIUS + 1`` parts, each with its number in the low bits."""
    width = -(-64 // (RADIUS + 1))
    return [F.shiftrightunsigned(fingerprint, i * width).bitwiseAND((1 << width) - 1) * 8 + i for i in range(RADIUS + 1)]


def _fingerprints(df: DataFrame, hashes: list[Column]) -> DataFrame:
    """Adds ``fingerprint``, the bitwise majority of 1, 3, 7 or 15 hashes.

    Full adders count the set bits of all 64 places at once; with 2**k - 1 hashes the last carry
    says whether most were set. Sums and carries are columns, so each is computed once.
    """
    names = [f"b{i}" for i in range(len(hashes))]
    keep = df.columns
    df = df.select("*", *[h.alias(n) for h, n in zip(hashes, names, strict=True)])
    step = 0
    while len(names) > 1:
        carries = []
        while len(names) > 1:
            groups = [names[i:i + 3] for i in range(0, len(names) - 2, 3)]
            rest = names[3 * len(groups):]
            new, names = {}, []
            for a, b, c in groups:
                step += 1
                x, y, z = F.col(a), F.col(b), F.col(c)
                new[f"s{step}"] = x.bitwiseXOR(y).bitwiseXOR(z)
                new[f"c{step}"] = x.bitwiseAND(y).bitwiseOR(z.bitwiseAND(x.bitwiseOR(y)))
                names.append(f"s{step}")
                carries.append(f"c{step}")
            names += rest
            df = df.select(*keep, *names_of(df, keep, names, carries, new), *[v.alias(k) for k, v in new.items()])
        names = carries
    return df.select(*keep, F.col(names[0]).alias("fingerprint"))


def names_of(df: DataFrame, keep: list[str], names: list[str], carries: list[str], new: dict) -> list[str]:
    """Columns of ``df`` that later adders still need."""
    return [c for c in df.columns if c not in keep and c not in new and c in {*names, *carries}]


def _windows(df: DataFrame, size: int, step: int) -> DataFrame:
    """Every ``step``-th window of ``size`` words, from columns with ``hashes``; adds at and fingerprint."""
    last = F.size("hashes") - size
    # No where(): it would split and hash every text a second time.
    starts = df.select("*", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step)))).alias("at"))
    return _fingerprints(starts, [F.col("hashes")[F.col("at") + i] for i in range(size)]).drop("hashes")


def _words(text: Column) -> Column:
    return text_words(F.lower(text))


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def shingles(words: Column) -> Column:
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE + 1, F.lit(1))),
                                        lambda i: F.array_join(F.slice(words, i, SHINGLE), " ")))


def weighted_similarity(a: Column, b: Column) -> Column:
    weight = lambda s: F.aggregate(s, F.lit(0), lambda t, x: t + F.length(x))
    return weight(F.array_intersect(a, b)) / weight(F.array_union(a, b))


def find_items(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Columns doc_id, item_id, similarity and at (word where it starts), the best place for each pair."""
    known = saved(items.select("item_id", _words(items["text"]).alias("words")).where(F.size("words") > 0)
                  .select("*", _hashes(F.col("words")).alias("hashes"), F.size("words").alias("n")), "benchmark-words")
    # A copy similar enough keeps a run of this many words unchanged: a change loses up to five shingles.
    run = F.least(F.lit(19), F.col("n") - F.ceil(F.col("n") / 7) - 1)
    fits = F.coalesce(*[F.when(run >= size + step - 1, size) for size, step in WINDOWS.items()], F.lit(1))
    sizes = [r[0] for r in known.select(fits).distinct().collect()]  # four at most
    texts = docs.select("doc_id", _words(docs["text"]).alias("words")).select("doc_id", _hashes(F.col("words")).alias("hashes"))
    hits = []
    for size in sorted(sizes):
        own = _windows(known.where(fits == size).select("item_id", "hashes"), size, 1)
        index = saved(own.select("item_id", F.col("at").alias("item_at"), F.col("fingerprint").alias("item_print")),
                      "benchmark-windows")
        index = index.select("*", F.explode(F.array(*_blocks(F.col("item_print")))).alias("block"))
        # Saved, so that the planner does not carry the adders' equations into the join.
        seen = saved(_windows(texts, size, WINDOWS[size]), "text-windows")
        seen = seen.select("*", F.explode(F.array(*_blocks(F.col("fingerprint")))).alias("block"))
        near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= RADIUS
        hits.append(seen.join(index, "block").where(near).select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("at")))
    if not hits:
        return docs.select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("similarity"), F.lit(0).alias("at")).limit(0)
    found = saved(reduce(DataFrame.unionByName, hits).distinct(), "benchmark-hits")
    places = found.groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "at")).alias("places")).withColumnRenamed("doc_id", "id")
    own_words = (docs.select("doc_id", "text").join(places, F.col("doc_id").eqNullSafe(F.col("id")))
                 .select("doc_id", _words(F.col("text")).alias("doc_words"), "places")
                 .select("doc_id", "doc_words", F.explode("places").alias("p")))
    start = F.greatest(F.col("p.at"), F.lit(0))
    stretch = F.slice("doc_words", start + 1, F.greatest(F.col("n") + F.col("p.at") - start, F.lit(0)))
    checked = (own_words.join(known.select("item_id", "words", "n"), F.col("p.item_id") == F.col("item_id"))
               .select("doc_id", "item_id", start.alias("at"), "words", stretch.alias("stretch"))
               .select("doc_id", "item_id", "at", let(F.col("stretch"), lambda s: weighted_similarity(
                   shingles(s), shingles(F.col("words")))).alias("similarity")))
    return (checked.where(F.col("similarity") >= similarity).groupBy("doc_id", "item_id")
            .agg(F.max("similarity").alias("similarity"), F.min(F.struct(-F.col("similarity"), "at"))["at"].alias("at")))


def remove_contaminated(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents that hold no benchmark item, with their columns as they are.

    Each text is judged by itself, also where documents have the same doc_id or none.
    """
    row = F.xxhash64("text", "doc_id")
    bad = find_items(docs.select(row.alias("doc_id"), "text"), items, similarity).select(F.col("doc_id").alias("bad")).distinct()
    return docs.join(bad, row == bad["bad"], "left_anti")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_items(table(spark, root, "documents"), table(spark, root, "benchmark"))

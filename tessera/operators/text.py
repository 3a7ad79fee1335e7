"""Token pipelines for text corpora.

Per-token properties (digits, stop words, length) are filters on the token
itself, so a vocabulary is counted once and every later stage is a filter of
that small count table. Rare-token removal needs the corpus count, which comes
back to the tokens through a join with the counted vocabulary that spreads the
most frequent tokens over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import join_counted
from tessera.functions.text import split_keep_inner, split_nonempty

# The 28 stop words removed from news text, as the news training job lists them.
STOP_WORDS = ["the", "a", "an", "and", "or", "but", "of", "to", "in", "on", "for", "with", "is", "are", "was",
              "it", "this", "that", "be", "as", "at", "by", "from", "not", "have", "i", "you", "we"]

NONWORD = "[^A-Za-z0-9_]+"


def group_label(path: Column) -> Column:
    """The text of a path before its first '/'."""
    return F.substring_index(path, "/", 1)


def nonword_tokens(text: Column) -> Column:
    """Lower-cased tokens split on runs of characters outside ASCII word characters."""
    return split_nonempty(F.lower(text), NONWORD)


def space_tokens(text: Column) -> Column:
    """Lower-cased tokens split on single spaces (trailing empty tokens dropped)."""
    return split_keep_inner(F.lower(text), " ")


def whitespace_tokens(text: Column, lower: bool = True) -> Column:
    t = F.lower(text) if lower else text
    return split_nonempty(t, r"\s+")


def keep_token(token: Column, stop_words: list[str] = STOP_WORDS, min_len: int = 2) -> Column:
    """No digit, not a stop word, at least ``min_len`` characters."""
    return (~token.rlike("[0-9]")) & (~token.isin(*stop_words)) & (F.length(token) >= min_len)


def token_counts(docs: DataFrame, tokens: Column) -> DataFrame:
    """Corpus occurrences per token (repeats and repeated documents count)."""
    return docs.select(F.explode(tokens).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def vocabulary_profile(docs: DataFrame, text: str = "text", stop_words=STOP_WORDS, min_len: int = 2,
                       min_count: int = 2) -> DataFrame:
    """(stage, token, n) after each cleaning stage: space, nonword, nodigit, nostop, minlen, mincount."""
    space = token_counts(docs, space_tokens(F.col(text))).withColumn("stage", F.lit("space"))
    nonword = token_counts(docs, nonword_tokens(F.col(text)))
    t = F.col("token")
    nodigit = nonword.where(~t.rlike("[0-9]"))
    nostop = nodigit.where(~t.isin(*stop_words))
    minlen = nostop.where(F.length(t) >= min_len)
    mincount = minlen.where(F.col("n") >= min_count)
    out = space
    for name, df in (("nonword", nonword), ("nodigit", nodigit), ("nostop", nostop), ("minlen", minlen),
                     ("mincount", mincount)):
        out = out.unionByName(df.withColumn("stage", F.lit(name)))
    return out.select("stage", "token", F.col("n").cast("long"))


def kept_vocabulary(docs: DataFrame, text: str = "text", stop_words=STOP_WORDS, min_len: int = 2,
                    min_count: int = 2) -> DataFrame:
    """Tokens that survive every token filter and occur at least ``min_count`` times, and how often."""
    counts = token_counts(docs, F.filter(nonword_tokens(F.col(text)), lambda x: keep_token(x, stop_words, min_len)))
    return counts.where(F.col("n") >= min_count)


def clean_tokens(docs: DataFrame, key: str = "path", text: str = "text", stop_words=STOP_WORDS,
                 min_len: int = 2, min_count: int = 2) -> DataFrame:
    """Per document, kept tokens in original order with repeats; emptied documents keep an empty list."""
    vocab = kept_vocabulary(docs, text, stop_words, min_len, min_count)
    toks = docs.select(key, F.posexplode(nonword_tokens(F.col(text))).alias("pos", "token"))
    toks = join_counted(toks.where(keep_token(F.col("token"), stop_words, min_len)), vocab, "token", "n")
    lists = (toks.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("pos", "token"))).alias("t"))
             .select(key, F.transform("t", lambda s: s["token"]).alias("tokens")))
    return (docs.select(key).join(lists, key, "left")
            .select(key, F.coalesce("tokens", F.array().cast("array<string>")).alias("tokens")))

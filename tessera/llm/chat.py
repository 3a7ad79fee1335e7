"""Chat training examples: one per assistant turn, everything before it as context.

A turn is written as ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break.
Only the reply's text is trainable; ``loss_start`` and ``loss_end`` mark it in code points.
Inside roles and texts a backslash goes between ``<`` and ``|`` (one more if some are there), so
no text can pose as a control string, and taking one out again restores it exactly.

Turns are ordered by ``turn``, then role and text; repeated rows stay. Null roles and texts count
as empty. Turns after the last reply form a closing example without a trainable part, so the
output holds every turn. A conversation's last example holds all of it, so one conversation is
the unit of work; different conversations are independent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import let

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _plain_role(role: Column) -> Column:
    parts = F.transform(F.split(role, r"\\\\"), lambda x: F.replace(x, F.lit("\\n"), F.lit("\n")))
    return unescape(F.array_join(parts, "\\"))


def training_examples(turns: DataFrame) -> DataFrame:
    """Columns conv_id, example, n_turns, formatted, loss_start, loss_end from conv_id, turn, role, text."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("t"))
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    written = talks.select("conv_id", F.transform("t", lambda t: F.struct(
        (t["role"] == "assistant").alias("reply"),
        F.concat(F.lit(START), _role(t["role"]), F.lit("\n")).alias("head"),
        escape(t["text"]).alias("body"))).alias("t"))
    last = F.size("t") - 1
    picked = written.select("conv_id", "t", F.explode(F.filter(
        F.transform("t", lambda t, i: F.when(t["reply"] | (i == last), i)), lambda i: i.isNotNull())).alias("i"))
    target = F.col("t")[F.col("i")]
    context = F.array_join(F.transform(F.slice("t", 1, F.col("i")),
                                       lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    parts = picked.select("conv_id", F.col("i").alias("example"), (F.col("i") + 1).alias("n_turns"),
                          F.concat(context, target["head"]).alias("before"), target["body"].alias("body"),
                          target["reply"].alias("reply"))
    start = F.length("before")
    return parts.select("conv_id", "example", "n_turns", F.concat("before", "body", F.lit(END)).alias("formatted"),
                        start.alias("loss_start"),
                        F.when(F.col("reply"), start + F.length("body")).otherwise(start).alias("loss_end"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example: an array of role and text."""
    def turn(x: Column) -> Column:
        end_of_role = F.instr(x, "\n")
        return F.struct(_plain_role(F.substring(x, F.lit(len(START) + 1), end_of_role - len(START) - 1)).alias("role"),
                        unescape(F.substring(x, end_of_role + 1, F.length(x))).alias("text"))

    parts = F.split(formatted, r"<\|im_end\|>\n")
    return let(parts, lambda p: F.transform(F.slice(p, 1, F.size(p) - 1), turn))


def loss_text(formatted: Column, start: Column, end: Column) -> Column:
    return unescape(F.substring(formatted, start + 1, end - start))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their formatted text."""
    examples = training_examples(turns)
    found = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("whole"),
        F.sum(F.length("formatted")).cast("long").alias("formatted_chars"), F.count("*").alias("n_examples"),
        F.sort_array(F.collect_list(F.struct("example", loss_text(F.col("formatted"), F.col("loss_start"),
                                                                  F.col("loss_end")).alias("text")))).alias("loss"))
    read = found.select("conv_id", read_turns(F.col("whole")).alias("t"), F.array_join("loss.text", "").alias("loss"),
                        "formatted_chars", "n_examples")
    said = F.array_join(F.transform("t", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("t").cast("long").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars", "n_examples")

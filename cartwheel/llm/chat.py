"""Chat conversations as training text, formatted with Spark expressions only.

Each run of neighbouring turns of one role becomes one block::

    <|turn|>role<|text|>first text<|next|>second text<|end|>

Marks inside a text or role are escaped by a backslash after their first character, one more
if there are backslashes already, so reading a formatted text gives back the very turns.  The
turn marks of other common templates are escaped as well, as tokenizers may know them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
# What may follow the first character (and backslashes) of a mark.
_REST = r"(?=\||/?s>|/?INST\]|/?SYS>)"


def escape(text) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){_REST}", r"$1$2\\")


def unescape(text) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)\\{_REST}", r"$1$2")


def format_chat(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation with its formatted text and the parts to train on.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are put in order of
    ``turn``, NULLs first, ties by role and text; repeated rows are repeated turns.  A NULL
    role or text is an empty one.  Returns ``conv_id``, ``formatted`` and ``segments``, an
    array of ``text`` and ``loss`` that makes up ``formatted``; ``loss`` marks the texts of
    ``trained_role``, without any mark of the template.
    """
    each = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(each)).alias("turns"))

    # A block starts where the role differs from that of the turn before.
    position = F.sequence(F.lit(0), F.size("turns") - 1)
    starts = F.filter(position, lambda i: (i == 0) | (F.get("turns", i)["role"]
                                                      != F.get("turns", i - 1)["role"]))
    blocks = F.transform("starts", lambda at, k: F.slice(
        "turns", at + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - at))

    def part(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def block_parts(block: Column) -> Column:
        role = F.get(block, F.lit(0))["role"]
        texts = F.flatten(F.transform(block, lambda turn, i: F.array(
            part(F.when(i == 0, F.concat(F.lit(TURN), escape(role), F.lit(TEXT)))
                 .otherwise(F.lit(NEXT)), F.lit(False)),
            part(escape(turn["text"]), role == trained_role))))
        return F.concat(texts, F.array(part(F.lit(END), F.lit(False))))

    return (sorted_turns.withColumn("starts", starts).withColumn("blocks", blocks)
            .select("conv_id", F.flatten(F.transform("blocks", block_parts)).alias("segments"))
            .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"))


def read_turns(formatted) -> Column:
    """The turns (``role``, ``text``) of a formatted text, as they were before formatting."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        halves = F.split(F.substring(block, len(TURN) + 1, 2**31 - 1), r"<\|text\|>")
        return F.transform(F.split(halves[1], r"<\|next\|>"), lambda text: F.struct(
            unescape(halves[0]).alias("role"), unescape(text).alias("text")))
    return F.flatten(F.transform(blocks, turns))


def loss_text(segments) -> Column:
    """All text that is trained on, unescaped and joined without anything between."""
    trained = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(trained, lambda s: unescape(s["text"])), "")

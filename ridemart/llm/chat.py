"""Conversations as training text, in Spark expressions alone.

The turns of a conversation are sorted, neighbouring turns of one role are merged into a block, and
all is joined into one text::

    <|user|>first text<|+|>second text<|end|><|assistant|>answer<|end|>

Strings in a text that could pass for control strings, here or in other common formats, get a
backslash after their first character, which is taken out again on reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEXT_TURN = "<|+|>"
END = "<|end|>"
TRAINED_ROLE = "assistant"
# What follows < or [ in a control string.
_CONTROL = r"(\||/?s>|/?INST\]|/?SYS>|<SYS>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def _role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("|"), F.lit("%7C"))


def _read_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%7C"), F.lit("|")), F.lit("%25"), F.lit("%"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows of conv_id, turn, role and text.

    Returns conv_id, formatted, and segments: the same text in parts, each marked whether it is
    ``trained`` on, which the assistant's texts are.  Turns are ordered by turn, then role, then
    text, nulls first; repeated rows are kept; null roles and texts read as empty.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    role_at = lambda i: F.get("turns", i)["role"]
    places = F.sequence(F.lit(0), F.size("turns") - 1)
    starts = F.filter(places, lambda i: (i == 0) | (role_at(i) != role_at(i - 1)))
    grouped = grouped.withColumn("starts", starts)

    def part(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    def block(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get("starts", k + 1), F.size("turns"))
        role, no = role_at(start), F.lit(False)

        def text(t: Column, i: Column) -> Column:
            before = F.when(i == 0, F.concat(F.lit("<|"), _role(role), F.lit("|>"))).otherwise(NEXT_TURN)
            return F.array(part(before, no), part(escape(t["text"]), role == TRAINED_ROLE))

        texts = F.flatten(F.transform(F.slice("turns", start + 1, end - start), text))
        return F.concat(texts, F.array(part(F.lit(END), no)))

    segments = grouped.select("conv_id", F.flatten(F.transform("starts", block)).alias("segments"))
    return segments.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column | str) -> Column:
    """The turns in a formatted text: array<struct<role, text>>."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = _read_role(F.regexp_extract(block, r"^<\|([^|]*)\|>", 1))
        body = F.regexp_replace(block, r"^<\|[^|]*\|>", "")
        return F.transform(F.split(body, r"<\|\+\|>"), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def trained_text(segments: Column | str) -> Column:
    """All text that is trained on, as it was written."""
    trained = F.filter(segments, lambda s: s["trained"])
    return F.array_join(F.transform(trained, lambda s: unescape(s["text"])), "")


def describe(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn, a line break after each),
    loss_chars and loss_sha256 (of the trained text) and formatted_chars.
    """
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    read = formatted.select("conv_id", "formatted", read_turns("formatted").alias("turns"), trained_text("segments").alias("loss"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

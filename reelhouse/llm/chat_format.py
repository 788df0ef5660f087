"""Conversations as training text with a mask of what the model should learn to say.

A conversation's rows are collected as structs and sorted by turn; neighbouring turns of one
role are merged into one marked message. Everything is a Spark expression over arrays, and
every step is linear in the length of the conversation.

    <|im_start|>user
    first text<|im_sep|>second text<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

A text can hold such control strings itself. Each "<|" in it gets a backslash between the two
characters, and one more if there are some already, so no text can end its message or start
another, and taking one backslash away again restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END, LINE_BREAK = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n", "<|br|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` without any control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _segment(text: Column, learned: Column) -> Column:
    return F.struct(text.alias("text"), learned.alias("learned"))


def _merged(turns: Column) -> Column:
    """Neighbouring turns of one role as one struct (role, texts)."""
    size = F.size(turns)
    firsts = F.filter(F.sequence(F.lit(1), size), lambda i: (i == 1) | (F.get(turns, i - 2)["role"] != F.get(turns, i - 1)["role"]))
    spans = F.arrays_zip(firsts.alias("first"), F.concat(F.slice(firsts, 2, size), F.array(size + 1)).alias("next"))
    return F.transform(spans, lambda s: F.struct(
        F.get(turns, s["first"] - 1)["role"].alias("role"),
        F.transform(F.slice(turns, s["first"], s["next"] - s["first"]), lambda t: t["text"]).alias("texts"),
    ))


def _segments(message: Column) -> Column:
    """One message as pieces of text, each with whether the model learns it."""
    control = F.lit(False)
    header = F.concat(F.lit(START), F.replace(escaped(message["role"]), F.lit("\n"), F.lit(LINE_BREAK)), F.lit("\n"))
    texts = F.transform(message["texts"], lambda text, i: F.array(
        _segment(F.when(i == 0, header).otherwise(F.lit(SEPARATOR)), control),
        _segment(escaped(text), message["role"] == LEARNED_ROLE),
    ))
    return F.concat(F.flatten(texts), F.array(_segment(F.lit(END), control)))


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, segments) from rows (conv_id, turn, role, text), one row per conversation.

    The segments' texts joined are the formatted conversation (``formatted_text``); those
    marked as learned are exactly the assistant's texts. Rows are ordered by turn, then role
    and text, so ties always come out alike; rows without a turn come first. A null role or text
    is empty, repeated rows are repeated turns, rows without conv_id form one conversation,
    and other columns are ignored. An empty table gives an empty result.

    A conversation becomes one row, so it must fit in a row as its text would.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).alias("row"))
    collected = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns"))
    merged = collected.select("conv_id", _merged(F.col("turns")).alias("messages"))
    return merged.select("conv_id", F.flatten(F.transform("messages", _segments)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """What the model learns to say, as it was before formatting."""
    learned = F.filter(segments, lambda s: s["learned"])
    return F.array_join(F.transform(learned, lambda s: unescaped(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before formatting."""
    messages = F.split(formatted, r"<\|im_end\|>\n")
    messages = F.slice(messages, 1, F.size(messages) - 1)

    def turns(message: Column) -> Column:
        parts = F.split(message, "\n", 2)
        header = F.substr(parts[0], F.lit(len(START) + 1))
        role = unescaped(F.replace(header, F.lit(LINE_BREAK), F.lit("\n")))
        return F.transform(F.split(parts[1], r"<\|im_sep\|>"), lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(messages, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, lengths and SHA-256 digests of what the formatted text and its mask say.

    turns_sha256 covers role, line feed, text, line feed of every turn read back from the
    formatted text; loss_sha256 the learned texts, one after another.
    """
    formatted = format_conversations(turns).select(
        "conv_id", formatted_text(F.col("segments")).alias("formatted"), learned_text(F.col("segments")).alias("loss")
    )
    read = formatted.select("conv_id", "formatted", "loss", read_turns(F.col("formatted")).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

"""Rebuild conversations from their event logs and format them for training.

A chat service logs what happens, not what is finally said: streamed pieces of
answers, edits, answers generated again. Each event names its conversation, its
sequence number, the position of the message it is about, and a kind:

* ``delta`` appends its text to the message;
* ``edit`` replaces the message's text so far;
* ``regenerate`` drops the message and everything after it, and starts it anew.

Folding the events in sequence leaves the final messages, which a template joins to
one text per conversation. Control strings inside messages (the template's own and
those of other common templates) get a backslash after their first character, and
one more if they have some already, so that the step can be undone exactly.

Events delivered twice count once. NULL texts are empty, a NULL kind is a delta,
and events without a conversation id form one conversation. A conversation becomes
one row, whatever its length. An empty log gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What follows ``<`` and ``[`` in control strings: <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST], [/INST].
AFTER_ANGLE, AFTER_BRACKET = r"(?:\||/?s>|</?SYS>>)", r"/?INST\]"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"(?<=<)(?=\\*{AFTER_ANGLE})|(?<=\[)(?=\\*{AFTER_BRACKET})", r"\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"(?<=<)\\(?=\\*{AFTER_ANGLE})|(?<=\[)\\(?=\\*{AFTER_BRACKET})", "")


def final_messages(log: DataFrame) -> DataFrame:
    """(conv_id, message, role, text) that remain when all events (conv_id, seq, message, role, kind, text) are folded."""
    later = Window.partitionBy("conv_id").orderBy(F.col("seq").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    dropped_from = F.min(F.when(F.col("kind") == "regenerate", F.col("message"))).over(later)
    event = F.struct("seq", F.coalesce("kind", F.lit("delta")).alias("kind"), F.coalesce("text", F.lit("")).alias("text"))
    left = log.withColumn("dropped_from", dropped_from).where("dropped_from is null or message is null or message < dropped_from")
    folded = left.groupBy("conv_id", "message").agg(
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
        F.array_sort(F.collect_set(event)).alias("events"),
        F.max(F.when(F.col("kind").isin("edit", "regenerate"), event)).alias("last_start"),
    )
    counting = F.filter("events", lambda e: F.col("last_start").isNull() | (e >= F.col("last_start")))
    return folded.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"), F.array_join(F.transform(counting, lambda e: e.text), "").alias("text"))


def formatted(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """(conv_id, text, segments): the formatted conversation, whole and as pieces that say whether they count for the loss."""
    turns = F.array_sort(F.collect_list(F.struct("message", "role", "text")))

    def pieces(turn: Column) -> Column:
        head = F.concat(F.lit(START), escaped(turn.role), F.lit(SEPARATOR))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(escaped(turn.text).alias("text"), (turn.role == learn_from).alias("loss")),
            F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")),
        )

    whole = messages.groupBy("conv_id").agg(turns.alias("turns"))
    rendered = whole.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))
    return rendered.select("conv_id", F.array_join(F.transform("segments", lambda s: s.text), "").alias("text"), "segments")


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.split(text, END.replace("|", r"\|") + "\n")

    def turn(part: Column) -> Column:
        halves = F.split(part, SEPARATOR.replace("|", r"\|"), 2)
        return F.struct(unescaped(F.substring(F.get(halves, 0), len(START) + 1, 1 << 30)).alias("role"), unescaped(F.get(halves, 1)).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)

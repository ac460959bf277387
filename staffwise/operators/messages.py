"""Reserved-word flagging and flagged-message counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions.text import contains_any_pattern, one_edit_pattern


def lexicon(words: DataFrame) -> DataFrame:
    """Distinct reserved words after lower-casing letters; empty words drop out.

    Other characters are kept literally and nothing is trimmed.
    """
    return (words.select(F.lower("word").alias("word"))
            .filter(F.length("word") > 0).distinct())


def lexicon_words(words: DataFrame) -> list[str]:
    """The lexicon as a Python list.

    Reserved words are a maintained list that doesn't grow with the data; the whole
    list becomes one pattern, whatever its length.
    """
    return [row.word for row in lexicon(words).collect()]


def flag_expr(message: F.Column, words: list[str]) -> F.Column:
    """True when the message holds any word as a substring, letters in any case."""
    pattern = contains_any_pattern(words)
    if pattern is None:
        return F.lit(False)
    return F.lower(message).rlike(pattern)


def flag_messages(messages: DataFrame, words: list[str]) -> DataFrame:
    """Add ``flag``; any flag the payload carried is ignored."""
    return messages.withColumn("flag", flag_expr(F.col("message"), words))


def candidates(records: DataFrame, holds: Callable[[F.Column], F.Column]) -> DataFrame:
    """Topic records whose lower-cased message may meet the condition ``holds``.

    Parsing and matching every record costs far more than a quick look at its raw value, in
    which a message stands literally unless the value has a backslash.
    """
    text = F.try_validate_utf8(F.col("value").cast("string"))
    return records.filter(F.contains(text, F.lit("\\")) | holds(F.lower(text)))


def word_halves(word: str) -> tuple[str, str]:
    """The two halves of a word; one edit leaves the first or the second whole."""
    return word[:len(word) // 2], word[len(word) // 2:]


def near_misses(unflagged: DataFrame, words: list[str]) -> DataFrame:
    """The messages with each ``word`` that a piece of their text is one edit away from.

    One edit leaves the first or the second half of a word whole, so only messages that
    hold such a half are compared with its words.  ``unflagged`` must hold no word itself.
    The column ``message`` is left out; equal rows are returned once.
    """
    halves = {(half, word) for word in words for half in word_halves(word)}
    table = unflagged.sparkSession.createDataFrame(
        [(half, word, one_edit_pattern(word)) for half, word in sorted(halves)],
        "half string, word string, pattern string")
    text = F.lower("message")
    # Halves of one length exclude each other at a place, so a look-ahead finds them all.
    # The empty half, which every text holds, belongs to words of one character.
    held = [F.regexp_extract_all(text, F.lit(f"(?=({contains_any_pattern(same)}))"), F.lit(1))
            for size in sorted({len(half) for half, _ in halves} - {0})
            if (same := {half for half, _ in halves if len(half) == size})]
    every = [F.array(F.lit(""))] if any(not half for half, _ in halves) else []
    found = F.array_distinct(F.concat(*every, *held)) if halves else F.array().cast("array<string>")
    kept = [c for c in unflagged.columns if c != "message"]
    # A plain explode would search each text again to see whether its array is empty.
    return (unflagged.select(*kept, text.alias("_text"), F.explode_outer(found).alias("half"))
            .join(F.broadcast(table), "half").filter(F.regexp_like("_text", F.col("pattern")))
            .select(*kept, "word").distinct())


def daily_summary(history: DataFrame) -> DataFrame:
    """Messages, flagged messages, their senders and the first and last time per ``date``.

    Messages are counted per sender first, so distinct senders need no sorting of messages.
    """
    per_sender = history.groupBy("date", "sender").agg(
        F.count("*").alias("n"), F.count_if("flag").alias("hits"),
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    return per_sender.groupBy("date").agg(
        F.sum("n").alias("messages"), F.sum("hits").alias("flagged"),
        F.count("*").alias("senders"), F.count_if(F.col("hits") > 0).alias("flagged_senders"),
        F.min("first").alias("first_at"), F.max("last").alias("last_at"))


def message_counts(flagged: DataFrame) -> DataFrame:
    """Flagged messages sent and received per id.

    Each flagged message becomes a (sender, 1, 0) and a (receiver, 0, 1) row
    and one grouped sum adds them up; the partial aggregate collapses busy
    senders and shared desks on the map side.  A message to oneself counts
    once in each column.
    """
    roles = F.explode(F.array(
        F.struct(F.col("sender").alias("emp_id"), F.lit(1).alias("s"), F.lit(0).alias("r")),
        F.struct(F.col("receiver").alias("emp_id"), F.lit(0).alias("s"), F.lit(1).alias("r"))))
    return (flagged.filter(F.col("flag")).select(roles.alias("x"))
            .groupBy(F.col("x.emp_id").alias("emp_id"))
            .agg(F.sum("x.s").cast("long").alias("sent"),
                 F.sum("x.r").cast("long").alias("received")))

r"""Rendering of conversations as training text that reads back exactly.

A turn is ``### Assistant: text </turn>`` and a line break.  The text is
written as it is if a parser recovers the same turns from the whole
conversation.  Otherwise each control string inside a text, three or more
``#`` or ``</turn>``, gets a backslash in front, which the parser takes off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_END = " </turn>\n"
_CONTROL = r"(#{3,}|</turn>)"
_START = r"(?<![\\#])###(?!#)"


def escape(text: Column) -> Column:
    """Add a backslash to each control string, whatever precedes it."""
    return F.regexp_replace(text, r"(?<!\\)(\\*+)" + _CONTROL, r"\\$1$2")


def unescape(text: Column) -> Column:
    """Take one backslash off each control string that has any."""
    return F.regexp_replace(text, r"(?<!\\)\\(\\*+)" + _CONTROL, "$1$2")


def _label(role: Column) -> Column:
    """``assistant`` as ``Assistant``; any other spelling percent-encoded."""
    return F.when(role.rlike(r"\A[a-z]+\z"), F.initcap(role)).otherwise(
        F.concat(F.lit("="), F.url_encode(role)))


def _role(label: Column) -> Column:
    return F.when(label.startswith("="), F.url_decode(
        F.substr(label, F.lit(2)))).otherwise(F.lower(label))


def _head(turn: Column) -> Column:
    return F.concat(F.lit("### "), _label(turn["role"]), F.lit(": "))


def _render(turns: Column, write) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(
        _head(t), write(t["text"]), F.lit(_END))), "")


def parse(formatted: Column) -> Column:
    """Turns of a formatted conversation: ``array<struct<role, text>>``.

    A turn without its end mark comes back with a null text.
    """
    pieces = F.split(formatted, _START)
    pieces = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))

    def read(piece: Column) -> Column:
        label = F.substring_index(piece, ": ", 1)
        begin = F.length(label) + 3
        body = F.substr(piece, begin,
                        F.length(piece) - begin + 1 - len(_END))
        # An end mark inside the text would have closed the turn earlier.
        closed = piece.endswith(_END) & ~body.rlike(r"(?<!\\)</turn>")
        return F.struct(
            _role(F.substr(label, F.lit(2))).alias("role"),
            F.when(closed, unescape(body)).alias("text"))

    return F.transform(pieces, read)


def format_conversations(turns: DataFrame, trained_role: str = "assistant"
                         ) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``loss_spans``.

    ``turns`` has ``conv_id, turn, role, text``, one row per turn; other
    columns are ignored.  ``loss_spans`` are the character ranges of
    ``formatted`` that hold the texts of ``trained_role``.  Null texts and
    roles are empty; turns with equal numbers follow each other by role and
    text; repeated rows are repeated turns; rows without a ``conv_id`` form
    one conversation.
    """
    empty = F.lit("")
    talks = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", empty).alias("role"),
        F.coalesce("text", empty).alias("text")))).alias("turns"))
    source = F.transform("turns", lambda t: F.struct(t["role"], t["text"]))
    plain = talks.withColumn("formatted", _render(F.col("turns"), lambda t: t))
    checked = plain.withColumn("same", F.coalesce(
        parse(F.col("formatted")) == source, F.lit(False)))
    written = checked.withColumn("formatted", F.when(
        F.col("same"), F.col("formatted")).otherwise(
        _render(F.col("turns"), escape)))

    def step(state: Column, t: Column) -> Column:
        first = state["at"] + F.length(_head(t))
        last = first + F.length(F.when(F.col("same"), t["text"]).otherwise(
            escape(t["text"])))
        span = F.array(F.struct(first.alias("first"), last.alias("last")))
        return F.struct(
            (last + len(_END)).alias("at"),
            F.when(t["role"] == trained_role, F.concat(state["spans"], span))
            .otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<first: int, last: int>>").alias("spans"))
    return written.select("conv_id", "formatted", F.aggregate(
        "turns", start, step, lambda s: s["spans"]).alias("loss_spans"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what a reader recovers from formatted conversations."""
    turns, learned = F.col("turns"), F.col("learned")
    return formatted.select(
        "conv_id", parse(F.col("formatted")).alias("turns"),
        F.array_join(F.transform("loss_spans", lambda s: unescape(F.substr(
            F.col("formatted"), s["first"] + 1, s["last"] - s["first"]))), "")
        .alias("learned"), F.length("formatted").alias("size")).select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform(turns, lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
        .alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.col("size").cast("long").alias("formatted_chars"))

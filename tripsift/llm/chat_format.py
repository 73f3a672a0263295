"""Chat formatting with Spark expressions only.

A conversation becomes one training string:

    <|im_start|>role
    text<|im_end|>

Adjacent turns of one role are merged into one block, their texts divided by ``<|im_sep|>``.
Inside roles and texts every ``<`` is written ``<\\``, so no text can forge a marker, and the
original turns can be read back exactly. ``loss_spans`` marks the assistant texts to train on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, SEP = "<|im_start|>", "<|im_end|>", "<|im_sep|>"
SPANS = "array<struct<start:int,length:int>>"


def escaped(text: Column) -> Column:
    return F.replace(text, F.lit("<"), F.lit("<\\"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``loss_spans`` (zero-based character ``start``
    and ``length`` of each text to train on).

    Turns are ordered by (turn, role, text), nulls first; repeated rows stay. A null role or text
    counts as empty, and rows without a conversation id form one conversation. Other columns are
    ignored. A conversation is one output string, so it has to fit into one row.
    """
    turn = F.struct(
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def piece(t: Column, i: Column) -> Column:
        # A line feed in a role would end it early, so it is escaped as well.
        role = F.replace(escaped(t["role"]), F.lit("\n"), F.lit("<n"))
        opened = F.concat(F.lit(START), role, F.lit("\n"))
        same_role = F.get("turns", i - 1)["role"] == t["role"]
        return F.struct(
            F.when(i == 0, opened).when(same_role, F.lit(SEP)).otherwise(F.concat(F.lit(f"{END}\n"), opened)).alias("head"),
            escaped(t["text"]).alias("text"),
            (t["role"] == trained_role).alias("trained"),
        )

    def add_span(done: Column, p: Column) -> Column:
        start = done["end"] + F.length(p["head"])
        length = F.length(p["text"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct(
            (start + length).alias("end"),
            F.when(p["trained"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    nothing = F.struct(F.lit(0).alias("end"), F.array().cast(SPANS).alias("spans"))
    pieces = ordered.select("conv_id", F.transform("turns", piece).alias("pieces"))
    return pieces.select(
        "conv_id",
        F.concat(
            F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["text"])), ""), F.lit(f"{END}\n")
        ).alias("formatted"),
        F.aggregate("pieces", nothing, add_span)["spans"].alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""

    def turns_of(block: Column) -> Column:
        body = F.substring_index(block, END, 1)
        head = F.substring_index(body, "\n", 1)
        role = unescaped(F.replace(head, F.lit("<n"), F.lit("\n")))
        texts = F.split(F.substring(body, F.length(head) + 2, F.length(body)), r"<\|im_sep\|>")
        return F.transform(texts, lambda x: F.struct(role.alias("role"), unescaped(x).alias("text")))

    # What stands before the first marker is empty.
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)
    return F.flatten(F.transform(blocks, turns_of))


def trained_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, in order and with nothing between."""
    return F.array_join(
        F.transform(spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"]))), ""
    )

"""Flatten conversations with typed content parts into one training string each.

A message's content is an array of parts of kind ``text``, ``image``, ``audio`` or
``document``.  Parts are visited in order: text is escaped and written out, every
attachment becomes a placeholder, and its reference, its position and the tokens
it will expand to are recorded beside the string.

    <|im_start|>role
    text<|image|>more text<|im_end|>

Inside texts and roles every ``<|`` is written ``<||``, so no text can open a
control string, and reading back restores the text exactly.  The loss mask is a
list of (start, length) code-point spans that cover what assistants wrote.

Everything is built from DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
CONTROL, ESCAPED = "<|", "<||"
ROLE_LINE_END = "<|line_end|>"
TRAINED_ROLE = "assistant"

#: Tokens an attachment expands to: a fixed number, plus a number per unit of its size.
EXPANSION = {"image": (64, 0.0), "audio": (0, 25.0), "document": (0, 1.0)}

PART = "struct<kind:string,text:string,reference:string,size:double>"


def escape(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit(CONTROL), F.lit(ESCAPED))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit(ESCAPED), F.lit(CONTROL))


def escape_role(role: Column) -> Column:
    """A role ends at the line end, so line ends inside it become a control string."""
    return F.replace(escape(role), F.lit("\n"), F.lit(ROLE_LINE_END))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit(ROLE_LINE_END), F.lit("\n")))


def text_part(text: Column) -> Column:
    """Content that holds one text part; a null text is an empty one."""
    return F.array(
        F.struct(
            F.lit("text").alias("kind"),
            F.coalesce(text, F.lit("")).alias("text"),
            F.lit(None).cast("string").alias("reference"),
            F.lit(None).cast("double").alias("size"),
        )
    )


def visit_part(part: Column) -> Column:
    """What one part writes: its string, and for an attachment its expanded tokens.

    A part of unknown or null kind is read as text, an attachment without a size
    as one of size zero.
    """
    written, tokens = escape(part["text"]), F.lit(0).cast("long")
    for kind, (fixed, per_unit) in EXPANSION.items():
        written = F.when(part["kind"] == kind, F.lit(f"<|{kind}|>")).otherwise(written)
        expanded = F.ceil(fixed + per_unit * F.greatest(F.coalesce(part["size"], F.lit(0.0)), F.lit(0.0)))
        tokens = F.when(part["kind"] == kind, expanded.cast("long")).otherwise(tokens)
    return F.struct(
        written.alias("written"),
        F.coalesce(part["kind"].isin(*EXPANSION), F.lit(False)).alias("attached"),
        part["kind"].alias("kind"),
        part["reference"].alias("reference"),
        tokens.alias("tokens"),
    )


def join_texts(content: Column) -> Column:
    """Neighbouring text parts as one, so that no two of them make up a control string."""

    def attached(part: Column) -> Column:
        return F.coalesce(part["kind"].isin(*EXPANSION), F.lit(False))

    def add(parts: Column, part: Column) -> Column:
        last = F.try_element_at(parts, F.lit(-1))
        both = F.concat(F.coalesce(last["text"], F.lit("")), F.coalesce(part["text"], F.lit("")))
        joined = F.concat(F.slice(parts, 1, F.size(parts) - 1), F.array(last.withField("text", both)))
        apart = (F.size(parts) == 0) | attached(part) | attached(last)
        return F.when(apart, F.concat(parts, F.array(part))).otherwise(joined).cast(f"array<{PART}>")

    parts = content.cast(f"array<{PART}>")
    return F.when(F.size(parts) < 2, parts).otherwise(F.aggregate(parts, F.array().cast(f"array<{PART}>"), add))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per ``conv_id``: the formatted string, loss spans and attachments.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``content`` (an array of
    parts); other columns are ignored.  Messages go by turn, those without a turn
    first, and equal turns by role and content, so repeated rows stand side by
    side and all stay.  Null roles, contents and texts are empty.  Messages without a
    ``conv_id`` form one conversation of their own.  An empty table gives no rows.
    """
    visited = messages.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce(F.transform(join_texts(F.col("content")), visit_part), F.array()).alias("parts"),
    ).select(
        "conv_id",
        "turn",
        "role",
        F.array_join(F.transform("parts", lambda p: p["written"]), "").alias("body"),
        F.transform(
            F.filter("parts", lambda p: p["attached"]),
            lambda p: F.struct(p["kind"], p["reference"], p["tokens"]),
        ).alias("attachments"),
    )
    head = F.concat(F.lit(START), escape_role(F.col("role")), F.lit("\n"))
    turns = visited.select(
        "conv_id",
        F.struct(
            "turn",
            "role",
            "body",
            "attachments",
            F.length(head).alias("before"),
            (F.length(head) + F.length("body") + len(END) + 1).alias("length"),
        ).alias("t"),
    )
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    placed = F.aggregate(
        "turns",
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans")),
        lambda acc, t: F.struct(
            (acc["at"] + t["length"]).alias("at"),
            F.when(
                t["role"] == TRAINED_ROLE,
                F.concat(
                    acc["spans"],
                    F.array(
                        F.struct(
                            (acc["at"] + t["before"]).alias("start"), F.length(t["body"]).cast("long").alias("length")
                        )
                    ),
                ),
            )
            .otherwise(acc["spans"])
            .alias("spans"),
        ),
        lambda acc: acc["spans"],
    )
    written = F.transform(
        "turns", lambda t: F.concat(F.lit(START), escape_role(t["role"]), F.lit("\n"), t["body"], F.lit(END + "\n"))
    )
    return gathered.select(
        "conv_id",
        F.array_join(written, "").alias("formatted"),
        placed.alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"),
    ).withColumn(
        "attachment_tokens",
        F.aggregate("attachments", F.lit(0).cast("long"), lambda total, a: total + a["tokens"]),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string: an array of (role, text), unescaped.

    Placeholders of attachments stay in the text as they are.
    """
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    turns = F.slice(pieces, F.lit(1), F.size(pieces) - 1)
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape_role(F.substring_index(F.substr(t, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
            unescape(F.substr(t, F.locate("\n", t) + 1)).alias("text"),
        ),
    )


def read_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))),
        "",
    )


def round_trip_digest(formatted: DataFrame) -> DataFrame:
    """Digests of what :func:`format_conversations` wrote, read back from its output."""
    turns = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.select(
        "conv_id",
        "formatted",
        "attachment_tokens",
        read_turns(F.col("formatted")).alias("_turns"),
        read_trained_text(F.col("formatted"), F.col("loss_spans")).alias("_trained"),
    ).select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("_trained").cast("long").alias("loss_chars"),
        F.sha2("_trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "attachment_tokens",
    )

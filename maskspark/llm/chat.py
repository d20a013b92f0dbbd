"""Chat formatting with Spark expressions only.

The turns of a conversation are collected as structs and sorted; neighbouring
turns of one role share a block, and all blocks are joined into one text:

    <|im_start|>role
    text<|im_sep|>text<|im_end|>

Control strings inside texts are escaped by a backslash after their ``<``, one
more for each that is there already, so the formatted text can be read back
exactly.  The loss mask lists the parts that were written by the assistant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskspark.llm.spans import sums_before
from maskspark.llm.text import hex_sha256

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
LEARNT_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _role_line(role: Column) -> Column:
    """The role on one line: its backslashes are doubled and its line ends written as ``\\n``."""
    return F.replace(F.replace(escaped(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _role_of(line: Column) -> Column:
    pieces = F.transform(F.split(line, r"\\\\", -1), lambda p: F.replace(p, F.lit("\\n"), F.lit("\n")))
    return unescaped(F.array_join(pieces, "\\"))


def formatted_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                            text: str = "text") -> DataFrame:
    """One row per conversation: its id, the formatted text and ``loss_spans``.

    Spans are in code points, ends exclusive, one for each text of the assistant.
    Null roles and texts count as empty.  Rows with the same turn number are
    ordered by role and text, rows without one come first, and repeated rows are
    turns of their own.
    """
    turns = (rows.select(F.col(conversation).alias("conversation"), F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text")).alias("t"))
        .groupBy("conversation").agg(F.sort_array(F.collect_list("t")).alias("turns")))
    # What stands before each text: a separator within a block, else the end of the last block and a new role.
    before = F.transform("turns", lambda t, n: F.when(n == 0, F.concat(F.lit(START), _role_line(t["role"]), F.lit("\n")))
                         .when(t["role"] == F.get("turns", n - 1)["role"], F.lit(SEPARATOR))
                         .otherwise(F.concat(F.lit(END + START), _role_line(t["role"]), F.lit("\n"))))
    pieces = turns.select("conversation", F.zip_with("turns", before, lambda t, b: F.struct(
        b.alias("before"), escaped(t["text"]).alias("text"), (t["role"] == LEARNT_ROLE).alias("learnt"))).alias("pieces"))
    lengths = F.transform("pieces", lambda p: F.length(p["before"]) + F.length(p["text"]))
    placed = F.zip_with("pieces", sums_before(lengths), lambda p, at: F.struct(
        (at + F.length(p["before"])).alias("start"), (at + F.length(p["before"]) + F.length(p["text"])).alias("end"),
        p["learnt"].alias("learnt")))
    return pieces.select(
        F.col("conversation").alias(conversation),
        F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"])), ""), F.lit(END)).alias("formatted"),
        F.transform(F.filter(placed, lambda p: p["learnt"]), lambda p: F.struct(p["start"], p["end"])).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text in order, as structs of role and text."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda b: b != "")
    body = lambda b: F.substring(b, F.lit(len(START) + 1), F.length(b))
    return F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(F.regexp_replace(body(b), r"\A[^\n]*+\n", ""), r"<\|im_sep\|>", -1),
        lambda t: F.struct(_role_of(F.substring_index(body(b), "\n", 1)).alias("role"), unescaped(t).alias("text")))))


def learnt_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined without anything between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(
        F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def format_digests(rows: DataFrame) -> DataFrame:
    """Digests of each conversation as read back from its formatted text, to compare runs by."""
    read = formatted_conversations(rows).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        learnt_text(F.col("formatted"), F.col("loss_spans")).alias("learnt"))
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        hex_sha256(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""))
        .alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"), hex_sha256(F.col("learnt")).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))

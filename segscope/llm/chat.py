"""Conversations as training text, with the parts that a model learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
LEARNED_ROLE = "assistant"
#: Openings of control strings, in this template and in others that tokenizers know: <|...|>, <s>, </s>, [INST], [/INST].
CONTROL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Break up control strings with a backslash; one more where there are some already."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def _piece(text: Column, loss: Column | bool = False) -> Column:
    return F.struct(text.alias("text"), (loss if isinstance(loss, Column) else F.lit(loss)).alias("loss"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, formatted, segments)``: one text per conversation.

    Rows are sorted by ``turn``, ties by role and text.  Neighbouring turns of
    one role form a block: the start mark and the role, each text behind a
    message mark, and the end mark.  ``segments`` cuts ``formatted`` into
    pieces with ``loss`` true for the assistant's texts.  Null texts and roles
    count as empty, repeated rows as further turns, rows of a null ``conv_id``
    as one conversation; other columns are ignored.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    n = F.size("turns")
    begins = F.filter(
        F.sequence(F.lit(0), n - 1), lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"])
    )
    blocks = F.transform("begins", lambda b, k: F.slice("turns", b + 1, F.coalesce(F.get("begins", k + 1), n) - b))

    def pieces(block):
        role = block[0]["role"]
        texts = F.transform(block, lambda t: F.array(_piece(F.lit(MESSAGE)), _piece(escape(t["text"]), role == LEARNED_ROLE)))
        return F.concat(F.array(_piece(F.concat(F.lit(START), escape(role)))), F.flatten(texts), F.array(_piece(F.lit(END))))

    merged = sorted_turns.withColumn("begins", begins).select("conv_id", blocks.alias("blocks"))
    cut = merged.select("conv_id", F.flatten(F.transform("blocks", pieces)).alias("segments"))
    return cut.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def parse_formatted(formatted: Column) -> Column:
    """The turns ``(role, text)`` that a formatted text was made of."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>", -1), lambda b: b != "")
    parts = F.transform(blocks, lambda b: F.split(F.substring(b, len(START) + 1, 2**31 - 1), r"<\|message\|>", -1))
    return F.flatten(
        F.transform(
            parts,
            lambda p: F.transform(
                F.slice(p, 2, F.size(p) - 1), lambda t: F.struct(unescape(p[0]).alias("role"), unescape(t).alias("text"))
            ),
        )
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Sizes and checksums of formatted conversations, read back from the formatted texts and their loss segments."""
    done = format_conversations(turns).withColumn("turns", parse_formatted(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return done.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )

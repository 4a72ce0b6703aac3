"""Chat formatting: turns become one training text per conversation.

Each block of one role reads ``<|turn|>role<|text|>text<|end|>``; adjacent
turns of the same role share a block and are kept apart by ``<|next|>``.
Control strings inside roles and texts get a backslash after their first
character, which :func:`unescape` removes again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
TRAINED_ROLE = "assistant"
# What follows "<" or "[" in a control string: any "<|...|>", "<s>", "</s>", "[INST]" and "[/INST]".
CONTROL_REST = r"\||/?s>|/?INST\]"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*)({CONTROL_REST})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*)\\({CONTROL_REST})", "$1$2")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, segments and formatted.

    ``segments`` are the pieces of the text in order, each flagged whether the
    model is trained on it; ``formatted`` joins them.  Turns are sorted by turn
    number; rows that share one are sorted by role and text, and repeated rows
    stay.  A NULL role or text counts as empty, and NULL is a conversation id.
    """
    row = F.struct("turn", escape(F.coalesce("role", F.lit(""))).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    roles = sorted_turns.withColumn("roles", F.col("turns.role")).withColumn("last", F.size("turns") - 1)

    def pieces(turn: Column, at: Column) -> Column:
        follows = (at > 0) & (F.get("roles", at - 1) == turn["role"])
        closes = (at == F.col("last")) | (F.get("roles", at + 1) != turn["role"])
        opening = F.when(follows, F.lit(NEXT)).otherwise(F.concat(F.lit(TURN), turn["role"], F.lit(TEXT)))

        def segment(text: Column, trained: Column) -> Column:
            return F.struct(text.alias("text"), trained.alias("trained"))

        return F.array(
            segment(opening, F.lit(False)),
            segment(turn["text"], turn["role"] == TRAINED_ROLE),
            segment(F.when(closes, F.lit(END)).otherwise(F.lit("")), F.lit(False)),
        )

    segments = roles.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))
    return segments.withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text), unescaped."""
    blocks = F.slice(F.split(formatted, r"<\|turn\|>"), F.lit(2), F.size(F.split(formatted, r"<\|turn\|>")))

    def block_turns(block: Column) -> Column:
        role = F.substring_index(block, TEXT, 1)
        texts = F.substring_index(F.substring_index(block, TEXT, -1), END, 1)
        return F.transform(F.split(texts, r"<\|next\|>"), lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, block_turns))


def trained_text(segments: Column) -> Column:
    """All text that the model is trained on, unescaped, with nothing between the turns."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Counts and digests of the turns and the trained text, read back from formatted conversations."""
    turns = formatted.withColumns({"turns": read_turns(F.col("formatted")), "trained": trained_text(F.col("segments"))})
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

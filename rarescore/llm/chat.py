"""Formatting conversations as training text with a loss mask, in Spark expressions only.

A formatted conversation reads::

    <|turn|>user<|text|>Hello<|end|>
    <|turn|>assistant<|text|>Hi.<|text|>How can I help?<|end|>

Adjacent turns of one role share a block, each with its own text mark, so every
turn can be told from its neighbours again.  All marks begin with ``<|``.  Inside
roles and texts a backslash is doubled and ``<|`` is written ``<\\|``; no role or
text can therefore pass for a mark, and everything can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
SPANS = "array<struct<start: int, length: int>>"


def escaped(text: Column) -> Column:
    """``text`` without anything that could pass for a mark; null becomes empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def _blocks(turns: Column) -> Column:
    """Sorted turns as blocks of adjacent turns with one role: ``array<struct<role, texts>>``."""
    role = lambda at: F.get(turns, at)["role"]
    heads = F.filter(F.sequence(F.lit(0), F.size(turns) - 1), lambda at: (at == 0) | (role(at) != role(at - 1)))
    ends = F.concat(F.slice(heads, 2, F.size(turns)), F.array(F.size(turns)))
    return F.zip_with(
        heads,
        ends,
        lambda head, end: F.struct(
            role(head).alias("role"),
            F.transform(F.slice(turns, head + 1, end - head), lambda turn: turn["text"]).alias("texts"),
        ),
    )


def _opening(block: Column) -> Column:
    return F.concat(F.lit(TURN), block["role"], F.lit(TEXT))


def _written(block: Column) -> Column:
    return F.concat(_opening(block), F.array_join(block["texts"], TEXT), F.lit(END))


def _loss_spans(blocks: Column, role: str) -> Column:
    """Where the texts of ``role`` stand in the formatted conversation."""

    def past_text(state: Column, text: Column) -> Column:
        span = F.struct(state["at"].alias("start"), F.length(text).alias("length"))
        return F.struct(
            (state["at"] + F.length(text) + len(TEXT)).alias("at"), F.concat(state["spans"], F.array(span)).alias("spans")
        )

    def past_block(state: Column, block: Column) -> Column:
        inside = F.struct((state["at"] + F.length(_opening(block))).alias("at"), state["spans"].alias("spans"))
        spans = F.aggregate(block["texts"], inside, past_text, lambda end: end["spans"])
        after = (state["at"] + F.length(_written(block))).alias("at")
        return F.struct(after, F.when(block["role"] == escaped(F.lit(role)), spans).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(blocks, start, past_block, lambda end: end["spans"])


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """``(conv_id, formatted, loss_spans)`` of a table with ``conv_id``, ``turn``, ``role`` and ``text``.

    ``loss_spans`` gives start (from 0) and length, in characters, of every text
    that a model should learn to write: those of ``loss_role``, without any mark.
    Turns follow their number, those without one first; turns with one number
    follow role and text, and repeated rows are turns of their own.  A null role
    or text is written as an empty one.  Rows without ``conv_id`` form one
    conversation.  Other columns are ignored.  A conversation is one string, so
    it has to fit in one.
    """
    turn = F.struct("turn", escaped(F.col("role")).alias("role"), escaped(F.col("text")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    blocks = sorted_turns.select("conv_id", _blocks(F.col("turns")).alias("blocks"))
    return blocks.select(
        "conv_id",
        F.array_join(F.transform("blocks", _written), "").alias("formatted"),
        _loss_spans(F.col("blocks"), loss_role).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: ``array<struct<role, text>>``, as they were before escaping."""
    # Nothing stands ahead of the first mark, so the first piece of each split holds no text.
    pieces = lambda block: F.split(F.substring_index(block, END, 1), r"<\|text\|>")
    blocks = F.transform(F.split(formatted, r"<\|turn\|>"), pieces)
    turns = F.transform(
        blocks,
        lambda parts: F.transform(
            F.slice(parts, 2, F.size(parts)),
            lambda text: F.struct(unescaped(parts[0]).alias("role"), unescaped(text).alias("text")),
        ),
    )
    return F.flatten(turns)


def read_loss_texts(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, as they were before escaping."""
    return F.transform(spans, lambda span: unescaped(F.substring(formatted, span["start"] + 1, span["length"])))


def conversation_report(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``, read back from the formatted texts."""
    read = format_conversations(turns).select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_loss_texts(F.col("formatted"), F.col("loss_spans")), "").alias("learned"),
    )
    line = lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        sha(F.array_join(F.transform("turns", line), "")).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        sha(F.col("learned")).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )

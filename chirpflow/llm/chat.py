"""Format conversations for training, with a loss mask, in Spark expressions only.

The turns of a conversation are collected and sorted, adjacent turns of one
role become one block, and the blocks are joined:

    <|im_start|>role
    text<|im_sep|>text<|im_end|>

Control strings start with ``<|``.  Where a text holds ``<``, backslashes and
``|`` in a row, it gets one more backslash there, so no text can pass for a
control string, and taking one away restores it.

A formatted conversation is a list of segments with a flag each: those under
the loss are the assistant's texts, without marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.storage import written

START, BETWEEN, END, LINE_BREAK = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n", "<|nl|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """The text without control strings."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def restored(text: Column) -> Column:
    """The text as it was before it was escaped."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _block_segments(block: Column) -> Column:
    """Segments of one block: its head, every text after the first with a mark before it, and its end."""
    mark = lambda text: _segment(text, F.lit(False))
    head = F.concat(F.lit(START), F.replace(escaped(block["role"]), F.lit("\n"), F.lit(LINE_BREAK)), F.lit("\n"))
    texts = F.transform(
        block["texts"],
        lambda text, i: F.array(
            mark(F.when(i == 0, head).otherwise(F.lit(BETWEEN))), _segment(escaped(text), block["role"] == LEARNED_ROLE)
        ),
    )
    return F.concat(F.flatten(texts), F.array(mark(F.lit(END))))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id and its segments (text, loss).

    Takes ``conv_id, turn, role, text``; other columns are ignored.  Turns are
    ordered by turn (null first), then role and text.  A null role or text is
    taken as empty; repeated rows are turns of their own; rows without a
    conv_id form one conversation.  A conversation is one row of the result,
    so its turns come together in one task.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    return (
        conversations.select("conv_id", F.struct("turn", empty("role"), empty("text")).alias("row"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("row")).alias("turns"))
        .withColumn(
            "starts",
            F.filter(
                F.sequence(F.lit(0), F.size("turns") - 1),
                lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]),
            ),
        )
        .withColumn(
            "blocks",
            F.transform(
                "starts",
                lambda start, i: F.struct(
                    F.get("turns", start)["role"].alias("role"),
                    F.slice("turns", start + 1, F.coalesce(F.get("starts", i + 1), F.size("turns")) - start)["text"].alias("texts"),
                ),
            ),
        )
        .select("conv_id", F.flatten(F.transform("blocks", _block_segments)).alias("segments"))
    )


def formatted_text(segments: str | Column = "segments") -> Column:
    """The whole formatted conversation."""
    segments = F.col(segments) if isinstance(segments, str) else segments
    return F.array_join(segments["text"], "")


def loss_text(segments: str | Column = "segments") -> Column:
    """All text under the loss, as the assistant said it."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: restored(s["text"])), "")


def parsed_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    blocks = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)

    def turns(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = restored(F.replace(head, F.lit(LINE_BREAK), F.lit("\n")))
        body = F.substring(block, F.length(head) + 2, F.length(block) - F.length(head) - 1 - len(END))
        return F.transform(F.split(body, r"<\|im_sep\|>"), lambda text: F.struct(role.alias("role"), restored(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format and store all conversations, and describe what the stored rows say.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line
    break for each turn), loss_chars, loss_sha256 and formatted_chars.
    """
    stored = written(format_conversations(conversations), "formatted-conversations")
    read = stored.select("conv_id", formatted_text().alias("formatted"), loss_text().alias("loss")).withColumn(
        "turns", parsed_turns(F.col("formatted"))
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

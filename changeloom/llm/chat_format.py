"""Chat formatting: conversation logs folded to final messages and rendered for training.

A log holds events. ``message`` opens a turn with its text, ``delta`` appends
streamed text, ``edit`` replaces the text, and ``regenerate`` discards it so
that later deltas build it anew. Events apply to the message opened last on the
same conversation and turn.

Rendered turns look like ``<|im_start|>role<|im_sep|>text<|im_end|>``. Control
strings of this and of other common templates get a backslash after their first
character wherever they occur in a role or text, and backslashes are doubled,
so no text can open or close a turn and everything can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: What follows the first character of the control strings of public chat templates.
CONTROL = (r"<(?=\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|s>|/s>|<SYS>>|</SYS>>)"
           r"|\[(?=INST\]|/INST\])")


def escape(text: Column) -> Column:
    """Break every control string in a text, reversibly."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), CONTROL, r"$0\\")


def unescape(text: Column) -> Column:
    """The text before ``escape``."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def fold_events(log: DataFrame) -> DataFrame:
    """Final messages of an event log: conv_id, turn, role, text, one row for each message.

    ``log`` has conv_id, turn, seq, kind, role, text. Null texts count as
    empty. Events before a turn's first ``message`` event form a message of
    their own. Events with equal turn and seq are taken by kind (``message``
    first), role and text.
    """
    opens = F.col("kind") == "message"
    within = Window.partitionBy("conv_id", "turn").orderBy("seq", ~opens, "role", "text")
    placed = (
        log.withColumn("text", F.coalesce("text", F.lit("")))
        .withColumn("message", F.sum(opens.cast("int")).over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("place", F.row_number().over(within))
    )
    resets = F.when(F.col("kind") != "delta", F.col("place"))
    folded = placed.groupBy("conv_id", "turn", "message").agg(
        F.max(resets).alias("from"),
        F.min_by("role", "place").alias("role"),
        F.sort_array(F.collect_list(F.struct("place", "kind", "text"))).alias("events"),
    )
    live = F.filter("events", lambda e: (e.place >= F.coalesce("from", F.lit(0))) & (e.kind != "regenerate"))
    return folded.select("conv_id", "turn", "message", "role",
                         F.array_join(F.transform(live, lambda e: e.text), "").alias("text"))


def render(messages: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id and its formatted segments, in order.

    A segment is (text, loss). The formatted text is the segments' texts one
    after the other; ``loss`` marks those to learn from, the texts of role
    ``learn``. Null roles count as empty.
    """
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", "message", F.coalesce("role", F.lit("")).alias("role"), "text"))).alias("turns"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(START), escape(turn.role), F.lit(SEP))
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(part(head, F.lit(False)), part(escape(turn.text), turn.role == learn),
                       part(F.lit(END), F.lit(False)))

    return turns.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and loss text parsed from formatted conversations.

    Gives conv_id, n_turns, turns_sha256 (over role, newline, text, newline),
    loss_chars, loss_sha256 (over the text under the loss mask) and
    formatted_chars.
    """
    joined = formatted.select(
        "conv_id",
        F.array_join(F.transform("segments", lambda s: s.text), "").alias("whole"),
        unescape(F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: s.text), "")).alias("loss"),
    )
    pieces = F.filter(F.split("whole", r"<\|im_end\|>"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        role = F.substring_index(F.substring_index(piece, SEP, 1), START, -1)
        return F.concat(unescape(role), F.lit("\n"), unescape(F.substring_index(piece, SEP, -1)), F.lit("\n"))

    return joined.select(
        "conv_id",
        F.size(pieces).cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform(pieces, turn), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("whole").cast("long").alias("formatted_chars"),
    )

"""Chat transcripts rebuilt from an event log and rendered for training.

The log holds what happened to each message: text that was streamed to it
(``delta``), a new wording (``edit``), or a fresh start (``regenerate``).
Everything runs as DataFrame functions inside the JVM.

Rendered turns look like ``<|start|>role<|says|>text<|end|>``. Inside roles and
texts, every ``<``, ``[`` and backslash is followed by a backslash. No marker of
this or another template can then arise from what people wrote, and removing
those backslashes gives back the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SAYS, END = "<|start|>", "<|says|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])\\", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold the log into one row per message: ``conv_id``, ``turn``, ``message``,
    ``role`` and ``text``.

    ``events`` has ``conv_id``, ``turn``, ``message`` (tells messages of one turn
    apart), ``seq``, ``kind``, ``role`` and ``text``. In order of ``seq``, a
    ``delta`` appends its text; ``edit`` and ``regenerate`` drop what the
    message said so far and start anew with theirs. Null texts add nothing;
    the role is the last one named, or empty.
    """
    told = F.sort_array(F.collect_list(F.struct("seq", "kind", "text", "role")))
    folded = events.groupBy("conv_id", "turn", "message").agg(told.alias("told"))
    fresh = F.transform("told", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i + 1).otherwise(1))
    live = F.slice("told", F.array_max(fresh), F.size("told"))
    role = F.get(F.reverse(F.filter(F.transform("told", lambda e: e["role"]), lambda r: r.isNotNull())), F.lit(0))
    return folded.select(
        "conv_id",
        "turn",
        "message",
        F.coalesce(role, F.lit("")).alias("role"),
        F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"),
    )


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``pieces``, which joined together
    are the formatted conversation.

    Each piece has ``text`` and ``learned``: whether it counts in the training
    loss, as the assistant's words do. Messages follow by turn (null last),
    then role, text and message.
    """
    said = F.sort_array(F.collect_list(F.struct(F.col("turn").isNull().alias("untold"), "turn", "role", "text", "message")))

    def piece(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    pieces = F.transform(
        "said",
        lambda m: F.array(
            piece(F.concat(F.lit(START), escape(m["role"]), F.lit(SAYS)), F.lit(False)),
            piece(escape(m["text"]), m["role"] == LEARNED_ROLE),
            piece(F.lit(END), F.lit(False)),
        ),
    )
    return messages.groupBy("conv_id").agg(said.alias("said")).select("conv_id", F.flatten(pieces).alias("pieces"))


def formatted(pieces: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def learned(pieces: Column) -> Column:
    """What the training loss covers, as it was written."""
    return unescape(F.array_join(F.transform(F.filter(pieces, lambda p: p["learned"]), lambda p: p["text"]), ""))


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    parts = F.split(text, r"<\|start\|>")
    turns = F.slice(parts, F.lit(2), F.size(parts))

    def turn(t: Column) -> Column:
        parts = F.split(F.substring_index(t, END, 1), r"<\|says\|>")
        return F.struct(unescape(F.get(parts, F.lit(0))).alias("role"), unescape(F.get(parts, F.lit(1))).alias("text"))

    return F.transform(turns, turn)


def digests(rendered: DataFrame) -> DataFrame:
    """Sizes and digests per conversation, read back from the rendered output."""
    text, loss = formatted(F.col("pieces")), learned(F.col("pieces"))
    turns = rendered.select("conv_id", text.alias("text"), loss.alias("loss")).withColumn("turns", read_turns(F.col("text")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )

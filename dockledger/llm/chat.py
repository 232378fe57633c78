"""Chat formatting that can be read back exactly.

A conversation becomes one string in which each turn is

    <|im_start|>ROLE
    TEXT<|im_end|>

A grammar without choices reads such a string back.  Every conversation is rendered plainly first
and parsed; if the turns differ from the source, its texts are escaped and it is rendered anew.
So no text holds ``<|``, with which all control strings of chat models begin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``; one that has backslashes there already gets one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """Roles end at the first line feed, so line feeds, ``<`` and the escape sign itself are written as codes."""
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<"), F.lit("%3C"))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def render(turns: Column, escaped: bool) -> Column:
    """Segments (text, loss) whose texts, joined, are the formatted conversation."""
    def segments(t: Column) -> Column:
        text, role = (escape(t["text"]), escape_role(t["role"])) if escaped else (t["text"], t["role"])
        plain = F.lit(False)
        return F.array(F.struct(F.concat(F.lit(START), role, F.lit("\n")).alias("text"), plain.alias("loss")),
                       F.struct(text.alias("text"), (t["role"] == TRAINED_ROLE).alias("loss")),
                       F.struct(F.lit(END).alias("text"), plain.alias("loss")))

    return F.flatten(F.transform(turns, segments))


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, unescaped.  A turn ends at the first ``<|`` after its start."""
    def turn(part: Column) -> Column:
        body = F.substring_index(part, "<|", 1)
        role = F.substring_index(body, "\n", 1)
        text = F.substr(body, F.char_length(role) + 2)
        return F.struct(unescape_role(role).alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def joined(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, segments, escaped.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by turn, then role and text, nulls
    first; null roles and texts count as empty, and repeated rows are turns of their own.  ``segments``
    cuts ``formatted`` into pieces and marks those to learn from: the assistants' texts.
    ``escaped`` tells whether the texts had to be escaped.  Other columns are left out.  A
    conversation is one value in the result, so it is put together in one task.
    """
    empty = F.lit("")
    ordered = F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))))
    source = turns.groupBy("conv_id").agg(ordered.alias("rows")).select(
        "conv_id", F.transform("rows", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    plain = source.withColumn("plain", render(F.col("turns"), escaped=False))
    checked = plain.withColumn("escaped", parse(joined(F.col("plain"))) != F.col("turns"))
    return checked.select(
        "conv_id", "escaped", F.when(F.col("escaped"), render(F.col("turns"), escaped=True)).otherwise(F.col("plain")).alias("segments"),
    ).select("conv_id", joined(F.col("segments")).alias("formatted"), "segments", "escaped")


def loss_text(segments: Column) -> Column:
    """The unescaped text under the loss mask."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, one row each.

    conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed per turn), loss_chars and
    loss_sha256 (of the text under the loss mask), formatted_chars.
    """
    read = formatted.select("*", parse(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))

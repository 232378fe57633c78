"""Rearranging documents so that a model learns to fill a gap in the middle of a text.

A text is cut at two random places between words or single signs, and its middle is moved to the end,
behind marks that say which part is which.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PIECE = 1 << 20  # code points looked at together


def unit_widths(text: str) -> np.ndarray:
    """Code points of each unit of ``text``; a unit is a run of the letters A-Z and a-z, or any other code point."""
    found, in_word = [np.zeros(0, np.int64)], False
    for at in range(0, len(text), PIECE):
        codes = np.frombuffer(text[at:at + PIECE].encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = (codes | 32) - np.uint32(97) < 26
        starts = np.flatnonzero(~(letter & np.concatenate([[in_word], letter[:-1]])))
        if not len(starts) or starts[0]:  # a word goes on from the piece before
            found[-1][-1] += starts[0] if len(starts) else len(codes)
        if len(starts):
            found.append(np.diff(starts, append=len(codes)))
        in_word = bool(letter[-1])
    return np.concatenate(found)


class SkipList:
    """The units of a text with express lanes, whose links skip 16, 256, ... units.

    Each link carries its width in units and in code points.  A search adds up the widths of the links it
    follows and changes to the next slower lane where a link would lead too far.
    """

    SKIP = 16

    def __init__(self, widths: np.ndarray) -> None:
        self.lanes = [(np.ones(len(widths), np.int8), widths)]
        while len(self.lanes[-1][1]) > self.SKIP:
            heads = np.arange(0, len(self.lanes[-1][1]), self.SKIP)
            self.lanes.append(tuple(np.add.reduceat(lane, heads, dtype=np.int64) for lane in self.lanes[-1]))

    def code_points_before(self, rank: int) -> int:
        """Code points of the first ``rank`` units."""
        at = units = points = 0
        for unit_width, point_width in reversed(self.lanes):
            at *= self.SKIP
            while at < len(unit_width) and units + int(unit_width[at]) <= rank:
                units += int(unit_width[at])
                points += int(point_width[at])
                at += 1
        return points


@F.pandas_udf(StructType([StructField(name, LongType()) for name in ("n_units", "first", "second")]))
def _cuts(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
    """The number of units, and the code points before the earlier and the later cut."""
    for texts, *draws in batches:
        rows = []
        for text, *drawn in zip(texts, *draws):
            units = SkipList(unit_widths(text))
            n = len(units.lanes[0][1])
            rows.append((n, *(units.code_points_before(rank) for rank in sorted(d % (n + 1) for d in drawn))))
        yield pd.DataFrame(rows, columns=["n_units", "first", "second"])


def move_middles(docs: DataFrame, plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``rearranged``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``.  Texts stay plain
    if they are empty or hold one of the marks, and so do ``plain_percent`` of the others; they have null lengths.
    All choices follow from ``doc_id`` and ``seed``, so a repeated run or row gives the same.  A null text counts
    as empty and a null id as an id of its own.  Columns of the added names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]
    plain = (text == "") | (draw[2] % 100 >= 100 - plain_percent)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain |= F.contains(text, F.lit(mark))
    form = F.when(plain, "plain").when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    added = ["n_units", "form", "prefix_chars", "middle_chars", "rearranged"]
    cut = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]).alias("doc"), text.alias("text"),
                      form.alias("form"), _cuts(text, draw[0], draw[1]).alias("cuts"))
    first, second = F.col("cuts.first").cast("int"), F.col("cuts.second").cast("int")
    prefix, middle = F.substring("text", F.lit(1), first), F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.length("text"))
    moved = F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
    moved = moved.when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    is_cut = F.col("form") != "plain"
    return cut.select("doc.*", F.col("cuts.n_units").alias("n_units"), "form",
                      F.when(is_cut, F.col("cuts.first")).alias("prefix_chars"),
                      F.when(is_cut, F.col("cuts.second") - F.col("cuts.first")).alias("middle_chars"),
                      moved.otherwise(F.col("text")).alias("rearranged"))


def original_text(rearranged: Column, form: Column) -> Column:
    """The text that :func:`move_middles` was given."""
    part = [F.get(F.split(rearranged, "<[PSM]>"), F.lit(i)) for i in range(4)]
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(rearranged)

"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.config import saved, small

# The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITE_SPACE_CLASS = r"[\x20\x09-\x0D]"


def word_count(text: Column) -> Column:
    """Number of runs of non-white-space characters; 0 for null and blank text."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    words = F.size(F.split(trimmed, f"{WHITE_SPACE_CLASS}+"))
    return F.when(F.length(trimmed) > 0, words).otherwise(0).cast("long")


def without_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``documents`` without the rows whose doc_id is in the only column of ``ids``, null included."""
    name = f"_id_of_{'_'.join(documents.columns)}"  # longer than any column, so new
    dropped = small(saved(ids.toDF(name).distinct(), "dropped-ids"))
    return documents.join(dropped, F.col("doc_id").eqNullSafe(F.col(name)), "left_anti")

"""Work order ids: ``WO-`` and a zero-padded number."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockledger.functions.text import py_strip

_INTEGER = "^[+-]?[0-9]+$"


def parse_work_order_id(col: Column) -> Column:
    """Number in the second ``-`` field, as ``int(id.split('-')[1])`` reads it.

    The prefix is not checked and later fields are ignored.  Surrounding
    whitespace is allowed, as are a sign and leading zeros; anything else
    (letters, underscores, inner spaces, an empty or missing field) gives null.
    """
    parts = F.split(col, "-", -1)
    field = py_strip(F.try_element_at(parts, F.lit(2)))
    return F.when(field.rlike(_INTEGER), field.try_cast("bigint"))


def format_work_order_id(num: Column) -> Column:
    """``WO-`` plus the number padded to six digits; longer numbers are kept whole."""
    return F.when(num.isNotNull(), F.format_string("WO-%06d", num))

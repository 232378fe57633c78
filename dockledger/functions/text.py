"""Whitespace handling that matches Python's ``str.strip``.

Spark's ``trim`` removes only the space character and ``\\s`` knows six, so the
blank rule spells out the code points ``str.strip`` removes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points removed by Python's str.strip(): U+0009-U+000D, U+001C-U+0020, U+0085,
# U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
PY_WHITESPACE_CLASS = (
    "[\\x{09}-\\x{0D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
# Any character that str.strip() keeps.
NON_BLANK_CLASS = "[^" + PY_WHITESPACE_CLASS[1:]


def is_blank(col: Column) -> Column:
    """True when the text is null, empty, or only str.strip() whitespace."""
    return F.coalesce(~col.rlike(NON_BLANK_CLASS), F.lit(True))


def py_strip(col: Column) -> Column:
    """Remove leading and trailing str.strip() whitespace."""
    ws = PY_WHITESPACE_CLASS
    return F.regexp_replace(col, f"^{ws}+|{ws}+$", "")

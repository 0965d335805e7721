"""Strict conversions of text to numbers, as Column functions.

Spark's own casts accept forms such as ``1e3`` or ``Infinity``; loads here
accept only plain decimal text, so the text is checked with a pattern first
and then cast, which makes a value either convert exactly or be flagged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]{0,9})?\z"


def trim_space(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def to_int64(text: Column) -> Column:
    """Optional sign and digits within signed 64 bits, after trimming; else NULL."""
    t = trim_space(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def to_decimal(text: Column, precision: int = 38, scale: int = 9) -> Column:
    """Optional sign, digits and up to ``scale`` decimals, after trimming; else NULL."""
    t = trim_space(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(f"decimal({precision},{scale})"))


def is_suppressed(text: Column) -> Column:
    """A survey value withheld for confidentiality is exactly ``C``."""
    return F.coalesce(text == "C", F.lit(False))

"""Lenient numeric casts: text to int or double, NULL when the text is not a number.

``try_cast`` keeps the session's ANSI setting untouched and never throws.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ColumnOrName, _col


def to_number(c: ColumnOrName, dtype: str = "int", drop_zero_fraction: bool = False) -> Column:
    """Cast trimmed text to ``dtype``; optionally accept a trailing '.0' on integers."""
    value = F.trim(_col(c))
    if drop_zero_fraction:
        value = F.regexp_replace(value, r"\.0$", "")
    return value.try_cast(dtype)


def split_range(c: ColumnOrName, dtype: str = "int", sep: str = "-") -> tuple[Column, Column]:
    """Parts one and two of ``c`` split on ``sep``, each cast leniently; a missing part is NULL."""
    parts = F.split(_col(c), sep.replace("-", "\\-"))
    return (
        to_number(F.get(parts, 0), dtype),
        to_number(F.get(parts, 1), dtype),
    )

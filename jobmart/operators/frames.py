"""Small DataFrame helpers: column names, column order, null-safe keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(cols: Iterable[str]) -> list[Column]:
    """Columns by their plain names, which may hold dots and blanks."""
    return [F.col(f"`{c}`") for c in cols]


def move_last(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Move ``cols`` to the end, keeping the order of the others."""
    tail = [c for c in cols if c in df.columns]
    head = [c for c in df.columns if c not in tail]
    return df.select(*[F.col(f"`{c}`") for c in head + tail])


def null_safe_match(left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str] | None = None) -> Column:
    """A join condition where NULL equals NULL on every key part."""
    right_keys = right_keys or left_keys
    parts = [left[f"`{a}`"].eqNullSafe(right[f"`{b}`"]) for a, b in zip(left_keys, right_keys)]
    return reduce(lambda a, b: a & b, parts)


def suffixed(df: DataFrame, cols: Sequence[str], suffix: str) -> DataFrame:
    """Rename ``cols`` with a suffix so a self-join has no ambiguous names."""
    return df.withColumnsRenamed({c: f"{c}{suffix}" for c in cols})

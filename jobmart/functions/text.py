"""Text cleansers: Column -> Column expressions built from Spark's own functions.

Everything here stays inside whole-stage code generation; no Python runs per row.
``trim`` means Spark's ``trim``, which removes spaces only, so tabs survive.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: ColumnOrName, trim: bool = False) -> Column:
    """Lower-case everything, then upper-case each letter at the start or after a space."""
    out = F.initcap(_col(c))
    return F.trim(out) if trim else out


def null_if_in(
    c: ColumnOrName,
    values: Iterable[str],
    trim: bool = False,
    ignore_case: bool = False,
) -> Column:
    """NULL where the (optionally trimmed / lower-cased) value is a placeholder.

    The normalisation applies to the comparison only; other values pass unchanged.
    """
    value = _col(c)
    probe = value
    if trim:
        probe = F.trim(probe)
    if ignore_case:
        probe = F.lower(probe)
    return F.when(probe.isin(list(values)), F.lit(None).cast("string")).otherwise(value)


def regex_union(tokens: Iterable[str]) -> str:
    """An alternation that matches any of the literal tokens, in the given order."""
    return "|".join(_escape(t) for t in tokens)


def _escape(token: str) -> str:
    special = set(".^$*+?()[]{}|\\")
    return "".join("\\" + ch if ch in special else ch for ch in token)


def remove_tokens(c: ColumnOrName, tokens: Iterable[str], whole_word: bool = False) -> Column:
    """Delete every occurrence of the literal tokens (inside words too unless whole_word)."""
    pattern = regex_union(tokens)
    if whole_word:
        pattern = rf"(?<![\p{{L}}\p{{N}}])(?:{pattern})(?![\p{{L}}\p{{N}}])"
    return F.regexp_replace(_col(c), pattern, "")


def strip_edges(c: ColumnOrName) -> Column:
    """Remove one leading ',' or '...', and one trailing '...' or run of commas."""
    return F.regexp_replace(_col(c), r"^(?:,|\.\.\.)|(?:\.\.\.|,+)$", "")


def canonicalize(c: ColumnOrName, aliases: Iterable[str], canonical: str) -> Column:
    """Replace any spelling in ``aliases`` (compared lower-cased) with ``canonical``."""
    value = _col(c)
    return F.when(F.lower(value).isin([a.lower() for a in aliases]), F.lit(canonical)).otherwise(value)


def expand(c: ColumnOrName, short: str, long: str, whole_word: bool = False) -> Column:
    """Replace every case-sensitive ``short`` with ``long`` (inside words too unless whole_word)."""
    pattern = _escape(short)
    if whole_word:
        pattern = rf"\b{pattern}\b"
    return F.regexp_replace(_col(c), pattern, long)


# Markup removed from descriptions: HTML tags, then the marker characters * ! #.
MARKUP_PATTERN = r"<[^>]*>|[*!#]"


def strip_markup(c: ColumnOrName) -> Column:
    """Delete HTML tags and the characters '*', '!' and '#'; nothing is decoded or trimmed."""
    return F.regexp_replace(_col(c), MARKUP_PATTERN, "")


def normalized_name(c: ColumnOrName) -> Column:
    """Lower-case and keep only Unicode letters and digits (for matching names)."""
    return F.regexp_replace(F.lower(_col(c)), r"[^\p{L}\p{N}]", "")

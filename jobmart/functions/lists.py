"""Skill-list tokenising: mixed delimiters in, an array of tokens out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ColumnOrName, _col, regex_union

# Placeholder substrings deleted from a skill list (case-sensitive, also inside words).
SKILL_NOISE = ("n/a", "???", "none", "None", "N/A")

# What stands between two skills: comma, semicolon, bar, slash or any run of white space.
SKILL_DELIMITERS = r"[,;|/]|\s+"


def skill_tokens(c: ColumnOrName) -> Column:
    """Split a skill list into its tokens, keeping case, repeats and empty tokens."""
    cleaned = F.trim(F.regexp_replace(_col(c), regex_union(SKILL_NOISE), ""))
    return F.split(cleaned, SKILL_DELIMITERS)


def clean_token(c: ColumnOrName) -> Column:
    """A token as the skill analytics compare it: trimmed and lower-cased."""
    return F.lower(F.trim(_col(c)))


def clean_tokens(c: ColumnOrName, distinct: bool = False) -> Column:
    """The non-empty, trimmed, lower-cased tokens of a skill list."""
    arr = F.filter(F.transform(skill_tokens(c), lambda t: F.lower(F.trim(t))), lambda t: t != "")
    return F.array_distinct(arr) if distinct else arr

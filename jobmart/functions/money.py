"""Salary-text parsing: currency, pay period and amounts from free text."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numbers import to_number
from .text import ColumnOrName, _col, null_if_in

# Markers that reveal the currency in a salary text; "php"/"usd" compare in any case.
PESO_MARKERS = ("php", "₱")
DOLLAR_MARKERS = ("usd", "$")

# Words and signs removed from a lower-cased salary text before reading the amount,
# in one left-to-right pass (so "month" loses "mo" first and then "nth").
AMOUNT_NOISE = ("php", "₱", "usd", "$", "per", "mo", "month", "/", "nth")

# Salary texts that, once cleaned, mean "no amount".
AMOUNT_PLACEHOLDERS = ("na", "unknown", "n/a", "??")

# Pay periods that become NULL after title-casing; compared exactly, so "Na" and "N/a" survive.
PERIOD_PLACEHOLDERS = ("??", "na", "n/a")

# The salary text says the pay is monthly when it contains "month" or "per" + optional space + "mo".
MONTHLY_PATTERN = r"month|per\s*mo"


def detect_currency(text: ColumnOrName) -> Column:
    """PHP for a peso marker, else USD for a dollar marker, else NULL."""
    t = _col(text)
    low = F.lower(t)
    return (
        F.when(low.contains(PESO_MARKERS[0]) | t.contains(PESO_MARKERS[1]), F.lit("PHP"))
        .when(low.contains(DOLLAR_MARKERS[0]) | t.contains(DOLLAR_MARKERS[1]), F.lit("USD"))
        .otherwise(F.lit(None).cast("string"))
    )


def detect_period(text: ColumnOrName, given: ColumnOrName) -> Column:
    """``Monthly`` when the text says so, else the given period; title-cased, placeholders NULL."""
    chosen = F.when(_col(text).rlike(MONTHLY_PATTERN), F.lit("Monthly")).otherwise(_col(given))
    return null_if_in(F.initcap(chosen), PERIOD_PLACEHOLDERS)


DECIMAL_NUMBER = r"\A[+]?([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?\z"


def amount_text(text: ColumnOrName, noise: Sequence[str] = AMOUNT_NOISE) -> Column:
    """The salary text lower-cased, without currency and period words, trimmed; placeholders NULL."""
    cleaned = F.trim(F.regexp_replace(F.lower(_col(text)), "|".join(map(re.escape, noise)), ""))
    return null_if_in(cleaned, AMOUNT_PLACEHOLDERS)


def parse_amounts(text: ColumnOrName, noise: Sequence[str] = AMOUNT_NOISE) -> tuple[Column, Column]:
    """(salary, max_salary) as doubles: the first two parts between '-', or the whole text. Other parts are ignored.

    A part that isn't written as a decimal number is NULL, also where a cast would read it, as in ``5d``.
    """
    parts = F.split(amount_text(text, noise), "-")
    low, high = (to_number(F.regexp_substr(F.trim(F.get(parts, i)), F.lit(DECIMAL_NUMBER)), "double") for i in (0, 1))
    return low, high

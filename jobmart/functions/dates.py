"""Posting-date parsing: many layouts in, one ISO date out.

Two parsers:

* ``parse_post_date`` — the standard rule. A ``m-d-yy`` text first gets its
  century (``20``), then the first of seven padded layouts that reads the whole
  text as a real calendar date wins. Unpadded days and months give NULL.
* ``parse_post_date_lenient`` — the fallback rule. Days and months may have one
  or two digits and a two-digit year pivots (69-99 -> 19xx, 00-68 -> 20xx).

Both are column expressions: ``try_to_date`` never throws, whatever the ANSI
setting, so a bad text gives NULL and the row stays.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ColumnOrName, _col

# Layouts tried in order by the standard rule.
POST_DATE_FORMATS = ("MM-dd-yyyy", "MM/dd/yyyy", "yyyy-MM-dd", "yyyy/MM/dd", "MM-dd-yy", "MMMM dd, yyyy", "MMM dd yyyy")

# Texts (compared lower-cased) that mean "no date".
DATE_PLACEHOLDERS = ("unknown", "n/a", "null", "??")

# English month names and their abbreviations, for the lenient parser.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# Two-digit years at or above this value belong to the 1900s in the lenient parser.
CENTURY_PIVOT = 69


def expand_two_digit_year(c: ColumnOrName, century: int = 20) -> Column:
    """``m-d-yy`` (three '-' parts of at most 2, at most 2 and exactly 2 characters) -> ``m-d-CCyy``."""
    return F.regexp_replace(_col(c), r"\A([^-]{0,2})-([^-]{0,2})-([^-]{2})\z", rf"$1-$2-{century}$3")


def is_date_placeholder(c: ColumnOrName) -> Column:
    return F.lower(_col(c)).isin(list(DATE_PLACEHOLDERS))


def _exact_widths(layout: str) -> str:
    """A pattern for a layout's texts: one or two digits for ``M`` and ``d``, else as many as the layout has letters."""
    widths = {"M": "[0-9]{1,2}", "MMM": r"\p{L}+", "MMMM": r"\p{L}+", "d": "[0-9]{1,2}"}
    parts = re.findall(r"M+|d+|y+|[^Mdy]+", layout)
    return r"\A" + "".join(widths.get(p) or (f"[0-9]{{{len(p)}}}" if p[0] in "Mdy" else re.escape(p)) for p in parts) + r"\z"


def _try_layout(text: Column, layout: str) -> Column:
    """The date of a text in ``layout``, else NULL. Only texts of the layout's shape are parsed, since a failed attempt takes far longer than a match."""
    # Years may have a sign and more digits.
    shape = _exact_widths(layout).replace("[0-9]{4}", r"[+-]?[0-9]{4,}")
    return F.when(text.rlike(shape), F.try_to_date(text, layout))


def parse_post_date(c: ColumnOrName, more_layouts: Sequence[str] = ()) -> Column:
    """The standard posting-date rule; returns a DateType column.

    ``more_layouts`` are tried after the standard ones, such as ``M/d/yyyy`` for days and months without padding.
    """
    expanded = expand_two_digit_year(c)
    # Only texts that begin like month-day-year with dashes can be expanded; the others are read as they are.
    standard = [_try_layout(expanded if fmt.startswith("MM-dd-") else _col(c), fmt) for fmt in POST_DATE_FORMATS]
    more = [F.when(expanded.rlike(_exact_widths(fmt)), F.try_to_date(expanded, fmt)) for fmt in more_layouts]
    parsed = F.coalesce(*standard, *more)
    return F.when(is_date_placeholder(c), F.lit(None).cast("date")).otherwise(parsed)


def _ymd(year: Column, month: Column, day: Column) -> Column:
    text = F.format_string("%04d-%02d-%02d", year.cast("int"), month.cast("int"), day.cast("int"))
    return F.try_to_date(text, "yyyy-MM-dd")


def _month_number(name: Column, names: tuple[str, ...]) -> Column:
    lookup = F.create_map(*[x for i, n in enumerate(names, 1) for x in (F.lit(n), F.lit(i))])
    return F.try_element_at(lookup, name)


def parse_post_date_lenient(c: ColumnOrName) -> Column:
    """The lenient posting-date rule; returns a DateType column."""
    text = F.lower(_col(c))

    def grab(pattern: str, idx: int) -> Column:
        return F.regexp_extract(text, pattern, idx)

    def matches(pattern: str) -> Column:
        return text.rlike(pattern)

    mdy_dash = r"\A([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z"
    mdy_slash = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
    ymd_dash = r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
    ymd_slash = r"\A([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\z"
    mdyy_dash = r"\A([0-9]{1,2})-([0-9]{1,2})-([0-9]{2})\z"
    month_day_year = r"\A([a-z]+) ([0-9]{1,2}), ([0-9]{4})\z"
    mon_day_year = r"\A([a-z]+) ([0-9]{1,2}) ([0-9]{4})\z"

    yy = grab(mdyy_dash, 3).cast("int")
    pivot_year = F.when(yy >= CENTURY_PIVOT, yy + 1900).otherwise(yy + 2000)

    candidates = [
        F.when(matches(mdy_dash), _ymd(grab(mdy_dash, 3), grab(mdy_dash, 1), grab(mdy_dash, 2))),
        F.when(matches(mdy_slash), _ymd(grab(mdy_slash, 3), grab(mdy_slash, 1), grab(mdy_slash, 2))),
        F.when(matches(ymd_dash), _ymd(grab(ymd_dash, 1), grab(ymd_dash, 2), grab(ymd_dash, 3))),
        F.when(matches(ymd_slash), _ymd(grab(ymd_slash, 1), grab(ymd_slash, 2), grab(ymd_slash, 3))),
        F.when(matches(mdyy_dash), _ymd(pivot_year, grab(mdyy_dash, 1), grab(mdyy_dash, 2))),
        F.when(
            matches(month_day_year),
            _ymd(grab(month_day_year, 3), _month_number(grab(month_day_year, 1), MONTH_NAMES), grab(month_day_year, 2)),
        ),
        F.when(
            matches(mon_day_year),
            _ymd(grab(mon_day_year, 3), _month_number(grab(mon_day_year, 1), MONTH_ABBREVIATIONS), grab(mon_day_year, 2)),
        ),
    ]
    return F.when(is_date_placeholder(text), F.lit(None).cast("date")).otherwise(F.coalesce(*candidates))


def iso_date(c: ColumnOrName) -> Column:
    """A date rendered as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd")

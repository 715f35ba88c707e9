"""Column cleansers: each takes and returns a Spark ``Column``."""

from .dates import expand_two_digit_year, is_date_placeholder, iso_date, parse_post_date, parse_post_date_lenient
from .lists import clean_token, clean_tokens, skill_tokens
from .money import amount_text, detect_currency, detect_period, parse_amounts
from .numbers import split_range, to_number
from .places import apply_location_rules
from .text import (
    canonicalize,
    expand,
    normalized_name,
    null_if_in,
    remove_tokens,
    strip_edges,
    strip_markup,
    title_case,
)

__all__ = [
    "amount_text",
    "apply_location_rules",
    "canonicalize",
    "clean_token",
    "clean_tokens",
    "detect_currency",
    "detect_period",
    "expand",
    "expand_two_digit_year",
    "is_date_placeholder",
    "iso_date",
    "normalized_name",
    "null_if_in",
    "parse_amounts",
    "parse_post_date",
    "parse_post_date_lenient",
    "remove_tokens",
    "skill_tokens",
    "split_range",
    "strip_edges",
    "strip_markup",
    "title_case",
    "to_number",
]

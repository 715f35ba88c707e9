"""What a user's own cleansing rules would change, before any table is loaded with them.

To load with the rules afterwards, set ``rules`` on the ``Deliveries`` given to the loader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import iso_date, parse_post_date
from ..functions.money import AMOUNT_NOISE, parse_amounts
from ..functions.places import apply_location_rules
from .backfill import Snapshot
from .cleanse import STANDARD_RULES, Rules

# Thousands separators and yearly pay, dates without padding, and "ph" only as a word of its own.
WIDER_RULES = Rules(
    amount_noise=(*AMOUNT_NOISE, ",", "year"),
    more_date_layouts=("M/d/yyyy", "M-d-yyyy", "MMMM d, yyyy", "MMM d, yyyy"),
    philippine_city=r"\Aph(?![\p{L}\p{Nd}])|(?<![\p{L}\p{Nd}])ph\z",
)


def _differences(rows: DataFrame, table: str, raw_text: str, values: dict[str, tuple[Column, Column]]) -> DataFrame:
    """One row per distinct raw text and pair of differing values, with the number of raw rows."""
    pairs = F.array(
        *(F.struct(F.lit(n).alias("column_name"), a.alias("standard_value"), b.alias("own_value")) for n, (a, b) in values.items())
    )
    found = rows.select(F.lit(table).alias("table_name"), F.col(raw_text).alias("raw_text"), F.inline(pairs))
    found = found.filter(~F.col("standard_value").eqNullSafe(F.col("own_value")))
    keys = ["table_name", "column_name", "raw_text", "standard_value", "own_value"]
    return found.groupBy(*keys).agg(F.count("*").alias("rows"))


def preview_rules(salaries: DataFrame, jobs: DataFrame, locations: DataFrame, own: Rules, standard: Rules = STANDARD_RULES) -> DataFrame:
    """The cleansed values of raw rows that differ between two sets of rules; amounts have two decimals."""
    both = (standard, own)

    def money(amount: Column) -> Column:
        return F.when(amount.isNotNull(), F.format_string("%.2f", amount))

    low, high = zip(*(map(money, parse_amounts("pay_text", r.amount_noise)) for r in both), strict=True)
    dates = tuple(iso_date(parse_post_date("posted", r.more_date_layouts)) for r in both)
    places = locations.select("city", *(F.col(c).alias(f"{c}{i}") for i in (0, 1) for c in ("city", "area", "ctry")))
    for i, r in enumerate(both):
        places = apply_location_rules(places, f"city{i}", f"area{i}", f"ctry{i}", r.philippine_city)
    return (
        _differences(salaries, "processed_salaries", "pay_text", {"salary": low, "max_salary": high})
        .union(_differences(jobs, "processed_jobs", "posted", {"post_date": dates}))
        .union(
            _differences(
                places, "processed_locations", "city", {"country": (F.col("ctry0"), F.col("ctry1")), "region": (F.col("area0"), F.col("area1"))}
            )
        )
    )


def own_rules_preview(spark: SparkSession, root: str, own: Rules = WIDER_RULES) -> DataFrame:
    """Values of the raw tables, after every delivery, that a user's own rules would cleanse differently."""
    layers = Snapshot(spark, root)
    return preview_rules(layers.raw("salaries"), layers.raw("jobs"), layers.raw("locations"), own)

"""Per-entity cleansing: raw (bronze) rows in, processed (silver) rows out.

Each function takes raw rows (delivered columns + ``source_file`` +
``ingestion_date``) and returns the processed columns with the lineage columns
last. The run date (``processed_date``) is added by the loader. Cleansing is
not idempotent (``Tech`` -> ``Technology`` -> ``Technologynology``), so it
always starts from raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import (
    apply_location_rules,
    canonicalize,
    detect_currency,
    detect_period,
    expand,
    iso_date,
    null_if_in,
    parse_amounts,
    parse_post_date,
    remove_tokens,
    skill_tokens,
    split_range,
    strip_edges,
    strip_markup,
    title_case,
    to_number,
)
from ..functions.money import AMOUNT_NOISE
from ..functions.places import PHILIPPINE_CITY
from ..operators.frames import move_last
from .entities import INGESTION_DATE, SOURCE_FILE

LINEAGE = (SOURCE_FILE, INGESTION_DATE)

# Company-size texts (compared after trimming, case-sensitive) that mean "unknown".
SIZE_PLACEHOLDERS = ("unknown", "??", "")
# Company names (compared lower-cased) that mean "no name".
NAME_PLACEHOLDERS = ("???", "n/a")
# Spellings of one brand, compared lower-cased, and the canonical form.
OPENAI_ALIASES = ("open-ai", "openai", "open ai")
OPENAI_NAME = "OpenAI"
# Industry texts (compared lower-cased) that mean "unknown".
INDUSTRY_PLACEHOLDERS = ("n/a", "###", "?")
# Noise removed from descriptions after the markup: a party emoji, a verb, and
# the remains of an HTML numeric entity for a grinning face once '#' is gone.
DESCRIPTION_NOISE = ("🎉", "apply", "&128512;")


@dataclass(frozen=True)
class Rules:
    """The rule lists that users may replace with their own; the defaults are the standard rules."""

    # Texts deleted from a salary before its amount is read, in one pass.
    amount_noise: tuple[str, ...] = AMOUNT_NOISE
    # Date layouts tried after the standard ones.
    more_date_layouts: tuple[str, ...] = ()
    # Pattern of the lower-cased city names that put a row in the Philippines.
    philippine_city: str = PHILIPPINE_CITY


STANDARD_RULES = Rules()


def cleanse_companies(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    size = null_if_in(F.col("size_band"), SIZE_PLACEHOLDERS, trim=True)
    low, high = split_range(size, "int")
    name = null_if_in(title_case(F.trim(F.col("comp_name"))), NAME_PLACEHOLDERS, ignore_case=True)
    name = canonicalize(strip_edges(name), OPENAI_ALIASES, OPENAI_NAME)
    industry = expand(null_if_in(F.col("sector"), INDUSTRY_PLACEHOLDERS, ignore_case=True), "Tech", "Technology")
    return raw.select(
        F.col("comp_no").alias("company_id"),
        industry.alias("industry"),
        size.alias("company_size"),
        name.alias("company_name"),
        to_number(F.col("founded"), "int", drop_zero_fraction=True).alias("founded_year"),
        low.alias("company_min_size"),
        high.alias("company_max_size"),
        *LINEAGE,
        *carry,
    )


def cleanse_descriptions(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    text = remove_tokens(strip_markup(F.col("body")), DESCRIPTION_NOISE)
    return raw.select(F.col("job_no").alias("job_id"), text.alias("description_text"), *LINEAGE, *carry)


def corrected_titles(df: DataFrame, title_col: str, fixes: DataFrame) -> DataFrame:
    """Replace exact matches of ``title_col`` with their correction, one for each wrong title."""
    lookup = fixes.groupBy(F.col("wrong").alias("_wrong")).agg(F.min("right").alias("_right"))
    joined = df.join(lookup, df[title_col] == lookup["_wrong"], "left")
    return joined.withColumn(title_col, F.coalesce(F.col("_right"), F.col(title_col))).drop("_wrong", "_right")


def cleanse_jobs(raw: DataFrame, fixes: DataFrame, carry: Sequence[str] = (), rules: Rules = STANDARD_RULES) -> DataFrame:
    df = raw.select(
        F.col("job_no").alias("job_id"),
        title_case(F.col("title"), trim=True).alias("job_title"),
        F.col("comp_no").alias("company_id"),
        F.col("loc_no").alias("location_id"),
        F.col("sal_no").alias("salary_id"),
        iso_date(parse_post_date(F.col("posted"), rules.more_date_layouts)).alias("post_date"),
        *LINEAGE,
        *carry,
    )
    return move_last(corrected_titles(df, "job_title", fixes), [*LINEAGE, *carry])


def cleanse_locations(raw: DataFrame, carry: Sequence[str] = (), rules: Rules = STANDARD_RULES) -> DataFrame:
    df = raw.select(
        F.col("loc_no").alias("location_id"),
        F.col("city").alias("city_name"),
        F.col("area").alias("region"),
        F.col("ctry").alias("country"),
        *LINEAGE,
        *carry,
    )
    return apply_location_rules(df, philippine_city=rules.philippine_city)


def salary_rows(raw: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Per-row salary parsing, before duplicate and empty rows are dropped."""
    salary, max_salary = parse_amounts(F.col("pay_text"), rules.amount_noise)
    currency = detect_currency(F.col("pay_text"))
    return raw.select(
        F.col("sal_no").alias("salary_id"),
        salary.alias("salary"),
        currency.alias("currency_type"),
        detect_period(F.col("pay_text"), F.col("pay_period")).alias("range_info"),
        max_salary.alias("max_salary"),
        currency.isNull().alias("currency_inferred"),
        *LINEAGE,
    )


def cleanse_salaries(raw: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Parse salaries, then drop exact duplicates and rows with neither amount."""
    return salary_rows(raw, rules).dropDuplicates().dropna(how="all", subset=["salary", "max_salary"])


def cleanse_skills(raw: DataFrame) -> DataFrame:
    tokens = skill_tokens(F.col("skills"))
    return raw.select(
        F.col("job_id"),
        tokens.alias("skills_array"),
        *LINEAGE,
    ).select("job_id", "skills_array", F.explode("skills_array").alias("skill"), *LINEAGE)


def cleanse(
    entity_name: str, raw: DataFrame, fixes: DataFrame | None = None, carry: Sequence[str] = (), rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Dispatch to the entity's cleanser; ``carry`` names extra columns to keep at the end (not for salaries and skills)."""
    if entity_name == "jobs":
        if fixes is None:
            raise ValueError("jobs need the title correction dictionary")
        return cleanse_jobs(raw, fixes, carry, rules)
    if entity_name == "locations":
        return cleanse_locations(raw, carry, rules)
    if entity_name in ("companies", "descriptions"):
        return {"companies": cleanse_companies, "descriptions": cleanse_descriptions}[entity_name](raw, carry)
    if carry:
        raise ValueError(f"{entity_name} can't carry other columns")
    return cleanse_salaries(raw, rules) if entity_name == "salaries" else cleanse_skills(raw)

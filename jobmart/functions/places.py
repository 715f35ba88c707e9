"""Location rules: infer and standardise country, region and city.

Pattern tests use the lower-cased, untrimmed value. Rules run in order, each
seeing the results of the ones before, and within a rule the first match wins,
so every step is its own projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Region placeholders (compared lower-cased) that become NULL.
REGION_PLACEHOLDERS = ("na", "?")
# Country values (compared exactly) that become NULL.
COUNTRY_PLACEHOLDERS = ("###", "")
# Lower-cased cities that lie in the Philippines: those that start or end with "ph".
PHILIPPINE_CITY = r"\Aph|ph\z"


def apply_location_rules(
    df: DataFrame, city: str = "city_name", region: str = "region", country: str = "country", philippine_city: str = PHILIPPINE_CITY
) -> DataFrame:
    """Rewrite the three location columns of ``df`` by the six ordered location rules."""
    c_city, c_region, c_country = F.col(city), F.col(region), F.col(country)
    low_city = F.lower(c_city)

    # 1. Some city names tell that they lie in the Philippines.
    df = df.withColumn(country, F.when(low_city.rlike(philippine_city), F.lit("Philippines")).otherwise(c_country))
    # 2. A Philippine country code puts the row in APAC.
    low_country = F.lower(F.col(country))
    df = df.withColumn(region, F.when(low_country.startswith("ph"), F.lit("APAC")).otherwise(c_region))
    # 3. Standardise the country spelling.
    low_country = F.lower(F.col(country))
    df = df.withColumn(
        country,
        F.when(low_country.startswith("ph"), F.lit("Philippines"))
        .when(low_country.contains("worldwide"), F.lit("Worldwide"))
        .when(F.col(country).isin(list(COUNTRY_PLACEHOLDERS)), F.lit(None).cast("string"))
        .otherwise(F.col(country)),
    )
    # 4. Derive the region from the country, and null region placeholders.
    low_country = F.lower(F.col(country))
    df = df.withColumn(
        region,
        F.when(low_country.contains("uk"), F.lit("EMEA"))
        .when(low_country.startswith("us"), F.lit("AMER"))
        .when(F.lower(F.col(region)).isin(list(REGION_PLACEHOLDERS)), F.lit(None).cast("string"))
        .otherwise(F.col(region)),
    )
    # 5. Standardise "global" in any case.
    df = df.withColumn(region, F.regexp_replace(F.col(region), "(?i)global", "Global"))
    # 6. Map Manila and Cebu variants, title-case, and null empty cities.
    low_city = F.lower(F.col(city))
    mapped = (
        F.when(low_city.contains("mn") | low_city.contains("manila") | low_city.contains("mnl"), F.lit("Manila"))
        .when(low_city.contains("cebu"), F.lit("Cebu"))
        .otherwise(F.col(city))
    )
    titled = F.initcap(mapped)
    df = df.withColumn(city, F.when(titled == "", F.lit(None).cast("string")).otherwise(titled))
    return df

"""A preview lists exactly the values that a user's own rules change, on rows made up for the test."""

from __future__ import annotations

from jobmart.plans.cleanse import STANDARD_RULES
from jobmart.plans.rules_preview import WIDER_RULES, preview_rules


def _preview(spark, rules):
    salaries = ["1,000", "1,000", "500 year", "php 5", "1,000-2,000", None, "n/a"]
    posted = ["1/5/2024", "1-5-24", "March 5, 2024", "Mar 5, 2024", "01/05/2024", "001/5/2024", "2/30/2024", "1/5/20240", None, "unknown"]
    cities = [("phoenix", "x", "us"), ("PH", None, None), ("cebu ph", None, None), ("Memph", "na", "fr"), ("ph-1", None, None), ("phé", "x", "uk"), (None, None, None)]
    found = preview_rules(
        spark.createDataFrame([(s,) for s in salaries], "pay_text string"),
        spark.createDataFrame([(p,) for p in posted], "posted string"),
        spark.createDataFrame(cities, "city string, area string, ctry string"),
        rules,
    )
    return {tuple(r)[1:5]: r["rows"] for r in found.collect()}


def test_only_differing_values_are_listed(spark):
    assert _preview(spark, WIDER_RULES) == {
        ("salary", "1,000", None, "1000.00"): 2,
        ("salary", "500 year", None, "500.00"): 1,
        ("salary", "1,000-2,000", None, "1000.00"): 1,
        ("max_salary", "1,000-2,000", None, "2000.00"): 1,
        ("post_date", "1/5/2024", None, "2024-01-05"): 1,
        ("post_date", "1-5-24", None, "2024-01-05"): 1,
        ("post_date", "March 5, 2024", None, "2024-03-05"): 1,
        ("post_date", "Mar 5, 2024", None, "2024-03-05"): 1,
        ("country", "phoenix", "Philippines", "us"): 1,
        ("region", "phoenix", "APAC", "AMER"): 1,
        ("country", "Memph", "Philippines", "fr"): 1,
        ("region", "Memph", "APAC", None): 1,
        ("country", "phé", "Philippines", "uk"): 1,
        ("region", "phé", "APAC", "EMEA"): 1,
    }


def test_the_standard_rules_change_nothing(spark):
    assert _preview(spark, STANDARD_RULES) == {}

"""Reports on a few deliveries made up for the test, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from jobmart.plans import analytics, history, layers, quality, skills, text_match
from jobmart.plans.entities import ENTITIES

D1, D2 = dt.date(2026, 1, 5), dt.date(2026, 1, 6)
ROWS = {
    "jobs": [
        (1, "dev", 10, 5, 7, "2026-01-02", D1),
        (2, "dev", 10, 5, 8, "2026-01-03", D1),
        (3, "dev", 11, 6, 7, "2026-01-03", D1),
        (4, "nurse", 11, None, None, "2026-02-01", D2),
        (1, "ops", 10, 5, 7, "2026-01-02", D2),
    ],
    "companies": [(10, "Media", "11-50", "acme", "1999", D1), (11, None, None, None, None, D1)],
    "locations": [(5, "cebu", "na", "ph", D1), (6, "x", "EMEA", "uk", D1)],
    "salaries": [(7, "php 100", None, "monthly", D1), (8, "php 300-500", None, "monthly", D1)],
    "skills": [(1, "go;sql", D1), (2, "go", D1), (3, "sql", D1)],
    "descriptions": [(1, "same text", D1), (2, "same text", D1), (3, "other", D1)],
}


def write_feeds(spark, root, tables):
    for name, rows in tables.items():
        feed = ENTITIES[name].feed
        schema = ", ".join(f"{n} {kind}" for n, kind in feed.columns if n != "file_date")
        spark.createDataFrame(rows, f"{schema}, file_date date").write.parquet(f"{root}/{feed.name}.parquet")
    spark.createDataFrame([], "wrong string, right string").write.parquet(f"{root}/title_fixes.parquet")
    return str(root)


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    return write_feeds(spark, tmp_path_factory.mktemp("feeds"), ROWS)


EXPECTED = {
    analytics.top_hiring_companies_per_month: [("2026-01", 10, 2, 1), ("2026-01", 11, 1, 2), ("2026-02", 11, 1, 1)],
    analytics.jobs_per_location: [("Philippines", "APAC", 2, 2), ("uk", "EMEA", 1, 1), (None, None, 1, 1)],
    analytics.salary_stats_by_title: [
        ("Dev", "PHP", "Monthly", 2, 200.0, 100.0, 300.0, 500.0),
        ("Ops", "PHP", "Monthly", 1, 100.0, 100.0, 100.0, None),
    ],
    analytics.salary_by_region: [("APAC", "PHP", 2, 200.0, 100.0, 300.0, 200.0), ("EMEA", "PHP", 1, 100.0, 100.0, 100.0, 100.0)],
    analytics.approx_salary_quantiles: [("PHP", "Monthly", 2, 100.0, 100.0, 300.0)],
    analytics.approx_top_titles: [("Dev", 2), ("Nurse", 1), ("Ops", 1)],
    analytics.approx_distinct_skills_per_company: [(10, 2), (11, 1)],
    analytics.cleansing_impact: [
        ("companies", "company_id", 2, 0, 0),
        ("companies", "industry", 2, 0, 0),
        ("companies", "company_size", 2, 0, 0),
        ("companies", "company_name", 2, 1, 0),
        ("companies", "founded_year", 2, 0, 0),
        ("descriptions", "job_id", 3, 0, 0),
        ("descriptions", "description_text", 3, 0, 0),
        ("jobs", "job_id", 4, 0, 0),
        ("jobs", "job_title", 4, 4, 0),
        ("jobs", "company_id", 4, 0, 0),
        ("jobs", "location_id", 4, 0, 0),
        ("jobs", "salary_id", 4, 0, 0),
        ("jobs", "post_date", 4, 0, 0),
        ("locations", "location_id", 2, 0, 0),
        ("locations", "city_name", 2, 2, 0),
        ("locations", "region", 2, 1, 0),
        ("locations", "country", 2, 1, 0),
    ],
    skills.top_skills_per_title: [("Dev", "go", 1, 1), ("Dev", "sql", 1, 2), ("Ops", "go", 1, 1), ("Ops", "sql", 1, 2)],
    text_match.duplicate_descriptions: [(1, 1, 2), (2, 1, 2)],
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda f: f.__name__)
def test_reports_equal_results_by_hand(spark, feeds, report):
    assert sorted((tuple(r) for r in report(spark, feeds).collect()), key=str) == sorted(EXPECTED[report], key=str)


def test_jobs_as_of_a_delivery_ignore_later_ones(spark, feeds):
    rows = history.jobs_as_of_delivery(spark, feeds, D1).collect()
    assert sorted((r["job_id"], r["job_title"]) for r in rows) == [(1, "Dev"), (2, "Dev"), (3, "Dev")]


def test_samples_hold_rows_of_every_delivery_once(spark, feeds):
    rows = [tuple(r) for r in analytics.qa_sample_per_delivery(spark, feeds, per_delivery=2).collect()]
    assert len(set(rows)) == 4 and set(rows) <= set(ROWS["jobs"])
    assert sorted(r[-1] for r in rows) == [D1, D1, D2, D2]


def test_a_refresh_from_new_rows_equals_a_full_one(spark, feeds):
    rows = layers.silver_incremental_refresh(spark, feeds).collect()
    found = sorted((r["job_id"], r["job_title"], r["processed_date"]) for r in rows)
    assert found == [(1, "Ops", D2), (2, "Dev", D1), (3, "Dev", D1), (4, "Nurse", D2)]


def test_salaries_far_outside_their_group_are_outliers(spark, tmp_path):
    # The quartiles of 100 to 119 and 1000 are 105 and 115. The group of yearly pay is too small to judge.
    monthly = [(n, f"php {n}", None, "monthly", D1) for n in (*range(100, 120), 1000)]
    yearly = [(n, f"php {n}", None, "annual", D1) for n in (*range(200, 218), 9000)]
    root = write_feeds(spark, tmp_path, ROWS | {"salaries": monthly + yearly + monthly[-1:]})
    assert [tuple(r) for r in analytics.salary_outliers(spark, root).collect()] == [(1000, "PHP", "Monthly", 1000.0, 75.0, 145.0)]


def test_a_profile_is_the_fullest_row_of_the_latest_delivery(spark, tmp_path):
    rows = [
        (20, "Media", "11-50", "acme", "1999", D1),
        (20, None, "1-10", "zed", None, D2),
        (20, "Media", None, "beta", None, D2),
        (20, None, None, "aaa", None, D2),
        (21, "Trade", "5-9", "acme", None, D1),
        (None, "Trade", "5-9", "acme", "2001", D2),
    ]
    root = write_feeds(spark, tmp_path, ROWS | {"companies": rows})
    found = sorted(tuple(r) for r in analytics.company_latest_profile(spark, root).collect())
    assert found == [(20, "Media", None, "Beta", None, None, None, D2), (21, "Trade", "5-9", "Acme", None, 5, 9, D1)]


def test_missing_and_mistyped_columns_fail_the_schema_check(spark, tmp_path):
    root = write_feeds(spark, tmp_path, {name: rows for name, rows in ROWS.items() if name != "skills"})
    spark.createDataFrame([("1", D1)], "job_id string, file_date date").write.parquet(f"{root}/skill_feed.parquet")
    found = {(r.feed, r.column_name): (r.found_type, r.ok) for r in quality.validate_feed_schema(spark, root).collect()}
    assert len(found) == sum(name != "file_date" for e in ENTITIES.values() for name, _ in e.feed.columns)
    failed = {key: value for key, value in found.items() if not value[1]}
    assert failed == {("skill_feed", "job_id"): ("string", False), ("skill_feed", "skills"): (None, False)}

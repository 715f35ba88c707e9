"""Cleansing rules on hand-made values, including odd ones (NULLs, padding, placeholders)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobmart.functions import iso_date, parse_post_date, parse_post_date_lenient
from jobmart.plans.cleanse import cleanse_companies, cleanse_descriptions, cleanse_jobs, cleanse_locations, cleanse_salaries, cleanse_skills

LINEAGE = ("", dt.date(2026, 1, 5))


def _rows(spark, schema, rows):
    return spark.createDataFrame([(*r, *LINEAGE) for r in rows], f"{schema}, source_file string, ingestion_date date")


def test_company_rules(spark):
    raw = _rows(
        spark,
        "comp_no bigint, sector string, size_band string, comp_name string, founded string",
        [
            (1, "Tech", "51-200", "  ACME corp ", "1998"),
            (2, "FinTech", "500", "acme...", "2010.0"),
            (3, "Technology", "1000+", "acme,,", "year unknown"),
            (4, "tech", "Unknown", "...acme", "N/A"),
            (5, "N/A", " unknown ", ",,acme", "###"),
            (6, "###", "??", "OPEN AI", "soon"),
            (7, "?", "", "open-ai,", " 2005 "),
            (8, None, None, "???", None),
            (9, "n/a", "10 - 50", " N/A ", "19xx"),
        ],
    )
    out = {r["company_id"]: r for r in cleanse_companies(raw).collect()}
    assert (out[1]["company_size"], out[1]["company_min_size"], out[1]["company_max_size"]) == ("51-200", 51, 200)
    assert (out[2]["company_size"], out[2]["company_min_size"], out[2]["company_max_size"]) == ("500", 500, None)
    assert (out[3]["company_size"], out[3]["company_min_size"]) == ("1000+", None)
    assert (out[4]["company_size"], out[4]["company_min_size"]) == ("Unknown", None)
    assert [out[i]["company_size"] for i in (5, 6, 7)] == [None, None, None]
    assert (out[9]["company_min_size"], out[9]["company_max_size"]) == (10, 50)
    assert [out[i]["founded_year"] for i in (1, 2, 3, 4, 5, 6, 7, 8, 9)] == [1998, 2010, None, None, None, None, 2005, None, None]
    names = [out[i]["company_name"] for i in range(1, 10)]
    assert names == ["Acme Corp", "Acme", "Acme", "acme", ",acme", "OpenAI", "OpenAI", None, None]
    industries = [out[i]["industry"] for i in range(1, 10)]
    assert industries == ["Technology", "FinTechnology", "Technologynology", "tech", None, None, None, None, None]


def test_description_rules(spark):
    texts = [
        "<p>Build **fast** tools!</p>",
        "Join us 🎉 apply now",
        "Hi&#128512;",
        "Apply by applying C#",
        "R&amp;D",
        "<br>",
        None,
        "",
        "\ttabs stay\t",
    ]
    raw = _rows(spark, "job_no bigint, body string", [(i, t) for i, t in enumerate(texts)])
    out = [r["description_text"] for r in cleanse_descriptions(raw).orderBy("job_id").collect()]
    assert out == ["Build fast tools", "Join us   now", "Hi", "Apply by ing C", "R&amp;D", "", None, "", "\ttabs stay\t"]


@pytest.mark.parametrize(
    "text, standard, lenient",
    [
        ("03-15-2024", "2024-03-15", "2024-03-15"),
        ("03/15/2024", "2024-03-15", "2024-03-15"),
        ("2024-03-15", "2024-03-15", "2024-03-15"),
        ("2024/03/15", "2024-03-15", "2024-03-15"),
        ("03-15-24", "2024-03-15", "2024-03-15"),
        ("March 15, 2024", "2024-03-15", "2024-03-15"),
        ("Mar 15 2024", "2024-03-15", "2024-03-15"),
        ("03-15-99", "2099-03-15", "1999-03-15"),
        ("3-5-24", None, "2024-03-05"),
        ("3/5/2024", None, "2024-03-05"),
        ("March 5, 2024", None, "2024-03-05"),
        ("15/03/2024", None, None),
        ("2024-02-30", None, None),
        ("Mar 15, 2024", None, None),
        ("Unknown", None, None),
        ("N/A", None, None),
        ("null", None, None),
        ("??", None, None),
        ("", None, None),
        (None, None, None),
    ],
)
def test_post_dates(spark, text, standard, lenient):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(iso_date(parse_post_date(F.col("t"))).alias("a"), iso_date(parse_post_date_lenient(F.col("t"))).alias("b")).first()
    assert (row["a"], row["b"]) == (standard, lenient)


def test_job_titles_use_dictionary_after_title_case(spark):
    fixes = spark.createDataFrame([("Softwre Dev", "Software Developer"), ("Qa Tst Engr", "QA Test Engineer")], "wrong string, right string")
    raw = _rows(
        spark,
        "job_no bigint, title string, comp_no bigint, loc_no bigint, sal_no bigint, posted string",
        [(1, " SOFTWRE DEV ", 1, 1, 1, None), (2, "qa tst engr", 1, 1, 1, None), (3, "QA Test Engineer", 1, 1, 1, None), (4, "\tdata eng", 1, 1, 1, None), (5, None, None, None, None, None)],
    )
    out = {r["job_id"]: r["job_title"] for r in cleanse_jobs(raw, fixes).collect()}
    assert out == {1: "Software Developer", 2: "QA Test Engineer", 3: "Qa Test Engineer", 4: "\tdata Eng", 5: None}


def test_location_rules(spark):
    rows = [
        ("mnl ph", "?", "###"),
        ("CEBU city", "na", "PH"),
        ("london", None, "UK"),
        ("new york", "NA", "usa"),
        ("austin", "NA", "United States"),
        ("Phoenix", "AMER", "USA"),
        ("Duluth, MN", None, "US"),
        ("remote", "global", "remote worldwide"),
        ("", "?", ""),
        (None, None, None),
    ]
    raw = _rows(spark, "loc_no bigint, city string, area string, ctry string", [(i, *r) for i, r in enumerate(rows)])
    out = [(r["city_name"], r["region"], r["country"]) for r in cleanse_locations(raw).orderBy("location_id").collect()]
    assert out == [
        ("Manila", "APAC", "Philippines"),
        ("Cebu", "APAC", "Philippines"),
        ("London", "EMEA", "UK"),
        ("New York", "AMER", "usa"),
        ("Austin", None, "United States"),
        ("Phoenix", "APAC", "Philippines"),
        ("Manila", "AMER", "US"),
        ("Remote", "Global", "Worldwide"),
        (None, None, None),
        (None, None, None),
    ]


def test_salary_rules(spark):
    rows = [
        (1, "PHP 50000/month", None, None),
        (2, "₱30000-45000", None, "monthly"),
        (3, "$4000 - $6000 per mo", None, "annual"),
        (4, "USD 900 PER MONTH", None, "??"),
        (5, "70000", None, "n/a"),
        (6, "-500", None, None),
        (7, "50,000", None, None),
        (8, "50k", None, None),
        (9, "$90000/year", None, None),
        (10, "N/A", None, None),
        (11, None, "USD", None),
        (12, "$100", None, "monthly"),
        (12, "USD 100", None, "monthly"),
        (12, "$100", None, "monthly"),
    ]
    raw = _rows(spark, "sal_no bigint, pay_text string, currency string, pay_period string", rows)
    out = sorted(
        (r["salary_id"], r["salary"], r["max_salary"], r["currency_type"], r["range_info"], r["currency_inferred"])
        for r in cleanse_salaries(raw).collect()
    )
    assert out == [
        (1, 50000.0, None, "PHP", "Monthly", False),
        (2, 30000.0, 45000.0, "PHP", "Monthly", False),
        (3, 4000.0, 6000.0, "USD", "Monthly", False),
        (4, 900.0, None, "USD", None, False),
        (5, 70000.0, None, None, "N/a", True),
        (6, None, 500.0, None, None, True),
        (12, 100.0, None, "USD", "Monthly", False),
    ]


def test_skill_rules(spark):
    rows = [(1, "Python;SQL|Spark/Git"), (2, "Python, SQL"), (3, "Machine Learning"), (4, "python/aws"), (5, "SQL;SQL"), (6, "N/A"), (7, None), (8, "none")]
    raw = _rows(spark, "job_id bigint, skills string", rows)
    got = {}
    for r in cleanse_skills(raw).collect():
        got.setdefault(r["job_id"], []).append(r["skill"])
    assert got == {
        1: ["Python", "SQL", "Spark", "Git"],
        2: ["Python", "", "SQL"],
        3: ["Machine", "Learning"],
        4: ["pythows"],
        5: ["SQL", "SQL"],
        6: [""],
        8: [""],
    }


def test_a_salary_range_has_two_parts(spark):
    texts = ["10-20-30", "10 - 20", "-500", "5d", "7-8f", "nan", "1.5", ".5-2."]
    raw = _rows(spark, "sal_no bigint, pay_text string, currency string, pay_period string", [(i, t, None, None) for i, t in enumerate(texts)])
    found = {texts[r["salary_id"]]: (r["salary"], r["max_salary"]) for r in cleanse_salaries(raw).collect()}
    assert found == {"10-20-30": (10, 20), "10 - 20": (10, 20), "-500": (None, 500), "7-8f": (7, None), "1.5": (1.5, None), ".5-2.": (0.5, 2)}

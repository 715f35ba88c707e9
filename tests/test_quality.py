"""Screening of delivered job rows before they are loaded."""

from __future__ import annotations

from datetime import date

from jobmart.plans.quality import load_screened_jobs


def test_only_rows_without_a_reason_are_loaded(spark, tmp_path):
    one, two = date(2024, 3, 1), date(2024, 3, 2)
    # Made-up job rows, good and bad.
    jobs = spark.createDataFrame(
        [
            (1, "Cook", 10, 20, 30, "2024-02-28", one),
            (1, "Head Cook", 10, 20, 30, "2024-02-28", two),
            (2, "Clerk", None, None, None, "unknown", one),
            (None, "Driver", 10, 20, 30, None, one),
            (3, "Nurse", 99, 98, 30, "soon", two),
            (4, "Baker", 10, 20, 97, None, two),
            (4, "Baker", 10, 20, 97, None, two),
        ],
        "job_no long, title string, comp_no long, loc_no long, sal_no long, posted string, file_date date",
    )
    companies, locations, salaries = (
        spark.createDataFrame([(i,), (None,)], f"{c} long") for i, c in ((10, "comp_no"), (20, "loc_no"), (30, "sal_no"))
    )
    loaded, held = load_screened_jobs(spark, jobs, companies, locations, salaries, str(tmp_path))
    assert held.columns == [*jobs.columns, "reason"]
    assert sorted((r.job_no or 0, r.reason) for r in held.collect()) == [
        (0, "missing_id"),
        (3, "bad_date"),
        (3, "unknown_company"),
        (3, "unknown_location"),
        (4, "unknown_salary"),
        (4, "unknown_salary"),
    ]
    assert sorted((r.job_no, r.title, r.ingestion_date) for r in loaded.collect()) == [(1, "Head Cook", two), (2, "Clerk", one)]

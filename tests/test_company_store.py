"""The stored company history, updated delivery by delivery, and the postings that read it."""

from __future__ import annotations

import datetime as dt

import pytest

from jobmart.plans.backfill import Deliveries
from jobmart.plans.company_store import CompanyStore, companies_as_delivered
from jobmart.plans.history import company_history

DAYS = [dt.date(2026, 1, n) for n in (5, 6, 7, 8)]
FEED = "comp_no long, sector string, size_band string, comp_name string, founded string, file_date date"
# Made-up companies: one changes its name, one is sent again unchanged, one arrives late, one has no id.
ROWS = [
    (1, "Retail", "1-10", "first name", "1990", DAYS[0]),
    (2, "Retail", "1-10", "steady", "1991", DAYS[0]),
    (None, "Retail", "1-10", "nobody", "1992", DAYS[0]),
    (2, "Retail", "1-10", "steady", "1991", DAYS[1]),
    (1, "Retail", "1-10", "second name", "1990", DAYS[2]),
    (1, "Retail", "1-10", "second name", "1990", DAYS[2]),
    (3, "Retail", "500", "late", "1993", DAYS[3]),
]


def _deliveries(spark, upto):
    feed = spark.createDataFrame([r for r in ROWS if r[-1] <= upto], FEED)
    return Deliveries(spark, {"company_feed": feed}, None)


def _rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_each_store_continues_where_the_last_ended(spark, tmp_path):
    path = str(tmp_path / "layers" / "history")
    for upto in DAYS:
        store = CompanyStore(spark, path)
        assert store.update(_deliveries(spark, upto)) == [upto]
        whole = company_history(_deliveries(spark, upto), tracked=True)
        assert _rows(store.read().select(*whole.columns)) == _rows(whole)
    assert CompanyStore(spark, path).update(_deliveries(spark, DAYS[-1])) == []
    with pytest.raises(ValueError, match="holds a history"):
        store.begin(_deliveries(spark, DAYS[-1]), DAYS[0])


def test_later_deliveries_leave_earlier_postings_alone(spark):
    jobs = [(n, company, DAYS[n % 4]) for n, company in enumerate([1, 1, 1, 1, 2, 3, None, 3, 9])]
    postings = spark.createDataFrame([*jobs, jobs[0]], "job_id long, company_id long, ingestion_date date")
    names = {}
    for upto in DAYS:
        found = companies_as_delivered(postings, company_history(_deliveries(spark, upto), tracked=True))
        now = sorted((r["job_id"], r["company_name"] or "") for r in found.collect() if r["ingestion_date"] <= upto)
        assert all((job, name) in now for job, name in names.items())
        names.update(now)
    assert [names[n] for n in range(4)] == ["First Name", "First Name", "Second Name", "Second Name"]
    assert names[4] == "Steady" and names[5] == "" and names[6] == "" and names[7] == "Late" and names[8] == ""
    assert len(now) == 10

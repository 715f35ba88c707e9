"""Processed salaries after several deliveries, worked out in one pass."""

from __future__ import annotations

import datetime as dt

from jobmart.plans.backfill import Deliveries, processed_state
from jobmart.plans.entities import ENTITIES

from test_key_shuffles import shuffles_of

DAYS = [dt.date(2026, 1, day) for day in (5, 6, 7)]


def test_ids_keep_their_last_rows_with_an_amount(spark):
    rows = [
        (1, "PHP 100", DAYS[0]),
        (1, "negotiable", DAYS[2]),
        (2, "PHP 200", DAYS[0]),
        (2, "PHP 300", DAYS[1]),
        (2, "PHP 300", DAYS[1]),
        (None, "PHP 400", DAYS[0]),
        (3, "negotiable", DAYS[0]),
    ]
    feed = spark.createDataFrame(rows, "sal_no bigint, pay_text string, file_date date")
    feed = feed.selectExpr("sal_no", "pay_text", "CAST(NULL AS string) AS currency", "'monthly' AS pay_period", "file_date")
    state = processed_state(Deliveries(spark, {"salary_feed": feed}, None), ENTITIES["salaries"], DAYS)
    assert shuffles_of(state, "currency_type") <= 2
    found = {(r["salary_id"], int(r["salary"]), r["ingestion_date"], r["processed_date"]) for r in state.collect()}
    assert found == {(1, 100, DAYS[0], DAYS[1]), (2, 300, DAYS[1], DAYS[2]), (None, 400, DAYS[0], DAYS[2])}
    assert state.count() == 3

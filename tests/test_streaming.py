"""Streams over a landing folder whose deliveries have several files each."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from jobmart.plans.entities import ENTITIES
from jobmart.streaming import deliveries as S

# Made-up job rows: (delivery, file within it) -> rows of (job_no, comp_no, posted).
FILES = {
    (date(2024, 3, 1), 0): [(1, 10, "2024-02-28")],
    (date(2024, 3, 1), 1): [(2, 10, "2024-01-02"), (3, 11, "2024-02-27")],
    (date(2024, 3, 1), 2): [(4, 10, "2024-02-28"), (None, 12, "2024-02-28")],
    (date(2024, 3, 2), 0): [(5, 11, "2024-03-02")],
    (date(2024, 3, 2), 1): [(6, 13, "2024-01-29"), (7, 13, "2024-01-28")],
    (date(2024, 3, 2), 2): [(8, 10, "2024-03-05")],
}


def land(spark, folder, files):
    """Write each file on its own, in order."""
    schema = S.landing_schema(ENTITIES["jobs"].feed)
    for (day, _), rows in files:
        values = [{"job_no": j, "comp_no": c, "posted": p, "file_date": day} for j, c, p in rows]
        full = [tuple(v.get(f.name) for f in schema.fields) for v in values]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture
def run(spark, tmp_path):
    def twice(job):
        """Run over the first four files, so a delivery is cut by the stop, then over the rest."""
        landing, out, state = (str(tmp_path / n) for n in ("landing", "out", "state"))
        files = list(FILES.items())
        for some in (files[:4], files[4:]):
            land(spark, landing, some)
            job(spark, landing, out, state, deliveries_per_batch=1)
        return out

    return twice


def test_alert_covers_all_files_of_the_first_delivery(spark, run):
    got = {tuple(r) for r in S.new_company_alerts_result(spark, run(S.new_company_alerts)).collect()}
    first, second = date(2024, 3, 1), date(2024, 3, 2)
    assert got == {(10, first, 1, 3), (11, first, 3, 1), (12, first, None, 1), (13, second, 6, 2)}


def test_watermark_follows_earlier_deliveries_only(spark, run):
    got = {tuple(r) for r in S.daily_postings_result(spark, run(S.daily_postings)).collect()}
    # The first delivery has no watermark; the second one's is 2024-02-28 less 30 days.
    assert got == {
        (date(2024, 1, 2), 1, 1),
        (date(2024, 2, 27), 1, 1),
        (date(2024, 2, 28), 2, 2),
        (date(2024, 3, 2), 1, 1),
        (date(2024, 1, 29), 1, 1),
    }


def test_priced_postings_equal_all_pairs(spark, tmp_path):
    """Announcements against a comparison of all made-up rows; the feeds run apart, and a stop lies between."""
    draw = random.Random(4)
    days = [date(2024, 3, 1) + timedelta(n) for n in (0, 9, 31, 39, 40, 75)]
    texts = ["100", "PHP 200 - 300", "b 5", "n/a", None]
    jobs = {d: [(draw.choice([1, 2, 3, None]), draw.choice([7, 8, 9, None])) for _ in range(4)] for d in days}
    pay = {d: [(draw.choice([7, 8, 9, None]), draw.choice(texts)) for _ in range(3)] for d in days if d != days[1]}
    landings = [str(tmp_path / n) for n in ("jobs", "pay")]

    def deliver(some):
        for landing, entity, names, rows in ((landings[0], "jobs", ("job_no", "sal_no"), jobs), (landings[1], "salaries", ("sal_no", "pay_text"), pay)):
            schema = S.landing_schema(ENTITIES[entity].feed)
            for day in (d for d in some if d in rows):
                values = [dict(zip(names, r), file_date=day) for r in rows[day] + rows[day][:1]]
                table = spark.createDataFrame([tuple(v.get(f.name) for f in schema.fields) for v in values], schema)
                table.coalesce(1).write.mode("append").parquet(landing)

    out = str(tmp_path / "out")
    for some in (days[:3], days[3:]):
        deliver(some)
        S.priced_postings(spark, *landings, out, str(tmp_path / "state"), deliveries_per_batch=1)
    met = {}
    for job_day, job_rows in jobs.items():
        for pay_day, pay_rows in pay.items():
            for job, wanted in job_rows:
                for salary, text in pay_rows:
                    if None not in (job, wanted) and wanted == salary and text in texts[:2] and abs((job_day - pay_day).days) <= 30:
                        met.setdefault((job, salary), {}).setdefault(max(job_day, pay_day), set()).add(text)
    expected = {(*pair, min(found), tuple(sorted(found[min(found)]))) for pair, found in met.items()}
    got = [(r.job_id, r.salary_id, r.announced_date, tuple(r.pay_texts)) for r in S.priced_postings_result(spark, out).collect()]
    assert len(expected) > 3 and sorted(got) == sorted(expected)

"""Counts of skills keep little in memory for each group."""

from __future__ import annotations

import pytest

from jobmart.plans import analytics, skills


@pytest.mark.parametrize(
    "report, heavy",
    [(skills.top_skills_per_title, "count(distinct"), (analytics.approx_distinct_skills_per_company, "approx_count_distinct")],
)
def test_groups_keep_neither_ids_nor_large_registers(spark, sf_small, capsys, report, heavy):
    report(spark, sf_small).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan
    assert heavy not in plan

"""Stored layers: restart after a stop, replay, reattach and reset."""

from __future__ import annotations

from jobmart.plans import layers


def test_replay_changes_nothing(spark, sf_small):
    rows = layers.replay_delivery(spark, sf_small).collect()
    assert len(rows) == 18
    assert all(r["same"] and r["rows_before"] == r["rows_after"] for r in rows)


def test_restart_equals_uninterrupted_load(spark, sf_small):
    for step in ("staged:dim_jobs", "after:processed_salaries", "staged:raw_skills", "committed:raw_locations"):
        rows = layers.restart_after_stop(spark, sf_small, stop_at=step).collect()
        assert len(rows) == 18
        assert all(r["same"] for r in rows), (step, [r for r in rows if not r["same"]])


def test_reopen_attaches_all_tables(spark, sf_small):
    rows = layers.reopen_layers(spark, sf_small).collect()
    assert len(rows) == 18
    assert all(r["row_count"] > 0 for r in rows)


def test_reset_empties_layers(spark, sf_small):
    rows = {r["layer"]: r["table_count"] for r in layers.reset_layers_job(spark, sf_small).collect()}
    assert rows == {"bronze": 0, "silver": 0, "gold": 0}


def test_incremental_load_reports_every_table(spark, sf_small):
    rows = {r["table_name"]: (r["row_count"], r["max_key"]) for r in layers.incremental_load(spark, sf_small).collect()}
    assert len(rows) == 18
    for name, (count, top) in rows.items():
        assert (top is not None) == name.startswith("dim_")
        if name.startswith("dim_"):
            assert top >= count

"""Missed deliveries, small-file merges, attached tables and the wide posting table, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import time
from pathlib import Path

import pytest

from jobmart.plans.backfill import Deliveries
from jobmart.plans.entities import ENTITIES
from jobmart.plans.load import LayerLoader
from jobmart.sources.tables import Layout, LoadStopped, attach_layers, table_version

D1, D2, D3 = (dt.date(2026, 1, d) for d in (5, 6, 7))
ROWS = {
    "jobs": [
        (1, "data engineer", 10, 5, 7, "01-02-2026", D1),
        (1, "data engineer ii", 10, 5, 7, "01-03-2026", D2),
        (None, "welder", None, None, None, None, D2),
        (2, "nurse", 11, 6, 8, "2026-01-04", D3),
    ],
    # One company id has two rows in its delivery.
    "companies": [(10, "Media", "11-50", "acme", "1999", D2), (10, "Media", "11-50", "acme two", "1999", D2), (11, None, None, None, None, D1)],
    "locations": [(5, "cebu city", "na", "ph", D1), (5, "manila", "na", "ph", D3)],
    "salaries": [(7, "php 100-200", None, "monthly", D1), (7, "php 300", None, "monthly", D2), (7, "php 300", None, "monthly", D2)],
    "skills": [(1, "Go; SQL ;sql", D2), (1, "Java", D1), (None, "C", D2)],
    "descriptions": [(1, "<p>build</p>", D1)],
}


@pytest.fixture
def deliveries(spark):
    feeds = {}
    for name, rows in ROWS.items():
        feed = ENTITIES[name].feed
        schema = ", ".join(f"{n} {kind}" for n, kind in feed.columns if n != "file_date")
        feeds[feed.name] = spark.createDataFrame(rows, f"{schema}, file_date date")
    return Deliveries(spark, feeds, spark.createDataFrame([], "wrong string, right string"))


def _without(d, day):
    return Deliveries(d.spark, {n: f.filter(f.file_date != day) for n, f in d.feeds.items()}, d.fixes)


def test_a_first_load_leaves_only_files_in_use(spark, deliveries, tmp_path):
    loader = LayerLoader(spark, Layout(str(tmp_path), "room_test_"), deliveries)
    loader.load_all()
    unused = []
    for layer, _, e in loader.tables():
        path = loader.path(e, layer)
        used = table_version(spark, path).folders
        stored = {str(f.parent.relative_to(path)) for f in Path(path).glob("_write=*/**/*.parquet")}
        unused += stored - set(used)
    assert not unused


def _unused(loader, entity, layer):
    """Data files of a table outside the folders of its current state."""
    path = Path(loader.path(entity, layer))
    version = table_version(loader.spark, str(path))
    folders = version.folders if version else ()
    return [f for f in path.rglob("*.parquet") if str(f.parent.relative_to(path)) not in folders]


def test_large_dimensions_take_turns(spark, deliveries, tmp_path):
    loader = LayerLoader(spark, Layout(str(tmp_path), "turns_test_"), deliveries)
    running, together = set(), []

    def step(e):
        running.add(e.name)
        time.sleep(0.1)
        together.append({"descriptions", "skills"} <= running)
        running.discard(e.name)

    loader.each_dimension(step)
    assert together == [False] * 6


def _contents(loader):
    return {table: sorted(map(str, loader.read(e, layer).collect())) for layer, table, e in loader.tables()}


def test_another_session_finds_the_tables_and_loads_on(spark, deliveries, tmp_path):
    once = LayerLoader(spark, Layout(str(tmp_path / "a"), "attach_a_"), deliveries)
    first = LayerLoader(spark, Layout(str(tmp_path / "b"), "attach_b_"), deliveries)
    for loader in (once, first):
        loader.load_delivery(D1)
        loader.load_delivery(D2)
    names = Layout(str(tmp_path / "b"), "attach_c_")
    later = spark.newSession()
    assert len(attach_layers(later, names)) == 18
    assert later.table("attach_c_bronze.raw_jobs").count() == 2
    again = LayerLoader(later, names, deliveries)
    again.load_delivery(D3)
    once.load_delivery(D3)
    assert _contents(again) == _contents(once)


def test_a_load_stopped_anywhere_can_be_run_again(spark, deliveries, tmp_path):
    whole = LayerLoader(spark, Layout(str(tmp_path / "whole"), "stop_whole_"), deliveries)
    for day in (D1, D2):
        whole.load_delivery(day)
    expected = _contents(whole)
    for i, stop in enumerate(("staged:raw_jobs", "committed:raw_jobs", "after:processed_skills", "staged:dim_companies")):

        def hook(step, path, stop=stop):
            if step == stop:
                raise LoadStopped(step)

        loader = LayerLoader(spark, Layout(str(tmp_path / str(i)), f"stop_{i}_"), deliveries)
        loader.load_delivery(D1)
        loader.on_step = hook
        with pytest.raises(LoadStopped):
            loader.load_delivery(D2)
        loader.on_step = None
        loader.load_delivery(D2)
        assert _contents(loader) == expected, stop

"""Landing readers: CSV binds by position, multi-line JSON by name; schema checks stop bad feeds."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from jobmart.sources.feeds import JOB_FEED, SKILL_FEED, FeedSchemaError, check_feed, read_landing_batch
from jobmart.sources import tables
from jobmart.sources.tables import (
    data_files,
    merge_small_files,
    read_table,
    remove_unused_files,
    rewrite_table,
    table_or_empty,
    upsert_partitions,
)


def test_csv_binds_by_position_and_json_by_name(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    day = "2026-01-05"
    os.makedirs(f"{root}/{day}/job_feed")
    # Made-up job rows; the header names differ from the schema on purpose.
    with open(f"{root}/{day}/job_feed/part.csv", "w") as fh:
        fh.write("Job.ID,job_Title ,Comp_ID,Loc.ID,SalID,Post.Date\n")
        fh.write("1, Data Eng ,10,2,3,03-15-2024\n")
        fh.write("x,,,,,\n")
    jobs = read_landing_batch(spark, root, day, JOB_FEED, "csv").collect()
    assert [tuple(r) for r in jobs] == [
        (1, " Data Eng ", 10, 2, 3, "03-15-2024", dt.date(2026, 1, 5)),
        (None, None, None, None, None, None, dt.date(2026, 1, 5)),
    ]
    os.makedirs(f"{root}/{day}/skill_feed")
    with open(f"{root}/{day}/skill_feed/part.json", "w") as fh:
        json.dump([{"skills": "SQL;Go", "job_id": 7, "extra": 1}, {"job_id": 8, "skills": ""}], fh)
    skills = read_landing_batch(spark, root, day, SKILL_FEED, "json").collect()
    assert sorted(tuple(r)[:2] for r in skills) == [(7, "SQL;Go"), (8, "")]


def test_schema_check_rejects_mistyped_feed(spark):
    ok = spark.createDataFrame([], "job_id bigint, skills string, file_date date")
    check_feed(ok, SKILL_FEED)
    bad = spark.createDataFrame([], "job_id string, skills string, file_date date")
    with pytest.raises(FeedSchemaError):
        check_feed(bad, SKILL_FEED)


def test_tables_round_trip_hostile_names(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="table-"), "raw")
    df = spark.createDataFrame([(1, "a", dt.date(2026, 1, 5))], "`Comp.ID` bigint, `cmpnyName ` string, ingestion_date date")
    stored = rewrite_table(spark, df, path, ["ingestion_date"])
    assert stored.columns == ["Comp.ID", "cmpnyName ", "ingestion_date"]
    assert [tuple(r) for r in read_table(spark, path).collect()] == [(1, "a", dt.date(2026, 1, 5))]
    empty = table_or_empty(spark, path + "-missing", df, "k")
    assert empty.columns == ["k", "Comp.ID", "cmpnyName ", "ingestion_date"] and empty.count() == 0


class Stopped(RuntimeError):
    pass


def _stop_at(name):
    def hook(step, path):
        if step.startswith(name):
            raise Stopped

    return hook


DAYS = [dt.date(2026, 1, d) for d in (5, 6, 7)]
SCHEMA = "k bigint, v string, day date"


def _table(spark, rows):
    path = os.path.join(tempfile.mkdtemp(prefix="table-"), "raw")
    rewrite_table(spark, spark.createDataFrame(rows, SCHEMA), path, ["day"])
    return path


def _rows(spark, path):
    return sorted(((r["k"], r["v"], r["day"]) for r in read_table(spark, path).collect()), key=str)


def test_stopped_rewrites_leave_the_table_as_it_was(spark):
    path = _table(spark, [(1, "first", DAYS[0])])
    for text in ("second", "third"):
        with pytest.raises(Stopped):
            rewrite_table(spark, spark.createDataFrame([(1, text, DAYS[0])], SCHEMA), path, ["day"], on_step=_stop_at("staged"))
        assert _rows(spark, path) == [(1, "first", DAYS[0])]
    # A rewrite may read the table that it replaces.
    rewrite_table(spark, read_table(spark, path).selectExpr("k + 1 AS k", "v", "day"), path, ["day"])
    assert _rows(spark, path) == [(2, "first", DAYS[0])]


@pytest.mark.parametrize("step", ["staged", "committed"])
def test_a_stopped_upsert_can_be_run_again(spark, step):
    before = [(1, "a", DAYS[0]), (2, "b", DAYS[0]), (3, "c", DAYS[1]), (None, "d", DAYS[2])]
    path = _table(spark, before)
    change = spark.createDataFrame([(1, "new", DAYS[0]), (3, "new", DAYS[0]), (None, "new", DAYS[0])], SCHEMA)
    after = sorted([(1, "new", DAYS[0]), (2, "b", DAYS[0]), (3, "new", DAYS[0]), (None, "new", DAYS[0])], key=str)
    with pytest.raises(Stopped):
        upsert_partitions(spark, change, path, ["k"], "day", on_step=_stop_at(step))
    assert _rows(spark, path) == (sorted(before, key=str) if step == "staged" else after)
    upsert_partitions(spark, change, path, ["k"], "day")
    assert _rows(spark, path) == after


def test_an_upsert_leaves_other_partitions_where_they_are(spark):
    path = _table(spark, [(1, "a", DAYS[0]), (2, "b", DAYS[1])])
    before = set(data_files(spark, path))
    upsert_partitions(spark, spark.createDataFrame([(1, "new", DAYS[0])], SCHEMA), path, ["k"], "day")
    assert [f[-10:] for f in before & set(data_files(spark, path))] == ["2026-01-06"]


def test_small_files_merge_without_a_change_of_rows(spark):
    path = _table(spark, [(0, "x", DAYS[0])])
    many = spark.range(300).selectExpr("id % 50 AS k", "'x' AS v", "date_add(date'2026-01-05', cast(id % 2 AS int)) AS day").repartition(6)
    folders = tables._write(many, path, ["day"])
    tables._switch(spark, path, tables.Version(many.schema, ("day",), tuple(folders)))
    rows = _rows(spark, path)
    assert {n for n, _ in data_files(spark, path).values()} == {6}
    with pytest.raises(Stopped):
        merge_small_files(spark, path, on_step=_stop_at("staged"))
    assert _rows(spark, path) == rows
    assert len(merge_small_files(spark, path)) == 2
    assert remove_unused_files(spark, path) == []
    assert _rows(spark, path) == rows and len(rows) == 300
    assert [n for n, _ in data_files(spark, path).values()] == [1, 1]
    assert merge_small_files(spark, path) == []
    # A partition above the size limit keeps several files.
    size = min(b for _, b in data_files(spark, path).values())
    folders = tables._write(many, path, ["day"])
    tables._switch(spark, path, tables.Version(many.schema, ("day",), tuple(folders)))
    merge_small_files(spark, path, file_bytes=2 * size)
    assert _rows(spark, path) == rows
    assert all(1 <= n < 6 for n, _ in data_files(spark, path).values())


def test_only_files_of_this_process_are_deleted(spark, monkeypatch):
    path = _table(spark, [(1, "old", DAYS[0])])
    monkeypatch.setattr(tables, "_own_writes", set())
    rewrite_table(spark, spark.createDataFrame([(1, "new", DAYS[0])], SCHEMA), path, ["day"])
    assert len(remove_unused_files(spark, path)) == 1
    assert _rows(spark, path) == [(1, "new", DAYS[0])]

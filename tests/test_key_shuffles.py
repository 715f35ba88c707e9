"""Surrogate keys and refreshes move the wide columns of a table as seldom as possible."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from jobmart.operators.keys import assign_keys, keys_from_history, keys_granted
from jobmart.operators.merge import refresh
from jobmart.plans.layers import row_counts
from jobmart.sources.tables import data_files, merge_small_files, read_table, rewrite_table


def shuffles_of(df: DataFrame, column: str) -> int:
    """How many exchanges of the plan carry ``column``."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return len(re.findall(rf"\(\d+\) Exchange\nInput \[\d+\]: \[[^\n]*\b{column}#", plan))


def test_a_partition_of_several_files_is_merged_into_as_many_as_it_needs(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.range(4000).selectExpr("id", "sha2(string(id), 256) AS body", "DATE'2026-01-05' AS day").repartition(16)
    rewrite_table(spark, rows, path, ["day"], gather=False)
    ((count, size),) = data_files(spark, path).values()
    assert count == 16
    merge_small_files(spark, path, file_bytes=-(-size // 8))
    assert [n for n, _ in data_files(spark, path).values()] == [8]
    assert read_table(spark, path).distinct().count() == 4000


@pytest.mark.parametrize("parent", [None, ["job"]])
def test_rows_are_shuffled_once_to_get_their_keys(spark, parent):
    rows = [(1, "a", "long text"), (1, "a", "other text"), (None, "b", None), (2, None, "x")]
    source = spark.createDataFrame(rows, "job bigint, skill string, body string")
    existing = spark.createDataFrame([(5, 1, "a"), (2, None, "b")], "k bigint, job bigint, skill string")
    keyed = assign_keys(existing, source, ["job", "skill"], "k", issued=7, parent_keys=parent)
    assert shuffles_of(keyed, "body") == 1
    assert {(r["body"], r["k"]) for r in keyed.collect()} == {("long text", 5), ("other text", 8), (None, 2), ("x", 9)}


def test_a_refresh_of_every_key_shuffles_no_rows(spark):
    stored = spark.createDataFrame([(1, "old"), (None, "old")], "k bigint, body string")
    new = spark.createDataFrame([(None, "new"), (1, "new"), (3, "new")], "k bigint, body string")
    merged = refresh(stored, new, ["k"], new)
    assert shuffles_of(merged, "body") == 0
    assert {tuple(r) for r in merged.collect()} == {(None, "new"), (1, "new"), (3, "new")}
    kept = refresh(stored, new.filter("k = 3"), ["k"], new.filter("k IS NOT NULL"))
    assert {tuple(r) for r in kept.collect()} == {(None, "old"), (3, "new")}


def test_keys_of_a_history_are_summed_per_parent_and_load(spark):
    # Job 1 loses "b" in the second load and gets it back in the third, with a new key.
    changes = [(1, "a", 1, 2), (1, "b", 1, 1), (None, "c", 1, 1), (1, "a", 2, 1), (1, "a", 3, 2), (1, "b", 3, 1), (2, None, 3, 1)]
    changes = spark.createDataFrame(changes, "job bigint, skill string, run int, n bigint")
    granted = keys_granted(changes, changes.select("job", "run"), ["job", "skill"], ["job"])
    assert sorted(r["issued"] for r in granted.issued.collect()) == [1, 1, 2, 3]
    rows = spark.createDataFrame([(1, "a", "x"), (1, "a", "y"), (1, "b", "x"), (None, "c", "x"), (2, None, "x")], "job bigint, skill string, body string")
    keyed = keys_from_history(rows, granted, ["job", "skill"], ["job"], "k")
    assert {tuple(r) for r in keyed.collect()} == {(2, 1, "a", "x"), (5, 1, "a", "y"), (6, 1, "b", "x"), (1, None, "c", "x"), (7, 2, None, "x")}


def test_tables_are_compared_without_moving_their_texts(spark):
    before = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "")], "k bigint, body string")
    after = spark.createDataFrame([("a", 1), ("", 2), ("", 3)], "body string, k bigint")
    counts = row_counts(before, after)
    assert shuffles_of(counts, "body") == 0
    assert sorted((r["_b"], r["_a"]) for r in counts.collect()) == [(0, 1), (1, 0), (1, 1), (2, 1)]

"""Merges, surrogate keys and distributed running totals against brute force."""

from __future__ import annotations

import datetime as dt
import random

from jobmart.operators.keys import assign_keys
from jobmart.operators.merge import newer_rows, replace_children, scd1, scd2, scd2_open
from jobmart.operators.positions import dense_positions, exclusive_running_sum


def test_scd1_replaces_keys_null_safely(spark):
    target = spark.createDataFrame([(1, None, "a"), (1, None, "a2"), (2, 5, "b"), (3, 6, "c")], "k bigint, k2 bigint, v string")
    source = spark.createDataFrame([(1, None, "x"), (2, 5, "y"), (2, 5, "y"), (4, 7, "z")], "k bigint, k2 bigint, v string")
    out = sorted(tuple(r) for r in scd1(target, source, ["k", "k2"]).collect())
    assert out == [(1, None, "x"), (2, 5, "y"), (2, 5, "y"), (3, 6, "c"), (4, 7, "z")]
    again = sorted(tuple(r) for r in scd1(scd1(target, source, ["k", "k2"]), source, ["k", "k2"]).collect())
    assert again == out


def test_replace_children_clears_emptied_parents(spark):
    target = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "job_id bigint, skill string")
    source = spark.createDataFrame([(1, "b"), (1, "c")], "job_id bigint, skill string")
    parents = spark.createDataFrame([(1,), (2,)], "job_id bigint")
    out = sorted(tuple(r) for r in replace_children(target, source, ["job_id"], parents).collect())
    assert out == [(1, "b"), (1, "c")]


def test_type1_keys_across_deliveries(spark):
    empty = spark.createDataFrame([], "dim_company_key bigint, company_id bigint")
    first = spark.createDataFrame([(10, "A"), (20, "B")], "company_id bigint, name string")
    d1 = assign_keys(empty, first, ["company_id"], "dim_company_key")
    second = spark.createDataFrame([(10, "A"), (20, "B2"), (5, "C")], "company_id bigint, name string")
    d2 = assign_keys(d1, second, ["company_id"], "dim_company_key")
    assert sorted(tuple(r) for r in d2.collect()) == [(1, 10, "A"), (2, 20, "B2"), (3, 5, "C")]


def test_keys_follow_occurrences_and_are_never_reused(spark):
    empty = spark.createDataFrame([], "k bigint, job_id bigint")
    s1 = spark.createDataFrame([(1, "a"), (1, "b"), (None, "n")], "job_id bigint, skill string")
    d1 = assign_keys(empty, s1, ["job_id"], "k")
    assert sorted((r["k"], r["job_id"], r["skill"]) for r in d1.collect()) == [(1, None, "n"), (2, 1, "a"), (3, 1, "b")]
    s2 = spark.createDataFrame([(1, "c"), (None, "n")], "job_id bigint, skill string")
    d2 = assign_keys(d1, s2, ["job_id"], "k", issued=3)
    assert sorted((r["k"], r["job_id"], r["skill"]) for r in d2.collect()) == [(1, None, "n"), (2, 1, "c")]
    s3 = spark.createDataFrame([(1, "c"), (1, "d"), (None, "n")], "job_id bigint, skill string")
    d3 = assign_keys(d2, s3, ["job_id"], "k", issued=3)
    assert sorted((r["k"], r["job_id"], r["skill"]) for r in d3.collect()) == [(1, None, "n"), (2, 1, "c"), (4, 1, "d")]


def test_keys_do_not_depend_on_partitioning(spark):
    rows = [(i % 37 if i % 11 else None, f"v{i}") for i in range(500)]
    empty = spark.createDataFrame([], "k bigint, id bigint")
    src = spark.createDataFrame(rows, "id bigint, v string")
    results = []
    for parts in (1, 16):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        results.append(sorted(tuple(r) for r in assign_keys(empty, src.repartition(parts), ["id"], "k").collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
    assert sorted(r[0] for r in results[0]) == list(range(1, 501))


def test_running_sum_matches_brute_force(spark):
    random.seed(3)
    rows = [(random.randint(0, 50), random.choice([None, "a", "b", "c"]), i, random.randint(0, 9)) for i in range(400)]
    df = spark.createDataFrame(rows, "a int, b string, id int, w int")
    got = {r["id"]: r["before"] for r in exclusive_running_sum(df, ["a", "b", "id"], "w", "before", partitions=7).collect()}
    ordered = sorted(rows, key=lambda r: (r[0], (r[1] is not None, r[1] or ""), r[2]))
    acc, want = 0, {}
    for r in ordered:
        want[r[2]] = acc
        acc += r[3]
    assert got == want
    pos = {r["id"]: r["p"] for r in dense_positions(df, ["a", "b", "id"], "p").collect()}
    assert sorted(pos.values()) == list(range(1, 401))


def test_scd2_closes_and_opens_versions(spark):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    h = scd2_open(spark.createDataFrame([(1, "A")], "id bigint, name string"), t1)
    h = scd2(h, spark.createDataFrame([(1, "B"), (2, "C")], "id bigint, name string"), ["id"], t2)
    got = sorted((r["id"], r["name"], r["effective_start_date"], r["effective_end_date"], r["is_current"]) for r in h.collect())
    assert got == [(1, "A", t1, t2, False), (1, "B", t2, None, True), (2, "C", t2, None, True)]
    same = scd2(h, spark.createDataFrame([(1, "B"), (2, "D")], "id bigint, name string"), ["id"], dt.datetime(2026, 3, 1), tracked=["name"])
    current = sorted((r["id"], r["name"]) for r in same.filter("is_current").collect())
    assert current == [(1, "B"), (2, "D")]
    assert same.filter("id = 1").count() == 2


def test_upserts_of_newer_rows_are_order_independent(spark):
    def upsert_newer(existing, batch, keys, day):
        fresh = newer_rows(existing, batch, keys, day)
        return fresh if existing is None else scd1(existing, fresh, keys)

    schema = "k bigint, v string, d date"
    a = spark.createDataFrame([(1, "a1", dt.date(2026, 1, 1)), (2, "b1", dt.date(2026, 1, 1))], schema)
    b = spark.createDataFrame([(1, "a2", dt.date(2026, 1, 2)), (1, "a2", dt.date(2026, 1, 2))], schema)
    forward = upsert_newer(upsert_newer(None, a, ["k"], "d"), b, ["k"], "d")
    backward = upsert_newer(upsert_newer(None, b, ["k"], "d"), a, ["k"], "d")
    replayed = upsert_newer(forward, b, ["k"], "d")
    expect = sorted([(1, "a2", dt.date(2026, 1, 2)), (1, "a2", dt.date(2026, 1, 2)), (2, "b1", dt.date(2026, 1, 1))])
    for df in (forward, backward, replayed):
        assert sorted(tuple(r) for r in df.collect()) == expect


def test_merges_take_raw_column_names(spark):
    stored = spark.createDataFrame([(1, "old"), (None, "old"), (2, "stays")], "`Comp.ID` bigint, `JobId ` string")
    new = spark.createDataFrame([(1, "new"), (None, "new")], "`Comp.ID` bigint, `JobId ` string")
    want = [(None, "new"), (1, "new"), (2, "stays")]
    for merged in (scd1(stored, new, ["Comp.ID"]), replace_children(stored, new, ["Comp.ID"])):
        assert sorted((tuple(r) for r in merged.collect()), key=str, reverse=False) == sorted(want, key=str)
        assert merged.columns == ["Comp.ID", "JobId "]

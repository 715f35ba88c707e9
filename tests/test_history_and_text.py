"""History views, text matching and graph analytics against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobmart.operators.graph import connected_components
from jobmart.operators.merge import scd2, scd2_open
from jobmart.plans.backfill import Deliveries, Snapshot
from jobmart.plans.history import HISTORY_COLUMNS, TRACKED, _cleansed_company_rows, company_history
from jobmart.plans.skills import cooccurrence, next_ranks, pagerank, skill_rows
from jobmart.plans.text_match import near_duplicate_pairs, nearest_canonical, reposts, skill_mentions


def _first_deliveries(d: Deliveries, n: int) -> Deliveries:
    cut = d.dates()[n - 1]
    feeds = {k: v.filter(F.col("file_date") <= F.lit(cut)) for k, v in d.feeds.items()}
    return Deliveries(d.spark, feeds, d.fixes, d.label)


@pytest.mark.parametrize("tracked", [False, True])
def test_company_history_equals_merging_each_delivery(spark, odd_dir, tracked):
    d = _first_deliveries(Deliveries.from_dir(spark, odd_dir), 8)
    rows = _cleansed_company_rows(d)
    history = None
    for day in d.dates(["company_feed"]):
        batch = rows.filter(F.col("file_date") == F.lit(day)).select(*HISTORY_COLUMNS)
        as_of = dt.datetime.combine(day, dt.time())
        if history is None:
            history = scd2_open(batch.distinct() if tracked else batch, as_of)
        else:
            history = scd2(history, batch, ["company_id"], as_of, tracked=list(TRACKED) if tracked else None)
        history = history.checkpoint()
    got = company_history(d, tracked)
    assert got.exceptAll(history).count() == 0 and history.exceptAll(got).count() == 0


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_fuzzy_titles_match_brute_force(spark, sf_small):
    s = Snapshot(spark, sf_small)
    jobs = s.processed("jobs")
    got = {r["job_title"]: (r["canonical_title"], r["distance"], r["postings"]) for r in nearest_canonical(jobs, s.d.fixes).collect()}
    canon = sorted({r["right"] for r in s.d.fixes.collect()})
    counts = {}
    for r in jobs.collect():
        if r["job_title"] is not None:
            counts[r["job_title"]] = counts.get(r["job_title"], 0) + 1
    want = {}
    for t, n in counts.items():
        best = min((_levenshtein(t.lower(), c.lower()), c) for c in canon)
        if best[0] <= 3:
            want[t] = (best[1], best[0], n)
    assert got == want


def _words(text):
    return re.findall(r"[^\W_]+", text.lower())


def _shingles(text):
    w = _words(text or "")
    if not w:
        return set()
    if len(w) < 5:
        return {" ".join(w)}
    return {" ".join(w[i : i + 5]) for i in range(len(w) - 4)}


def test_near_duplicates_recall_and_precision(spark, sf_small):
    desc = Snapshot(spark, sf_small).processed("descriptions")
    got = {(r["job_a"], r["job_b"]): r["similarity"] for r in near_duplicate_pairs(desc).collect()}
    docs = {}
    for r in desc.collect():
        if r["job_id"] is not None:
            docs.setdefault(r["job_id"], []).append(_shingles(r["description_text"]))
    best = {}
    for a, b in itertools.combinations(sorted(docs), 2):
        sims = [len(x & y) / len(x | y) for x in docs[a] for y in docs[b] if x and y]
        if sims:
            best[(a, b)] = max(sims)
    true_pairs = {p for p, v in best.items() if v >= 0.8}
    assert len(true_pairs & set(got)) >= 0.95 * len(true_pairs)
    for p, v in got.items():
        assert best[p] >= 0.7
        assert abs(best[p] - v) < 1e-9


def test_pagerank_matches_power_iteration(spark, sf_small):
    skills = Snapshot(spark, sf_small).processed("skills")
    pairs = cooccurrence(skills)
    edges = pairs.select(F.col("skill_a").alias("src"), F.col("skill_b").alias("dst"), F.col("jobs").cast("double").alias("w"))
    edges = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w"))
    nodes = skill_rows(skills).select(F.col("skill").alias("node")).distinct()
    got = {r["node"]: r["r"] for r in pagerank(nodes, edges).collect()}
    names = sorted(r["node"] for r in nodes.collect())
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for r in edges.collect():
        w[idx[r["src"]], idx[r["dst"]]] = r["w"]
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        flow = (r / np.where(out == 0, 1, out)) @ w
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for name, i in idx.items():
        assert abs(got[name] - r[i]) < 1e-9


def test_connected_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (4, 5), (7, 7), (8, 3), (10, 11), (11, 12), (12, 10)]
    nodes = spark.createDataFrame([(i,) for i in range(1, 14)], "node bigint")
    e = spark.createDataFrame(edges + [(b, a) for a, b in edges], "src bigint, dst bigint")
    got = {r["node"]: r["component"] for r in connected_components(nodes, e).collect()}
    parent = {i: i for i in range(1, 14)}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    assert got == {i: find(i) for i in range(1, 14)}


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(1000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    nodes = spark.range(1002).withColumnRenamed("id", "node")
    assert {r["component"]: r["count"] for r in connected_components(nodes, edges).groupBy("component").count().collect()} == {0: 1001, 1001: 1}


def test_a_rank_step_adds_one_join(spark):
    shares = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0)], "src string, dst string, _p double")
    ranks, joins = spark.createDataFrame([("a", 0.5), ("b", 0.5)], "node string, r double"), []
    for _ in range(5):
        ranks = next_ranks(shares, ranks, 0.1, 0.85)
        joins.append(ranks._jdf.queryExecution().optimizedPlan().toString().count("Join"))
    assert joins == [1, 2, 3, 4, 5]


def test_overlapping_mentions_count_once(spark):
    texts = spark.createDataFrame([(1, "a-a-a x a-a C++ c++, .net/c++"), (1, "A-a"), (2, None), (None, "a-a")], "job_id long, description_text string")
    skills = spark.createDataFrame([("a-a",), ("C++",), (".net",), ("",), (None,)], "skill string")
    assert {tuple(r) for r in skill_mentions(texts, skills).collect()} == {(1, "a-a", 3), (1, "c++", 3), (1, ".net", 1)}


def test_skill_mentions_match_regex(spark, sf_small):
    s = Snapshot(spark, sf_small)
    desc, skills = s.processed("descriptions"), s.processed("skills")
    got = {(r["job_id"], r["skill"]): r["mentions"] for r in skill_mentions(desc, skills).collect()}
    vocab = {r[0] for r in skill_rows(skills).select("skill").distinct().collect()}
    want = {}
    for r in desc.collect():
        if r["job_id"] is None or r["description_text"] is None:
            continue
        text = r["description_text"].lower()
        for tok in vocab:
            n = len(re.findall(r"(?<![^\W_])" + re.escape(tok) + r"(?![^\W_])", text))
            if n:
                want[(r["job_id"], tok)] = want.get((r["job_id"], tok), 0) + n
    assert got == want


def test_reposts_match_brute_force(spark):
    # Made-up postings: one company and title at one location, reposted at various gaps.
    rows = [
        (1, "A", 7, 1, "2026-01-01"),
        (2, "A", 7, 1, "2026-01-10"),
        (3, "A", 7, 1, "2026-01-10"),
        (4, "A", 7, 1, "2026-01-30"),
        (5, "A", 7, 1, "2026-02-12"),
        (1, "A", 7, 1, "2026-01-05"),
        (6, "B", 7, 1, "2026-01-02"),
        (7, "A", 8, 1, "2026-01-03"),
        (8, "A", 7, None, "2026-01-04"),
    ]
    jobs = spark.createDataFrame(rows, "job_id bigint, job_title string, company_id bigint, location_id bigint, post_date string")
    got = sorted((r["job_id"], str(r["post_date"]), r["original_job_id"], r["gap_days"]) for r in reposts(jobs).collect())
    want = []
    parsed = [(j, t, c, l, dt.date.fromisoformat(p)) for j, t, c, l, p in rows if None not in (j, t, c, l, p)]
    for y in set(parsed):
        cands = [x for x in set(parsed) if x[1:4] == y[1:4] and x[0] != y[0] and 0 <= (y[4] - x[4]).days <= 14]
        if cands:
            x = min(cands, key=lambda x: (x[4], x[0]))
            want.append((y[0], str(y[4]), x[0], (y[4] - x[4]).days))
    assert got == sorted(want)

"""Steps that are repeated for every row or text do no more than they need to."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from jobmart.functions import parse_post_date, skill_tokens
from jobmart.functions.money import parse_amounts
from jobmart.plans.text_match import near_duplicate_pairs, run_hashes, skill_mentions


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_only_texts_of_a_layouts_shape_are_parsed_as_dates(spark):
    df = spark.createDataFrame([("02-30-2020",), ("2-3-20",), ("02-03-20",), ("Mar 05 2021",), ("2021/03/05",)], "posted string")
    parsed = df.select(parse_post_date("posted").alias("day"))
    assert [str(r["day"]) for r in parsed.collect()] == ["None", "None", "2020-02-03", "2021-03-05", "2021-03-05"]
    plan = _plan(parsed)
    assert plan.count("RLIKE") >= plan.count("gettimestamp") > 0


def test_an_amount_is_cleaned_once_for_each_part(spark):
    df = spark.createDataFrame([("PHP 20-30 per month",), ("5d",), ("$1e3",)], "pay string")
    low, high = parse_amounts("pay")
    found = df.select(low.alias("low"), high.alias("high"))
    assert [tuple(r) for r in found.collect()] == [(20.0, 30.0), (None, None), (1000.0, None)]
    assert _plan(found).count("regexp_replace") <= 8


def test_skill_lists_are_split_in_one_pass(spark):
    df = spark.createDataFrame([("Python, SQL;a|b /c",)], "skills string")
    found = df.select(skill_tokens("skills").alias("tokens"))
    assert found.first()["tokens"] == ["Python", "", "SQL", "a", "b", "", "c"]
    assert _plan(found).count("regexp_replace") == 1


def test_runs_of_words_hash_alike_only_if_equal():
    hashes = np.arange(1, 9)
    runs = run_hashes(hashes)
    assert len(set(runs)) == 4 and list(run_hashes(hashes[1:])) == list(runs[1:])
    assert len(run_hashes(hashes[:3])) == 1 and run_hashes(hashes[:5])[0] != run_hashes(hashes[:5][::-1])[0]


def test_signatures_are_computed_once(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text), (2, f"{text} more"), (3, text), (4, "..."), (5, None), (6, "...")]
    pairs = near_duplicate_pairs(spark.createDataFrame(rows, "job_id long, description_text string"))
    assert {(r["job_a"], r["job_b"]): round(r["similarity"], 4) for r in pairs.collect()} == {(1, 2): 0.973, (1, 3): 1.0, (2, 3): 0.973}
    assert "minhash_signature" not in _plan(pairs)


def test_parts_of_texts_are_not_gathered_for_each_job(spark):
    texts = spark.createDataFrame([(1, "sql and SQL, sql"), (1, "sql"), (2, "nosql")], "job_id long, description_text string")
    found = skill_mentions(texts, spark.createDataFrame([("SQL",), ("and",)], "skill string"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, "and", 1), (1, "sql", 4)]
    assert "Aggregate [job_id#" in _plan(found) and ", part#" not in _plan(found).split("Aggregate [job_id#")[-1].split("]")[0]

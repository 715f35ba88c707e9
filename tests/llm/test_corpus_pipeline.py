"""Each stage of the corpus pipeline on small tables with repeated, missing and clashing ids."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline

WORDS = "the quick brown fox jumps over a lazy dog while seven grey geese watch from the old stone bridge near town today".split()
LONG = " ".join(WORDS * 3 + [f"word{i}" for i in range(60)])
SCHEMA = "doc_id long, text string, lang string, row_key int, toxicity string"


def _texts(rows):
    return sorted((r["doc_id"] is not None, r["doc_id"] or 0, r["text"] or "") for r in rows)


def _frame(spark, rows):
    return spark.createDataFrame([(*r, "en", 1, "t") for r in rows], SCHEMA)


def _kept(stage, spark, rows, folder=""):
    docs = _frame(spark, rows)
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    return _texts(kept.collect())


def _expected(rows):
    return sorted((i is not None, i or 0, t or "") for i, t in rows)


def test_copies_go_by_row(spark):
    unique = [(1, "one text"), (2, "other  text"), (7, "same id"), (7, "different text"), (None, "no id")]
    copies = [(3, "one\ntext"), (4, "other text"), (5, None), (6, "")]
    assert _kept(pipeline.drop_copies, spark, unique + copies) == _expected([*unique, (5, "")])


def test_copy_that_shares_its_id_with_a_unique_text(spark):
    rows = [(1, "copied"), (9, "copied"), (9, "unique"), (8, "repeated"), (8, "repeated"), (None, "copied"), (None, "alone"), (None, "alone")]
    kept = [text for _, _, text in _kept(pipeline.drop_copies, spark, rows)]
    assert sorted(kept) == ["alone", "copied", "repeated", "unique"]


def test_near_copies_go_by_row(spark):
    rows = [(1, LONG), (2, LONG + " end"), (2, "a unique text of a few words"), (3, "start " + LONG), (None, LONG + " tail"), (4, ""), (5, None), (6, "b c")]
    kept = [text for _, _, text in _kept(pipeline.drop_near_copies, spark, rows)]
    assert len([t for t in kept if len(t) > 100]) == 1
    assert sorted(t for t in kept if len(t) < 100) == ["", "", "a unique text of a few words", "b c"]


def test_unique_ids_keep_the_smallest(spark):
    assert _kept(pipeline.drop_near_copies, spark, [(5, LONG), (3, LONG + " x"), (4, "y " + LONG)]) == [(True, 3, LONG + " x")]


@pytest.mark.parametrize("stage", [pipeline.drop_copies, pipeline.drop_near_copies])
def test_empty_tables(spark, stage):
    assert _kept(stage, spark, []) == []


def test_toxic_documents_go_and_the_rest_stays(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    kept = pipeline.drop_toxic(spark, docs, sf_mid)
    assert kept.columns == docs.columns
    left = kept.join(labels, "doc_id").groupBy("toxic").count().collect()
    whole = docs.join(labels, "doc_id").groupBy("toxic").count().collect()
    left, whole = ({r["toxic"]: r["count"] for r in rows} for rows in (left, whole))
    assert left[0] > 0.97 * whole[0]
    assert left.get(1, 0) < 0.3 * whole[1]
    odd = [(1, ""), (1, ""), (None, None)]
    assert _kept(pipeline.drop_toxic, spark, odd, sf_mid) == _expected([(1, ""), (1, ""), (None, "")])


def test_packing_takes_every_row(spark):
    packed = pipeline.pack(spark, _frame(spark, [(1, "a b"), (1, "c"), (None, None), (2, LONG * 40)]), "").collect()
    assert {r["doc_id"] for r in packed} == {1, 2, None}
    assert sum(r["piece"] == 0 for r in packed) == 4

"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes the documents that the step
before it kept and returns the ones that go on, with all their columns; the last
returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.exact_copies import exact_copies
from jobmart.llm.ngram_join import similar_texts
from jobmart.llm.packing import pack_documents
from jobmart.llm.queries import tokenizer_file, toxicity_model
from jobmart.llm.toxicity import score_toxicity
from jobmart.session import materialize, scratch_folder


def _free_name(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't use."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def with_row_key(docs: DataFrame, key: str) -> DataFrame:
    """Add a key that tells all documents apart, and leave one of the rows that repeat an id and its text.

    The key is the id. Where an id is null or stands for several rows, it is a
    64-bit hash of id and text, so that no document is taken for another.
    """
    shared = materialize(docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").select(F.col("doc_id").alias(key)))
    by_id = F.col("doc_id").cast("long")
    if shared.isEmpty():
        return docs.withColumn(key, by_id)
    clashes = F.col("doc_id").eqNullSafe(F.col(key))
    alone = docs.join(shared, clashes, "left_anti").withColumn(key, by_id)
    others = docs.join(shared, clashes, "left_semi").dropDuplicates(["doc_id", "text"])
    return alone.unionByName(others.withColumn(key, F.xxhash64("doc_id", "text")))


def _without(keyed: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    return keyed.join(dropped.select(key), key, "left_anti").drop(key)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts. Null and empty texts stay, and so do repeated rows."""
    score = _free_name(docs, "toxicity")
    return score_toxicity(docs, toxicity_model(spark, sf_dir), "text", score).filter(F.col(score) < 0.5).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the one with the smallest id if ids are unique. A null text counts as empty."""
    key = _free_name(docs, "row_key")
    keyed = with_row_key(docs, key)
    return _without(keyed, key, exact_copies(keyed, key, "text").filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by four fifths of its runs of five words.

    Documents without a word link with nothing and all stay.
    """
    key = _free_name(docs, "row_key")
    keyed = with_row_key(docs, key)
    return _without(keyed, key, similar_texts(keyed, key, "text", words=5, percent=80).filter(F.col(key) != F.col("component_id")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All remaining documents in sequences of 2048 tokens; documents with one id have pieces with one id."""
    return pack_documents(docs, "doc_id", "text", tokenizer_file("word_bpe_49k.json"), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

"""The operators over the standard tables: functions of (spark, data_dir).

``data_dir`` holds documents.parquet, labels.parquet, embeddings.parquet,
pages.parquet and conversations.parquet. Tokenizer files come from the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .chat_format import chat_digests
from .exact_copies import exact_copies
from .fill_in_middle import fill_in_middle, restored_text
from .license_scan import scan_licences
from .main_text import extract_main_text
from .manifest import build_manifest, check_leaves
from .ngram_join import similar_texts
from .packing import pack_documents
from .pieces import decode_pieces, encode_pieces
from .shards import balanced_shards
from .toxicity import ToxicityModel, fit_toxicity, score_toxicity
from .vector_join import similar_vectors
from .vector_search import nearest_vectors

#: One document in so many is never learned from.
FOLDS = 5


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> F.Column:
    """Whether a document is kept for testing, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word triples."""
    return similar_texts(_table(spark, data_dir, "documents"), "doc_id", "text", words=3, percent=90)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with one label and a cosine of 0.98 or more."""
    return similar_vectors(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label", cosine=0.98)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """A model from the labelled documents that aren't held out."""
    labels = _table(spark, data_dir, "labels").filter(~held_out())
    return fit_toxicity(_table(spark, data_dir, "documents"), labels, "doc_id", "text", "toxic")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; null ids are not held out."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, toxicity_model(spark, data_dir), "text")
    return scored.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, data_dir, "pages"), "html", keep=["page_id", "url"])


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its place."""
    return scan_licences(_table(spark, data_dir, "documents"), "doc_id", "text")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of all with its text."""
    return exact_copies(_table(spark, data_dir, "documents"), "doc_id", "text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    return balanced_shards(_table(spark, data_dir, "documents"), "doc_id", "text", shards=24)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), "doc_id", "text", tokenizer_file("word_bpe_49k.json"), capacity=2048)


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """What can be read back from all conversations after formatting."""
    return chat_digests(conversations, "conv_id")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's piece ids, and whether they decode to its text."""
    model = tokenizer_file("piece_bpe_32k.model")
    documents = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = encode_pieces(documents.withColumn("key", F.struct("doc_id", F.xxhash64("text").alias("text_hash"))), "key", "text", model)
    return decode_pieces(encoded, "ids", model).select(
        "key.doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "ids_crc32", (F.xxhash64("decoded") == F.col("key.text_hash")).alias("round_trip")
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut between lines for training on its middle, and whether it can be put together again."""
    cut = fill_in_middle(_table(spark, data_dir, "documents"), "doc_id", "text", unit="lines")
    return cut.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner products, for one vector in fifty."""
    found = nearest_vectors(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 50 == 0, k=5)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("neighbour").alias("vec_id"), "score")


def tamper_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a manifest of the whole table exposes after a third of the texts lost their capitals."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    received = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, lower).otherwise(F.col("text"))
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    manifest = build_manifest(_table(spark, data_dir, "documents"), "doc_id", "lang", columns, {"text": received})
    return check_leaves(manifest).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", "verified"
    )

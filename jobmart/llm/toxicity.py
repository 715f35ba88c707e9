"""Toxicity scores from a factorization machine over hashed terms.

A term is a word or its first letters, hashed. The machine gives each term a
weight and a short vector, and each pair of terms in a text the product of their
vectors, so it learns combinations that add up to more than their parts. Terms
count once per text, and only those that tell the classes apart in training take
part, so a score doesn't drift with a text's length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ..session import materialize
from .batches import with_fields

#: Labelled rows a model learns from at most, chosen by a hash of their ids.
SAMPLE_ROWS = 20_000
#: Hash range of terms, terms kept, and the least chi-squared value of a kept term.
TERM_RANGE, KEPT_TERMS, LEAST_CHI2 = 1 << 20, 4096, 12.0
FACTORS, STEPS, RATE, DECAY = 4, 200, 0.08, 1e-4
#: Words whose terms a task keeps.
REMEMBERED = 500_000

PREFIXES = (4, 5, 6)
EDGES = ".,;:!?()[]{}<>\"'`*#%$&|/\\-_~…«»“”‘’¿¡"


def terms_of(word: str) -> list[int]:
    """The hashed terms of one lower-case word."""
    word = word.strip(EDGES)
    if not word:
        return []
    parts = [word + " ", *(word[:n] for n in PREFIXES if len(word) >= n)]
    return [zlib.crc32(p.encode("utf-8", "replace")) % TERM_RANGE for p in parts]


class _Terms(dict):
    """Terms by word, worked out when first asked for; ``kept`` maps terms to numbers and drops the rest."""

    def __init__(self, kept: dict[int, int] | None = None):
        super().__init__()
        self.kept = kept

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        found = terms_of(word)
        self[word] = found = tuple(found if self.kept is None else (self.kept[t] for t in found if t in self.kept))
        return found

    def of_text(self, text: str | None) -> list[int]:
        return sorted(set(chain.from_iterable(map(self.__getitem__, set((text or "").lower().split())))))


@dataclass
class ToxicityModel:
    terms: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, texts: Iterable[str | None], known: _Terms) -> np.ndarray:
        found = [known.of_text(t) for t in texts]
        rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
        return _sigmoid(_raw(self.bias, self.weights, self.factors, rows, np.array(list(chain.from_iterable(found)), np.int64), len(found))[0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _raw(bias, weights, factors, rows, terms, n):
    sums = np.stack([np.bincount(rows, factors[terms, k], n) for k in range(factors.shape[1])], 1)
    own = np.bincount(rows, (factors[terms] ** 2).sum(1), n)
    return bias + np.bincount(rows, weights[terms], n) + ((sums**2).sum(1) - own) / 2, sums


def fit_machine(labels: np.ndarray, found: list[list[int]], n_terms: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and factors by Adam on the logistic loss, both classes weighing the same."""
    rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
    terms = np.array(list(chain.from_iterable(found)), np.int64)
    share = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
    values = [np.zeros(1), np.zeros(n_terms), np.random.default_rng(1).normal(0, 0.01, (n_terms, FACTORS))]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, STEPS + 1):
        raw, sums = _raw(values[0][0], values[1], values[2], rows, terms, len(labels))
        error = (_sigmoid(raw) - labels) * share
        pull = error[rows]
        slopes = [
            np.array([error.sum()]),
            np.bincount(terms, pull, n_terms) + DECAY * values[1],
            np.stack([np.bincount(terms, pull * (sums[rows, k] - values[2][terms, k]), n_terms) for k in range(FACTORS)], 1) + DECAY * values[2],
        ]
        for v, m, s, g in zip(values, first, second, slopes, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            v -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return float(values[0][0]), values[1], values[2]


def _term_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = _Terms()
    for batch in batches:
        found = [known.of_text(t.as_py()) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["label", "terms"])


def _term_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, TERM_RANGE), np.int64)
    for batch in batches:
        for label, terms in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            counts[label, terms.values.to_numpy()] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0, seen]), pa.array(counts[1, seen])], ["term", "clean", "toxic"])


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from labelled documents, at most ``sample_rows`` of them.

    Labels other than 0 and 1 are left out. Without rows of both classes the
    model scores every text alike, by the share of toxic rows.
    """
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).filter("label in (0, 1) and id is not null")
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    rows = materialize(texts.select("label", "text").mapInArrow(_term_rows, "label int, terms array<int>"))
    n = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    clean, toxic = n.get(0, 0), n.get(1, 0)
    if not clean or not toxic:
        share = (toxic + 1) / (clean + toxic + 2)
        return ToxicityModel({}, float(np.log(share / (1 - share))), np.zeros(0), np.zeros((0, FACTORS)))
    expected = (F.col("clean") + F.col("toxic")) * toxic / (clean + toxic)
    spread = expected * (clean / (clean + toxic)) * (1 - (F.col("clean") + F.col("toxic")) / (clean + toxic + 1))
    best = (
        rows.mapInArrow(_term_counts, "term long, clean long, toxic long")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter("clean + toxic >= 3")
        .select("term", (F.pow(F.col("toxic") - expected, F.lit(2)) / spread).alias("chi2"))
        .filter(F.col("chi2") >= LEAST_CHI2)
        .orderBy(F.desc("chi2"), "term")
        .limit(KEPT_TERMS)
        .collect()
    )
    kept = {r["term"]: i for i, r in enumerate(best)}
    wanted = F.array(*map(F.lit, kept)).cast("array<int>") if kept else F.array().cast("array<int>")
    sample = rows.select("label", F.array_intersect("terms", wanted).alias("terms")).toPandas()
    found = [[kept[int(t)] for t in terms] for terms in sample["terms"]]
    return ToxicityModel(kept, *fit_machine(sample["label"].to_numpy(), found, len(kept)))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_col: str, score_col: str = "score") -> DataFrame:
    """``documents`` with a score from 0 to 1; 0.5 and more means toxic.

    Null and empty texts get the score of a text without telling terms. Every
    row keeps all its columns; the score's name must not be taken.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Terms(model.terms)
        for batch in batches:
            texts = (t.as_py() for t in batch.column(text_col))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(texts, known))], [*batch.schema.names, score_col])

    return documents.mapInArrow(score, with_fields(documents.schema, **{score_col: DoubleType()}))

"""Exact de-duplication with counting quotient filters.

A text's fingerprint is split into a quotient, which names a slot range, and a
remainder. Each task builds a counting quotient filter over its rows: for every
range the sorted remainders with their counts. Filters of different tasks merge
without loss by merging the sorted remainders of a range and adding up their
counts. Fingerprints with a count above one go on to a comparison of the texts'
bytes; all other documents are known to be unique and take no part in it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

#: Bits of the quotient: a merge handles one of 2**QUOTIENT_BITS ranges at a time.
QUOTIENT_BITS = 12
#: Fingerprints a task gathers before it emits a filter, which bounds its memory.
FILTER_ROWS = 1 << 20


def encode_filter(fingerprints: np.ndarray, counts: np.ndarray | None = None) -> Iterator[tuple[int, bytes, bytes]]:
    """(quotient, sorted remainders, their counts) for each occupied range."""
    order = np.argsort(fingerprints, kind="stable")
    values, first = np.unique(fingerprints[order], return_index=True)
    weights = np.ones(len(order), np.int64) if counts is None else counts[order]
    totals = np.add.reduceat(weights, first) if len(first) else weights
    shift = np.uint64(64 - QUOTIENT_BITS)
    quotients = values >> shift
    remainders = values & np.uint64((1 << int(shift)) - 1)
    cuts = [*np.flatnonzero(np.concatenate(([True], quotients[1:] != quotients[:-1]))).tolist(), len(values)] if len(values) else []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        yield int(quotients[a]), remainders[a:b].tobytes(), totals[a:b].tobytes()


def _filters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[np.ndarray] = []

    def filled() -> pa.RecordBatch:
        rows = list(encode_filter(np.concatenate(waiting)))
        waiting.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary()), pa.array([r[2] for r in rows], pa.binary())],
            ["quotient", "remainders", "counts"],
        )

    for batch in batches:
        waiting.append(batch.column(0).to_numpy().view(np.uint64))
        if sum(map(len, waiting)) >= FILTER_ROWS:
            yield filled()
    if waiting:
        yield filled()


def merge_filters(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One range of two filters as one: remainders stay sorted, counts add up."""
    both, weights = np.concatenate((a[0], b[0])), np.concatenate((a[1], b[1]))
    order = np.argsort(both, kind="stable")
    values, first = np.unique(both[order], return_index=True)
    return values, np.add.reduceat(weights[order], first) if len(first) else weights


def _repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the filters of each range in turn and give the fingerprints counted more than once."""
    quotient, merged = None, (np.zeros(0, np.uint64), np.zeros(0, np.int64))

    def emit() -> pa.RecordBatch:
        values = merged[0][merged[1] > 1] | np.uint64((quotient or 0) << (64 - QUOTIENT_BITS))
        return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64))], ["fingerprint"])

    for batch in batches:
        for q, r, c in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            part = np.frombuffer(r, np.uint64), np.frombuffer(c, np.int64)
            if q != quotient:
                if quotient is not None:
                    yield emit()
                quotient, merged = q, part
            else:
                merged = merge_filters(merged, part)
    if quotient is not None:
        yield emit()


def exact_copies(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per document with the document that stays for it.

    Texts are equal when they are identical after each run of ASCII white space
    became one space; null counts as empty. Columns: the id, ``keep_id``
    (smallest id of the equal texts), ``group_size``, ``kept`` and
    ``text_sha256`` (lower-case hex of the normalised text in UTF-8). A null id
    is never a ``keep_id`` unless all rows of the text have none. Rows that
    repeat one id with one text are one group, and each of them is ``kept`` when
    it has the smallest id. Other columns are ignored.
    """
    normal = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), "[\\x20\\x09-\\x0D]+", " ")
    texts = documents.select(F.col(id_col).cast("long").alias("id"), normal.alias("normal"))
    marks = materialize(texts.select("id", F.unhex(F.sha2(F.encode("normal", "UTF-8"), 256)).alias("sha")))
    marks = marks.withColumn("fingerprint", F.xxhash64("sha"))
    filters = marks.select("fingerprint").mapInArrow(_filters, "quotient long, remainders binary, counts binary")
    repeated = materialize(
        filters.repartition("quotient").sortWithinPartitions("quotient").mapInArrow(_repeated, "fingerprint long")
    )
    suspects = marks.join(repeated, "fingerprint", "left_semi").select(F.col("id").alias("suspect")).distinct()
    groups = (
        texts.join(suspects, F.col("id").eqNullSafe(F.col("suspect")), "left_semi")
        .groupBy("normal")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(F.unhex(F.sha2(F.encode("normal", "UTF-8"), 256)).alias("sha"), "keep_id", "group_size")
    )
    return marks.join(groups, "sha", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("keep_id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("id") == F.coalesce("keep_id", "id"), F.lit(False)).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )

"""Near-duplicate vectors by Euclidean locality-sensitive hashing and exact cosine checks.

Normalised vectors are projected on random Gaussian directions, shifted and cut
into steps (p-stable hashing for Euclidean distance). Several such steps make a
bucket of one table, and several tables give close vectors many chances to meet:
with the standard settings two vectors at cosine 0.98 miss each other in every
table about once in ten thousand pairs, and closer ones far more rarely.

Vectors that share a bucket are compared exactly in double precision. A pair
that meets in several tables counts in the first one only, so link counts need
no list of pairs. Large buckets are split into blocks that are compared two at
a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graph import component_roots
from ..session import materialize
from .batches import forest, group_starts, whole_groups
from .shingles import mix

TABLES, STEPS, STEP_WIDTH, SEED = 32, 8, 1.0, 7
#: Vectors of a bucket compared at once.
BLOCK = 1024


def _matrix(lists: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, unit vectors) for each vector length of a column."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    at, values = lists.offsets.to_numpy(), lists.values.to_numpy().astype(np.float64)
    size, out = np.diff(at), []
    for n in np.unique(size):
        rows = np.flatnonzero(size == n)
        x = values[at[rows][:, None] + np.arange(n)]
        x = x / np.abs(x).max(axis=1, keepdims=True)
        out.append((rows, x / np.linalg.norm(x, axis=1, keepdims=True)))
    return out


def bucket_keys(x: np.ndarray) -> np.ndarray:
    """The bucket of each unit vector in each table."""
    draw = np.random.default_rng((SEED, x.shape[1]))
    directions = draw.standard_normal((x.shape[1], TABLES * STEPS))
    steps = np.floor(x @ directions / STEP_WIDTH + draw.random(TABLES * STEPS)).astype(np.int64).view(np.uint64)
    steps = steps.reshape(len(x), TABLES, STEPS)
    key = np.broadcast_to(mix(np.arange(TABLES, dtype=np.uint64) + np.uint64(x.shape[1] << 32)), (len(x), TABLES))
    for k in range(STEPS):
        key = mix(key + steps[:, :, k])
    return key.view(np.int64)


def _slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        for rows, x in _matrix(batch.column(2)):
            keys = mix(bucket_keys(x).view(np.uint64) + mix(labels[rows].view(np.uint64))[:, None]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids[rows], TABLES)), pa.array(np.tile(np.arange(TABLES), len(rows))), pa.array(keys.ravel())],
                ["id", "slot", "bucket"],
            )


def _links(batches: Iterable[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    keys = ["bucket", "one", "other"]
    for table in whole_groups(batches, keys):
        starts = [*group_starts(table, keys).tolist(), table.num_rows]
        ids, copies, block, slot = (table[c].to_numpy() for c in ("id", "copies", "block", "slot"))
        labels, one, other = (table[c].to_numpy() for c in ("label", "one", "other"))
        out: list[tuple[int, int, int]] = []
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            if b - a < 2:
                continue
            for rows, x in _matrix(table["embedding"].slice(a, b - a)):
                rows = rows + a
                linked = (x @ x.T >= cosine) & (labels[rows][:, None] == labels[rows][None, :])
                np.fill_diagonal(linked, False)
                if one[a] != other[a]:
                    linked &= block[rows][:, None] != block[rows][None, :]
                near = np.flatnonzero(linked.any(axis=1))
                if not len(near):
                    continue
                rows, linked, buckets = rows[near], linked[np.ix_(near, near)], bucket_keys(x[near])
                first = linked.copy()
                for earlier in range(slot[a]):
                    first &= buckets[:, None, earlier] != buckets[None, :, earlier]
                number, root = first @ copies[rows], dict(forest(linked))
                out += [(int(ids[r]), int(ids[rows[root.get(i, i)]]), int(number[i])) for i, r in enumerate(rows)]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["src", "dst", "links"])


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def similar_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, cosine: float = 0.98) -> DataFrame:
    """One row per vector: its links, its component, and whether it stays.

    Columns: the id, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable by links, itself included) and ``kept`` (id equals
    component). Two vectors link when their labels are equal, their lengths are
    equal and their cosine reaches ``cosine``. Null, empty and zero vectors,
    vectors with null or non-finite components and rows without a label link
    with nothing. Repeated rows are linked copies; rows with a null id keep a
    null component and aren't kept. Other columns are ignored.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("embedding"),
    )
    usable = rows.filter(F.col("label").isNotNull() & _usable(F.col("embedding")))
    distinct = materialize(
        usable.groupBy("label", "embedding").agg(F.min("id").alias("id"), F.count("*").alias("copies")).filter("id is not null")
    )
    slots = materialize(distinct.select("id", "label", "embedding").mapInArrow(_slots, "id long, slot long, bucket long"))
    shared = (
        slots.groupBy("bucket")
        .agg(F.count("*").alias("n"))
        .filter("n > 1")
        .select("bucket", F.ceil(F.col("n") / BLOCK).cast("long").alias("blocks"))
    )
    found = materialize(
        slots.join(shared, "bucket")
        .join(distinct, "id")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"one": F.least("block", "partner"), "other": F.greatest("block", "partner")})
        .drop("partner", "blocks")
        .repartition("bucket", "one", "other")
        .sortWithinPartitions("bucket", "one", "other")
        .mapInArrow(lambda b: _links(b, cosine), "src long, dst long, links long")
    )
    counts = found.groupBy(F.col("src").alias("id")).agg(F.sum("links").alias("links"))
    roots = component_roots(found.select("src", "dst")).withColumnRenamed("node", "id")
    classes = (
        distinct.join(counts, "id", "left")
        .join(roots, "id", "left")
        .select(
            "label",
            "embedding",
            F.coalesce("component", "id").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return rows.join(classes, ["label", "embedding"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce(F.when(F.col("id").isNotNull(), F.col("component_id")), F.col("id")).alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(False)).alias("kept"),
    )

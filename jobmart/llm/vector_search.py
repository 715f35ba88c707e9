"""Exact search for the vectors with the highest inner products, over a pivot-distance index.

Components are scaled and rounded down to integers, so scores are exact. With
one more component that brings every stored vector to the same length (and a
zero there for queries), the highest inner product is the smallest distance.

Each vector is stored under its nearest pivot, in order of its distance to it.
Runs of stored vectors are annuli around a pivot. A query first searches the
annulus that it lies in. Its weakest answer there bounds how far away a better
one can be, and by the triangle inequality only annuli within that reach of the
query's own distance to their pivot can hold one. The query visits those and no
others. Pivots are a bounded sample; every vector is indexed and answers are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize
from .batches import group_starts, whole_groups

#: How many vectors serve as pivots, and how many vectors an annulus holds at most.
PIVOTS, ANNULUS = 64, 1 << 15
#: Scores calculated at once, at most.
SCORES = 1 << 22
#: Components larger than this after scaling have no exact score.
LARGEST = float(1 << 31)

_ROW = "row long, annulus long, id long, asks boolean, vector array<int>, pivot int, distance double"


def _matrix(column: pa.Array | pa.ChunkedArray, width: int, dtype: type) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks else pa.array([], column.type)
    sizes, values = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy()
    out = np.zeros((len(column), width), dtype)
    out[np.repeat(np.arange(len(column)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def exact_type(longest: float) -> type:
    """A number type in which inner products of vectors up to this squared length are exact."""
    return np.float32 if longest < 1 << 24 else np.float64 if longest < 1 << 53 else np.int64


class _Space:
    """The pivots, and distances to them after all vectors got the same length."""

    def __init__(self, pivots: list[list[int]], width: int, longest: float):
        self.width, self.longest, self.dtype = width, longest, exact_type(longest)
        self.pivots = np.zeros((len(pivots), width))
        for row, vector in enumerate(pivots):
            self.pivots[row, : len(vector)] = vector
        self.lift = self._lift(self.pivots)
        #: Distances are rounded; bounds give way by this much.
        self.slack = 1e-6 * (1 + longest**0.5)

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.longest - (vectors**2).sum(axis=1), 0))

    def stored(self, vectors: np.ndarray) -> np.ndarray:
        """The distance of each stored vector to each pivot."""
        near = vectors @ self.pivots.T + self._lift(vectors)[:, None] * self.lift
        return np.sqrt(np.maximum(2 * (self.longest - near), 0))

    def asked(self, vectors: np.ndarray) -> np.ndarray:
        """The distance of each query to each pivot."""
        return np.sqrt(np.maximum((vectors**2).sum(axis=1)[:, None] + self.longest - 2 * vectors @ self.pivots.T, 0))

    def reach(self, vectors: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """How far from each query a stored vector with at least its score can lie."""
        return np.sqrt(np.maximum((vectors**2).sum(axis=1) + self.longest - 2 * scores, 0)) + self.slack


def best(scores: np.ndarray, ids: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's k highest scores not below its least one; ties go to smaller ids."""
    if scores.shape[1] > k:
        least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
    row, column = np.nonzero(scores >= least[:, None])
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _place(batches: Iterable[pa.RecordBatch], space: _Space) -> Iterator[pa.RecordBatch]:
    """Add each vector's nearest pivot and its distance."""
    for batch in batches:
        distances = space.stored(_matrix(batch.column("vector"), space.width, np.float64))
        nearest = distances.argmin(axis=1)
        new = [pa.array(nearest.astype(np.int32)), pa.array(distances[np.arange(len(nearest)), nearest])]
        yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, "pivot", "distance"])


def _number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows; an annulus is called by its first row and ends with its pivot's rows or when it is full."""
    row = TaskContext.get().partitionId() << 40
    annulus, pivot = row, None
    for batch in batches:
        pivots = batch.column("pivot").to_numpy()
        names = np.zeros(len(pivots), np.int64)
        for at in range(0, len(pivots)):
            if pivots[at] != pivot or row + at - annulus >= ANNULUS:
                annulus, pivot = row + at, pivots[at]
            names[at] = annulus
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(row, row + len(pivots))), pa.array(names), *batch.columns], ["row", "annulus", *batch.schema.names]
        )
        row += len(pivots)


def _first_answers(batches: Iterable[pa.RecordBatch], space: _Space, k: int) -> Iterator[pa.RecordBatch]:
    """Each query's answers in its own annulus, and between which distances to each pivot better ones can lie."""
    for table in whole_groups(batches, ["annulus"]):
        starts = [*group_starts(table, ["annulus"]).tolist(), table.num_rows]
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            some = table.slice(a, b - a)
            asks = np.flatnonzero(some["asks"].to_numpy())
            if not len(asks):
                continue
            stored, ids = _matrix(some["vector"], space.width, space.dtype), some["id"].to_numpy()
            step = max(1, SCORES // len(stored))
            for first in range(0, len(asks), step):
                own = asks[first : first + step]
                queries = stored[own]
                scores = (queries @ stored.T).astype(np.float64 if space.dtype == np.float32 else space.dtype)
                lowest = np.iinfo(np.int64).min if space.dtype == np.int64 else -np.inf
                scores[np.arange(len(own)), own] = lowest
                row, column = best(scores, ids, k, np.full(len(own), lowest))
                real = column != own[row]
                row, column = row[real], column[real]
                found = np.bincount(row, minlength=len(own))
                ends = np.cumsum(found)
                weakest = np.full(len(own), -np.inf)
                weakest[found == k] = scores[row, column][ends[found == k] - 1]
                exact = queries.astype(np.float64)
                distance, reach = space.asked(exact), space.reach(exact, weakest)[:, None]
                offsets = pa.array(np.concatenate(([0], ends)).astype(np.int32))
                edges = pa.array(np.arange(len(own) + 1, dtype=np.int32) * len(space.pivots))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(some[c].take(own).combine_chunks() for c in ("row", "annulus", "id", "vector")),
                        pa.array([None if w == -np.inf else int(w) for w in weakest], pa.int64()),
                        pa.ListArray.from_arrays(edges, pa.array((distance - reach).ravel())),
                        pa.ListArray.from_arrays(edges, pa.array((distance + reach).ravel())),
                        pa.ListArray.from_arrays(offsets, pa.array(ids[column])),
                        pa.ListArray.from_arrays(offsets, pa.array(scores[row, column].astype(np.int64))),
                    ],
                    ["row", "annulus", "query", "vector", "weakest", "nearest", "farthest", "found", "scores"],
                )


def _more_answers(batches: Iterable[pa.RecordBatch], space: _Space, k: int) -> Iterator[pa.RecordBatch]:
    """Answers of visiting queries. An annulus comes first, then its visitors, a batch at a time."""
    here, parts, stored, ids = None, [], None, None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        starts = [*group_starts(table, ["annulus", "visits"]).tolist(), table.num_rows]
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            some = table.slice(a, b - a)
            vectors = _matrix(some["vector"], space.width, space.dtype)
            if not some["visits"][0].as_py():
                if some["annulus"][0].as_py() != here:
                    here, parts = some["annulus"][0].as_py(), []
                parts.append((vectors, some["id"].to_numpy()))
                stored = None
                continue
            if stored is None:
                stored, ids = (np.concatenate(p) for p in zip(*parts, strict=True))
            rows, queries, weakest = (some[c].to_numpy() for c in ("row", "id", "weakest"))
            least = np.where(np.isnan(weakest), -np.inf, weakest) if weakest.dtype.kind == "f" else weakest
            step = max(1, SCORES // len(stored))
            for first in range(0, len(vectors), step):
                scores = vectors[first : first + step] @ stored.T
                row, column = best(scores, ids, k, least[first : first + step])
                if len(row):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (rows[first + row], queries[first + row], ids[column], scores[row, column].astype(np.int64))],
                        ["row", "query", "neighbour", "score"],
                    )


def nearest_vectors(vectors: DataFrame, id_col: str, vector_col: str, asks: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """(query, rank, neighbour, score): the k highest inner products of each row that ``asks`` selects.

    Components count as ``floor(scale * x)``. Every other row is a candidate,
    also one with the same id or an equal vector; ties go to the smaller id.
    Fewer candidates give fewer rows. Vectors that are null or have a null,
    infinite or undefined component, or one beyond 31 bits after scaling, take no
    part. Shorter vectors count as ending in zeros. Ids are integers, a null id
    sorts first among ties. Other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST))
    rows = vectors.filter(usable).select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(asks, F.lit(False)).alias("asks"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"),
    )
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest, width = rows.agg(F.max(length), F.max(F.size("vector"))).first()
    pivots = [r[0] for r in rows.select("vector").orderBy(F.xxhash64("vector")).limit(PIVOTS).collect()]
    space = _Space(pivots or [[]], width or 0, longest or 0.0)

    placed = rows.mapInArrow(lambda b: _place(b, space), "id long, asks boolean, vector array<int>, pivot int, distance double")
    sort = ["pivot", "distance", "id"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = placed.repartitionByRange(parts, *sort).sortWithinPartitions(*sort)
    # A stored partition keeps its rows in order, so each annulus is read in one piece.
    index = materialize(ordered.mapInArrow(_number, _ROW))
    first = materialize(
        index.mapInArrow(
            lambda b: _first_answers(b, space, k),
            "row long, annulus long, query long, vector array<int>, weakest long, nearest array<double>,"
            " farthest array<double>, found array<long>, scores array<long>",
        )
    )
    annuli = index.groupBy(F.col("annulus").alias("other"), "pivot").agg(F.min("distance").alias("inner"), F.max("distance").alias("outer"))
    visits = (
        first.select("row", "annulus", "query", "vector", "weakest", F.posexplode(F.arrays_zip("nearest", "farthest")).alias("pivot", "range"))
        .join(annuli, "pivot")
        .filter((F.col("inner") <= F.col("range.farthest")) & (F.col("outer") >= F.col("range.nearest")) & (F.col("annulus") != F.col("other")))
        .select(F.col("other").alias("annulus"), F.lit(True).alias("visits"), "row", F.col("query").alias("id"), "vector", "weakest")
    )
    stored = index.select("annulus", F.lit(False).alias("visits"), "row", "id", "vector", F.lit(None).cast("long").alias("weakest"))
    more = (
        stored.unionByName(visits)
        .repartition("annulus")
        .sortWithinPartitions("annulus", "visits")
        .mapInArrow(lambda b: _more_answers(b, space, k), "row long, query long, neighbour long, score long")
    )
    answers = first.select("row", "query", F.inline(F.arrays_zip(F.col("found").alias("neighbour"), F.col("scores").alias("score"))))
    order = Window.partitionBy("row").orderBy(F.desc("score"), "neighbour")
    return answers.unionByName(more).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query", "rank", "neighbour", "score")

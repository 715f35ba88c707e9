"""Small helpers for functions that run on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import DataType, StructField, StructType


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column as one array, and each row's bounds in it (null: empty)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), bounds


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables that never end inside a group, from batches sorted by ``keys``.

    Only the rows of the group at the end of a batch wait for the next one, so
    memory follows the largest group, which callers bound.
    """
    waiting: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not table.num_rows:
            continue
        cut = int(group_starts(table, keys)[-1])
        if cut or not waiting or not same_key(waiting[-1], table, keys):
            head = pa.concat_tables([*waiting, table.slice(0, cut)])
            if waiting and cut == 0:
                head = pa.concat_tables(waiting)
            waiting = []
            if head.num_rows:
                yield head.combine_chunks()
        waiting.append(table.slice(cut))
    if waiting:
        yield pa.concat_tables(waiting).combine_chunks()


def same_key(before: pa.Table, after: pa.Table, keys: list[str]) -> bool:
    return all(before[k][-1].as_py() == after[k][0].as_py() for k in keys)


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """The first row of each run of equal keys (integer keys without nulls)."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for k in keys:
        v = table[k].to_numpy()
        new[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(new)


def forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect what a symmetric matrix of links connects, each node at most once as the first end."""
    edges, open_nodes = [], linked.any(axis=1)
    while open_nodes.any():
        root = int(np.argmax(open_nodes))
        open_nodes[root] = False
        front = np.array([root])
        while len(front):
            reached = np.flatnonzero(linked[front].any(axis=0) & open_nodes)
            open_nodes[reached] = False
            edges += [(int(x), root) for x in reached]
            front = reached
    return edges


def with_fields(schema: StructType, **more: DataType) -> StructType:
    """A schema with further fields at its end."""
    return StructType([*schema.fields, *(StructField(name, kind) for name, kind in more.items())])

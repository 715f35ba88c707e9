"""Layer tables on plain Parquet: layout, versions, small-file merges, catalog registration.

An update writes its rows once, into a new ``_write=<id>`` folder of the table,
and then adds a small version file that lists the folders in use. Adding that
file is the switch: a load that stops earlier leaves the table as it was, one
that stops later leaves it updated, and in both cases it can simply be run
again. A version may use partitions of earlier writes, so an upsert writes only
the partitions it touches. One load at a time may change a table.

Tables live inside their layer's location, so dropping a layer removes its
files with it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.frames import quoted

LAYERS = ("bronze", "silver", "gold")
VERSIONS = "_versions"
# The folder level above a table's partitions; it tells the writes apart.
WRITE = "_write"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# A partition gets one file for each started 128 MB.
FILE_BYTES = 128 * 1024 * 1024
# Layer tables are mostly text, which takes about a quarter less room than with Parquet's default.
COMPRESSION = "zstd"

# The write folders of this process: the only ones that it may delete.
_own_writes: set[str] = set()

# Called with the name of a step and the table's path, after the step.
StepHook = Callable[[str, str], None]


@dataclass(frozen=True)
class Layout:
    """Where the three layers live: ``<root>/<layer>/<table>``, schemas ``<prefix><layer>``."""

    root: str
    prefix: str = ""

    def location(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"

    def path(self, layer: str, table: str) -> str:
        return f"{self.location(layer)}/{table}"

    def schema(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, layer: str, table: str) -> str:
        return f"`{self.schema(layer)}`.`{table}`"


class LoadStopped(RuntimeError):
    """Raised by a step hook to stop a load midway (used to rehearse restarts)."""


# ---------------------------------------------------------------- file system


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


# ---------------------------------------------------------------- tables


@dataclass(frozen=True)
class Version:
    """One state of a table: its schema, partition columns, and the folders that hold its rows, relative to the table."""

    schema: T.StructType
    partition_by: tuple[str, ...]
    folders: tuple[str, ...]


def _version_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, f"{path}/{VERSIONS}")
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(n for n in names if n.endswith(".json") and not n.startswith((".", "_")))


def table_version(spark: SparkSession, path: str) -> Version | None:
    """The current state of the table at ``path``, or None if it was never written."""
    files = _version_files(spark, path)
    if not files:
        return None
    found = json.loads(read_text(spark, f"{path}/{VERSIONS}/{files[-1]}"))
    return Version(T.StructType.fromJson(found["schema"]), tuple(found["partition_by"]), tuple(found["folders"]))


def _switch(spark: SparkSession, path: str, version: Version) -> None:
    """Make ``version`` the table's current state, by a rename of its complete file."""
    files = _version_files(spark, path)
    number = int(files[-1].split(".")[0]) + 1 if files else 1
    text = {"schema": version.schema.jsonValue(), "partition_by": version.partition_by, "folders": version.folders}
    draft = f"{path}/{VERSIONS}/_{uuid.uuid4().hex}"
    write_text(spark, draft, json.dumps(text))
    fs, source = _fs(spark, draft)
    if not fs.rename(source, _fs(spark, f"{path}/{VERSIONS}/{number:010d}.json")[1]):
        raise OSError(f"version {number} of {path} could not be stored")


def _read_folders(spark: SparkSession, path: str, version: Version, folders: Sequence[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], version.schema)
    schema = T.StructType([*version.schema.fields, T.StructField(WRITE, T.StringType())])
    rows = spark.read.schema(schema).option("basePath", path).parquet(*(f"{path}/{f}" for f in folders))
    return rows.select(*quoted(version.schema.names))


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path`` in its current state, or None if it was never written."""
    version = table_version(spark, path)
    return None if version is None else _read_folders(spark, path, version, version.folders)


def _write(df: DataFrame, path: str, partition_by: Sequence[str]) -> list[str]:
    """Write rows into a new folder of the table; returns the folders that hold them, relative to the table."""
    spark = df.sparkSession
    name = f"{WRITE}={uuid.uuid4().hex}"
    _own_writes.add(f"{path}/{name}")
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(f"{path}/{name}", compression=COMPRESSION)
    folders = [name]
    for _ in partition_by:
        folders = [f"{f}/{d.rpartition('/')[2]}" for f in folders for d in list_dirs(spark, f"{path}/{f}")]
    return folders


def _few_files(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Bring the rows of a partition together; adaptive execution splits a partition too large for one task."""
    return df.hint("rebalance", *(F.col(f"`{c}`") for c in partition_by)) if partition_by else df


def rewrite_table(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    on_step: StepHook | None = None,
    step_name: str = "",
    gather: bool = True,
) -> DataFrame:
    """Replace a table's contents with ``df``, which may read the table itself; returns the stored table.

    ``gather`` brings each partition's rows together first, which rows that all belong to one partition don't need.
    """
    folders = _write(_few_files(df, partition_by) if gather else df, path, partition_by)
    if on_step is not None:
        on_step(f"staged:{step_name}", path)
    _switch(spark, path, Version(df.schema, tuple(partition_by), tuple(folders)))
    return read_table(spark, path)


def _partition_folder(column: str, value) -> str:
    return f"{column}={NULL_PARTITION if value is None else value}"


def upsert_partitions(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    keys: list[str],
    partition_col: str,
    on_step: StepHook | None = None,
    step_name: str = "",
) -> DataFrame:
    """Upsert ``source`` into a table partitioned by a date, writing only the partitions it touches.

    A partition is touched when it holds a stored row whose key (NULL equal
    to NULL) is in ``source``, or when ``source`` writes into it. The new
    version uses the other partitions where they are. If ``keys`` hold the date
    itself, rows of other dates can't match, and only the source's dates are read.
    """
    old = table_version(spark, path)
    if old is None:
        return rewrite_table(spark, source, path, [partition_col], on_step, step_name)
    target = _read_folders(spark, path, old, old.folders)
    src_keys = source.select(*[F.col(f"`{k}`").alias(f"{k}_s") for k in keys]).distinct()

    def same_key(stored: DataFrame):
        return reduce(and_, (stored[f"`{k}`"].eqNullSafe(src_keys[f"`{k}_s`"]) for k in keys))

    # One value per partition date: bounded by the calendar, not by the data.
    days = source.select(partition_col).distinct()
    if partition_col not in keys:
        days = days.union(target.join(src_keys, same_key(target), "left_semi").select(partition_col).distinct()).distinct()
    days = days.collect()
    touched = {_partition_folder(partition_col, r[0]) for r in days}
    if not touched:
        return target
    affected = [f for f in old.folders if f.rpartition("/")[2] in touched]
    stored = _read_folders(spark, path, old, affected)
    merged = stored.join(src_keys, same_key(stored), "left_anti").unionByName(source.select(*quoted(target.columns)))
    written = _write(_few_files(merged, [partition_col]), path, [partition_col])
    if on_step is not None:
        on_step(f"staged:{step_name}", path)
    _switch(spark, path, replace(old, folders=(*(f for f in old.folders if f not in affected), *written)))
    if on_step is not None:
        on_step(f"committed:{step_name}", path)
    return read_table(spark, path)


def delete_rows(spark: SparkSession, path: str, doomed: DataFrame, key: str, on_step: StepHook | None = None, step_name: str = "") -> None:
    """Remove the rows whose ``key`` is among the values in the one column of ``doomed``.

    The table has one partition column, a date. Only partitions that hold such rows are written again.
    """
    old = table_version(spark, path)
    if old is None:
        return
    (day,) = old.partition_by
    doomed = doomed.toDF("_doomed")
    target = _read_folders(spark, path, old, old.folders)
    days = target.join(doomed, target[f"`{key}`"] == doomed["_doomed"], "left_semi").select(day).distinct().collect()
    touched = {_partition_folder(day, r[0]) for r in days}
    affected = [f for f in old.folders if f.rpartition("/")[2] in touched]
    if not affected:
        return
    stored = _read_folders(spark, path, old, affected)
    kept = stored.join(doomed, stored[f"`{key}`"] == doomed["_doomed"], "left_anti")
    written = _write(_few_files(kept, [day]), path, [day])
    if on_step is not None:
        on_step(f"staged:{step_name}", path)
    _switch(spark, path, replace(old, folders=(*(f for f in old.folders if f not in affected), *written)))


# ---------------------------------------------------------------- small files


def data_files(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """Per folder in use, the number of its data files and their bytes."""
    version = table_version(spark, path)
    out = {}
    for folder in version.folders if version else ():
        fs, p = _fs(spark, f"{path}/{folder}")
        sizes = [s.getLen() for s in fs.listStatus(p) if s.getPath().getName().startswith("part-")]
        out[folder] = (len(sizes), sum(sizes))
    return out


def merge_small_files(
    spark: SparkSession, path: str, on_step: StepHook | None = None, step_name: str = "", file_bytes: int = FILE_BYTES
) -> list[str]:
    """Give each partition one file per started ``file_bytes``; returns the partitions rewritten.

    Partitions that have no more files than that stay as they are, so a second run writes nothing.
    """
    old = table_version(spark, path)
    files = data_files(spark, path)
    wanted = {f: -(-size // file_bytes) for f, (_, size) in files.items()}
    loose = [f for f, (count, _) in files.items() if count > wanted[f]]
    if not loose:
        return []
    small, large = [f for f in loose if wanted[f] == 1], [f for f in loose if wanted[f] > 1]
    written = []
    if len(small) > 1:
        rows = _read_folders(spark, path, old, small)
        tasks = max(1, min(len(small), int(spark.conf.get("spark.sql.shuffle.partitions"))))
        written += _write(rows.repartition(tasks, *quoted(old.partition_by)), path, old.partition_by)
    else:
        large += small
    for folder in large:
        # Files of one partition are joined as they are: no row has to move.
        written += _write(_read_folders(spark, path, old, [folder]).coalesce(wanted[folder]), path, old.partition_by)
    if on_step is not None:
        on_step(f"staged:{step_name}", path)
    _switch(spark, path, replace(old, folders=(*(f for f in old.folders if f not in loose), *written)))
    return loose


def remove_unused_files(spark: SparkSession, path: str) -> list[str]:
    """Delete what no current row of the table needs; returns the unused folders that are left.

    Only folders this process wrote are deleted. Those of earlier processes are
    returned, since another reader may still be on them. Don't call it while
    a query reads an older state of the table.
    """
    version = table_version(spark, path)
    used = set(version.folders if version else ())
    left = []
    for folder in list_dirs(spark, path):
        name = folder.rpartition("/")[2]
        if not name.startswith(f"{WRITE}="):
            continue
        parts = [f"{name}/{d.rpartition('/')[2]}" for d in list_dirs(spark, folder)] if version and version.partition_by else []
        unused = [name] if name not in used and used.isdisjoint(parts) else [f for f in parts if f not in used]
        for f in unused:
            if f"{path}/{name}" in _own_writes:
                remove(spark, f"{path}/{f}")
            else:
                left.append(f)
    return left


# ---------------------------------------------------------------- catalog


def create_layers(spark: SparkSession, layout: Layout) -> None:
    """Create the three layer schemas at their locations if missing."""
    for layer in LAYERS:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{layout.schema(layer)}` LOCATION '{layout.location(layer)}'")


def register_table(spark: SparkSession, layout: Layout, layer: str, table: str) -> None:
    """Attach a stored table's current state to the catalog, with all its partitions. No data are written or moved."""
    name, path = layout.qualified(layer, table), layout.path(layer, table)
    version = table_version(spark, path)
    if version is None:
        return
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in version.schema.fields)
    create = f"CREATE TABLE {name} ({columns}) USING parquet"
    # The table is external: dropping it removes the catalog entry only.
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if not version.partition_by:
        spark.sql(f"{create} LOCATION '{path}/{version.folders[0]}'")
        return
    spark.sql(f"{create} PARTITIONED BY ({', '.join(f'`{c}`' for c in version.partition_by)}) LOCATION '{path}'")
    parts = []
    for folder in version.folders:
        values = [part.split("=", 1) for part in folder.split("/")[1:]]
        spec = ", ".join(f"`{c}` = " + ("NULL" if v == NULL_PARTITION else f"'{v}'") for c, v in values)
        parts.append(f"PARTITION ({spec}) LOCATION '{path}/{folder}'")
    if parts:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(parts)}")


def attach_layers(spark: SparkSession, layout: Layout) -> list[tuple[str, str]]:
    """Attach every table stored under the layers' locations to the catalog; returns (layer, table) pairs.

    The folders alone tell which tables there are, so any session can go on with them.
    """
    create_layers(spark, layout)
    folders = [(layer, f.rpartition("/")[2]) for layer in LAYERS for f in list_dirs(spark, layout.location(layer))]
    found = [(layer, table) for layer, table in folders if table_version(spark, layout.path(layer, table)) is not None]
    for layer, table in found:
        register_table(spark, layout, layer, table)
    return found


def check_apart(layout: Layout, root: str) -> None:
    """Raise if landing files lie inside a layer, where dropping the layer would delete them."""
    for layer in LAYERS:
        if f"{root.rstrip('/')}/".startswith(f"{layout.location(layer)}/"):
            raise ValueError(f"the landing root {root} lies inside the {layer} layer")


def reset_layers(spark: SparkSession, layout: Layout, landing: str | None = None) -> None:
    """Drop the three layers with all their tables and files, then recreate them empty.

    Never called by a load. ``landing`` names the folder of landing files, which must lie outside the layers. Dropping a schema with CASCADE removes its
    location, and every table of the layer lives inside it.
    """
    if landing:
        check_apart(layout, landing)
    for layer in LAYERS:
        spark.sql(f"DROP SCHEMA IF EXISTS `{layout.schema(layer)}` CASCADE")
    create_layers(spark, layout)


def table_or_empty(spark: SparkSession, path: str, like: DataFrame, key: str, key_type: str = "long") -> DataFrame:
    """The stored table at ``path``, or an empty relation shaped like ``like`` with ``key`` in front."""
    df = read_table(spark, path)
    if df is not None:
        return df
    return like.select(F.lit(None).cast(key_type).alias(key), *quoted(like.columns)).limit(0)

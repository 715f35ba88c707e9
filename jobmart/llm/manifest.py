"""A Merkle manifest of a table: one digest stands for all rows, and any row can be checked against it.

Every row is a leaf. The leaves of each part of the table (say, a language)
form a tree of their own, and the parts' roots form the last tree. Its root stands
for the whole table. Built levels are stored as nodes that hold their children's
digests and the place of their parent. A recursive query climbs from all leaves at
once: each step appends the digests beside the path and folds each leaf's own
digest with them, so the fold ends in the root only for unchanged rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators.positions import dense_positions
from ..session import materialize

#: Consecutive nodes that share a parent.
FAN_OUT = 8
#: The tree over the parts' roots; the parts are numbered from 0.
TOP = -1
#: Levels of at most so many nodes (some 10 MB) go to every task; a node high up lies on the paths of very many leaves.
FEW = 1 << 15
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

_BESIDE = f"substring(children, 1, 32 * climb.slot), {{}} substring(children, 32 * climb.slot + 33, {32 * FAN_OUT})"
#: One row per leaf that reached the root, or the levels of few nodes. ``up`` is the node that a digest is a child of, ``slot`` its place there.
#: The leaves of one run differ only in what lies beside them in that run, so its first leaf collects the digests for
#: all: the whole run, then those beside the path. The others carry none.
CLIMB = f"""
WITH RECURSIVE climb AS (
    SELECT id, part, place, leaf, folded, collected, up, slot FROM {{leaves}}
    UNION ALL
    SELECT /*+ %s(nodes) */
        climb.id,
        climb.part,
        climb.place,
        climb.leaf,
        unhex(sha2(lower(hex(concat({_BESIDE.format("folded,")}))), 256)),
        concat(collected, CASE WHEN climb.up.part <> {TOP} AND climb.up.level = 1 THEN children ELSE concat({_BESIDE.format("")}) END),
        nodes.up,
        nodes.slot
    FROM climb JOIN {{nodes}} AS nodes ON climb.up = nodes.node
)
SELECT id, part, place, leaf, folded, collected, up, slot FROM climb WHERE %s
"""


@dataclass(frozen=True)
class Manifest:
    """``leaves``: id, part, place, leaf, folded (as received), collected, up, slot. ``nodes``: node, children, up, slot. ``parts``: part, name, subroot."""

    leaves: DataFrame
    nodes: DataFrame
    parts: DataFrame
    root: str | None


def digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def as_text(binary: Column) -> Column:
    """A digest, or several in a row, in lower-case hexadecimal digits."""
    return F.lower(F.hex(binary))


def row_text(values: Sequence[Column]) -> Column:
    """All values with their lengths in UTF-8 bytes, so that no two rows read alike; ``-`` stands for null."""
    texts = [v.cast("string") for v in values]
    return F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _node(part: Column, level: int, place: Column, few: bool) -> Column:
    return F.struct(part.alias("part"), F.lit(level).alias("level"), place.alias("place"), F.lit(few).alias("few"))


@dataclass(frozen=True)
class _Size:
    """How many rows and parts there are."""

    rows: int
    trees: int

    def few(self, level: int) -> bool:
        """Whether a level of the parts' trees has few nodes; then so do all above it."""
        return self.rows // FAN_OUT**level + self.trees <= FEW

    def few_on_top(self, level: int) -> bool:
        return self.trees // FAN_OUT**level < FEW


def _links(level: int, size: _Size, top: bool = False) -> list[Column]:
    """``up`` and ``slot`` of the nodes of a level; a tree's root is a child in the top tree, the last root has no parent."""
    inside = F.col("size") > 1
    few = size.few_on_top(level + 1) if top else size.few(level + 1)
    up = F.when(inside, _node(F.col("part"), level + 1, F.floor(F.col("place") / FAN_OUT), few))
    if not top and size.trees > 1:
        up = up.otherwise(_node(F.lit(TOP).cast("long"), 1, F.floor(F.col("part") / FAN_OUT), size.few_on_top(1)))
    slot = F.when(inside, F.col("place") % FAN_OUT).otherwise(F.col("part") % FAN_OUT)
    return [up.alias("up"), slot.cast("int").alias("slot")]


def _grow(nodes: DataFrame, largest: int, size: _Size, top: bool = False) -> tuple[list[DataFrame], DataFrame]:
    """The inner nodes of all levels, and each tree's root; ``nodes`` has part, place, size and digest."""
    fields = ["part", "place", "size", "digest"]
    levels, roots, level = [], [nodes.filter("size = 1").select(fields)], 0
    while largest > 1:
        largest, level = -(-largest // FAN_OUT), level + 1
        children = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda c: F.hex(c.digest)), "")
        grown = nodes.filter("size > 1").groupBy("part", F.floor(F.col("place") / FAN_OUT).alias("place"))
        nodes = materialize(
            grown.agg(F.unhex(children).alias("children"), F.ceil(F.max("size") / FAN_OUT).alias("size")).withColumn(
                "digest", digest(as_text(F.col("children")))
            )
        )
        few = size.few_on_top(level) if top else size.few(level)
        levels.append(nodes.select(_node(F.col("part"), level, F.col("place"), few).alias("node"), "children", *_links(level, size, top)))
        roots.append(nodes.filter("size = 1").select(fields))
    found = roots[0]
    for more in roots[1:]:
        found = found.unionByName(more)
    return levels, found


def build_manifest(
    table: DataFrame, id_col: str, part_col: str, columns: Sequence[str], received: Mapping[str, Column] | None = None
) -> Manifest:
    """Build the trees over all rows.

    Leaves ascend by id within their part (null first; rows with one id by
    their digest, so repeated rows are leaves of their own). Parts ascend by name
    in bytes, null first. A leaf covers ``columns`` in the given order.
    ``received`` replaces columns by what a reader got; each leaf then also has the digest of
    the row as received. An empty table has no root. Other columns are ignored.
    """
    got = [(received or {}).get(c, F.col(c)) for c in columns]
    leaves = materialize(
        table.select(
            F.col(id_col).alias("id"),
            F.col(part_col).cast("string").alias("name"),
            digest(row_text([F.col(c) for c in columns])).alias("leaf"),
            digest(row_text(got)).alias("received"),
        )
    )
    # Equal rows may differ in what was received, which decides between them last.
    placed = materialize(dense_positions(leaves, ["name", "id", "leaf", "received"], "position", start=0))
    parts = placed.groupBy("name").agg(F.min("position").alias("first"), F.count("*").alias("size"))
    parts = materialize(dense_positions(parts, ["name"], "part", start=0))
    trees, largest, rows = parts.agg(F.count("*"), F.max("size"), F.sum("size")).first()
    size = _Size(rows or 0, trees)
    same = placed["name"].eqNullSafe(parts["name"])
    placed = placed.join(parts, same).select(
        "id", "part", (F.col("position") - F.col("first")).alias("place"), "size", F.col("leaf").alias("digest"), "received"
    )
    levels, roots = _grow(placed, largest or 0, size)
    roots = materialize(roots.select("part", "digest"))
    top = roots.select(F.lit(TOP).cast("long").alias("part"), F.col("part").alias("place"), F.lit(trees).cast("long").alias("size"), "digest")
    upper, root = _grow(top, trees, size, top=True)
    nodes = None
    for level in [*levels, *upper]:
        nodes = level if nodes is None else nodes.unionByName(level)
    if nodes is None:
        nodes = placed.select(_node(F.col("part"), 1, F.col("place"), True).alias("node"), F.col("digest").alias("children"), *_links(1, size)).limit(0)
    # A leaf without a run of its own is the run.
    collected = F.when(F.col("size") == 1, F.col("digest")).when(F.col("place") % FAN_OUT == 0, F.lit(b""))
    last = root.select(as_text(F.col("digest"))).first()
    return Manifest(
        placed.select("id", "part", "place", F.col("digest").alias("leaf"), F.col("received").alias("folded"), collected.alias("collected"), *_links(0, size)),
        nodes,
        parts.join(roots, "part").select("part", "name", F.col("digest").alias("subroot")),
        last and last[0],
    )


def check_leaves(manifest: Manifest) -> DataFrame:
    """Fold every row as received up to the root.

    One row per leaf: ``id``, ``leaf``, ``subroot``, ``root``, ``proof`` (the
    digests beside its path, from the leaf up, as text), ``folded_root`` and
    ``verified``.
    """
    spark = manifest.leaves.sparkSession
    before = spark.conf.get(ROW_LIMIT)
    # A climb has a row for each leaf and level, however many there are.
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        many, few = (manifest.nodes.filter(F.col("node.few") == is_few) for is_few in (False, True))
        low = materialize(spark.sql(CLIMB % ("MERGE", "up IS NULL OR up.few"), leaves=manifest.leaves, nodes=many))
        # Each step of the climb reads these few rows again, so they go into few partitions.
        few = materialize(few.repartition(8))
        climbed = materialize(spark.sql(CLIMB % ("BROADCAST", "up IS NULL"), leaves=low, nodes=few))
    finally:
        spark.conf.set(ROW_LIMIT, before)
    run = Window.partitionBy("part", F.floor(F.col("place") / FAN_OUT))
    own = (F.col("place") % FAN_OUT * 32).cast("int")
    beside = F.concat(F.substring("all", F.lit(1), own), F.substring("all", own + 33, F.length("all")))
    return climbed.withColumn("all", F.max("collected").over(run)).join(manifest.parts, "part").select(
        "id",
        as_text(F.col("leaf")).alias("leaf"),
        as_text(F.col("subroot")).alias("subroot"),
        F.lit(manifest.root).alias("root"),
        as_text(beside).alias("proof"),
        as_text(F.col("folded")).alias("folded_root"),
        (as_text(F.col("folded")) == F.lit(manifest.root)).alias("verified"),
    )

"""Layer loads: one delivery at a time, or a whole history at once.

A delivery load runs the six raw upserts, then the six processed refreshes,
then the six dimension loads, each with the delivery's date as run date:

* raw: the delivery's rows (plus ``source_file`` and ``ingestion_date``)
  replace every stored row of their key (NULL equals NULL);
* processed: the whole raw table is cleansed and upserted on the natural key
  (skills replace all rows of each delivered job);
* dimension: the whole processed table gets surrogate keys (existing rows keep
  theirs) and is upserted on the natural key.

Every table update ends in one switch to a new version (see ``sources.tables``),
and each step is idempotent, so a load that stops midway can simply be run
again from its start. The tables of a layer don't depend on each other and are
loaded at the same time.

``load_history`` writes the states ``plans.backfill`` computes for many
deliveries in one pass, which equal loading them one by one.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from threading import Lock
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import assign_keys
from ..operators.merge import refresh, scd1
from ..session import brief_shuffles
from ..sources.feeds import FILE_DATE
from ..sources.tables import (
    Layout,
    StepHook,
    create_layers,
    merge_small_files,
    read_table,
    read_text,
    register_table,
    remove_unused_files,
    rewrite_table,
    upsert_partitions,
    write_text,
)
from . import backfill as B
from .cleanse import STANDARD_RULES, Rules, cleanse
from .entities import ENTITIES, INGESTION_DATE, LAST_UPDATED, PROCESSED_DATE, Entity

PARTITION_COLUMN = {"bronze": INGESTION_DATE, "silver": PROCESSED_DATE, "gold": LAST_UPDATED}
LAYER_ORDER = ("bronze", "silver", "gold")
# Per dimension, the highest surrogate key ever issued, kept in this folder of the gold layer.
ISSUED_DIR = "_issued"
# The entities whose tables hold most of the bytes.
LARGE = ("descriptions", "skills")

Item = TypeVar("Item")
Result = TypeVar("Result")


def table_of(entity: Entity, layer: str) -> str:
    return {"bronze": entity.raw_table, "silver": entity.processed_table, "gold": entity.dim_table}[layer]


# ---------------------------------------------------------------- pure steps


def raw_upsert(raw: DataFrame | None, delivery: DataFrame, entity: Entity, label: str = "") -> DataFrame:
    """The raw table after upserting one delivery on the entity's feed key."""
    src = B.with_lineage(delivery, entity, label)
    return src if raw is None else scd1(raw, src, list(entity.feed_key))


def with_feed_names(raw: DataFrame, entity: Entity) -> DataFrame:
    return raw.toDF(*ENTITIES[entity.name].feed.names, *raw.columns[len(entity.feed.names) :])


def processed_refresh(
    processed: DataFrame | None,
    raw: DataFrame,
    entity: Entity,
    fixes: DataFrame,
    run_date: dt.date,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """The processed table after cleansing the whole raw table and upserting it.

    Raw tables may have other names for the feed's columns; their order tells which is which.
    """
    raw = with_feed_names(raw, entity)
    src = cleanse(entity.name, raw, fixes, rules=rules).withColumn(PROCESSED_DATE, F.lit(run_date))
    if processed is None:
        return src
    if entity.name == "salaries":
        # Ids whose newest rows hold no amount keep their older ones.
        return scd1(processed, src, list(entity.natural_key))
    keys = entity.replace_key
    raw_keys = entity.parent_key or ENTITIES[entity.name].feed_key
    return refresh(processed, src, list(keys), raw.select(*(F.col(r).alias(k) for r, k in zip(raw_keys, keys, strict=True))))


def dimension_refresh(
    dim: DataFrame | None, processed: DataFrame, entity: Entity, run_date: dt.date, issued: int = 0
) -> DataFrame:
    """The dimension after keying the whole processed table and upserting it.

    ``issued`` is the highest key handed out so far; new keys start above it.
    """
    keys = list(entity.natural_key)
    existing = dim if dim is not None else processed.select(F.lit(None).cast("long").alias(entity.surrogate), *keys).limit(0)
    keyed = assign_keys(existing, processed, keys, entity.surrogate, issued, entity.replace_key).withColumn(LAST_UPDATED, F.lit(run_date))
    if dim is None or entity.parent_key:
        # Gold reads all of processed, so for child rows every parent counts as delivered.
        return keyed
    return refresh(dim, keyed, keys, processed)


# ---------------------------------------------------------------- stored layers


class LayerLoader:
    """Loads deliveries of some entities into stored bronze, silver and gold tables."""

    def __init__(
        self,
        spark: SparkSession,
        layout: Layout,
        deliveries: B.Deliveries,
        entities: Sequence[str | Entity] | None = None,
        on_step: StepHook | None = None,
        through: str = "gold",
    ):
        self.spark = spark
        self.layout = layout
        self.d = deliveries
        self.entities = [ENTITIES[e] if isinstance(e, str) else e for e in (entities or list(ENTITIES))]
        self.on_step = on_step
        # Layers to maintain, from bronze up to and including ``through``.
        self.layers = LAYER_ORDER[: LAYER_ORDER.index(through) + 1]
        create_layers(spark, layout)

    # -- helpers

    def path(self, entity: Entity, layer: str) -> str:
        return self.layout.path(layer, table_of(entity, layer))

    def read(self, entity: Entity, layer: str) -> DataFrame | None:
        return read_table(self.spark, self.path(entity, layer))

    def tables(self) -> list[tuple[str, str, Entity]]:
        return [(layer, table_of(e, layer), e) for layer in self.layers for e in self.entities]

    def run_dates(self) -> list[dt.date]:
        return self.d.dates([e.feed.name for e in self.entities])

    def _store(self, entity: Entity, layer: str, df: DataFrame, own_dates: bool = False) -> DataFrame:
        """Store a table. Refreshed rows all bear the run date, but raw rows, salaries and ``own_dates`` keep theirs."""
        table = table_of(entity, layer)
        gather = own_dates or layer == "bronze" or (layer, entity.name) == ("silver", "salaries")
        out = rewrite_table(self.spark, df, self.path(entity, layer), [PARTITION_COLUMN[layer]], self.on_step, table, gather)
        register_table(self.spark, self.layout, layer, table)
        if self.on_step is not None:
            self.on_step(f"after:{table}", self.path(entity, layer))
        return out

    def issued(self, entity: Entity) -> int:
        """The highest surrogate key the dimension ever handed out (kept beside the table)."""
        text = read_text(self.spark, self._issued_path(entity))
        return int(json.loads(text)["issued"]) if text else 0

    def _set_issued(self, entity: Entity, value: int) -> None:
        write_text(self.spark, self._issued_path(entity), json.dumps({"issued": value}))

    def _issued_path(self, entity: Entity) -> str:
        # Beside the table rather than inside it, so table rewrites and restores leave it alone.
        return f"{self.layout.location('gold')}/{ISSUED_DIR}/{entity.dim_table}.json"

    def _upsert_raw(self, entity: Entity, rows: DataFrame) -> DataFrame:
        """Upsert delivered rows into the raw table, rewriting only the date partitions they touch."""
        table = entity.raw_table
        out = upsert_partitions(
            self.spark,
            rows,
            self.path(entity, "bronze"),
            list(entity.feed_key),
            INGESTION_DATE,
            self.on_step,
            table,
        )
        register_table(self.spark, self.layout, "bronze", table)
        if self.on_step is not None:
            self.on_step(f"after:{table}", self.path(entity, "bronze"))
        return out

    def side_by_side(self, step: Callable[[Item], Result], items: Iterable[Item]) -> list[Result]:
        """Run a step for several items at once. An error is raised when the others are done."""
        with brief_shuffles(self.spark), ThreadPoolExecutor(len(self.entities)) as pool:
            return list(pool.map(step, items))

    def each_dimension(self, step: Callable[[Entity], None]) -> None:
        """Run a step for all entities at once, but let the large ones take turns.

        Surrogate keys need the largest shuffles, at a time when the other layers are already stored,
        so the disk holds those of one large table at a time.
        """
        turn = Lock()

        def run(e: Entity) -> None:
            with turn if e.name in LARGE else nullcontext():
                step(e)

        self.side_by_side(run, self.entities)

    def compact(self) -> None:
        """Merge the small files of each partition, and delete files of this process that no table uses any more."""

        def compact_table(item: tuple[str, str, Entity]) -> None:
            layer, table, e = item
            path = self.path(e, layer)
            if merge_small_files(self.spark, path, self.on_step, table):
                register_table(self.spark, self.layout, layer, table)
            remove_unused_files(self.spark, path)

        self.side_by_side(compact_table, self.tables())

    # -- loads

    def load_delivery(self, file_date: dt.date, run_date: dt.date | None = None, keep_old: bool = True) -> None:
        """Load one delivery through bronze, silver and gold.

        Frames read before stay usable, unless ``keep_old`` is False: then the replaced files of this process are deleted.
        """
        self._load({e.feed.name: file_date for e in self.entities}, run_date or file_date, keep_old)

    def reload_latest(self, run_date: dt.date) -> None:
        """Load each feed's own latest delivery again; feeds may end on different dates."""
        dates = {e.feed.name: self.d.dates([e.feed.name]) for e in self.entities}
        self._load({name: found[-1] for name, found in dates.items() if found}, run_date)

    def _load(self, file_dates: dict[str, dt.date], run_date: dt.date, keep_old: bool = True) -> None:
        """Load the named delivery of each feed, then refresh what follows from the raw tables.

        Without ``keep_old``, files of this process are deleted as soon as their table no longer uses them.
        """

        def load_raw(e: Entity) -> None:
            if e.feed.name in file_dates:
                delivery = self.d.feed(e).filter(F.col(FILE_DATE) == F.lit(file_dates[e.feed.name]))
                self._upsert_raw(e, B.with_lineage(delivery, e, self.d.label))

        def refresh_processed(e: Entity) -> None:
            raw = self.read(e, "bronze")
            if raw is not None:
                fresh = processed_refresh(self.read(e, "silver"), raw, e, self.d.fixes, run_date, self.d.rules)
                self._store(e, "silver", fresh)

        def refresh_dimension(e: Entity) -> None:
            processed = self.read(e, "silver")
            if processed is not None:
                issued = self.issued(e)
                stored = self._store(e, "gold", dimension_refresh(self.read(e, "gold"), processed, e, run_date, issued))
                top = stored.agg(F.max(e.surrogate)).first()[0]
                self._set_issued(e, max(issued, int(top or 0)))

        for layer, step in zip(LAYER_ORDER, (load_raw, refresh_processed, refresh_dimension), strict=True):

            def load_table(e: Entity, layer: str = layer, step: Callable[[Entity], None] = step) -> None:
                step(e)
                if not keep_old:
                    remove_unused_files(self.spark, self.path(e, layer))

            if layer in self.layers:
                if layer == "gold":
                    self.each_dimension(load_table)
                else:
                    self.side_by_side(load_table, self.entities)

    def load_history(self, upto: dt.date | None = None) -> list[dt.date]:
        """Write the layer states after every delivery up to ``upto`` in one pass per table.

        Returns the run dates covered.
        """
        runs = [r for r in self.run_dates() if upto is None or r <= upto]
        if not runs:
            return runs

        def load_processed(e: Entity) -> None:
            raw = with_feed_names(self.read(e, "bronze"), e)
            self._store(e, "silver", B.processed_state(self.d, e, runs, upto, raw))

        def load_dimension(e: Entity) -> None:
            granted = B.granted_keys(self.d, e, upto)
            self._store(e, "gold", B.dimension_state(self.d, e, runs, upto, self.read(e, "silver"), granted))
            self._set_issued(e, B.issued_keys(self.d, e, upto, granted))

        self.side_by_side(lambda e: self._store(e, "bronze", B.raw_state(self.d, e, upto)), self.entities)
        if "silver" in self.layers:
            self.side_by_side(load_processed, self.entities)
        if "gold" in self.layers:
            self.each_dimension(load_dimension)
        return runs

    def load_all(self) -> list[dt.date]:
        """Bring the layers up to the latest delivery: history in one pass, then the last delivery as a load.

        What the last delivery replaces is deleted at once, so the layers take little more room than their final tables.
        """
        runs = self.run_dates()
        if len(runs) > 1:
            self.load_history(runs[-2])
        self.load_delivery(runs[-1], keep_old=False)
        return runs

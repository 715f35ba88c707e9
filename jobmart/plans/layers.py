"""Layer jobs over a folder of feed tables: the stored bronze, silver and gold tables.

Each job loads every delivery of the feeds it needs into a fresh set of layers
under the shared work folder and returns the stored table it is about. History
up to the previous delivery is written in one pass; the latest delivery then
goes through the regular delivery load, so both the first-load and the upsert
paths run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.frames import quoted
from ..session import scratch_folder
from ..sources.tables import Layout, LoadStopped, attach_layers, read_table, reset_layers, upsert_partitions
from . import backfill as B
from .entities import ENTITIES, Entity
from .cleanse import cleanse
from .load import LayerLoader, table_of


def fresh_layout(spark: SparkSession, purpose: str) -> Layout:
    root = scratch_folder(spark, purpose)
    tag = root.rstrip("/").rpartition("-")[2]
    return Layout(root, prefix=f"{purpose}_{tag}_")


def layer_table(spark: SparkSession, root: str, entity: str, layer: str, label: str = "") -> DataFrame:
    """Load all deliveries of one entity's feed and return its stored table of ``layer``."""
    d = B.Deliveries.from_dir(spark, root, label)
    loader = LayerLoader(spark, fresh_layout(spark, entity), d, [entity], through=layer)
    loader.load_all()
    return loader.read(ENTITIES[entity], layer)


def incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every delivery of all six feeds through all layers; one row per table with its size and top key."""
    d = B.Deliveries.from_dir(spark, root)
    loader = LayerLoader(spark, fresh_layout(spark, "layers"), d)
    loader.load_all()
    return table_summary(spark, loader)


def table_summary(spark: SparkSession, loader: LayerLoader) -> DataFrame:
    parts = []
    for layer, table, e in loader.tables():
        df = loader.read(e, layer)
        key = F.max(e.surrogate) if layer == "gold" else F.lit(None).cast("long")
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), key.alias("max_key")).select(
            F.lit(table).alias("table_name"), "row_count", "max_key"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """How often each distinct row is there before (``_b``) and after (``_a``); each side is read once.

    Rows meet by a SHA-256 of all their columns, so that long texts are not moved.
    """
    columns = quoted(before.columns)
    digest = F.unhex(F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)).alias("_row")
    sides = before.select(digest, F.lit(1).alias("_b"), F.lit(0).alias("_a")).union(
        after.select(*columns).select(digest, F.lit(0).alias("_b"), F.lit(1).alias("_a"))
    )
    return sides.groupBy("_row").agg(F.sum("_b").alias("_b"), F.sum("_a").alias("_a"))


def _compare(before: DataFrame, after: DataFrame) -> tuple[int, int, bool]:
    """Rows before and after, and whether both hold the same rows equally often."""
    found = row_counts(before, after).agg(F.sum("_b"), F.sum("_a"), F.count_if(F.col("_b") != F.col("_a"))).first()
    return found[0] or 0, found[1] or 0, found[2] == 0


def replay_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Load everything, then load each feed's latest delivery again with the same run date; report changes."""
    d = B.Deliveries.from_dir(spark, root)
    layout = fresh_layout(spark, "replay")
    loader = LayerLoader(spark, layout, d)
    runs = loader.load_all()
    # A table's files stay when it is loaded again, so these frames keep reading the state before.
    before = {table: loader.read(e, layer) for layer, table, e in loader.tables()}
    loader.reload_latest(runs[-1])

    def check(item: tuple[str, str, Entity]) -> tuple[str, int, int, bool]:
        layer, table, e = item
        return table, *_compare(before[table], loader.read(e, layer))

    rows = loader.side_by_side(check, loader.tables())
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, same boolean")


def restart_after_stop(spark: SparkSession, root: str, stop_at: str = "staged:dim_jobs") -> DataFrame:
    """Stop the latest delivery's load midway, run it again, and compare with the uninterrupted result.

    ``stop_at`` names the step: ``staged:<table>`` stops once the new rows are
    written but not in use yet, ``committed:<table>`` (raw tables) once they
    are, and ``after:<table>`` when the catalog knows them too.
    """
    d = B.Deliveries.from_dir(spark, root)
    layout = fresh_layout(spark, "restart")

    def hook(step: str, path: str) -> None:
        if step == stop_at:
            raise LoadStopped(step)

    loader = LayerLoader(spark, layout, d)
    runs = loader.run_dates()
    loader.load_history(runs[-2])
    loader.on_step = hook
    try:
        loader.load_delivery(runs[-1], keep_old=False)
    except LoadStopped:
        loader.on_step = None
    else:
        raise ValueError(f"no step is named {stop_at}")
    loader.load_delivery(runs[-1], keep_old=False)

    def check(item: tuple[str, str, Entity]) -> tuple[str, int, bool]:
        layer, table, e = item
        count, _, same = _compare(loader.read(e, layer), _expected_state(d, e, layer, runs))
        return table, count, same

    rows = loader.side_by_side(check, loader.tables())
    return spark.createDataFrame(rows, "table_name string, row_count bigint, same boolean")


def _expected_state(d: B.Deliveries, e, layer: str, runs) -> DataFrame:
    if layer == "bronze":
        return B.raw_state(d, e)
    if layer == "silver":
        return B.processed_state(d, e, runs)
    return B.dimension_state(d, e, runs)


def reopen_layers(spark: SparkSession, root: str) -> DataFrame:
    """Load everything, then attach the stored tables in a new session whose catalog doesn't know them."""
    d = B.Deliveries.from_dir(spark, root)
    layout = fresh_layout(spark, "reopen")
    loader = LayerLoader(spark, layout, d)
    loader.load_all()
    seen = {(layer, table): loader.read(e, layer).count() for layer, table, e in loader.tables()}
    later, names = spark.newSession(), Layout(layout.root, f"{layout.prefix}again_")
    counts = {(layer, table): later.table(names.qualified(layer, table)).count() for layer, table in attach_layers(later, names)}
    if counts != seen:
        raise AssertionError(f"rows before {seen}, after {counts}")
    return spark.createDataFrame([(*k, n) for k, n in counts.items()], "layer string, table_name string, row_count bigint")


def reset_layers_job(spark: SparkSession, root: str) -> DataFrame:
    """Load every delivery of all feeds, then reset the layers; one row per layer with its table count."""
    d = B.Deliveries.from_dir(spark, root)
    layout = fresh_layout(spark, "reset")
    loader = LayerLoader(spark, layout, d)
    loader.load_history()
    reset_layers(spark, layout)
    rows = []
    for layer in ("bronze", "silver", "gold"):
        in_catalog = len(spark.catalog.listTables(layout.schema(layer)))
        stored = sum(1 for e in loader.entities if read_table(spark, layout.path(layer, table_of(e, layer))) is not None)
        rows.append((layer, in_catalog + stored))
    return spark.createDataFrame(rows, "layer string, table_count bigint")


def silver_incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Processed jobs kept current from only each delivery's new raw rows.

    After each delivery only the raw rows stamped with its date are cleansed
    (a partition-pruned read of the raw table) and upserted on the null-safe
    job key, so a row's ``processed_date`` is the date of the delivery that
    last wrote it. History is written in one pass; the latest delivery then
    runs as such a refresh.
    """
    d = B.Deliveries.from_dir(spark, root)
    jobs = ENTITIES["jobs"]
    layout = fresh_layout(spark, "refresh")
    loader = LayerLoader(spark, layout, d, ["jobs"], through="silver")
    runs = loader.run_dates()
    if len(runs) > 1:
        raw = B.raw_state(d, jobs, runs[-2])
        loader._store(jobs, "bronze", raw)
        first = cleanse_new_raw(loader.read(jobs, "bronze"), d.fixes)
        loader._store(jobs, "silver", first, own_dates=True)
    last = runs[-1]
    loader._upsert_raw(jobs, B.with_lineage(d.feed(jobs).filter(F.col("file_date") == F.lit(last)), jobs, d.label))
    new_raw = loader.read(jobs, "bronze").filter(F.col("ingestion_date") == F.lit(last))
    fresh = cleanse_new_raw(new_raw, d.fixes)
    return upsert_partitions(spark, fresh, loader.path(jobs, "silver"), list(jobs.natural_key), "processed_date")


def cleanse_new_raw(raw: DataFrame, fixes: DataFrame) -> DataFrame:
    """Cleanse raw job rows, stamping each with the date of the delivery it came in."""
    return cleanse("jobs", raw, fixes).withColumn("processed_date", F.col("ingestion_date"))


def _layer_query(entity: str, layer: str, doc: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return layer_table(spark, root, entity, layer)

    run.__doc__ = doc
    run.__name__ = {"bronze": "raw_", "silver": "processed_", "gold": "dim_"}[layer] + entity
    return run


raw_companies = _layer_query("companies", "bronze", "Raw companies after every company delivery, upserted on comp_no.")
raw_descriptions = _layer_query("descriptions", "bronze", "Raw descriptions after every delivery, upserted on job_no.")
raw_jobs = _layer_query("jobs", "bronze", "Raw jobs after every delivery, upserted on (job_no, comp_no, loc_no, sal_no).")
raw_locations = _layer_query("locations", "bronze", "Raw locations after every delivery, upserted on loc_no.")
raw_salaries = _layer_query("salaries", "bronze", "Raw salaries after every delivery, upserted on sal_no.")
raw_skills = _layer_query("skills", "bronze", "Raw skill lists after every delivery, upserted on job_id.")
processed_companies = _layer_query("companies", "silver", "Cleansed companies: size band, founding year, name, industry.")
processed_descriptions = _layer_query("descriptions", "silver", "Cleansed descriptions: markup and noise tokens removed.")
processed_jobs = _layer_query("jobs", "silver", "Cleansed jobs: ISO posting dates and corrected titles.")
processed_locations = _layer_query("locations", "silver", "Cleansed locations: country, region and city rules.")
processed_salaries = _layer_query("salaries", "silver", "Parsed salaries: currency, period, amount and maximum.")
processed_skills = _layer_query("skills", "silver", "One row per job and skill token, keeping the token array.")
dim_companies = _layer_query("companies", "gold", "Type 1 company dimension with stable surrogate keys.")
dim_descriptions = _layer_query("descriptions", "gold", "Type 1 description dimension with stable surrogate keys.")
dim_jobs = _layer_query("jobs", "gold", "Type 1 job dimension with stable surrogate keys.")
dim_locations = _layer_query("locations", "gold", "Type 1 location dimension with stable surrogate keys.")
dim_salaries = _layer_query("salaries", "gold", "Type 1 salary dimension with stable surrogate keys.")
dim_skills = _layer_query("skills", "gold", "Type 1 skill dimension with stable surrogate keys.")

"""Layer states after a run of deliveries, computed in one pass.

Loading deliveries one at a time (``plans.load``) rewrites every table once
per delivery. When many deliveries are waiting — a first load of history, a
rebuild, or an analysis of "the tables after all deliveries" — the end state
can be computed directly instead:

* raw: for each key, the rows of the latest delivery that holds it;
* processed: the raw state cleansed, stamped with the last run date (salary
  keys whose latest delivery held no usable amount keep the rows, and the run
  date, of the last delivery that did);
* dimension: the processed rows with the surrogate keys the sequence of loads
  would have given them, derived from each key's history of row counts.

Tests check these states against loading the deliveries one by one.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.frames import null_safe_match, quoted
from ..operators.keys import Granted, keys_from_history, keys_granted
from ..operators.merge import latest_rows_per_key
from ..sources.feeds import FEEDS, FILE_DATE, read_feed, read_title_fixes
from . import cleanse as C
from .entities import ENTITIES, INGESTION_DATE, LAST_UPDATED, PROCESSED_DATE, SOURCE_FILE, Entity


@dataclass
class Deliveries:
    """Every delivery of the six feeds plus the title dictionary."""

    spark: SparkSession
    feeds: dict[str, DataFrame]
    fixes: DataFrame
    label: str = ""
    rules: C.Rules = C.STANDARD_RULES
    _dates: dict[str, list[dt.date]] = field(default_factory=dict)

    @classmethod
    def from_dir(cls, spark: SparkSession, root: str, label: str = "") -> Deliveries:
        feeds = {name: read_feed(spark, root, schema) for name, schema in FEEDS.items()}
        return cls(spark, feeds, read_title_fixes(spark, root), label)

    def feed(self, entity: Entity, upto: dt.date | None = None) -> DataFrame:
        df = self.feeds[entity.feed.name]
        return df if upto is None else df.filter(F.col(FILE_DATE) <= F.lit(upto))

    def dates(self, feed_names: list[str] | None = None) -> list[dt.date]:
        """Sorted distinct delivery dates of the given feeds (one small aggregate per feed)."""
        names = feed_names or list(FEEDS)
        out: set[dt.date] = set()
        for n in names:
            if n not in self._dates:
                rows = self.feeds[n].select(FILE_DATE).distinct().collect()
                self._dates[n] = sorted(r[0] for r in rows if r[0] is not None)
            out.update(self._dates[n])
        return sorted(out)


def runs_frame(spark: SparkSession, run_dates: list[dt.date]) -> DataFrame:
    """The run calendar: one row per run date with the run before it."""
    rows = [(d, run_dates[i - 1] if i else None) for i, d in enumerate(run_dates)]
    return spark.createDataFrame(rows, "run date, prev_run date")


def with_lineage(rows: DataFrame, entity: Entity, label: str) -> DataFrame:
    return rows.select(
        *quoted(entity.feed.names),
        F.lit(label).cast("string").alias(SOURCE_FILE),
        F.col(FILE_DATE).alias(INGESTION_DATE),
    )


def raw_state(d: Deliveries, entity: Entity, upto: dt.date | None = None) -> DataFrame:
    """The raw (bronze) table after every delivery up to ``upto``."""
    rows = latest_rows_per_key(d.feed(entity, upto), entity.feed_key)
    return with_lineage(rows, entity, d.label)


def _salary_state(d: Deliveries, runs: list[dt.date], upto: dt.date | None) -> DataFrame:
    """Of each salary id, the rows of its last delivery with an amount, and the last run that processed them."""
    entity = ENTITIES["salaries"]
    rows = with_lineage(d.feed(entity, upto), entity, d.label)
    paid = F.coalesce("salary", "max_salary").isNotNull()
    # One date per delivery of an id: bounded by the calendar, not by the data.
    per_id = C.salary_rows(rows, d.rules).groupBy(F.col("salary_id").alias("_id"))
    per_id = per_id.agg(F.max(F.when(paid, F.col(INGESTION_DATE))).alias("_kept"), F.collect_set(INGESTION_DATE).alias("_days"))
    later = F.array_min(F.filter("_days", lambda day: day > F.col("_kept")))
    per_id = per_id.filter("_kept IS NOT NULL").select("_id", "_kept", later.alias("_next"))
    # The run calendar has one row per day with a delivery, so it is small by construction.
    per_id = per_id.join(F.broadcast(runs_frame(d.spark, runs)), F.col("_next") == F.col("run"), "left")
    per_id = per_id.select("_id", "_kept", F.coalesce("prev_run", F.lit(runs[-1])).alias(PROCESSED_DATE))
    cleaned = C.cleanse_salaries(rows, d.rules)
    return cleaned.join(per_id, null_safe_match(cleaned, per_id, ["salary_id", INGESTION_DATE], ["_id", "_kept"])).drop("_id", "_kept")


def processed_state(
    d: Deliveries, entity: Entity, runs: list[dt.date], upto: dt.date | None = None, raw: DataFrame | None = None
) -> DataFrame:
    """The processed (silver) table after loads on every run date in ``runs``; ``raw`` is the raw table then, if stored."""
    if entity.name == "salaries":
        return _salary_state(d, runs, upto)
    raw = raw if raw is not None else raw_state(d, entity, upto)
    out = C.cleanse(entity.name, raw, d.fixes, rules=d.rules)
    return out.withColumn(PROCESSED_DATE, F.lit(runs[-1]))


def granted_keys(d: Deliveries, entity: Entity, upto: dt.date | None = None) -> Granted:
    """The surrogate keys that the dimension loads up to ``upto`` handed out, from each natural key's row counts."""
    feed, parents = d.feed(entity, upto), None
    if entity.name == "salaries":
        rows = C.cleanse_salaries(with_lineage(feed, entity, d.label), d.rules)
        changes = rows.groupBy("salary_id", F.col(INGESTION_DATE).alias("run"))
    elif entity.name == "skills":
        # A job's lists are brought together before they are split, as the lists are much smaller than their parts.
        rows = C.cleanse_skills(with_lineage(feed, entity, d.label).repartition("job_id"))
        changes = rows.groupBy("job_id", "skill", F.col(INGESTION_DATE).alias("run"))
        parents = feed.select("job_id", F.col(FILE_DATE).alias("run"))
    else:
        renamed = [F.col(f).alias(n) for f, n in zip(entity.feed_key, entity.natural_key)]
        changes = feed.groupBy(*renamed, F.col(FILE_DATE).alias("run"))
    return keys_granted(changes.agg(F.count(F.lit(1)).alias("n")), parents, list(entity.natural_key), list(entity.replace_key))


def dimension_state(
    d: Deliveries,
    entity: Entity,
    runs: list[dt.date],
    upto: dt.date | None = None,
    processed: DataFrame | None = None,
    granted: Granted | None = None,
) -> DataFrame:
    """The dimension table after loads on every run date in ``runs``."""
    processed = processed if processed is not None else processed_state(d, entity, runs, upto)
    granted = granted if granted is not None else granted_keys(d, entity, upto)
    keyed = keys_from_history(processed, granted, list(entity.natural_key), list(entity.replace_key), entity.surrogate)
    return keyed.withColumn(LAST_UPDATED, F.lit(runs[-1]))


def issued_keys(d: Deliveries, entity: Entity, upto: dt.date | None = None, granted: Granted | None = None) -> int:
    """The highest surrogate key the dimension loads up to ``upto`` handed out."""
    granted = granted if granted is not None else granted_keys(d, entity, upto)
    return int(granted.issued.agg(F.sum("issued")).first()[0] or 0)


def feed_runs(d: Deliveries, entity: Entity, upto: dt.date | None = None) -> list[dt.date]:
    """Run dates of an entity loaded on its own: its feed's delivery dates."""
    dates = d.dates([entity.feed.name])
    return [x for x in dates if upto is None or x <= upto]


class Snapshot:
    """The layer tables after every delivery, as DataFrames computed in one pass.

    Each entity runs on its own feed's delivery dates. Nothing is written;
    reports read these states directly.
    """

    def __init__(self, spark: SparkSession, root: str, label: str = ""):
        self.spark = spark
        self.d = Deliveries.from_dir(spark, root, label)

    def feed(self, name: str) -> DataFrame:
        return self.d.feeds[name]

    def raw(self, entity: str) -> DataFrame:
        return raw_state(self.d, ENTITIES[entity])

    def processed(self, entity: str) -> DataFrame:
        e = ENTITIES[entity]
        return processed_state(self.d, e, feed_runs(self.d, e))

    def dimension(self, entity: str) -> DataFrame:
        e = ENTITIES[entity]
        return dimension_state(self.d, e, feed_runs(self.d, e))

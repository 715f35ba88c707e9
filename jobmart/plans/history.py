"""Views of the delivery history: as-of states, change logs and type 2 company history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import iso_date, parse_post_date_lenient
from ..operators.frames import null_safe_match, suffixed
from ..operators.merge import SCD2_CURRENT, SCD2_END, SCD2_START, latest_rows_per_key
from .backfill import Deliveries, raw_state, with_lineage
from .cleanse import cleanse_companies, cleanse_jobs
from .entities import ENTITIES

# The delivery date the as-of reconstruction stops at.
AS_OF_DATE = dt.date(2026, 3, 31)

JOB_COLUMNS = ("job_id", "job_title", "company_id", "location_id", "salary_id", "post_date", "ingestion_date")


def post_dates_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered posting date parsed with the lenient rule, next to its raw text."""
    feed = Deliveries.from_dir(spark, root).feeds["job_feed"]
    return feed.select(
        F.col("job_no").alias("job_id"),
        F.col("posted").alias("raw_post_date"),
        iso_date(parse_post_date_lenient(F.col("posted"))).alias("post_date"),
    )


def latest_job_versions(spark: SparkSession, root: str) -> DataFrame:
    """One current version per job id: a delivery replaces all earlier rows of its job ids."""
    d = Deliveries.from_dir(spark, root)
    jobs = ENTITIES["jobs"]
    latest = latest_rows_per_key(d.feed(jobs), ["job_no"])
    return cleanse_jobs(with_lineage(latest, jobs, d.label), d.fixes).select(*JOB_COLUMNS)


def jobs_as_of(d: Deliveries, as_of: dt.date) -> DataFrame:
    """The processed jobs as they stood after the delivery of ``as_of``."""
    return cleanse_jobs(raw_state(d, ENTITIES["jobs"], as_of), d.fixes).select(*JOB_COLUMNS)


def jobs_as_of_delivery(spark: SparkSession, root: str, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """The processed jobs table reconstructed as of a delivery date (later deliveries ignored)."""
    return jobs_as_of(Deliveries.from_dir(spark, root), as_of)


CHANGE_COLUMNS = ("title", "comp_no", "loc_no", "sal_no", "posted")


def job_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Per job and delivery after its first: each column whose set of delivered values changed."""
    feed = Deliveries.from_dir(spark, root).feeds["job_feed"].filter(F.col("job_no").isNotNull())
    long = feed.select(
        "job_no",
        "file_date",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in CHANGE_COLUMNS])
        ).alias("_p"),
    ).select("job_no", "file_date", "_p.*")
    values = long.groupBy("job_no", "file_date", "column_name").agg(
        F.array_sort(F.collect_set("v")).alias("_vals"), F.max(F.col("v").isNull().cast("int")).alias("_has_null")
    )
    values = values.withColumn(
        "vals",
        F.when(F.col("_has_null") == 1, F.concat(F.array(F.lit(None).cast("string")), F.col("_vals"))).otherwise(F.col("_vals")),
    )
    w = Window.partitionBy("job_no", "column_name").orderBy("file_date")
    values = values.withColumn("old_values", F.lag("vals").over(w))
    changed = values.filter(F.col("old_values").isNotNull() & ~F.col("old_values").eqNullSafe(F.col("vals")))
    return changed.select(
        F.col("job_no").alias("job_id"), "file_date", "column_name", "old_values", F.col("vals").alias("new_values")
    )


HISTORY_COLUMNS = (
    "company_id",
    "industry",
    "company_size",
    "company_name",
    "founded_year",
    "company_min_size",
    "company_max_size",
)
TRACKED = ("industry", "company_size", "company_name", "founded_year")


def _cleansed_company_rows(d: Deliveries) -> DataFrame:
    feed = d.feeds["company_feed"]
    rows = cleanse_companies(with_lineage(feed, ENTITIES["companies"], d.label))
    return rows.select(*HISTORY_COLUMNS, F.col("ingestion_date").alias("file_date"))


def _versions(rows: DataFrame, opening_dates: DataFrame) -> DataFrame:
    """Versions from the rows of each key's opening deliveries; each ends at the key's next opening."""
    w = Window.partitionBy("company_id").orderBy("file_date")
    spans = opening_dates.withColumn("_end", F.lead("file_date").over(w))
    spans = suffixed(spans, ["company_id", "file_date"], "_o")
    joined = rows.join(spans, null_safe_match(rows, spans, ["company_id", "file_date"], ["company_id_o", "file_date_o"]), "inner")
    return joined.select(
        *HISTORY_COLUMNS,
        F.col("file_date").cast("timestamp").alias(SCD2_START),
        F.col("_end").cast("timestamp").alias(SCD2_END),
        F.col("_end").isNull().alias(SCD2_CURRENT),
    )


def company_history(d: Deliveries, tracked: bool = False) -> DataFrame:
    """Type 2 company history after every delivery, merged in order at ``as_of`` = its date.

    Without ``tracked`` every delivered row opens a version that stays current
    until the key's next delivery. With ``tracked`` a delivery replaces a
    key's versions only when its set of distinct tracked values differs from
    that of the key's previous delivery (and then opens one per distinct row).
    """
    rows = _cleansed_company_rows(d)
    if not tracked:
        return _versions(rows, rows.select("company_id", "file_date").distinct())
    rows = rows.distinct()
    sig = F.array_sort(F.collect_set(F.struct(*[F.col(c) for c in TRACKED])))
    per_delivery = rows.groupBy("company_id", "file_date").agg(sig.alias("_sig"))
    w = Window.partitionBy("company_id").orderBy("file_date")
    per_delivery = per_delivery.withColumn("_prev", F.lag("_sig").over(w))
    opening = per_delivery.filter(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.col("_sig"))).select(
        "company_id", "file_date"
    )
    return _versions(rows, opening)


def company_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 company history: each delivered row opens a version and closes the key's current ones."""
    return company_history(Deliveries.from_dir(spark, root))


def company_history_tracked(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 company history that opens versions only when a tracked attribute really changes."""
    return company_history(Deliveries.from_dir(spark, root), tracked=True)

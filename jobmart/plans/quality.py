"""Feed quality checks that run before or beside ingest.

Schema validation, quarantine of unloadable job rows, referential integrity,
column profiles, duplicate and conflicting re-deliveries, delivery volumes.
All of them read every delivery and aggregate per feed and column, so they
are a handful of shuffles however many deliveries there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import is_date_placeholder, parse_post_date
from ..operators.merge import latest_rows_per_key
from ..session import scratch_folder
from ..sources.feeds import FEEDS, FILE_DATE, read_feed, schema_report, table_path
from ..sources.tables import rewrite_table
from .backfill import with_lineage
from .entities import ENTITIES, INGESTION_DATE

# The key column of each feed, for per-key checks.
FEED_KEYS = {
    "company_feed": "comp_no",
    "description_feed": "job_no",
    "job_feed": "job_no",
    "location_feed": "loc_no",
    "salary_feed": "sal_no",
    "skill_feed": "job_id",
}

# Values (trimmed, lower-cased) that profiles count as placeholders.
PLACEHOLDERS = ("unknown", "n/a", "na", "??", "???", "?", "###", "null", "none", "tbd", "year unknown")


def validate_feed_schema(spark: SparkSession, root: str) -> DataFrame:
    """Each feed's delivered columns against its declared names and types."""
    rows = []
    for feed in FEEDS.values():
        rows += schema_report(spark.read.parquet(table_path(root, feed.name)), feed)
    return spark.createDataFrame(
        rows, "feed string, column_name string, declared_type string, found_type string, ok boolean"
    )


def _feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_feed(spark, root, f) for name, f in FEEDS.items()}


def _known_ids(feed: DataFrame, col: str, alias: str) -> DataFrame:
    return feed.select(F.col(col).alias(alias)).filter(F.col(alias).isNotNull()).distinct()


def quarantine_reasons(jobs: DataFrame, companies: DataFrame, locations: DataFrame, salaries: DataFrame) -> DataFrame:
    """Job rows with an array ``_reasons`` of everything that stops them from loading."""
    out = jobs
    for ref, parent, pcol, name in (
        ("comp_no", companies, "comp_no", "unknown_company"),
        ("loc_no", locations, "loc_no", "unknown_location"),
        ("sal_no", salaries, "sal_no", "unknown_salary"),
    ):
        known = _known_ids(parent, pcol, f"_{name}").withColumn(f"_{name}_hit", F.lit(True))
        out = out.join(known, out[ref] == known[f"_{name}"], "left").drop(f"_{name}")
    posted = F.col("posted")
    bad_date = posted.isNotNull() & ~is_date_placeholder(posted) & parse_post_date(posted).isNull()
    reasons = F.array(
        F.when(F.col("job_no").isNull(), F.lit("missing_id")),
        F.when(bad_date, F.lit("bad_date")),
        F.when(F.col("comp_no").isNotNull() & F.col("_unknown_company_hit").isNull(), F.lit("unknown_company")),
        F.when(F.col("loc_no").isNotNull() & F.col("_unknown_location_hit").isNull(), F.lit("unknown_location")),
        F.when(F.col("sal_no").isNotNull() & F.col("_unknown_salary_hit").isNull(), F.lit("unknown_salary")),
    )
    return out.withColumn("_reasons", F.filter(reasons, lambda r: r.isNotNull())).drop(
        "_unknown_company_hit", "_unknown_location_hit", "_unknown_salary_hit"
    )


def split_quarantine(jobs: DataFrame, companies: DataFrame, locations: DataFrame, salaries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows, quarantined rows with one row per reason)."""
    tagged = quarantine_reasons(jobs, companies, locations, salaries)
    clean = tagged.filter(F.size("_reasons") == 0).drop("_reasons")
    quarantined = tagged.select(*jobs.columns, F.explode("_reasons").alias("reason"))
    return clean, quarantined


def load_screened_jobs(
    spark: SparkSession, jobs: DataFrame, companies: DataFrame, locations: DataFrame, salaries: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Store the loadable rows as the raw jobs table and the others in a quarantine table, both under ``folder``.

    Returns both tables. The raw table holds, per job key, the loadable rows of its newest delivery.
    """
    entity = ENTITIES["jobs"]
    clean, quarantined = split_quarantine(jobs, companies, locations, salaries)
    raw = with_lineage(latest_rows_per_key(clean, entity.feed_key), entity, "")
    return (
        rewrite_table(spark, raw, f"{folder}/raw_jobs", [INGESTION_DATE]).select(raw.columns),
        rewrite_table(spark, quarantined, f"{folder}/quarantined_jobs", [FILE_DATE]).select(quarantined.columns),
    )


def quarantine_bad_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Load the delivered job rows that pass every check, store the others in quarantine, and return those.

    The quarantine has one row per job row and reason.
    """
    f = _feeds(spark, root)
    folder = scratch_folder(spark, "quarantine")
    return load_screened_jobs(spark, f["job_feed"], f["company_feed"], f["location_feed"], f["salary_feed"], folder)[1]


LINKS = (
    ("job_feed", "comp_no", "company_feed", "comp_no"),
    ("job_feed", "loc_no", "location_feed", "loc_no"),
    ("job_feed", "sal_no", "salary_feed", "sal_no"),
    ("skill_feed", "job_id", "job_feed", "job_no"),
    ("description_feed", "job_no", "job_feed", "job_no"),
)


def referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Per link between feeds: referencing rows, NULL references, orphan rows and orphan ids."""
    f = _feeds(spark, root)
    parts = []
    for child, ccol, parent, pcol in LINKS:
        per_id = f[child].groupBy(F.col(ccol).alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
        known = _known_ids(f[parent], pcol, "_pid")
        joined = per_id.join(known, per_id["_id"] == known["_pid"], "left")
        orphan = F.col("_id").isNotNull() & F.col("_pid").isNull()
        parts.append(
            joined.agg(
                F.sum("_n").alias("rows"),
                F.sum(F.when(F.col("_id").isNull(), F.col("_n")).otherwise(0)).alias("null_refs"),
                F.sum(F.when(orphan, F.col("_n")).otherwise(0)).alias("orphan_rows"),
                F.count(F.when(orphan, F.lit(1))).alias("orphan_ids"),
            ).select(F.lit(f"{child}.{ccol}").alias("link"), "*")
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.select("link", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows", "null_refs", "orphan_rows", "orphan_ids")])


def feed_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and column: rows, NULLs, blanks, placeholders and exact distinct values."""
    f = _feeds(spark, root)
    parts = []
    for name, schema in FEEDS.items():
        long = f[name].select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in schema.names])
            ).alias("_p")
        ).select("_p.*")
        trimmed = F.trim(F.col("v"))
        parts.append(
            long.groupBy("column_name").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(F.col("v").isNull(), F.lit(1))).alias("null_count"),
                F.count(F.when(trimmed == "", F.lit(1))).alias("blank_count"),
                F.count(F.when(F.lower(trimmed).isin(list(PLACEHOLDERS)), F.lit(1))).alias("placeholder_count"),
                F.countDistinct("v").alias("distinct_count"),
            ).select(F.lit(name).alias("feed"), "*")
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.select("feed", "column_name", *[F.col(c).cast("long").alias(c) for c in ("rows", "null_count", "blank_count", "placeholder_count", "distinct_count")])


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and delivery: rows, distinct rows and exact duplicates."""
    f = _feeds(spark, root)
    parts = []
    for name, df in f.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            groups.groupBy(FILE_DATE).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
                F.lit(name).alias("feed"), FILE_DATE, "rows", "distinct_rows"
            )
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "feed", FILE_DATE, F.col("rows").cast("long"), F.col("distinct_rows").cast("long"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("duplicate_rows"),
    )


def conflicting_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Keys delivered with more than one distinct version of their row within one delivery."""
    f = _feeds(spark, root)
    parts = []
    for name, df in f.items():
        key = FEED_KEYS[name]
        versions = df.filter(F.col(key).isNotNull()).distinct().groupBy(FILE_DATE, F.col(key).alias("key_value")).agg(
            F.count(F.lit(1)).alias("versions")
        )
        parts.append(versions.filter(F.col("versions") >= 2).select(F.lit(name).alias("feed"), FILE_DATE, "key_value", "versions"))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("feed", FILE_DATE, F.col("key_value").cast("long"), F.col("versions").cast("long"))


def delivery_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and delivery: rows, NULL keys, newly seen keys and re-sent keys."""
    f = _feeds(spark, root)
    parts = []
    for name, df in f.items():
        key = FEED_KEYS[name]
        totals = df.groupBy(FILE_DATE).agg(
            F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col(key).isNull(), F.lit(1))).alias("null_keys")
        )
        pairs = df.filter(F.col(key).isNotNull()).select(F.col(key).alias("_k"), FILE_DATE).distinct()
        first = pairs.groupBy("_k").agg(F.min(FILE_DATE).alias("_first"))
        seen = pairs.join(first, "_k").groupBy(F.col(FILE_DATE).alias("_d")).agg(
            F.count(F.when(F.col(FILE_DATE) == F.col("_first"), F.lit(1))).alias("new_keys"),
            F.count(F.when(F.col(FILE_DATE) > F.col("_first"), F.lit(1))).alias("resent_keys"),
        )
        joined = totals.join(seen, totals[FILE_DATE] == seen["_d"], "left")
        parts.append(
            joined.select(
                F.lit(name).alias("feed"), FILE_DATE, "rows", "null_keys",
                F.coalesce(F.col("new_keys"), F.lit(0)).alias("new_keys"),
                F.coalesce(F.col("resent_keys"), F.lit(0)).alias("resent_keys"),
            )
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.select("feed", FILE_DATE, *[F.col(c).cast("long").alias(c) for c in ("rows", "null_keys", "new_keys", "resent_keys")])

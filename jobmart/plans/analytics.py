"""Analytics over the processed layer after every delivery.

P, C, L, Q below stand for processed jobs, companies, locations and salaries.
Postings are aggregated per foreign id before they meet a dimension, so hot
ids collapse to single rows before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import clean_token, detect_currency, parse_post_date, title_case
from ..operators.frames import null_safe_match, suffixed
from ..operators.merge import latest_rows_per_key
from ..operators.ranking import group_quantiles, top_k_per_group
from .backfill import Snapshot
from .cleanse import cleanse, cleanse_companies


def _posting_counts(jobs: DataFrame, by: str) -> DataFrame:
    """Per ``by`` id: rows with a job id and distinct job ids."""
    return jobs.groupBy(by).agg(F.count("job_id").alias("_rows"), F.countDistinct("job_id").alias("_distinct"))


def jobs_per_company_id(spark: SparkSession, root: str) -> DataFrame:
    """Postings per company id (namesakes stay apart), including companies without postings."""
    s = Snapshot(spark, root)
    p, c = s.processed("jobs"), s.processed("companies")
    counts = _posting_counts(p, "company_id")
    names = suffixed(c.groupBy("company_id").agg(F.min("company_name").alias("company_name")), ["company_id"], "_c")
    both = counts.join(names, null_safe_match(counts, names, ["company_id"], ["company_id_c"]), "full")
    return both.select(
        F.coalesce(F.col("company_id"), F.col("company_id_c")).alias("company_id"),
        F.col("company_name"),
        F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("total_jobs"),
        F.coalesce(F.col("_distinct"), F.lit(0)).cast("long").alias("distinct_jobs"),
    )


def _companies_and_jobs_by(spark: SparkSession, root: str, attrs: list[str]) -> DataFrame:
    """Companies and postings per value of company attributes ``attrs`` (NULLs as values)."""
    s = Snapshot(spark, root)
    p, c = s.processed("jobs"), s.processed("companies")
    per_company = p.filter(F.col("company_id").isNotNull()).groupBy("company_id").agg(F.count("job_id").alias("_jobs"))
    pairs = c.select("company_id", *attrs).distinct()
    linked = pairs.filter(F.col("company_id").isNotNull()).join(per_company, "company_id", "left")
    agg = linked.groupBy(*attrs).agg(
        F.countDistinct("company_id").alias("companies"),
        F.coalesce(F.sum("_jobs"), F.lit(0)).alias("jobs"),
    )
    groups = suffixed(pairs.select(*attrs).distinct(), attrs, "_g")
    out = groups.join(agg, null_safe_match(groups, agg, [f"{a}_g" for a in attrs], attrs), "left")
    return out.select(
        *[F.col(f"{a}_g").alias(a) for a in attrs],
        F.coalesce(F.col("companies"), F.lit(0)).cast("long").alias("companies"),
        F.coalesce(F.col("jobs"), F.lit(0)).cast("long").alias("jobs"),
    )


def company_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Companies and their postings per parsed head-count band (min, max)."""
    return _companies_and_jobs_by(spark, root, ["company_min_size", "company_max_size"])


def industry_job_counts(spark: SparkSession, root: str) -> DataFrame:
    """Companies and their postings per cleansed industry (case and spaces kept)."""
    return _companies_and_jobs_by(spark, root, ["industry"])


def companies_without_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Delivered companies that no posting refers to, with their first delivery date."""
    s = Snapshot(spark, root)
    p, c = s.processed("jobs"), s.processed("companies")
    referenced = p.select(F.col("company_id").alias("_ref")).filter(F.col("_ref").isNotNull()).distinct()
    idle = (
        c.filter(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(F.min("company_name").alias("company_name"))
    )
    idle = idle.join(referenced, idle["company_id"] == referenced["_ref"], "left_anti")
    first = s.feed("company_feed").groupBy(F.col("comp_no").alias("_cid")).agg(F.min("file_date").alias("first_delivery"))
    return idle.join(first, idle["company_id"] == first["_cid"], "left").select("company_id", "company_name", "first_delivery")


def top_hiring_companies_per_month(spark: SparkSession, root: str) -> DataFrame:
    """The ten companies with the most distinct postings in each posting month."""
    p = Snapshot(spark, root).processed("jobs")
    monthly = (
        p.select(F.substring("post_date", 1, 7).alias("month"), "company_id", "job_id")
        .filter(F.col("month").isNotNull() & F.col("company_id").isNotNull() & F.col("job_id").isNotNull())
        .groupBy("month", "company_id")
        .agg(F.countDistinct("job_id").alias("jobs"))
    )
    ranked = top_k_per_group(monthly, ["month"], [F.col("jobs").desc(), F.col("company_id").asc()], 10)
    return ranked.select("month", "company_id", F.col("jobs").cast("long"), F.col("rank").cast("int"))


def title_corrections_applied(spark: SparkSession, root: str) -> DataFrame:
    """How many stored raw job rows each title correction matches."""
    s = Snapshot(spark, root)
    titles = s.raw("jobs").groupBy(title_case(F.col("title"), trim=True).alias("_t")).agg(F.count(F.lit(1)).alias("_n"))
    fixes = s.d.fixes
    out = fixes.join(titles, fixes["wrong"] == titles["_t"], "left")
    return out.select("wrong", "right", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("rows"))


def currency_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Delivered currency against the currency detected in the salary text."""
    raw = Snapshot(spark, root).raw("salaries")
    delivered = F.upper(F.trim(F.col("currency")))
    delivered = F.when(delivered == "", F.lit(None).cast("string")).otherwise(delivered)
    pairs = raw.select(delivered.alias("delivered"), detect_currency(F.col("pay_text")).alias("detected"))
    agg = pairs.groupBy("delivered", "detected").agg(F.count(F.lit(1)).alias("rows"))
    agree = F.coalesce(F.col("delivered") == F.col("detected"), F.lit(False))
    return agg.select("delivered", "detected", F.col("rows").cast("long"), agree.alias("agree"))


def jobs_per_location(spark: SparkSession, root: str) -> DataFrame:
    """Postings per cleansed (country, region); unmatched locations count as (NULL, NULL)."""
    s = Snapshot(spark, root)
    p, l = s.processed("jobs"), s.processed("locations")
    per_job = p.filter(F.col("job_id").isNotNull()).groupBy("location_id", "job_id").agg(F.count(F.lit(1)).alias("_n"))
    places = l.filter(F.col("location_id").isNotNull()).select(F.col("location_id").alias("_lid"), "country", "region").distinct()
    joined = per_job.join(places, per_job["location_id"] == F.col("_lid"), "left")
    return joined.groupBy("country", "region").agg(
        F.sum("_n").cast("long").alias("jobs"), F.countDistinct("job_id").cast("long").alias("distinct_jobs")
    )


def jobs_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Postings per posting month (yyyy-MM), NULL included."""
    p = Snapshot(spark, root).processed("jobs")
    return p.groupBy(F.substring("post_date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.countDistinct("job_id").cast("long").alias("distinct_jobs")
    )


def late_postings(spark: SparkSession, root: str) -> DataFrame:
    """Postings delivered more than 30 days after their posting date."""
    feed = Snapshot(spark, root).feed("job_feed")
    rows = feed.filter(F.col("job_no").isNotNull()).select(
        F.col("job_no").alias("job_id"), "file_date", parse_post_date(F.col("posted")).alias("post_date")
    )
    rows = rows.withColumn("lag_days", F.datediff("file_date", "post_date").cast("int"))
    return rows.filter(F.col("lag_days") > 30).distinct()


def _postings_with_salary(s: Snapshot) -> DataFrame:
    p, q = s.processed("jobs"), s.processed("salaries")
    qs = q.select(F.col("salary_id").alias("_sid"), "currency_type", "range_info", "salary", "max_salary")
    return p.join(qs, p["salary_id"] == qs["_sid"], "inner")


def salary_stats_by_title(spark: SparkSession, root: str) -> DataFrame:
    """Salary statistics per job title, currency and pay period."""
    joined = _postings_with_salary(Snapshot(spark, root))
    return joined.groupBy("job_title", "currency_type", "range_info").agg(
        F.count(F.lit(1)).cast("long").alias("postings"),
        F.avg("salary").alias("avg_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        F.avg("max_salary").alias("avg_max_salary"),
    )


def salary_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Monthly salary statistics per cleansed region and currency, with the exact median."""
    s = Snapshot(spark, root)
    joined = _postings_with_salary(s)
    l = s.processed("locations").select(F.col("location_id").alias("_lid"), "region")
    rows = joined.join(l, joined["location_id"] == l["_lid"], "left")
    rows = rows.filter((F.col("range_info") == "Monthly") & F.col("salary").isNotNull())
    stats = rows.groupBy("region", "currency_type").agg(
        F.count(F.lit(1)).cast("long").alias("postings"),
        F.avg("salary").alias("avg_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )
    med = group_quantiles(rows, ["region", "currency_type"], "salary", {"median_salary": 0.5})
    med = suffixed(med.drop("n"), ["region", "currency_type"], "_m")
    out = stats.join(med, null_safe_match(stats, med, ["region", "currency_type"], ["region_m", "currency_type_m"]), "left")
    return out.select("region", "currency_type", "postings", "avg_salary", "min_salary", "max_salary", "median_salary")


def salary_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Salaries outside q1 - 3 IQR .. q3 + 3 IQR of their currency and pay-period group (groups of 20+)."""
    q = Snapshot(spark, root).processed("salaries")
    groups = ["currency_type", "range_info"]
    quart = group_quantiles(q, groups, "salary", {"q1": 0.25, "q3": 0.75}).filter(F.col("n") >= 20)
    fences = quart.select(
        *[F.col(g).alias(f"{g}_f") for g in groups],
        (F.col("q1") - 3 * (F.col("q3") - F.col("q1"))).alias("low_fence"),
        (F.col("q3") + 3 * (F.col("q3") - F.col("q1"))).alias("high_fence"),
    )
    joined = q.join(fences, null_safe_match(q, fences, groups, [f"{g}_f" for g in groups]), "inner")
    out = joined.filter((F.col("salary") < F.col("low_fence")) | (F.col("salary") > F.col("high_fence")))
    return out.select("salary_id", "currency_type", "range_info", "salary", "low_fence", "high_fence").distinct()


def company_latest_profile(spark: SparkSession, root: str) -> DataFrame:
    """One profile per company id from its latest delivery, preferring the most complete row."""
    s = Snapshot(spark, root)
    feed = s.feed("company_feed").filter(F.col("comp_no").isNotNull())
    latest = latest_rows_per_key(feed, ["comp_no"])
    rows = cleanse_companies(latest.withColumn("source_file", F.lit("")).withColumn("ingestion_date", F.col("file_date")))
    rows = rows.select(*[c for c in rows.columns if c not in ("source_file", "ingestion_date")], F.col("ingestion_date").alias("file_date")).distinct()
    filled = sum(F.col(c).isNotNull().cast("int") for c in ("industry", "company_size", "company_name", "founded_year"))
    order = [
        filled.desc(),
        F.col("company_name").asc_nulls_last(),
        F.col("industry").asc_nulls_last(),
        F.col("company_size").asc_nulls_last(),
        F.col("founded_year").asc_nulls_last(),
    ]
    best = top_k_per_group(rows, ["company_id"], order, 1)
    return best.drop("rank")


def cleansing_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per entity and cleansed column: rows, rows whose value the cleansing changed, and rows it nulled."""
    s = Snapshot(spark, root)
    pairs = {
        "companies": [("comp_no", "company_id"), ("sector", "industry"), ("size_band", "company_size"), ("comp_name", "company_name"), ("founded", "founded_year")],
        "descriptions": [("job_no", "job_id"), ("body", "description_text")],
        "jobs": [("job_no", "job_id"), ("title", "job_title"), ("comp_no", "company_id"), ("loc_no", "location_id"), ("sal_no", "salary_id"), ("posted", "post_date")],
        "locations": [("loc_no", "location_id"), ("city", "city_name"), ("area", "region"), ("ctry", "country")],
    }
    parts = []
    for entity, cols in pairs.items():
        raw = s.raw(entity)
        carried = raw.select("*", *[F.col(r).alias(f"_raw_{r}") for r, _ in cols])
        out = cleanse(entity, carried, s.d.fixes, carry=[f"_raw_{r}" for r, _ in cols])
        stacked = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(o).alias("column_name"),
                        F.col(f"_raw_{r}").cast("string").alias("_in"),
                        F.col(o).cast("string").alias("_out"),
                    )
                    for r, o in cols
                ]
            )
        )
        long = out.select(stacked.alias("_p")).select("_p.*")
        parts.append(
            long.groupBy("column_name").agg(
                F.count(F.lit(1)).alias("rows"),
                F.sum((~F.col("_in").eqNullSafe(F.col("_out"))).cast("long")).alias("changed"),
                F.sum((F.col("_in").isNotNull() & F.col("_out").isNull()).cast("long")).alias("nulled"),
            ).select(F.lit(entity).alias("entity"), "column_name", "rows", "changed", "nulled")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("entity", "column_name", *[F.col(c).cast("long") for c in ("rows", "changed", "nulled")])


def approx_salary_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Salary quartiles per currency and pay period, estimated with a quantile sketch."""
    q = Snapshot(spark, root).processed("salaries")
    pct = F.percentile_approx("salary", [0.25, 0.5, 0.75], 10000)
    agg = q.groupBy("currency_type", "range_info").agg(F.count("salary").alias("n"), pct.alias("_p"))
    return agg.filter(F.col("n") > 0).select(
        "currency_type", "range_info", F.col("n").cast("long"),
        F.col("_p")[0].alias("p25"), F.col("_p")[1].alias("p50"), F.col("_p")[2].alias("p75"),
    )


def approx_top_titles(spark: SparkSession, root: str) -> DataFrame:
    """Job titles that make up at least 1% of postings, with their counts.

    Title counts are a partial aggregation (one row per title per task), so
    the exact count costs no more than a sketch here.
    """
    p = Snapshot(spark, root).processed("jobs")
    total = p.count()
    counts = p.groupBy("job_title").agg(F.count(F.lit(1)).alias("postings"))
    return counts.filter(F.col("postings") >= F.lit(0.01 * total)).select("job_title", F.col("postings").cast("long"))


def approx_distinct_skills_per_company(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct skill tokens asked for by each company's postings (HyperLogLog sketches, which take little room for few skills)."""
    s = Snapshot(spark, root)
    p = s.processed("jobs").filter(F.col("company_id").isNotNull()).select("company_id", F.col("job_id").alias("_jid")).distinct()
    tokens = s.processed("skills").select("job_id", clean_token(F.col("skill")).alias("skill")).filter(F.col("skill") != "").distinct()
    joined = p.join(tokens, p["_jid"] == tokens["job_id"], "left")
    return joined.groupBy("company_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("skill", 14)).alias("distinct_skills"))


def qa_sample_per_delivery(spark: SparkSession, root: str, per_delivery: int = 20, seed: int = 7) -> DataFrame:
    """Up to 20 random job rows from every delivery, drawn without replacement (repeatable by seed)."""
    feed = Snapshot(spark, root).feed("job_feed")
    keyed = feed.withColumn("_u", F.rand(seed))
    picked = top_k_per_group(keyed, ["file_date"], [F.col("_u").asc()], per_delivery, salt=F.xxhash64(F.col("_u")))
    return picked.select("job_no", "title", "comp_no", "loc_no", "sal_no", "posted", "file_date")

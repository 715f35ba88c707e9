"""Structured Streaming over a landing folder of deliveries.

A landing folder holds one Parquet folder per delivery, ``file_date=<date>``.
Each job reads it as a file stream and handles every micro-batch in
``foreachBatch`` with a write that is safe to repeat: results are stored per
batch id (a dynamic overwrite of that batch's partition) or merged so that a
replayed batch changes nothing. With the checkpoint folder, a stopped stream
resumes where it left off, without losing or re-applying a delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..functions import clean_tokens, parse_amounts, parse_post_date
from ..operators.merge import newer_rows
from ..plans.cleanse import STANDARD_RULES
from ..plans.entities import ENTITIES, INGESTION_DATE, SOURCE_FILE
from ..sources.feeds import FILE_DATE, FeedSchema
from ..session import materialize
from ..sources.tables import exists, read_table, upsert_partitions

BATCH = "batch_id"
WATERMARK_DAYS = 30


def landing_schema(feed: FeedSchema) -> T.StructType:
    return T.StructType([*feed.struct().fields, T.StructField(FILE_DATE, T.DateType(), True)])


def read_landing_stream(spark: SparkSession, landing: str, feed: FeedSchema, deliveries_per_batch: int = 1) -> DataFrame:
    """The landing folder as a stream; each micro-batch takes the next ``deliveries_per_batch`` files."""
    return (
        spark.readStream.schema(landing_schema(feed))
        .option("maxFilesPerTrigger", deliveries_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(landing)
    )


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _store_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows under its own ``batch_id`` partition, replacing an earlier attempt."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every batch's stored rows so far (none before the first batch is written)."""
    if not exists(spark, path):
        return spark.createDataFrame([], f"{schema}, {BATCH} long")
    return spark.read.schema(f"{schema}, {BATCH} long").parquet(path)


# ---------------------------------------------------------------- raw jobs


def ingest_jobs(
    spark: SparkSession, landing: str, table: str, checkpoint: str, label: str = "", deliveries_per_batch: int = 1
) -> None:
    """Upsert every new delivery of the landing folder into the raw jobs table at ``table``.

    A micro-batch may hold several deliveries: the upsert keeps, per key, the
    rows of its newest delivery, which equals applying them one by one. Only the
    date partitions that a batch touches are written again.
    """
    jobs = ENTITIES["jobs"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            *jobs.feed.names, F.lit(label).cast("string").alias(SOURCE_FILE), F.col(FILE_DATE).alias(INGESTION_DATE)
        )
        fresh = materialize(newer_rows(read_table(spark, table), rows, jobs.feed_key, INGESTION_DATE))
        upsert_partitions(spark, fresh, table, list(jobs.feed_key), INGESTION_DATE)

    _run(read_landing_stream(spark, landing, jobs.feed, deliveries_per_batch), handle, checkpoint)


# ---------------------------------------------------------------- daily postings

DAILY_SCHEMA = "post_date date, job_no long, n long"
PROGRESS_SCHEMA = "delivery date, latest date"
PROGRESS_SUFFIX = "_progress"


def daily_postings(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    watermark_days: int = WATERMARK_DAYS,
    deliveries_per_batch: int = 1,
) -> None:
    """Count postings per posting date; rows older than (latest kept date - ``watermark_days``) are dropped.

    Rows without a job id or date, or dated after their delivery, are
    ignored and never move the watermark. The latest kept date only grows,
    and the newest valid row of a delivery is never late, so the watermark a
    delivery sees is (latest valid date of all earlier deliveries) - the
    delay. Each batch stores the latest date per delivery next to its counts,
    so a delivery of several files may be spread over several batches, and a
    batch never rereads earlier counts.
    """
    feed = ENTITIES["jobs"].feed
    progress = f"{out}{PROGRESS_SUFFIX}"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("job_no", FILE_DATE, parse_post_date(F.col("posted")).alias("post_date"))
        rows = rows.filter(F.col("job_no").isNotNull() & F.col("post_date").isNotNull() & (F.col("post_date") <= F.col(FILE_DATE)))
        own = materialize(rows.groupBy(F.col(FILE_DATE).alias("delivery")).agg(F.max("post_date").alias("latest")))
        known = _stored(spark, progress, PROGRESS_SCHEMA).filter(F.col(BATCH) < batch_id).drop(BATCH).unionByName(own)
        # One row per delivery, so the running maximum is a small window.
        before = F.max("latest").over(Window.orderBy("delivery").rowsBetween(Window.unboundedPreceding, -1))
        marks = materialize(
            known.groupBy("delivery").agg(F.max("latest").alias("latest")).select(F.col("delivery").alias("_d"), before.alias("_latest"))
        )
        rows = rows.join(F.broadcast(marks), rows[FILE_DATE] == marks["_d"], "left")
        late = F.col("_latest").isNotNull() & (F.col("post_date") < F.date_sub(F.col("_latest"), watermark_days))
        counts = rows.filter(~late).groupBy("post_date", "job_no").agg(F.count(F.lit(1)).alias("n"))
        _store_batch(counts, out, batch_id)
        _store_batch(own, progress, batch_id)

    _run(read_landing_stream(spark, landing, feed, deliveries_per_batch), handle, checkpoint)


def daily_postings_result(spark: SparkSession, out: str) -> DataFrame:
    stored = _stored(spark, out, DAILY_SCHEMA)
    return stored.groupBy("post_date").agg(
        F.sum("n").cast("long").alias("postings"), F.countDistinct("job_no").cast("long").alias("distinct_jobs")
    )


# ---------------------------------------------------------------- new companies

ALERT_SCHEMA = "company_id long, first_file_date date, first_job_id long, jobs_in_first_batch long"


def new_company_alerts(spark: SparkSession, landing: str, out: str, checkpoint: str, deliveries_per_batch: int = 1) -> None:
    """Emit an alert for each company id of the first delivery that carries it.

    If that delivery's files are spread over several batches, each batch stores
    its share; ``new_company_alerts_result`` adds them up.
    """
    feed = ENTITIES["jobs"].feed

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The alerts written so far are read into a checkpoint, so this batch's
        # write does not read the folder it overwrites.
        seen = materialize(
            _stored(spark, out, ALERT_SCHEMA)
            .filter(F.col(BATCH) < batch_id)
            .groupBy(F.col("company_id").alias("_seen"))
            .agg(F.min("first_file_date").alias("_since"))
        )
        rows = batch.filter(F.col("comp_no").isNotNull())
        first_day = rows.groupBy(F.col("comp_no").alias("_c")).agg(F.min(FILE_DATE).alias("_d"))
        rows = rows.join(first_day, (rows["comp_no"] == first_day["_c"]) & (rows[FILE_DATE] == first_day["_d"]), "left_semi")
        firsts = rows.groupBy(F.col("comp_no").alias("company_id")).agg(
            F.min(FILE_DATE).alias("first_file_date"),
            F.min("job_no").alias("first_job_id"),
            F.count(F.lit(1)).alias("jobs_in_first_batch"),
        )
        known = (firsts["company_id"] == seen["_seen"]) & (seen["_since"] < firsts["first_file_date"])
        fresh = firsts.join(seen, known, "left_anti")
        _store_batch(fresh, out, batch_id)

    _run(read_landing_stream(spark, landing, feed, deliveries_per_batch), handle, checkpoint)


def new_company_alerts_result(spark: SparkSession, out: str) -> DataFrame:
    """One row per company id: its first delivery, and that delivery's smallest job id and number of rows."""
    return (
        _stored(spark, out, ALERT_SCHEMA)
        .groupBy("company_id")
        .agg(
            F.min("first_file_date").alias("first_file_date"),
            F.min("first_job_id").alias("first_job_id"),
            F.sum("jobs_in_first_batch").cast("long").alias("jobs_in_first_batch"),
        )
    )


# ---------------------------------------------------------------- weekly skills

WEEKLY_SCHEMA = "week date, skill string, rows long"


def weekly_skill_demand(spark: SparkSession, landing: str, out: str, checkpoint: str, deliveries_per_batch: int = 1) -> None:
    """Count, per delivery week (Monday) and skill token, the skill rows asking for it."""
    feed = ENTITIES["skills"].feed

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            F.date_trunc("week", F.col(FILE_DATE)).cast("date").alias("week"),
            F.explode(clean_tokens(F.col("skills"), distinct=True)).alias("skill"),
        )
        _store_batch(rows.groupBy("week", "skill").agg(F.count(F.lit(1)).alias("rows")), out, batch_id)

    _run(read_landing_stream(spark, landing, feed, deliveries_per_batch), handle, checkpoint)


def weekly_skill_demand_result(spark: SparkSession, out: str) -> DataFrame:
    stored = _stored(spark, out, WEEKLY_SCHEMA)
    return stored.groupBy("week", "skill").agg(F.sum("rows").cast("long").alias("rows"))


# ---------------------------------------------------------------- priced postings

ARRIVAL_SCHEMA = "job_no long, sal_no long, pay_text string, day date"
PRICED_SCHEMA = "job_id long, salary_id long, announced_date date, pay_texts array<string>"
ARRIVALS_SUFFIX = "_arrivals"


def _all_texts(arrays: str) -> Column:
    return F.array_sort(F.array_distinct(F.flatten(F.collect_list(arrays))))


def _first_meetings(jobs: DataFrame, pay: DataFrame, days: int) -> DataFrame:
    """For each job and salary id the first date on which their rows meet, with the pay texts that meet then."""
    near = (jobs["sal_no"] == pay["_sal"]) & (F.abs(F.datediff(jobs["day"], pay["_day"])) <= days)
    met = jobs.join(pay, near).select(
        F.col("job_no").alias("job_id"), F.col("sal_no").alias("salary_id"), F.greatest("day", "_day").alias("announced_date"), "pay_texts"
    )
    return _earliest(met)


def _earliest(met: DataFrame) -> DataFrame:
    by_day = met.groupBy("job_id", "salary_id", "announced_date").agg(_all_texts("pay_texts").alias("pay_texts"))
    first = by_day.groupBy("job_id", "salary_id").agg(F.min(F.struct("announced_date", "pay_texts")).alias("_first"))
    return first.select("job_id", "salary_id", "_first.*")


def priced_postings(
    spark: SparkSession, job_landing: str, pay_landing: str, out: str, checkpoint: str, days: int = WATERMARK_DAYS, deliveries_per_batch: int = 1
) -> None:
    """Announce each pair of job and salary id once both have arrived, at most ``days`` apart and in either order.

    Both landing folders feed one stream, so one checkpoint holds how far each
    was read. A batch stores its rows, and meets them with stored rows of the
    days around it. Rows without a job id, salary id or amount are ignored. If
    one feed runs ahead of the other, or a date is spread over several batches,
    a later batch may add to a pair; ``priced_postings_result`` puts them together.
    """
    arrivals = f"{out}{ARRIVALS_SUFFIX}"
    jobs = read_landing_stream(spark, job_landing, ENTITIES["jobs"].feed, deliveries_per_batch)
    pay = read_landing_stream(spark, pay_landing, ENTITIES["salaries"].feed, deliveries_per_batch)
    day, none = F.col(FILE_DATE).alias("day"), F.lit(None)
    jobs = jobs.filter("job_no IS NOT NULL").select("job_no", "sal_no", none.cast("string").alias("pay_text"), day)
    pay = pay.filter(F.coalesce(*parse_amounts(F.col("pay_text"), STANDARD_RULES.amount_noise)).isNotNull())
    both = jobs.union(pay.select(none.cast("long"), "sal_no", "pay_text", day)).filter("sal_no IS NOT NULL")

    def sides(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        priced = rows.filter("job_no IS NULL").groupBy(F.col("sal_no").alias("_sal"), F.col("day").alias("_day"))
        return rows.filter("job_no IS NOT NULL").select("job_no", "sal_no", "day"), priced.agg(F.collect_set("pay_text").alias("pay_texts"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = materialize(batch.distinct())
        first, last = new.agg(F.min("day"), F.max("day")).first()
        if first is None:
            return
        around = F.col("day").between(F.date_sub(F.lit(first), days), F.date_add(F.lit(last), days))
        old = _stored(spark, arrivals, ARRIVAL_SCHEMA).filter((F.col(BATCH) < batch_id) & around).drop(BATCH)
        (new_jobs, new_pay), (old_jobs, old_pay) = sides(new), sides(old)
        met = _first_meetings(new_jobs, new_pay.union(old_pay), days).union(_first_meetings(old_jobs, new_pay, days))
        known = _stored(spark, out, PRICED_SCHEMA).filter(F.col(BATCH) < batch_id)
        known = known.groupBy(F.col("job_id").alias("_job"), F.col("salary_id").alias("_sal")).agg(F.min("announced_date").alias("_since"))
        met = _earliest(met)
        told = (met["job_id"] == known["_job"]) & (met["salary_id"] == known["_sal"]) & (known["_since"] < met["announced_date"])
        # Stored first, because the write below replaces files under the folder that is read here.
        fresh = materialize(met.join(known, told, "left_anti"))
        _store_batch(new, arrivals, batch_id)
        _store_batch(fresh, out, batch_id)

    _run(both, handle, checkpoint)


def priced_postings_result(spark: SparkSession, out: str) -> DataFrame:
    """One row per announced pair: the first date on which they met and the pay texts that met then."""
    return _earliest(_stored(spark, out, PRICED_SCHEMA).drop(BATCH))

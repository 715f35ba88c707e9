"""Feed sources: declared schemas and typed reads of landing deliveries.

A feed is a stream of deliveries. Each delivery carries a ``file_date``. Feeds
can be stored two ways, and both read into the same typed DataFrame:

* a Parquet table holding every delivery, with a ``file_date`` column;
* a landing folder ``<root>/<file_date>/<feed>`` of CSV (bound by position)
  or multi-line JSON (bound by name) files.

Reads never infer a schema; a mistyped field becomes NULL (permissive mode).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILE_DATE = "file_date"

#: Stands for a missing CSV value while a file is read, so that "" stays a text. Unicode has no such character.
NO_VALUE = "\uffff"

_TYPES = {"bigint": T.LongType(), "string": T.StringType(), "int": T.IntegerType(), "date": T.DateType()}


@dataclass(frozen=True)
class FeedSchema:
    """The declared columns of a feed (without ``file_date``), in delivered order."""

    name: str
    columns: tuple[tuple[str, str], ...]

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in self.columns])


# Declared landing schemas of the six feeds: ids are bigint, everything else string.
JOB_FEED = FeedSchema(
    "job_feed",
    (("job_no", "bigint"), ("title", "string"), ("comp_no", "bigint"), ("loc_no", "bigint"), ("sal_no", "bigint"), ("posted", "string")),
)
COMPANY_FEED = FeedSchema(
    "company_feed",
    (("comp_no", "bigint"), ("sector", "string"), ("size_band", "string"), ("comp_name", "string"), ("founded", "string")),
)
LOCATION_FEED = FeedSchema("location_feed", (("loc_no", "bigint"), ("city", "string"), ("area", "string"), ("ctry", "string")))
SALARY_FEED = FeedSchema(
    "salary_feed", (("sal_no", "bigint"), ("pay_text", "string"), ("currency", "string"), ("pay_period", "string"))
)
SKILL_FEED = FeedSchema("skill_feed", (("job_id", "bigint"), ("skills", "string")))
DESCRIPTION_FEED = FeedSchema("description_feed", (("job_no", "bigint"), ("body", "string")))
TITLE_FIXES = FeedSchema("title_fixes", (("wrong", "string"), ("right", "string")))

FEEDS: dict[str, FeedSchema] = {
    f.name: f for f in (JOB_FEED, COMPANY_FEED, LOCATION_FEED, SALARY_FEED, SKILL_FEED, DESCRIPTION_FEED)
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class FeedSchemaError(ValueError):
    """A delivered feed does not match its declared schema; its load must not start."""


def schema_report(delivered: DataFrame, feed: FeedSchema) -> list[tuple]:
    """(feed, column, declared type, found type, ok) for every declared or delivered column."""
    found = {f.name: f.dataType.simpleString() for f in delivered.schema.fields if f.name != FILE_DATE}
    rows = []
    for name, declared in feed.columns:
        got = found.get(name)
        rows.append((feed.name, name, declared, got, got == declared))
    for name, got in found.items():
        if name not in dict(feed.columns):
            rows.append((feed.name, name, None, got, False))
    return rows


def check_feed(delivered: DataFrame, feed: FeedSchema) -> None:
    """Raise ``FeedSchemaError`` when a declared column is missing, mistyped or extra."""
    bad = [r for r in schema_report(delivered, feed) if not r[4]]
    if bad:
        raise FeedSchemaError(f"{feed.name}: {bad}")


def read_feed(spark: SparkSession, root: str, feed: FeedSchema, validate: bool = True) -> DataFrame:
    """All deliveries of a feed stored as one Parquet table, typed by its declared schema.

    With ``validate`` a feed whose delivered columns differ from the declared
    ones raises ``FeedSchemaError`` before anything is loaded.
    """
    df = spark.read.parquet(table_path(root, feed.name))
    if validate:
        check_feed(df, feed)
    cols = [F.col(n).cast(t).alias(n) for n, t in feed.columns]
    return df.select(*cols, F.col(FILE_DATE).cast("date").alias(FILE_DATE))


def read_title_fixes(spark: SparkSession, root: str) -> DataFrame:
    """The title correction dictionary (wrong -> right)."""
    df = spark.read.parquet(table_path(root, TITLE_FIXES.name))
    return df.select(F.col("wrong").cast("string"), F.col("right").cast("string"))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV file or folder with a header row, bound to ``schema`` by position.

    Values may hold line breaks, and quotes written twice. A quoted empty value
    is an empty text, a missing one is NULL.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("escape", '"')
        .option("nullValue", NO_VALUE)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A multi-line JSON file or folder, bound to ``schema`` by field name."""
    return spark.read.schema(schema).option("multiLine", True).option("mode", "PERMISSIVE").json(path)


def read_landing_batch(spark: SparkSession, root: str, file_date: str, feed: FeedSchema, fmt: str) -> DataFrame:
    """The delivery of one file date from a landing folder ``<root>/<file_date>/<feed>``."""
    path = f"{root.rstrip('/')}/{file_date}/{feed.name}"
    reader = read_csv if fmt == "csv" else read_json
    return reader(spark, path, feed.struct()).withColumn(FILE_DATE, F.lit(file_date).cast("date"))

"""Global running totals without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` sends the whole table to one
task. Instead the rows are range-partitioned on the order, each range's total
is summed (one row per range — a table whose size is the partition count, not
the data), the ranges' offsets come from a running sum over that tiny table,
and each row adds its offset to a running sum inside its own range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize


def _order(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def exclusive_running_sum(
    df: DataFrame,
    order: Sequence[Column | str],
    value: Column | str,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = the sum of ``value`` over all rows strictly before each row in ``order``.

    ``order`` must be a total order (unique per row) for the result to be
    repeatable. The range-partitioned rows are checkpointed so the partition
    ids the offsets refer to are stable even if a task is retried.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    val = F.col(value) if isinstance(value, str) else value
    sort_cols = _order(order)
    ranged = df.withColumn("_val", val.cast("long")).repartitionByRange(max(1, n), *sort_cols)
    tagged = materialize(ranged.withColumn("_part", F.spark_partition_id()))
    totals = tagged.groupBy("_part").agg(F.sum("_val").alias("_tot"))
    offsets = totals.withColumn(
        "_off",
        F.coalesce(F.sum("_tot").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_off")
    within = Window.partitionBy("_part").orderBy(*sort_cols).rowsBetween(Window.unboundedPreceding, -1)
    out_col = F.col("_off") + F.coalesce(F.sum("_val").over(within), F.lit(0))
    # The offsets table has one row per range partition, so broadcasting it is bounded.
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(out, out_col.cast("long"))
        .drop("_part", "_off", "_val")
    )


def dense_positions(df: DataFrame, order: Sequence[Column | str], out: str, start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in a total ``order``, distributed."""
    return exclusive_running_sum(df, order, F.lit(1), out).withColumn(out, F.col(out) + F.lit(start))

"""Shards of near-equal bytes from sampled splitters.

Records are ordered by their text's hash, so equal texts lie next to each
other. A sample weighted by size gives quantiles of that order, which split it
into ranges of similar bytes. A text that fills whole ranges gets its own range,
subdivided by id; other ranges that came out overfull are subdivided by text, so
equal texts stay together. Each range then adds up its sizes on its own; with
the ranges' totals this gives every record's exact place in the order, and with
it its shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize

#: Sampled keys for each range; the sample is no larger than this times the shuffle partitions.
SAMPLES_PER_RANGE = 32
#: Copies of one text stay together while they fill no more than this share of a shard.
WHOLE_GROUP = 0.05


def splitters(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Range boundaries from sampled keys; a key that spans several quantiles gets a range of its own."""
    if not len(keys):
        return keys
    cuts = np.sort(keys)[np.linspace(0, len(keys), ranges, endpoint=False)[1:].astype(int)]
    values, times = np.unique(cuts, return_counts=True)
    hot = values[(times > 1) & (values < np.iinfo(np.int64).max)]
    return np.unique(np.concatenate((values, hot + 1)))


def balanced_shards(documents: DataFrame, id_col: str, text_col: str, shards: int = 24) -> DataFrame:
    """One row per record with its shard and its place there.

    A record's size is its text's UTF-8 bytes plus 8 for the id; a null text has
    none. Shards differ in bytes by no more than a record, or a small group of
    equal texts, at each end. Columns: the id, ``size``, ``text_crc32``, ``law``
    (always ``bytes``), ``shard``, ``slot`` (0, 1, ... within the shard) and
    ``grown_shard`` (always null: boundaries depend on all records). Rows with
    null or repeated ids are records like any other. Other columns are ignored.
    """
    spark = documents.sparkSession
    ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    text = F.coalesce(F.col(text_col), F.lit(""))
    records = materialize(
        documents.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        )
    )
    total = records.agg(F.sum("size")).first()[0] or 1
    draw = F.pmod(F.xxhash64("id", "key", F.lit("draw")), F.lit(1 << 40)) / (1 << 40)
    times = F.floor(F.col("size") * ranges * SAMPLES_PER_RANGE / total + draw).cast("long")
    sample = records.select("key", times.alias("times")).filter("times > 0").toPandas()
    cuts = splitters(np.repeat(sample["key"].to_numpy(np.int64), sample["times"].to_numpy(np.int64)), ranges)

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, key.to_numpy(), "right").astype(np.int32))

    placed = records.withColumn("range", range_of("key"))
    fills = placed.groupBy("range").agg(
        F.ceil(F.sum("size") * ranges / (2 * total)).cast("int").alias("parts"), (F.min("key") == F.max("key")).alias("one_text")
    )
    # One row for each range, so this table follows the number of partitions, not the data.
    dealt = F.when(F.col("one_text"), F.xxhash64("id")).otherwise(F.xxhash64("key"))
    placed = materialize(placed.join(F.broadcast(fills), "range").withColumn("part", F.pmod(dealt, "parts").cast("int")).drop("parts"))
    sums = placed.groupBy("range", "part", "one_text").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        "range",
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("first_byte"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_row"),
        F.sum("bytes").over(Window.partitionBy("range")).alias("range_size"),
    ).withColumn("range_start", F.min("first_byte").over(Window.partitionBy("range")))
    inside = Window.partitionBy("range", "part").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy("range", "part", "key")
    whole_start = F.when(F.col("one_text"), F.col("range_start")).otherwise(F.col("first_byte") + F.col("group_start"))
    whole_size = F.when(F.col("one_text"), F.col("range_size")).otherwise(F.col("group_size"))
    middle = F.when(whole_size * shards <= WHOLE_GROUP * total, whole_start + whole_size / 2)
    ordered = (
        placed.withColumns({"start": F.coalesce(F.sum("size").over(inside), F.lit(0)), "row": F.count("*").over(inside)})
        .withColumns({"group_start": F.min("start").over(group), "group_size": F.sum("size").over(group)})
        .join(F.broadcast(offsets), ["range", "part"])
        .withColumn("middle", F.coalesce(middle, F.col("first_byte") + F.col("start") + F.col("size") / 2))
        .withColumn("shard", F.least(F.floor(F.col("middle") * shards / total), F.lit(shards - 1)).cast("int"))
        .withColumn("row", F.col("first_row") + F.col("row"))
    )
    ordered = materialize(ordered.select("id", "size", "text_crc32", "shard", "row"))
    firsts = ordered.groupBy("shard").agg(F.min("row").alias("first"))
    return ordered.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_col),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("row") - F.col("first")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )

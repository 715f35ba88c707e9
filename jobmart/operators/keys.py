"""Stable surrogate keys for type 1 dimensions.

Rules: a row keeps the key it already had; rows without a key get consecutive
keys above the current maximum, in ascending natural key (NULL first). Rows
sharing a natural key are matched by occurrence: the k-th row (ordered by its
other columns) takes the key value's k-th existing key (in key order); extra
rows are new. Keys are never reused.

Two entry points compute the same thing:

* ``assign_keys`` — one load: an existing dimension plus the processed rows.
* ``keys_from_history`` — the end state after many loads, straight from the
  history of per-key row counts, without replaying every load.

Both describe a natural key's surrogate keys as ranges: occurrences ``first``
to ``last`` have the surrogate key ``occurrence + shift``. A load gives a key
one range at most, so the rows themselves are shuffled only once, to meet the
ranges of their key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .frames import quoted
from .positions import exclusive_running_sum

OCC = "_occ"
# A natural key as one value, in which NULL parts are equal, so that windows and joins on it share a shuffle.
KEY = "_key"
PARENT = "_parent"


class Granted(NamedTuple):
    """What a sequence of loads handed out: per parent key the ranges still in use, and how many keys each load issued to each parent."""

    ranges: DataFrame
    issued: DataFrame


def _key(cols: Sequence[str]) -> Column:
    return F.struct(*quoted(cols)).alias(KEY)


def _asc(cols: Sequence[str]) -> list[Column]:
    return [F.col(f"`{c}`").asc_nulls_first() for c in cols]


def next_key(dim: DataFrame, surrogate: str) -> int:
    """The next free surrogate key: 1 for an empty dimension, else the maximum + 1."""
    top = dim.agg(F.max(surrogate).alias("m")).first()["m"]
    return 1 if top is None else int(top) + 1


def _take_keys(rows: DataFrame, ranges: DataFrame, keys: Sequence[str], surrogate: str, parent_keys: Sequence[str]) -> DataFrame:
    """Give the k-th row of each natural key, ordered by its other columns, the k-th surrogate key in ``ranges``.

    ``ranges`` has lists of ranges (``_ranges``) for each parent. Rows of one parent stay together: values that they share take little room in files and shuffles.
    """
    child = [k for k in keys if k not in parent_keys]
    rest = [c for c in rows.columns if c not in keys]
    ranges = ranges.groupBy(PARENT).agg(F.flatten(F.collect_list("_ranges")).alias("_ranges"))
    same_key = Window.partitionBy(PARENT, *quoted(child)).orderBy(*_asc(rest))
    numbered = rows.select(F.struct(*quoted(parent_keys)).alias(PARENT), *quoted([*child, *rest])).repartition(PARENT)
    numbered = numbered.withColumn(OCC, F.row_number().over(same_key))

    def covers(r: Column) -> Column:
        return reduce(and_, (r[k].eqNullSafe(F.col(f"`{k}`")) for k in child), F.col(OCC).between(r["first"], r["last"]))

    found = F.get(F.filter("_ranges", covers), F.lit(0))
    columns = [F.col(PARENT)[c].alias(c) if c in parent_keys else F.col(f"`{c}`") for c in rows.columns]
    return numbered.join(ranges, PARENT, "left").select((F.col(OCC) + found["shift"]).alias(surrogate), *columns)


def assign_keys(
    existing: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    surrogate: str,
    issued: int = 0,
    parent_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Give every ``source`` row a surrogate key, keeping those ``existing`` already holds.

    New keys start above both the existing maximum and ``issued``, the
    highest key ever handed out (rows may have left the dimension since), so
    no key is used twice. ``parent_keys`` are the part of the natural key that
    related rows share, by default all. Returns ``source`` with ``surrogate`` first.
    """
    start = max(next_key(existing, surrogate), issued + 1)
    held = existing.select(_key(keys), surrogate)
    occurrence = F.row_number().over(Window.partitionBy(KEY).orderBy(surrogate))
    old = held.withColumn(OCC, occurrence).groupBy(KEY, (F.col(surrogate) - F.col(OCC)).alias("shift"))
    old = old.agg(F.min(OCC).cast("long").alias("first"), F.max(OCC).cast("long").alias("last"))
    counts = held.select(KEY, F.lit(1).alias("_held"), F.lit(0).alias("_n")).union(source.select(_key(keys), F.lit(0), F.lit(1)))
    counts = counts.groupBy(KEY).agg(F.sum("_held").alias("_held"), F.sum("_n").alias("_n"))
    fresh = counts.filter(F.col("_n") > F.col("_held"))
    fresh = exclusive_running_sum(fresh, [F.col(KEY)[k].asc_nulls_first() for k in keys], F.col("_n") - F.col("_held"), "_before")
    fresh = fresh.select(
        KEY, (F.col("_before") + start - F.col("_held") - 1).alias("shift"), (F.col("_held") + 1).alias("first"), F.col("_n").alias("last")
    )
    parents = parent_keys or keys
    parent = F.struct(*(F.col(KEY)[k].alias(k) for k in parents)).alias(PARENT)
    one = F.struct(*(F.col(KEY)[k].alias(k) for k in keys if k not in parents), "first", "last", "shift")
    ranges = old.select(*fresh.columns).union(fresh).select(parent, F.array(one).alias("_ranges"))
    return _take_keys(source, ranges, keys, surrogate, parents)


def keys_from_history(
    final_rows: DataFrame, granted: Granted, keys: Sequence[str], parent_keys: Sequence[str], surrogate: str
) -> DataFrame:
    """Surrogate keys of ``final_rows`` after a sequence of loads, from what the loads ``granted``."""
    return _take_keys(final_rows, granted.ranges, keys, surrogate, parent_keys)


def keys_granted(
    changes: DataFrame,
    parent_runs: DataFrame | None,
    keys: Sequence[str],
    parent_keys: Sequence[str],
    run: str = "run",
    count: str = "n",
) -> Granted:
    """The surrogate keys that a sequence of loads handed out.

    ``changes`` has one row per natural key and load where the key's processed
    rows were replaced and it then had ``count`` >= 1 rows. ``parent_runs``
    lists, per parent key, the loads that replaced the parent's rows; a key
    absent from one of its parent's loads had zero rows then. It is None where
    the parent is the natural key itself. Every load issues new keys for the
    slots whose count grew, in (load, natural key, slot) order, and a slot
    keeps its key until the count drops below it.
    """
    child = [k for k in keys if k not in parent_keys]
    parent = F.struct(*quoted(parent_keys)).alias(PARENT)
    each = Window.partitionBy(PARENT, *quoted(child))
    if parent_runs is None:
        ch = changes.select(parent, *quoted(child), run, count).withColumn("_ord", F.row_number().over(each.orderBy(run)))
        ch = ch.withColumn("_last_ord", F.count(F.lit(1)).over(each))
    else:
        # One date per load: bounded by the calendar, not by the data.
        runs = parent_runs.groupBy(parent).agg(F.sort_array(F.collect_set(run)).alias("_runs"))
        ch = changes.select(parent, *quoted(child), run, count).join(runs, PARENT)
        ch = ch.withColumn("_ord", F.array_position("_runs", F.col(run))).withColumn("_last_ord", F.size("_runs")).drop("_runs")
    kw = each.orderBy("_ord")
    kall = kw.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ksuffix = kw.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ch = (
        ch.withColumn("_prev_ord", F.lag("_ord").over(kw))
        .withColumn("_prev_n", F.lag(count).over(kw))
        .withColumn("_held", F.when(F.col("_prev_ord") == F.col("_ord") - 1, F.col("_prev_n")).otherwise(F.lit(0)))
        .withColumn("_island", F.col("_ord") - F.row_number().over(kw))
        .withColumn("_last_island", F.last("_island").over(kall))
        .withColumn("_max_ord", F.max("_ord").over(kall))
        .withColumn("_suffix_min", F.min(count).over(ksuffix))
    )
    in_final = (F.col("_max_ord") == F.col("_last_ord")) & (F.col("_island") == F.col("_last_island"))
    new = F.col(count) - F.col("_held")
    grants = ch.filter(new > 0).withColumn("last", F.when(in_final, F.col("_suffix_min")).otherwise(F.lit(0)))
    # A load numbers the keys of one parent in a row, so only their sum takes part in the running sum over all parents.
    earlier = Window.partitionBy(PARENT, run).orderBy(*_asc(child) or [F.col(run)]).rowsBetween(Window.unboundedPreceding, -1)
    grants = grants.withColumn("shift", F.coalesce(F.sum(new).over(earlier), F.lit(0)) - F.col("_held"))
    first = (F.col("_held") + 1).alias("first")
    kept = F.when(F.col("last") > F.col("_held"), F.struct(*quoted(child), first, "last", "shift"))
    grants = grants.groupBy(PARENT, run).agg(F.collect_list(kept).alias("_ranges"), F.sum(new).alias("issued"))
    order = [F.col(run).asc(), *(F.col(PARENT)[k].asc_nulls_first() for k in parent_keys)]
    sums = exclusive_running_sum(grants.select(PARENT, run, "issued"), order, "issued", "_before")
    # The ranges themselves are worked out again where the rows get their keys: that needs less disk than to store and move them.
    starts = sums.groupBy(PARENT).agg(F.map_from_entries(F.collect_list(F.struct(run, "_before"))).alias("_starts"))

    def moved(r: Column) -> Column:
        return r.withField("shift", r["shift"] + F.col("_starts")[F.col(run)])

    ranges = grants.filter(F.size("_ranges") > 0).join(starts, PARENT)
    return Granted(ranges.select(PARENT, F.transform("_ranges", moved).alias("_ranges")), sums.select("issued"))

"""Merges without a table format: type 1 upserts, child-row replacement, type 2 history.

All merges are pure DataFrame functions (target, source) -> new target. Keys
compare null-safely: a key with NULL parts matches the same NULL parts, so a
replayed delivery replaces its rows instead of inserting them again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import null_safe_match, quoted, suffixed


def latest_rows_per_key(df: DataFrame, keys: Sequence[str], order_col: str = "file_date") -> DataFrame:
    """Rows of each key's latest ``order_col`` value (NULL keys form one group).

    This is the end state of upserting every delivery in ascending order: a
    delivery's rows replace all earlier rows of their key, repeats included.
    The per-key maximum is a partial aggregation, and the semi-join on
    (key, date) spreads a hot key's older deliveries over many tasks.
    """
    latest = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.max(order_col).alias("_latest"))
    latest = suffixed(latest, list(keys), "_l")
    cond = null_safe_match(df, latest, list(keys), [f"{k}_l" for k in keys]) & (df[order_col] == latest["_latest"])
    return df.join(latest, cond, "left_semi")


def scd1(target: DataFrame, source: DataFrame, keys: Sequence[str], on_duplicate: str = "replace") -> DataFrame:
    """Type 1 merge: the source's rows replace every target row of their key; other rows stay.

    Several source rows of one key all land (``on_duplicate="replace"``), so
    replaying a delivery is idempotent; ``"error"`` raises instead, as a
    strict merge would.
    """
    if on_duplicate == "error":
        dup = source.groupBy(*quoted(keys)).count().filter("count > 1").limit(1).count()
        if dup:
            raise ValueError("several source rows match one key")
    src_keys = suffixed(source.select(*quoted(keys)), list(keys), "_s")
    kept = target.join(src_keys, null_safe_match(target, src_keys, list(keys), [f"{k}_s" for k in keys]), "left_anti")
    return kept.unionByName(source.select(*quoted(target.columns)))


def replace_children(target: DataFrame, source: DataFrame, parent_keys: Sequence[str], parents: DataFrame | None = None) -> DataFrame:
    """Replace all target rows of each delivered parent with the source's rows.

    ``parents`` lists the delivered parent keys (taken before any explode, so a
    parent whose list became empty still clears its old rows); by default the
    parents present in ``source``.
    """
    parents = (parents if parents is not None else source).select(*quoted(parent_keys))
    p = suffixed(parents, list(parent_keys), "_p")
    kept = target.join(p, null_safe_match(target, p, list(parent_keys), [f"{k}_p" for k in parent_keys]), "left_anti")
    return kept.unionByName(source.select(*quoted(target.columns)))


def refresh(target: DataFrame, source: DataFrame, keys: Sequence[str], delivered: DataFrame) -> DataFrame:
    """Replace all target rows of the ``delivered`` keys with the source's rows, where nearly always every key is delivered.

    Keys alone are compared first. The target's other columns are read only if rows of other keys stay.
    """
    gone = suffixed(delivered.select(*quoted(keys)), list(keys), "_g")
    stored = target.select(*quoted(keys))
    if stored.join(gone, null_safe_match(stored, gone, list(keys), [f"{k}_g" for k in keys]), "left_anti").isEmpty():
        return source.select(*quoted(target.columns))
    return replace_children(target, source, keys, delivered)


SCD2_START = "effective_start_date"
SCD2_END = "effective_end_date"
SCD2_CURRENT = "is_current"


def scd2_open(df: DataFrame, as_of) -> DataFrame:
    """First load of a type 2 history: every row opens a current version at ``as_of``."""
    return df.select(
        *df.columns,
        F.lit(as_of).cast("timestamp").alias(SCD2_START),
        F.lit(None).cast("timestamp").alias(SCD2_END),
        F.lit(True).alias(SCD2_CURRENT),
    )


def scd2(
    history: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    as_of,
    tracked: Sequence[str] | None = None,
) -> DataFrame:
    """Type 2 merge at one instant ``as_of``.

    A current version whose key is delivered is closed at ``as_of`` and each
    delivered row opens a new current version. With ``tracked``, only keys
    whose set of tracked values differs from their current versions' set
    change; the delivery's distinct rows then become the new versions.
    """
    attrs = [c for c in source.columns]
    if tracked is not None:
        source = source.distinct()
        sig_cols = F.array_sort(F.collect_set(F.struct(*[F.col(c) for c in tracked])))
        new_sig = suffixed(source.groupBy(*keys).agg(sig_cols.alias("_sig")), list(keys), "_n")
        cur = history.filter(F.col(SCD2_CURRENT))
        cur_sig = suffixed(cur.groupBy(*keys).agg(sig_cols.alias("_sig_c")), list(keys), "_c")
        cmp = new_sig.join(
            cur_sig, null_safe_match(new_sig, cur_sig, [f"{k}_n" for k in keys], [f"{k}_c" for k in keys]), "left"
        )
        changed = cmp.filter(F.col("_sig_c").isNull() | ~F.col("_sig").eqNullSafe(F.col("_sig_c"))).select(
            *[F.col(f"{k}_n").alias(k) for k in keys]
        )
        ch = suffixed(changed, list(keys), "_x")
        source = source.join(ch, null_safe_match(source, ch, list(keys), [f"{k}_x" for k in keys]), "left_semi")
    delivered = suffixed(source.select(*keys).distinct(), list(keys), "_d")
    hit = null_safe_match(history, delivered, list(keys), [f"{k}_d" for k in keys])
    marked = history.join(delivered.withColumn("_hit", F.lit(True)), hit, "left")
    close = F.col(SCD2_CURRENT) & F.col("_hit").isNotNull()
    closed = marked.select(
        *[F.col(c) for c in attrs],
        F.col(SCD2_START),
        F.when(close, F.lit(as_of).cast("timestamp")).otherwise(F.col(SCD2_END)).alias(SCD2_END),
        F.when(close, F.lit(False)).otherwise(F.col(SCD2_CURRENT)).alias(SCD2_CURRENT),
    )
    return closed.unionByName(scd2_open(source.select(*attrs), as_of))


def newer_rows(existing: DataFrame | None, batch: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """The rows of a batch of deliveries to upsert so that each key keeps the rows of its newest delivery.

    Upserting them equals applying the batch's deliveries in ascending
    ``date_col`` order, and is also idempotent and order-independent: replaying
    a batch, or a batch arriving after a newer one, leaves the same table.
    """
    newest = latest_rows_per_key(batch, keys, date_col)
    if existing is None:
        return newest
    k = list(keys)
    stored = suffixed(existing.select(*quoted([*k, date_col])), [*k, date_col], "_e")
    same = null_safe_match(newest, stored, k, [f"{c}_e" for c in k])
    return newest.join(stored, same & (stored[f"{date_col}_e"] > newest[date_col]), "left_anti")

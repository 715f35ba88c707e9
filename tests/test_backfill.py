"""The one-pass layer states equal loading the same deliveries one by one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobmart.operators.keys import next_key
from jobmart.plans.backfill import Deliveries, dimension_state, issued_keys, processed_state, raw_state
from jobmart.plans.entities import ENTITIES
from jobmart.plans.load import dimension_refresh, processed_refresh, raw_upsert

DELIVERIES = 6


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def folded(spark, odd_dir):
    """Fold the first deliveries of the odd tables (nulls, repeats, repeated keys) through every layer."""
    d = Deliveries.from_dir(spark, odd_dir)
    dates = d.dates()[:DELIVERIES]
    state = {}
    for day in dates:
        for name, e in ENTITIES.items():
            raw, proc, dim, issued = state.get(name, (None, None, None, 0))
            delivery = d.feed(e).filter(F.col("file_date") == F.lit(day))
            raw = raw_upsert(raw, delivery, e).checkpoint()
            proc = processed_refresh(proc, raw, e, d.fixes, day).checkpoint()
            dim = dimension_refresh(dim, proc, e, day, issued).checkpoint()
            issued = max(issued, next_key(dim, e.surrogate) - 1)
            state[name] = (raw, proc, dim, issued)
    return d, dates, state


@pytest.mark.parametrize("name", list(ENTITIES))
def test_states_equal_fold(folded, name):
    d, dates, state = folded
    e = ENTITIES[name]
    raw, proc, dim, issued = state[name]
    assert _same(raw, raw_state(d, e, dates[-1]))
    assert _same(proc, processed_state(d, e, dates, dates[-1]))
    assert _same(dim, dimension_state(d, e, dates, dates[-1]))
    assert issued == issued_keys(d, e, dates[-1])


def test_dimension_keys_are_unique(spark, sf_small):
    d = Deliveries.from_dir(spark, sf_small)
    for e in ENTITIES.values():
        runs = d.dates([e.feed.name])
        dim = dimension_state(d, e, runs)
        assert dim.filter(F.col(e.surrogate).isNull()).count() == 0
        assert dim.select(e.surrogate).distinct().count() == dim.count()

"""Cleaning on random small feeds against a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlens.operators import cleaning
from orderlens.schema import ORDER_FEED_SCHEMA

TIEBREAK = ["customer_id", "product_id", "product_name", "category", "quantity", "price", "customer_age", "customer_gender"]
COLS = ORDER_FEED_SCHEMA.fieldNames()

texts = st.sampled_from([None, "", "a", "A", "a ", "b", "é"])
prices = st.sampled_from([None, float("nan"), -1.0, 0.0, 0.5, 2.0, 2.5])
rows = st.tuples(
    st.sampled_from([None, "O1", "O2", "O3"]),
    texts,
    texts,
    texts,
    texts,
    st.sampled_from([None, -1, 0, 1, 2]),
    prices,
    st.sampled_from([None, dt.date(2024, 1, 1), dt.date(2024, 1, 2)]),
    st.sampled_from([None, 20, 30]),
    texts,
    st.sampled_from([dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)]),
)


def _asc_nulls_last(v):
    if v is None:
        return (2, 0)
    if isinstance(v, float) and math.isnan(v):
        return (1, 0)
    return (0, v)


def _key(r):
    d = dict(zip(COLS, r))
    return (
        -d["loaded_at"].timestamp(),
        (1, 0) if d["order_date"] is None else (0, -d["order_date"].toordinal()),
        *[_asc_nulls_last(d[c]) for c in TIEBREAK],
    )


def _valid(r):
    d = dict(zip(COLS, r))
    ids = all(d[c] is not None for c in ("order_id", "customer_id", "product_id"))
    q, p = d["quantity"], d["price"]
    return ids and q is not None and q > 0 and p is not None and not math.isnan(p) and p > 0


def expected(rs):
    best = {}
    for r in filter(_valid, rs):
        if r[0] not in best or _key(r) < _key(best[r[0]]):
            best[r[0]] = r
    return best


def _canon(r):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(rows, max_size=12))
def test_clean_orders_matches_rules(spark, rs):
    got = {r.order_id: tuple(r) for r in cleaning.clean_orders(spark.createDataFrame(rs, ORDER_FEED_SCHEMA)).collect()}
    want = expected(rs)
    assert set(got) == set(want)
    for k in want:
        assert _canon(got[k]) == _canon(want[k])

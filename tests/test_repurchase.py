"""The repurchase model on customers that it has not seen."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlens.jobs import repurchase


def chance_of_right_order(pairs: list[tuple[float, bool]]) -> float:
    """The chance that a random buyer has a higher value than a random non-buyer; ties count half."""
    buyers, others = ([v for v, bought in pairs if bought is kind] for kind in (True, False))
    return sum((b > o) + (b == o) / 2 for b in buyers for o in others) / (len(buyers) * len(others))


def test_held_out_customers(spark, sf001):
    rows = repurchase.run_repurchase_model(spark, sf001).collect()
    held_out = [r for r in rows if r.held_out]
    assert len(rows) == len({r.customer_id for r in rows}) and 0.15 < len(held_out) / len(rows) < 0.25
    assert all(0 <= r.probability <= 1 for r in rows)
    by_model, by_orders = (chance_of_right_order([(r[c], r.bought_again) for r in held_out]) for c in ("probability", "past_orders"))
    assert by_model >= by_orders - 0.03
    share = sum(r.bought_again for r in held_out) / len(held_out)
    assert abs(sum(r.probability for r in held_out) / len(held_out) - share) < 0.1


def test_only_earlier_orders_are_features(spark):
    schema = "customer_id string, product_id string, total_amount double, order_date date"
    past = [("a", "p", 5.0, dt.date(2024, 9, 30)), ("b", "q", 7.0, dt.date(2024, 1, 1)), ("c", "q", 1.0, None)]
    later = [("a", "r", 9.0, dt.date(2024, 10, 1)), ("d", "r", 9.0, dt.date(2024, 12, 31)), ("b", "r", 9.0, dt.date(2025, 1, 1))]
    before, after = ({r.customer_id: r for r in repurchase.purchase_outcomes(spark.createDataFrame(rows, schema)).collect()} for rows in (past, past + later))
    assert before.keys() == after.keys() == {"a", "b"}
    assert all(before[c][f] == after[c][f] for c in "ab" for f in [*repurchase.FEATURES, "past_orders", "held_out"])
    assert (after["a"].bought_again, after["b"].bought_again, before["a"].bought_again) == (True, False, False)
    with pytest.raises(ValueError, match="no customers"):
        repurchase.train_repurchase_model(repurchase.purchase_outcomes(spark.createDataFrame([], schema)), "unused")

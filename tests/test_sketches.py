"""Sketch estimates stay within their stated bounds of the exact values."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlens.plans import products
from orderlens.plans.orders import enriched_orders
from tests.conftest import data_root


def _rank_window_ok(values: list[float], estimate: float, p: float) -> bool:
    """Some rank of ``estimate`` in sorted ``values`` lies within 0.01 n + 1 of p n."""
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks)


@pytest.fixture(scope="module")
def enriched(spark):
    return enriched_orders(spark, os.path.join(data_root(), "sf0.01")).cache()


def test_approx_distinct_counts(enriched):
    got = products.approx_distinct_counts(enriched).first()
    exact = enriched.agg(F.count_distinct("customer_id"), F.count_distinct("product_id")).first()
    assert abs(got.approx_customers - exact[0]) <= 0.05 * exact[0]
    assert abs(got.approx_products - exact[1]) <= 0.05 * exact[1]


def test_approx_percentiles(enriched):
    got = products.approx_order_value_percentiles(enriched).first()
    values = sorted(r[0] for r in enriched.select("total_amount").collect())
    for p, est in [(0.5, got.p50_order_value), (0.95, got.p95_order_value), (0.99, got.p99_order_value)]:
        assert _rank_window_ok(values, est, p)


def _check_top(rows, counts: dict, n: int):
    assert len({r["item"] for r in rows}) == len(rows)
    assert len(rows) == min(5, len(counts))
    fifth = sorted(counts.values(), reverse=True)[: len(rows)][-1]
    for r in rows:
        assert abs(r["count"] - counts[r["item"]]) <= 0.01 * n
        assert counts[r["item"]] >= fifth - 0.01 * n


def test_approx_top_products(enriched):
    rows = [r.asDict() for r in products.approx_top_products(enriched).collect()]
    counts = {r.product_id: r["count"] for r in enriched.groupBy("product_id").count().collect()}
    _check_top(rows, counts, enriched.count())


def test_category_sketch_stats(enriched):
    got = products.category_sketch_stats(enriched).collect()
    exact = {
        r.category: r
        for r in enriched.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("customer_id").alias("c"),
            F.count_distinct("product_id").alias("p"),
            F.avg("total_amount").alias("avg"),
        )
        .collect()
    }
    assert len(got) == len(exact)
    for row in got:
        e = exact[row.category]
        assert row.exact_order_count == e.n and row.exact_customer_count == e.c
        assert abs(row.approx_customer_count - e.c) <= 0.05 * e.c
        assert abs(row.approx_product_count - e.p) <= 0.05 * e.p
        assert abs(row.avg_order_value - e.avg) <= 1e-9 * max(1.0, abs(e.avg))
        sub = enriched.filter(F.col("category").eqNullSafe(F.lit(row.category)))
        values = sorted(r[0] for r in sub.select("total_amount").collect())
        for p, est in [(0.5, row.median_order_value), (0.95, row.p95_order_value), (0.99, row.p99_order_value)]:
            assert _rank_window_ok(values, est, p)
        counts = {r.product_id: r["count"] for r in sub.groupBy("product_id").count().collect()}
        _check_top([t.asDict() for t in row.top_5_products], counts, e.n)
        if e.n == 1:
            assert row.stddev_order_value is None

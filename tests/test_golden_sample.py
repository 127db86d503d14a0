"""A four-row order sample with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlens.operators import cleaning
from orderlens.plans import customers, products, trends
from orderlens.plans.reports import run_report
from orderlens.schema import ORDER_FEED_SCHEMA

LOADED = dt.datetime(2024, 2, 1)

# Made-up orders for the test.
SAMPLE = [
    ("A1", "K1", "P1", "Desk", "Home", 1, 1100.0, dt.date(2024, 3, 1), 24, "F"),
    ("A2", "K2", "P2", "Lamp", "Home", 2, 50.0, dt.date(2024, 3, 2), 30, "M"),
    ("A3", "K1", "P3", "Novel", "Books", 4, 25.0, dt.date(2024, 3, 5), 24, "F"),
    ("A4", "K3", "P4", "Chair", "Home", 2, 400.0, dt.date(2024, 3, 6), 50, "M"),
]


@pytest.fixture(scope="module")
def enriched(spark):
    feed = spark.createDataFrame([r + (LOADED,) for r in SAMPLE], ORDER_FEED_SCHEMA)
    return cleaning.enrich_orders(cleaning.clean_orders(feed)).cache()


def test_cleaning_keeps_all_and_bands(enriched):
    bands = {r.customer_age_group: r["count"] for r in enriched.groupBy("customer_age_group").count().collect()}
    assert bands == {"Young": 2, "Adult": 1, "Senior": 1}


def test_customer_metrics_segments(enriched):
    metrics = customers.customer_metrics(enriched)
    assert {r.customer_id: (r.total_spent, r.customer_segment) for r in metrics.collect()} == {
        "K1": (1200.0, "High Value"),
        "K2": (100.0, "Low Value"),
        "K3": (800.0, "Medium Value"),
    }
    assert [r.customer_id for r in customers.top_customers(metrics).collect()] == ["K1", "K3", "K2"]


def test_daily_moving_average(enriched):
    got = {r.order_date.day: r.revenue_7day_ma for r in trends.daily_metrics(enriched).collect()}
    assert got == pytest.approx({1: 1100.0, 2: 600.0, 5: 1300 / 3, 6: 525.0})


def test_gold_summary_and_categories(enriched):
    gold = {r.category: r for r in products.category_gold(products.silver_orders(enriched)).collect()}
    assert (gold["Home"].total_orders, gold["Home"].total_quantity) == (3, 5)
    assert gold["Home"].avg_price == pytest.approx(1550 / 3)
    summary = products.business_summary(enriched).first()
    assert (summary.total_orders, summary.unique_customers, summary.unique_products) == (4, 3, 4)
    assert (summary.total_revenue, summary.avg_order_value) == (2100.0, 525.0)
    assert [(r.category, r.revenue) for r in products.category_performance(enriched).collect()] == [("Home", 2000.0), ("Books", 100.0)]
    top = [r.product_name for r in products.top_products(products.product_metrics(enriched)).collect()]
    assert top[:2] == ["Desk", "Chair"]


def test_reports_and_thresholds(spark, enriched):
    [month] = run_report(spark, enriched, "monthly_trends").collect()
    assert (month.order_month, month.orders, month.unique_customers, month.total_revenue) == (3, 4, 3, 2100.0)
    assert products.product_performance(enriched).count() == 0


def test_repeat_customer_queries(enriched):
    repeat = {r.customer_id: r for r in customers.repeat_customers(enriched).collect()}
    feats = {r.customer_id: r for r in customers.customer_features(enriched).collect()}
    assert set(repeat) == set(feats) == {r.customer_id for r in customers.purchase_history(enriched).collect()} == {"K1"}
    assert (repeat["K1"].customer_lifetime_days, repeat["K1"].total_orders) == (4, 2)
    assert feats["K1"].orders_per_year == pytest.approx(182.5)


def test_cohorts(enriched):
    [row] = customers.cohort_retention(enriched).collect()
    assert (row.cohort_month, row.period_number, row.customers) == ("2024-03", 0, 3)
    assert (row.total_revenue, row.avg_revenue_per_customer) == (2100.0, 700.0)

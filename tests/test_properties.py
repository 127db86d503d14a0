"""Properties that hold for any input, checked on the odd-rows tables and a shuffled copy."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlens.operators import cleaning
from orderlens.plans import customers, products, regions, trends
from orderlens.sources.tables import crm_customers, order_feed
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_root


@pytest.fixture(scope="module")
def feed(spark):
    return order_feed(spark, os.path.join(data_root(), "odd"))


def test_results_survive_repartition(feed):
    shuffled = feed.repartition(13, F.rand(7))
    for fn in (cleaning.clean_orders, lambda df: customers.customer_metrics(cleaning.enrich_orders(cleaning.clean_orders(df)))):
        assert_same_rows(rows_of_spark(fn(shuffled)), rows_of_spark(fn(feed)))


def test_mart_revenues_sum_to_the_summary(feed):
    enriched = cleaning.enrich_orders(cleaning.clean_orders(feed))
    total = products.business_summary(enriched).first().total_revenue
    for mart, col in [
        (customers.customer_metrics(enriched), "total_spent"),
        (products.product_metrics(enriched), "total_revenue"),
        (products.category_performance(enriched), "revenue"),
    ]:
        assert mart.agg(F.sum(col)).first()[0] == pytest.approx(total, rel=1e-9)
    # Rows without an order_date take no part in the daily series.
    dated = enriched.filter(F.col("order_date").isNotNull()).agg(F.sum("total_amount")).first()[0]
    assert trends.daily_metrics(enriched).agg(F.sum("daily_revenue")).first()[0] == pytest.approx(dated, rel=1e-9)


def test_shares_sum_to_100(spark, feed):
    enriched = cleaning.enrich_orders(cleaning.clean_orders(feed))
    shares = regions.regional_market_share(enriched, crm_customers(spark, os.path.join(data_root(), "odd")))
    assert shares.agg(F.sum("market_share_pct")).first()[0] == pytest.approx(100.0)
    growth = trends.revenue_growth(enriched)
    assert growth.agg(F.sum("pct_of_total_revenue")).first()[0] == pytest.approx(100.0)


def test_cohort_period_zero_holds_every_customer(feed):
    enriched = cleaning.enrich_orders(cleaning.clean_orders(feed))
    cohorts = customers.cohort_retention(enriched)
    period0 = cohorts.filter("period_number = 0").agg(F.sum("customers")).first()[0]
    dated = enriched.filter(F.col("order_date").isNotNull()).select("customer_id").distinct().count()
    assert period0 == dated


def test_cleaning_is_idempotent(feed):
    once = cleaning.clean_orders(feed)
    assert_same_rows(rows_of_spark(cleaning.clean_orders(once)), rows_of_spark(once))

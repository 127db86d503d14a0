"""The named SQL reports ship as text files and run over any bound order frame."""

from __future__ import annotations

import os

from orderlens.plans import reports
from orderlens.plans.orders import uncleaned_enriched_orders
from tests.conftest import data_root


def test_every_named_report_has_its_sql():
    for name in reports.REPORTS + ["monthly_trends_by_year"]:
        text = reports.report_sql(name)
        assert "{orders}" in text and text.strip().upper().startswith(("SELECT", "--"))


def test_reports_run_over_a_bound_frame(spark):
    orders = uncleaned_enriched_orders(spark, os.path.join(data_root(), "odd"))
    cols = {
        "total_revenue_by_category": ["category", "total_orders", "total_revenue", "avg_order_value"],
        "customer_analysis": ["customer_age_group", "customer_gender", "unique_customers", "avg_spending"],
        "monthly_trends": ["order_month", "orders", "total_revenue", "unique_customers"],
    }
    for name in reports.REPORTS:
        df = reports.run_report(spark, orders, name)
        assert df.columns == cols[name]
        assert df.count() > 0

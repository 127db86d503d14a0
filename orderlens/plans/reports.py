"""SQL reports over the enriched but uncleaned orders.

The reports are SQL text files beside this module, run by Spark SQL against
the enriched orders bound to the name ``orders``. They skip cleaning on
purpose: they describe the feed as it arrives.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans.orders import UNCLEANED_ENRICHED_ORDERS_SQL, uncleaned_enriched_orders

# The named reports, in the order they are run and exported.
REPORTS = ["total_revenue_by_category", "customer_analysis", "monthly_trends"]


def report_sql(name: str) -> str:
    return resources.files("orderlens.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def run_report(spark: SparkSession, orders: DataFrame, name: str) -> DataFrame:
    """Run one named report's SQL text over ``orders``."""
    return spark.sql(report_sql(name), orders=orders)


def run_revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_report(spark, uncleaned_enriched_orders(spark, tables_dir), "total_revenue_by_category")


def run_demographic_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_report(spark, uncleaned_enriched_orders(spark, tables_dir), "customer_analysis")


def run_monthly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_report(spark, uncleaned_enriched_orders(spark, tables_dir), "monthly_trends")


def run_monthly_trends_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_report(spark, uncleaned_enriched_orders(spark, tables_dir), "monthly_trends_by_year")


# Reference SQL (DuckDB) over the stored order_feed table.

REVENUE_BY_CATEGORY_SQL = f"""
SELECT category, CAST(count(*) AS BIGINT) AS total_orders, sum(total_amount) AS total_revenue,
       avg(total_amount) AS avg_order_value
FROM ({UNCLEANED_ENRICHED_ORDERS_SQL}) GROUP BY category ORDER BY total_revenue DESC
"""

DEMOGRAPHIC_SPEND_SQL = f"""
SELECT customer_age_group, customer_gender, CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       avg(total_amount) AS avg_spending
FROM ({UNCLEANED_ENRICHED_ORDERS_SQL}) GROUP BY customer_age_group, customer_gender ORDER BY avg_spending DESC
"""

MONTHLY_TRENDS_SQL = f"""
SELECT order_month, CAST(count(*) AS BIGINT) AS orders, sum(total_amount) AS total_revenue,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM ({UNCLEANED_ENRICHED_ORDERS_SQL}) GROUP BY order_month ORDER BY order_month
"""

MONTHLY_TRENDS_BY_YEAR_SQL = f"""
SELECT order_year, order_month, CAST(count(*) AS BIGINT) AS orders, sum(total_amount) AS total_revenue,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM ({UNCLEANED_ENRICHED_ORDERS_SQL}) GROUP BY order_year, order_month ORDER BY order_year, order_month
"""

REPORT_ROW_COUNTS_SQL = f"""
SELECT 'total_revenue_by_category' AS report, CAST(count(*) AS BIGINT) AS row_count FROM ({REVENUE_BY_CATEGORY_SQL})
UNION ALL
SELECT 'customer_analysis', CAST(count(*) AS BIGINT) FROM ({DEMOGRAPHIC_SPEND_SQL})
UNION ALL
SELECT 'monthly_trends', CAST(count(*) AS BIGINT) FROM ({MONTHLY_TRENDS_SQL})
"""

"""Analytics that join orders to the CRM and catalog dimensions.

Dimensions grow with the business, so no join is forced to broadcast:
Spark's adaptive execution broadcasts a side only after measuring it, and
splits a skewed join partition (the hot account) when it does not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.ranking import top_k
from orderlens.plans.orders import ENRICHED_ORDERS_SQL, enriched_orders
from orderlens.plans.trends import TRAILING_AS_OF, trailing_period
from orderlens.sources.tables import crm_customers, inventory_products


def join_customers(enriched: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order whose customer is in the CRM, with name, email and region; guests dropped."""
    dim = customers.select("customer_id", "customer_name", "customer_email", "customer_region")
    return enriched.select("order_id", "customer_id", "product_id", "order_date", "total_amount").join(
        dim, "customer_id", "inner"
    ).select(
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "total_amount",
        "customer_name",
        "customer_email",
        "customer_region",
    )


def regional_market_share(enriched: DataFrame, customers: DataFrame) -> DataFrame:
    """Per stored region value: buyers, orders, revenue, average order and share of revenue.

    Orders are summed per customer before the join, so the join sees one
    row per customer (the hot account included) instead of one per order.
    """
    per_customer = enriched.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue")
    )
    joined = per_customer.join(customers.select("customer_id", "customer_region"), "customer_id", "inner")
    g = joined.groupBy("customer_region").agg(
        F.count(F.lit(1)).alias("unique_customers"),
        F.sum("orders").alias("total_orders"),
        F.sum("revenue").alias("total_revenue"),
    )
    # One row per region: the empty window runs over a handful of rows.
    share = F.col("total_revenue") / F.sum("total_revenue").over(Window.partitionBy()) * F.lit(100.0)
    return (
        g.select(
            "customer_region",
            "unique_customers",
            "total_orders",
            "total_revenue",
            (F.col("total_revenue") / F.col("total_orders")).alias("avg_order_value"),
            share.alias("market_share_pct"),
        )
        .orderBy(F.col("total_revenue").desc())
    )


def recent_top_orders(
    enriched: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    as_of: dt.date | None = TRAILING_AS_OF,
    limit: int = 1000,
) -> DataFrame:
    """The largest orders of the 30 days before ``as_of`` with customer and supplier details."""
    recent = trailing_period(enriched, as_of=as_of, period="30 days").select(
        "order_id", "customer_id", "product_id", (F.col("quantity") * F.col("price")).alias("order_value")
    )
    joined = recent.join(
        customers.select("customer_id", "customer_name", "customer_email"), "customer_id", "inner"
    ).join(products.select("product_id", "product_name", "category", "supplier_name"), "product_id", "inner")
    return top_k(joined, limit, [F.col("order_value").desc(), F.col("order_id").asc()]).select(
        "order_id",
        "customer_id",
        "product_id",
        "order_value",
        "customer_name",
        "customer_email",
        "product_name",
        "category",
        "supplier_name",
    )


def run_join_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_customers(enriched_orders(spark, tables_dir), crm_customers(spark, tables_dir))


def run_regional_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regional_market_share(enriched_orders(spark, tables_dir), crm_customers(spark, tables_dir))


def run_recent_top_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recent_top_orders(
        enriched_orders(spark, tables_dir), crm_customers(spark, tables_dir), inventory_products(spark, tables_dir)
    )


# Reference SQL (DuckDB) over the stored order_feed, crm_customers and inventory_products tables.

JOIN_CUSTOMERS_SQL = f"""
SELECT e.order_id, e.customer_id, e.product_id, e.order_date, e.total_amount,
       c.customer_name, c.customer_email, c.customer_region
FROM ({ENRICHED_ORDERS_SQL}) e JOIN crm_customers c ON e.customer_id = c.customer_id
"""

REGIONAL_MARKET_SHARE_SQL = f"""
SELECT customer_region, CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(count(*) AS BIGINT) AS total_orders, sum(total_amount) AS total_revenue,
       avg(total_amount) AS avg_order_value,
       sum(total_amount) / sum(sum(total_amount)) OVER () * 100 AS market_share_pct
FROM ({JOIN_CUSTOMERS_SQL}) GROUP BY customer_region ORDER BY total_revenue DESC
"""

RECENT_TOP_ORDERS_SQL = f"""
SELECT e.order_id, e.customer_id, e.product_id, CAST(e.quantity AS DOUBLE) * e.price AS order_value,
       c.customer_name, c.customer_email, p.product_name, p.category, p.supplier_name
FROM ({ENRICHED_ORDERS_SQL}) e
JOIN crm_customers c ON e.customer_id = c.customer_id
JOIN inventory_products p ON e.product_id = p.product_id
WHERE e.order_date >= DATE '2024-12-31' - INTERVAL 30 DAY
ORDER BY order_value DESC, e.order_id ASC
LIMIT 1000
"""

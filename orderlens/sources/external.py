"""Tables from outside stores: a catalog warehouse table and relational databases over JDBC.

The federated order view joins orders from the warehouse with customers and
products from two databases. Spark plans the joins (broadcast or sort-merge
by measured size) and pushes filters and column selections into each scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.tables import crm_customers, inventory_products, order_feed


def read_warehouse_table(spark: SparkSession, name: str) -> DataFrame:
    """A table of the session's catalog, as ``catalog.schema.table`` or shorter."""
    return spark.table(name)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    predicates: Sequence[str] | None = None,
) -> DataFrame:
    """A relational table read in parallel over JDBC.

    With a numeric ``partition_column`` and bounds, or a list of
    ``predicates``, each partition is one query; otherwise one task reads
    the whole table.
    """
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def federated_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders with their customer's contact and region and the catalog's product details.

    Inner joins on the exact ids: orders of unknown customers or products
    are dropped.
    """
    o = orders.select("order_id", "customer_id", "product_id", "quantity", "price", "order_date")
    c = customers.select("customer_id", "customer_name", "customer_email", "customer_region")
    p = products.select(
        "product_id",
        F.col("product_name").alias("catalog_product_name"),
        F.col("category").alias("catalog_category"),
        "supplier_name",
    )
    return o.join(c, "customer_id", "inner").join(p, "product_id", "inner").select(
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        "price",
        "order_date",
        "customer_name",
        "customer_email",
        "customer_region",
        "catalog_product_name",
        "catalog_category",
        "supplier_name",
    )


def run_external_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The federated view over the stored tables standing in for the three outside stores."""
    return federated_orders(
        order_feed(spark, tables_dir), crm_customers(spark, tables_dir), inventory_products(spark, tables_dir)
    )


# Reference SQL (DuckDB) over the stored tables standing in for the outside stores.

FEDERATED_ORDERS_SQL = """
SELECT o.order_id, o.customer_id, o.product_id, o.quantity, o.price, o.order_date,
       c.customer_name, c.customer_email, c.customer_region,
       p.product_name AS catalog_product_name, p.category AS catalog_category, p.supplier_name
FROM order_feed o
JOIN crm_customers c ON o.customer_id = c.customer_id
JOIN inventory_products p ON o.product_id = p.product_id
"""

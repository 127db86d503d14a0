"""Read the stored Parquet tables the analytics start from.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy, so filters and column selections of later operators reach
the scan (``PushedFilters`` / ``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat order feed: one row per delivered order record."""
    return read_table(spark, tables_dir, "order_feed")


def crm_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CRM customer accounts, one row per customer_id."""
    return read_table(spark, tables_dir, "crm_customers")


def inventory_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product catalog, one row per product_id."""
    return read_table(spark, tables_dir, "inventory_products")


def api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses of order-API requests, one row per request."""
    return read_table(spark, tables_dir, "api_responses")


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of landed order files, one row per (source_file, line_no)."""
    return read_table(spark, tables_dir, "feed_lines")

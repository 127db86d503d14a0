"""Exports: one mart in three formats, and a page of orders as API records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.customers import customer_metrics
from orderlens.plans.orders import enriched_orders
from orderlens.plans.products import product_metrics
from orderlens.runtime import work_path
from orderlens.sinks.writers import api_records, write_api_records, write_csv, write_json_lines, write_parquet


def export_formats(df: DataFrame, base_path: str, prefix: str) -> DataFrame:
    """Write ``df`` to exports/<prefix>_parquet, _csv and _json; return the Parquet copy.

    Parquet is written first and the CSV and JSON copies are made from it,
    so the three folders hold the same rows without computing ``df`` three
    times.
    """
    spark = df.sparkSession
    root = f"{base_path.rstrip('/')}/exports/{prefix}"
    write_parquet(df, f"{root}_parquet")
    stored = spark.read.schema(df.schema).parquet(f"{root}_parquet")
    write_csv(stored, f"{root}_csv")
    write_json_lines(stored, f"{root}_json")
    return stored


def api_records_page(enriched: DataFrame, page_size: int = 100) -> DataFrame:
    """The ``page_size`` orders with the smallest order_id as JSON records."""
    page = enriched.orderBy(F.col("order_id").asc_nulls_first()).limit(page_size)
    return api_records(page)


def run_multi_format_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the customer and product marts; return the exported customer rows."""
    base = work_path(spark, "exports")
    enriched = enriched_orders(spark, tables_dir)
    export_formats(product_metrics(enriched), base, "product_metrics")
    return export_formats(customer_metrics(enriched), base, "customer_metrics")


def run_api_records_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = work_path(spark, "api_records")
    records = api_records_page(enriched_orders(spark, tables_dir))
    write_api_records(records, path)
    # Read the written lines back and take the key out of each record.
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", "$.order_id").alias("order_id"), F.col("value").alias("record"))

"""The layered lake: bronze as given, complete de-duplicated silver by category, gold summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.cleaning import dedup_stored_rows
from orderlens.plans.orders import enriched_orders
from orderlens.plans.products import category_gold, silver_orders
from orderlens.runtime import work_path
from orderlens.sinks.writers import delta_available as _delta_available
from orderlens.sinks.writers import write_delta, write_parquet


def build_layered_lake(df: DataFrame, base_path: str) -> DataFrame:
    """Write bronze, silver (partitioned by category) and gold under ``base_path``; return gold.

    Each layer is computed from the layer written before it, read back, so
    the layers agree with each other and no lineage is recomputed.
    """
    spark = df.sparkSession
    base = base_path.rstrip("/")
    write_parquet(df, f"{base}/bronze")
    return build_silver_and_gold(spark.read.schema(df.schema).parquet(f"{base}/bronze"), base)


def build_silver_and_gold(bronze: DataFrame, base_path: str) -> DataFrame:
    """Write silver (partitioned by category) from stored bronze, then gold from silver; return gold."""
    spark = bronze.sparkSession
    base = base_path.rstrip("/")
    # Categories are few, so each task writes its own files of them instead of sending every order to its category.
    write_parquet(silver_orders(bronze, dedup_stored_rows), f"{base}/silver", partition_by=["category"], gather=False)
    # Giving the schema keeps category as text; partition values are not re-inferred.
    # Folder names cannot tell an empty value from null, and silver has no nulls.
    silver = spark.read.schema(bronze.schema).parquet(f"{base}/silver").select(*bronze.columns).fillna("", ["category"])
    write_parquet(category_gold(silver), f"{base}/gold")
    return spark.read.parquet(f"{base}/gold")


def run_layered_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_layered_lake(enriched_orders(spark, tables_dir), work_path(spark, "layered_lake"))


def delta_available() -> bool:
    spark = SparkSession.getActiveSession()
    return spark is not None and _delta_available(spark)


def run_delta_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = work_path(spark, "delta_sink")
    write_delta(enriched_orders(spark, tables_dir), path, partition_by=["order_year"])
    return spark.read.format("delta").load(path)

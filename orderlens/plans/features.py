"""Feature columns over the enriched orders: scaled amounts, category codes, amount buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import features
from orderlens.plans.orders import ENRICHED_ORDERS_SQL, enriched_orders


def _amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched_orders(spark, tables_dir).select("order_id", "total_amount")


def run_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.normalize(_amounts(spark, tables_dir), "total_amount")


def run_normalize_minmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.normalize_minmax(_amounts(spark, tables_dir), "total_amount")


def run_bucketize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.bucketize(_amounts(spark, tables_dir), "total_amount", 10)


def run_encode_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = enriched_orders(spark, tables_dir).select("order_id", "category")
    return features.encode_categorical(orders, "category")


# Reference SQL (DuckDB) over the stored order_feed table.

NORMALIZE_SQL = f"""
SELECT order_id, total_amount,
       CASE WHEN s.sd <> 0 THEN (total_amount - s.m) / s.sd END AS total_amount_normalized
FROM ({ENRICHED_ORDERS_SQL}) e,
     (SELECT avg(total_amount) AS m, stddev_samp(total_amount) AS sd FROM ({ENRICHED_ORDERS_SQL})) s
"""

NORMALIZE_MINMAX_SQL = f"""
SELECT order_id, total_amount,
       CASE WHEN s.hi <> s.lo THEN (total_amount - s.lo) / (s.hi - s.lo) END AS total_amount_normalized
FROM ({ENRICHED_ORDERS_SQL}) e,
     (SELECT min(total_amount) AS lo, max(total_amount) AS hi FROM ({ENRICHED_ORDERS_SQL})) s
"""

BUCKETIZE_SQL = f"""
SELECT order_id, total_amount,
       CAST(CASE WHEN total_amount IS NULL THEN NULL
                 WHEN s.hi = s.lo THEN 0
                 ELSE least(floor((total_amount - s.lo) / ((s.hi - s.lo) / 10.0)), 9) END AS INTEGER)
         AS total_amount_bucket
FROM ({ENRICHED_ORDERS_SQL}) e,
     (SELECT min(total_amount) AS lo, max(total_amount) AS hi FROM ({ENRICHED_ORDERS_SQL})) s
"""

ENCODE_CATEGORICAL_SQL = f"""
WITH e AS ({ENRICHED_ORDERS_SQL}),
d AS (
  SELECT category, CAST(dense_rank() OVER (ORDER BY category) - 1 AS INTEGER) AS category_encoded
  FROM (SELECT DISTINCT category FROM e WHERE category IS NOT NULL)
)
SELECT e.order_id, e.category, d.category_encoded FROM e LEFT JOIN d ON e.category = d.category
"""

"""Product and category analytics, the business summary and sketch estimates.

Category has few values and a few products dominate, so every result here is
a partial-then-final aggregate first; windows run over the aggregated rows
only, whose number is bounded by the catalog.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import age_band
from orderlens.operators.cleaning import dedup_rows, drop_incomplete_rows
from orderlens.operators.distinct import with_distinct_count
from orderlens.operators.ranking import global_rank, percent_rank_of, top_k
from orderlens.plans.orders import ENRICHED_ORDERS_SQL, enriched_orders

PRODUCT_GROUP = ("product_id", "product_name", "category")

# Size of the distinct-count sketches (HyperLogLog, 2^14 buckets): relative
# standard error about 0.8%, so estimates stay well inside 5% of the exact count.
DISTINCT_SKETCH_LG_K = 14
# Accuracy of the percentile sketch: its rank error is about n / accuracy, so
# 1000 keeps estimates within a tenth of the 1%-of-rows bound the reports promise.
PERCENTILE_ACCURACY = 1000
PERCENTILES = (0.5, 0.95, 0.99)


def product_totals(enriched: DataFrame) -> DataFrame:
    """Per (product_id, product_name, category): orders, units, revenue, mean price, buyers."""
    totals = enriched.groupBy(*PRODUCT_GROUP).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("quantity").alias("total_quantity_sold"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("price").alias("avg_price"),
    )
    return with_distinct_count(totals, enriched, PRODUCT_GROUP, "customer_id", "unique_customers")


def rank_in_category(totals: DataFrame) -> DataFrame:
    """Product totals with their place in their category by revenue."""
    in_category = Window.partitionBy("category").orderBy(
        F.col("total_revenue").desc(),
        F.col("product_id").asc_nulls_first(),
        F.col("product_name").asc_nulls_first(),
    )
    return totals.withColumn("category_rank", F.row_number().over(in_category))


def product_metrics(enriched: DataFrame) -> DataFrame:
    """Totals and rank in category of each (product_id, product_name, category)."""
    return rank_in_category(product_totals(enriched))


def top_products(metrics: DataFrame, k: int = 5) -> DataFrame:
    """The k product rows with the highest revenue, ties by product_id, name, category."""
    return top_k(
        metrics,
        k,
        [
            F.col("total_revenue").desc(),
            F.col("product_id").asc_nulls_first(),
            F.col("product_name").asc_nulls_first(),
            F.col("category").asc_nulls_first(),
        ],
    )


def product_performance(enriched: DataFrame, min_orders: int = 5) -> DataFrame:
    """Products by (category, product_name) with at least ``min_orders`` rows, ranked.

    category_rank and overall_percentile are computed over the kept groups
    only; equal revenues share a rank.
    """
    g = (
        enriched.groupBy("category", "product_name")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("quantity").alias("total_quantity_sold"),
            F.sum("total_amount").alias("total_revenue"),
            F.avg("price").alias("avg_price"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .filter(F.col("total_orders") >= min_orders)
    )
    by_revenue = F.col("total_revenue").desc()
    ranked = global_rank(g, "total_revenue", [F.col("category").asc(), F.col("product_name").asc()], out="overall_rank")
    return ranked.select(
        *g.columns,
        F.rank().over(Window.partitionBy("category").orderBy(by_revenue)).alias("category_rank"),
        percent_rank_of(F.col("overall_rank"), F.col("_rows_total")).alias("overall_percentile"),
    ).orderBy(by_revenue)


def category_performance(enriched: DataFrame) -> DataFrame:
    """Orders and revenue per exact category value, highest revenue first."""
    return (
        enriched.groupBy("category")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
        .orderBy(F.col("revenue").desc())
    )


def business_summary(enriched: DataFrame) -> DataFrame:
    """One row: orders, revenue, distinct customers and products, average order value.

    An empty input gives one row of zeros.
    """
    g = enriched.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products"),
    )
    return g.withColumn(
        "avg_order_value", F.coalesce(F.try_divide(F.col("total_revenue"), F.col("total_orders")), F.lit(0.0))
    )


def silver_orders(enriched: DataFrame, dedup: Callable[[DataFrame], DataFrame] = dedup_rows) -> DataFrame:
    """Complete, de-duplicated rows: no null or NaN in any column, each identical row once."""
    return dedup(drop_incomplete_rows(enriched))


def category_gold(silver: DataFrame) -> DataFrame:
    """Per silver category: rows, units, mean price, latest order date."""
    return silver.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("quantity").alias("total_quantity"),
        F.avg("price").alias("avg_price"),
        F.max("order_date").alias("latest_order_date"),
    )


def sales_cube(enriched: DataFrame) -> DataFrame:
    """Order statistics for all eight groupings of category, age band and gender.

    grouping_id = 4 x [category rolled up] + 2 x [age band rolled up] +
    [gender rolled up], so a rolled-up null differs from a real null.
    """
    banded = enriched.select(
        "category", age_band("customer_age").alias("age_group"), "customer_gender", "total_amount", "order_date"
    )
    return (
        banded.cube("category", "age_group", "customer_gender")
        .agg(
            F.grouping_id().alias("grouping_id"),
            F.count(F.lit(1)).alias("order_count"),
            F.sum("total_amount").alias("total_revenue"),
            F.avg("total_amount").alias("avg_order_value"),
            F.stddev_samp("total_amount").alias("revenue_stddev"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
        .orderBy(
            F.col("category").asc_nulls_first(),
            F.col("age_group").asc_nulls_first(),
            F.col("customer_gender").asc_nulls_first(),
            "grouping_id",
        )
    )


def _percentile_columns(column: str, names: tuple[str, str, str]):
    p = F.percentile_approx(column, list(PERCENTILES), PERCENTILE_ACCURACY)
    return [p[i].alias(n) for i, n in enumerate(names)]


def _distinct_estimate(column: str):
    # A mergeable HyperLogLog sketch per group, estimated at the end.
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, DISTINCT_SKETCH_LG_K))


def _top_items(column: str, k: int):
    # approx_top_k keeps a frequent-items sketch per partition and merges them.
    return F.expr(f"approx_top_k({column}, {k})")


def category_sketch_stats(enriched: DataFrame, top: int = 5) -> DataFrame:
    """Per category: exact and sketched buyer counts, sketched percentiles, mean, deviation, top products.

    The exact distinct count is its own aggregate over distinct (category,
    customer) pairs: mixed into the sketch aggregate, Spark's distinct
    rewrite would carry a sketch buffer per pair instead of per category.
    """
    pcts = F.percentile_approx("total_amount", list(PERCENTILES), PERCENTILE_ACCURACY)
    sketches = enriched.groupBy("category").agg(
        F.count(F.lit(1)).alias("exact_order_count"),
        _distinct_estimate("customer_id").alias("approx_customer_count"),
        _distinct_estimate("product_id").alias("approx_product_count"),
        pcts.alias("_p"),
        F.avg("total_amount").alias("avg_order_value"),
        F.stddev_samp("total_amount").alias("stddev_order_value"),
        _top_items("product_id", top).alias("_top"),
    )
    exact = (
        enriched.select(F.col("category").alias("_category"), "customer_id")
        .distinct()
        .groupBy("_category")
        .agg(F.count("customer_id").alias("exact_customer_count"))
    )
    # Both sides hold one row per category value; null is a category value too.
    g = sketches.join(exact, sketches["category"].eqNullSafe(exact["_category"]))
    return g.select(
        "category",
        "exact_order_count",
        "exact_customer_count",
        "approx_customer_count",
        "approx_product_count",
        F.col("_p")[0].alias("median_order_value"),
        F.col("_p")[1].alias("p95_order_value"),
        F.col("_p")[2].alias("p99_order_value"),
        "avg_order_value",
        "stddev_order_value",
        F.col("_top").cast("array<struct<item:string,count:bigint>>").alias("top_5_products"),
    ).orderBy(F.col("exact_order_count").desc())


def approx_distinct_counts(enriched: DataFrame) -> DataFrame:
    """One row: sketched distinct customers and products."""
    return enriched.agg(
        _distinct_estimate("customer_id").alias("approx_customers"),
        _distinct_estimate("product_id").alias("approx_products"),
    )


def approx_order_value_percentiles(enriched: DataFrame) -> DataFrame:
    """One row: sketched median, 95th and 99th percentile of the order amount."""
    return enriched.agg(
        *_percentile_columns("total_amount", ("p50_order_value", "p95_order_value", "p99_order_value"))
    )


def approx_top_products(enriched: DataFrame, k: int = 5) -> DataFrame:
    """Up to k sketched most frequent products with their estimated counts."""
    return enriched.agg(_top_items("product_id", k).alias("top")).select(
        F.inline("top")
    ).select(F.col("item").cast("string"), F.col("count").cast("long"))


def run_product_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_metrics(enriched_orders(spark, tables_dir))


def run_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products(product_metrics(enriched_orders(spark, tables_dir)))


def run_product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_performance(enriched_orders(spark, tables_dir))


def run_category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_performance(enriched_orders(spark, tables_dir))


def run_business_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business_summary(enriched_orders(spark, tables_dir))


def run_category_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_gold(silver_orders(enriched_orders(spark, tables_dir)))


def run_sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_cube(enriched_orders(spark, tables_dir))


def run_category_sketch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_sketch_stats(enriched_orders(spark, tables_dir))


def run_approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_counts(enriched_orders(spark, tables_dir))


def run_approx_order_value_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_order_value_percentiles(enriched_orders(spark, tables_dir))


def run_approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_products(enriched_orders(spark, tables_dir))


# Reference SQL (DuckDB) over the stored order_feed table.

PRODUCT_METRICS_SQL = f"""
SELECT product_id, product_name, category, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity_sold, sum(total_amount) AS total_revenue,
       avg(price) AS avg_price, CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(row_number() OVER (PARTITION BY category ORDER BY sum(total_amount) DESC, product_id ASC NULLS FIRST,
                                                     product_name ASC NULLS FIRST)
            AS INTEGER) AS category_rank
FROM ({ENRICHED_ORDERS_SQL}) GROUP BY product_id, product_name, category
"""

TOP_PRODUCTS_SQL = f"""
SELECT * FROM ({PRODUCT_METRICS_SQL})
ORDER BY total_revenue DESC, product_id ASC NULLS FIRST, product_name ASC NULLS FIRST, category ASC NULLS FIRST
LIMIT 5
"""

PRODUCT_PERFORMANCE_SQL = f"""
WITH g AS (
  SELECT category, product_name, CAST(count(*) AS BIGINT) AS total_orders,
         CAST(sum(quantity) AS BIGINT) AS total_quantity_sold, sum(total_amount) AS total_revenue,
         avg(price) AS avg_price, CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
  FROM ({ENRICHED_ORDERS_SQL}) GROUP BY category, product_name HAVING count(*) >= 5
)
SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY total_revenue DESC) AS INTEGER) AS category_rank,
       percent_rank() OVER (ORDER BY total_revenue DESC) AS overall_percentile
FROM g ORDER BY total_revenue DESC
"""

CATEGORY_PERFORMANCE_SQL = f"""
SELECT category, CAST(count(*) AS BIGINT) AS orders, sum(total_amount) AS revenue
FROM ({ENRICHED_ORDERS_SQL}) GROUP BY category ORDER BY revenue DESC
"""

BUSINESS_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_orders, coalesce(sum(total_amount), 0.0) AS total_revenue,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(count(DISTINCT product_id) AS BIGINT) AS unique_products,
       coalesce(sum(total_amount) / NULLIF(count(*), 0), 0.0) AS avg_order_value
FROM ({ENRICHED_ORDERS_SQL})
"""

SILVER_ORDERS_SQL = f"""
SELECT DISTINCT * FROM ({ENRICHED_ORDERS_SQL})
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
  AND product_name IS NOT NULL AND category IS NOT NULL AND quantity IS NOT NULL
  AND price IS NOT NULL AND NOT isnan(price) AND order_date IS NOT NULL
  AND customer_age IS NOT NULL AND customer_gender IS NOT NULL AND loaded_at IS NOT NULL
  AND total_amount IS NOT NULL AND NOT isnan(total_amount)
"""

CATEGORY_GOLD_SQL = f"""
SELECT category, CAST(count(*) AS BIGINT) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       avg(price) AS avg_price, max(order_date) AS latest_order_date
FROM ({SILVER_ORDERS_SQL}) GROUP BY category
"""

SALES_CUBE_SQL = f"""
SELECT category, customer_age_group AS age_group, customer_gender,
       CAST(grouping(category, customer_age_group, customer_gender) AS BIGINT) AS grouping_id,
       CAST(count(*) AS BIGINT) AS order_count, sum(total_amount) AS total_revenue,
       avg(total_amount) AS avg_order_value, stddev_samp(total_amount) AS revenue_stddev,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM ({ENRICHED_ORDERS_SQL})
GROUP BY CUBE (category, customer_age_group, customer_gender)
"""

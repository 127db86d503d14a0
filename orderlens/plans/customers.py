"""Customer analytics over the enriched orders.

Every customer-level result is a ``groupBy`` with partial aggregation, so a
hot account (one customer placing a tenth of all rows) is pre-aggregated on
the map side and never sorted whole in one task. Row-level results that need
a customer's order sequence number the whole table with a distributed range
numbering and join neighbours by sequence number instead of using a window
partitioned by customer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.expressions import (
    VALUE_SEGMENT_HIGH,
    VALUE_SEGMENT_MEDIUM,
    value_segment,
    whole_months_between,
    year_month,
)
from orderlens.operators.ranking import global_ntile, global_row_number, top_k
from orderlens.plans.orders import ENRICHED_ORDERS_SQL, enriched_orders

CUSTOMER_GROUP = ("customer_id", "customer_age", "customer_gender")

# The as-of date of recency features and trailing windows.
AS_OF = dt.date(2024, 12, 31)


def customer_metrics(
    enriched: DataFrame,
    group_cols: Sequence[str] = CUSTOMER_GROUP,
    high: float = VALUE_SEGMENT_HIGH,
    medium: float = VALUE_SEGMENT_MEDIUM,
) -> DataFrame:
    """Per customer group: orders, spend, average order, last order, distinct products, segment.

    The group is (customer_id, customer_age, customer_gender) by default, so
    a birthday splits a customer into two rows.
    """
    g = enriched.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").alias("total_spent"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("product_id").alias("unique_products"),
    )
    return g.select(
        *group_cols,
        "total_orders",
        "total_spent",
        (F.col("total_spent") / F.col("total_orders")).alias("avg_order_value"),
        "last_order_date",
        "unique_products",
        value_segment("total_spent", high, medium).alias("customer_segment"),
    )


def customer_metrics_by_id(enriched: DataFrame, high: float = VALUE_SEGMENT_HIGH, medium: float = VALUE_SEGMENT_MEDIUM) -> DataFrame:
    """Customer metrics with one row per customer_id; age and gender are those of its latest order."""
    buyer = F.struct("customer_age", "customer_gender")
    latest = enriched.groupBy("customer_id").agg(F.max_by(buyer, F.struct("order_date", "order_id")).alias("buyer"))
    metrics = customer_metrics(enriched, ["customer_id"], high, medium)
    return metrics.join(latest, "customer_id").select("customer_id", "buyer.*", *metrics.columns[1:])


def churn_risk(enriched: DataFrame, as_of: dt.date = AS_OF, days: int = 90) -> DataFrame:
    """Customers whose latest order lies more than ``days`` days before ``as_of``, with their orders and spend."""
    customers = enriched.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count("*").alias("total_orders"),
        F.sum("total_amount").alias("total_spent"),
    )
    since = F.date_diff(F.lit(as_of), "last_order_date")
    return customers.filter(since > days).select(
        "customer_id", "last_order_date", since.alias("days_since_last_order"), "total_orders", "total_spent"
    )


def customer_value_segments(
    enriched: DataFrame, high: float = VALUE_SEGMENT_HIGH, medium: float = VALUE_SEGMENT_MEDIUM
) -> DataFrame:
    """Per customer_id: total spend and its value segment."""
    return (
        enriched.groupBy("customer_id")
        .agg(F.sum("total_amount").alias("total_spent"))
        .select("customer_id", "total_spent", value_segment("total_spent", high, medium).alias("customer_segment"))
    )


def top_customers(metrics: DataFrame, k: int = 5) -> DataFrame:
    """The k customer groups with the highest spend, ties by group key, nulls first."""
    return top_k(
        metrics,
        k,
        [
            F.col("total_spent").desc(),
            F.col("customer_id").asc_nulls_first(),
            F.col("customer_age").asc_nulls_first(),
            F.col("customer_gender").asc_nulls_first(),
        ],
    )


def customer_spend_quartiles(metrics: DataFrame, tiles: int = 4) -> DataFrame:
    """Equal-count spend tiles over all customer groups; tile 1 holds the top spenders."""
    order = [
        F.col("total_spent").desc(),
        F.col("customer_id").asc_nulls_first(),
        F.col("customer_age").asc_nulls_first(),
        F.col("customer_gender").asc_nulls_first(),
    ]
    base = metrics.select(*CUSTOMER_GROUP, "total_spent")
    return global_ntile(base, order, tiles, "spending_quartile").select(
        *CUSTOMER_GROUP, "total_spent", "spending_quartile"
    )


def segment_summary(
    enriched: DataFrame,
    as_of: dt.date = AS_OF,
    high: float = VALUE_SEGMENT_HIGH,
    medium: float = VALUE_SEGMENT_MEDIUM,
) -> DataFrame:
    """Customer groups of the trailing year, summarized per value segment."""
    from orderlens.plans.trends import trailing_period

    recent = trailing_period(enriched, as_of=as_of, period="1 year")
    groups = customer_metrics(recent, high=high, medium=medium)
    return (
        groups.groupBy("customer_segment")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.avg("total_spent").alias("avg_customer_value"),
            F.avg("total_orders").alias("avg_orders_per_customer"),
        )
        .orderBy(F.col("avg_customer_value").desc())
    )


def repeat_customers(enriched: DataFrame, min_orders: int = 2) -> DataFrame:
    """Customers with at least ``min_orders`` rows: totals, latest and highest order, lifetime."""
    g = enriched.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").alias("total_spent"),
        F.avg("total_amount").alias("avg_order_value"),
        # Latest order_date wins (null lowest), ties to the greatest order_id.
        F.max_by("total_amount", F.struct("order_date", "order_id")).alias("latest_order_value"),
        F.max("total_amount").alias("highest_order_value"),
        F.date_diff(F.max("order_date"), F.min("order_date")).alias("customer_lifetime_days"),
    )
    return g.filter(F.col("total_orders") >= min_orders).orderBy(F.col("total_spent").desc())


def purchase_history(enriched: DataFrame, min_products: int = 2) -> DataFrame:
    """Customers buying at least ``min_products`` products: breadth, top product, lifespan, orders."""
    per_product = enriched.groupBy("customer_id", "product_id").agg(F.sum("total_amount").alias("product_revenue"))
    top = per_product.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("unique_products_count"),
        # Greatest revenue wins, ties to the smallest product_id.
        F.min_by("product_id", F.struct(-F.col("product_revenue"), F.col("product_id"))).alias("top_product_id"),
    )
    base = enriched.groupBy("customer_id").agg(
        F.count_distinct("category").alias("unique_categories_count"),
        F.date_diff(F.max("order_date"), F.min("order_date")).alias("customer_lifespan_days"),
        F.count(F.lit(1)).alias("total_orders"),
    )
    return (
        top.filter(F.col("unique_products_count") >= min_products)
        .join(base, "customer_id")
        .select(
            "customer_id",
            "unique_products_count",
            "unique_categories_count",
            "top_product_id",
            "customer_lifespan_days",
            "total_orders",
        )
    )


def customer_features(enriched: DataFrame, as_of: dt.date = AS_OF, min_orders: int = 2) -> DataFrame:
    """Recency, frequency, monetary, diversity and activity features per customer."""
    g = enriched.groupBy("customer_id").agg(
        F.max("order_date").alias("last_date"),
        F.min("order_date").alias("first_date"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").alias("total_spent"),
        F.avg("total_amount").alias("avg_order_value"),
        F.stddev_samp("total_amount").alias("order_value_stddev"),
        F.max("total_amount").alias("max_order_value"),
        F.count_distinct("product_id").alias("unique_products"),
        F.count_distinct("category").alias("unique_categories"),
        F.avg("quantity").alias("avg_quantity_per_order"),
        F.count_distinct(year_month("order_date")).alias("active_months"),
    )
    span = F.date_diff("last_date", "first_date")
    return g.filter(F.col("total_orders") >= min_orders).select(
        "customer_id",
        F.date_diff(F.lit(as_of), F.col("last_date")).alias("days_since_last_order"),
        "total_orders",
        (F.try_divide(F.col("total_orders").cast("double"), span) * F.lit(365.0)).alias("orders_per_year"),
        "total_spent",
        "avg_order_value",
        "order_value_stddev",
        "max_order_value",
        "unique_products",
        "unique_categories",
        "avg_quantity_per_order",
        F.try_divide(F.col("total_orders").cast("double"), F.col("active_months")).alias("orders_per_active_month"),
        F.month("first_date").alias("first_order_month"),
        "active_months",
    )


def customer_purchase_arrays(enriched: DataFrame) -> DataFrame:
    """Per customer: sorted distinct products and categories, revenue per product, dated timeline.

    Each list is built from a pre-aggregate whose size per customer is
    bounded by the catalog or the calendar, not by the customer's order
    count: the timeline is collected as (date, count) runs and expanded.
    """
    # All three lists start from this pre-aggregate, so none of them carries single orders.
    base = enriched.groupBy("customer_id", "product_id", "category", "order_date").agg(
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("n")
    )
    products = (
        base.groupBy("customer_id", "product_id")
        .agg(F.sum("revenue").alias("revenue"))
        .groupBy("customer_id")
        .agg(
            F.sort_array(F.collect_list("product_id")).alias("purchased_products"),
            F.map_from_entries(F.collect_list(F.struct("product_id", "revenue"))).alias("product_revenues"),
        )
    )
    categories = (
        base.filter(F.col("category").isNotNull())
        .select("customer_id", "category")
        .distinct()
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_list("category")).alias("purchased_categories"))
    )
    runs = (
        base.filter(F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.sum("n").cast("int").alias("n"))
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_list(F.struct("order_date", "n"))).alias("runs"))
    )
    timeline = F.flatten(F.transform("runs", lambda r: F.array_repeat(r["order_date"], r["n"])))
    return (
        products.join(categories, "customer_id", "left")
        .join(runs, "customer_id", "left")
        .select(
            "customer_id",
            "purchased_products",
            F.coalesce("purchased_categories", F.array().cast("array<string>")).alias("purchased_categories"),
            "product_revenues",
            F.coalesce(timeline, F.array().cast("array<date>")).alias("order_timeline"),
        )
    )


def dealt_anew(groups: DataFrame) -> DataFrame:
    """Rows of an aggregate, spread without regard to its key.

    A join with them then shuffles both sides itself, and adaptive execution
    can split a customer or product with many orders.
    """
    return groups.repartition(int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def orders_with_first_order(enriched: DataFrame) -> DataFrame:
    """Each order with its customer's first order date and 'yyyy-MM' cohort month."""
    first = dealt_anew(enriched.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date")))
    return enriched.select("order_id", "customer_id", "order_date").join(first, "customer_id").select(
        "order_id",
        "customer_id",
        "order_date",
        "first_order_date",
        year_month("first_order_date").alias("cohort_month"),
    )


def cohort_retention(enriched: DataFrame, max_period: int = 12) -> DataFrame:
    """Per acquisition month and months since: active customers and their revenue."""
    dated = enriched.filter(F.col("order_date").isNotNull())
    first = dated.groupBy("customer_id").agg(F.min("order_date").alias("first_date"))
    monthly = dated.groupBy("customer_id", F.trunc("order_date", "month").alias("month_start")).agg(
        F.sum("total_amount").alias("revenue")
    )
    periods = monthly.join(first, "customer_id").select(
        year_month("first_date").alias("cohort_month"),
        whole_months_between("month_start", "first_date").alias("period_number"),
        "revenue",
    )
    return (
        periods.filter(F.col("period_number").between(0, max_period))
        .groupBy("cohort_month", "period_number")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("total_revenue"))
        .withColumn("avg_revenue_per_customer", F.col("total_revenue") / F.col("customers"))
        .orderBy("cohort_month", "period_number")
    )


def customer_order_timeline(enriched: DataFrame) -> DataFrame:
    """Per order: recency and value rank within its customer, product stats, neighbours.

    The whole table is numbered in customer order (distributed, no window
    per customer), so a hot customer's orders spread over many tasks. Totals
    are dealt anew before they are joined, so that these joins can be split too.
    Neighbours are found by joining on sequence number +/- 1, ranks from
    each customer's first and last sequence number.
    """
    orders = enriched.select(
        "order_id", "customer_id", "product_id", F.col("total_amount").alias("order_value"), "order_date"
    )
    seq = global_row_number(
        orders,
        [F.col("customer_id").asc_nulls_first(), F.col("order_date").asc_nulls_first(), F.col("order_id").asc()],
        out="seq",
    ).drop("_rows_total")
    last = dealt_anew(seq.groupBy("customer_id").agg(F.max("seq").alias("last_seq")))
    prev = seq.select(
        (F.col("seq") + 1).alias("seq"),
        F.col("customer_id").alias("prev_customer"),
        F.col("order_value").alias("prev_value"),
    )
    nxt = seq.select(
        (F.col("seq") - 1).alias("seq"),
        F.col("customer_id").alias("next_customer"),
        F.col("order_date").alias("next_date"),
    )
    # Dense rank by value: number the distinct (customer, value) pairs.
    # Every branch reads the stored, numbered rows, so cleaning runs once.
    values = global_row_number(
        seq.select("customer_id", "order_value").distinct(),
        [F.col("customer_id").asc_nulls_first(), F.col("order_value").desc()],
        out="value_seq",
    ).drop("_rows_total")
    value_first = dealt_anew(values.groupBy("customer_id").agg(F.min("value_seq").alias("first_value_seq")))
    value_rank = values.join(value_first, "customer_id").select(
        "customer_id", "order_value", (F.col("value_seq") - F.col("first_value_seq") + 1).alias("customer_value_rank")
    )
    products = seq.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("product_total_orders"), F.avg("order_value").alias("product_avg_value")
    )
    return (
        seq.join(last, "customer_id")
        .join(prev, "seq", "left")
        .join(nxt, "seq", "left")
        .join(value_rank, ["customer_id", "order_value"])
        .join(dealt_anew(products), "product_id")
        .select(
            "order_id",
            "customer_id",
            "product_id",
            "order_value",
            "order_date",
            (F.col("last_seq") - F.col("seq") + 1).cast("int").alias("customer_order_rank"),
            F.col("customer_value_rank").cast("int").alias("customer_value_rank"),
            "product_total_orders",
            "product_avg_value",
            F.when(F.col("prev_customer") == F.col("customer_id"), F.col("prev_value")).alias("prev_order_value"),
            F.when(F.col("next_customer") == F.col("customer_id"), F.col("next_date")).alias("next_order_date"),
        )
    )


# Runners over a tables folder.


def run_customer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_metrics(enriched_orders(spark, tables_dir))


def run_customer_metrics_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_metrics_by_id(enriched_orders(spark, tables_dir))


def run_churn_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_risk(enriched_orders(spark, tables_dir))


def run_value_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_value_segments(enriched_orders(spark, tables_dir))


def run_top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_customers(customer_metrics(enriched_orders(spark, tables_dir)))


def run_customer_spend_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_spend_quartiles(customer_metrics(enriched_orders(spark, tables_dir)))


def run_segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_summary(enriched_orders(spark, tables_dir))


def run_repeat_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_customers(enriched_orders(spark, tables_dir))


def run_purchase_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_history(enriched_orders(spark, tables_dir))


def run_customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_features(enriched_orders(spark, tables_dir))


def run_customer_purchase_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_purchase_arrays(enriched_orders(spark, tables_dir))


def run_orders_with_first_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders_with_first_order(enriched_orders(spark, tables_dir))


def run_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_retention(enriched_orders(spark, tables_dir))


def run_customer_order_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_order_timeline(enriched_orders(spark, tables_dir))


# Reference SQL (DuckDB) over the stored order_feed table.

SEGMENT_SQL_EXPR = (
    "CASE WHEN sum(total_amount) > 1000 THEN 'High Value' "
    "WHEN sum(total_amount) > 500 THEN 'Medium Value' ELSE 'Low Value' END"
)

CUSTOMER_METRICS_SQL = f"""
SELECT customer_id, customer_age, customer_gender,
       CAST(count(*) AS BIGINT) AS total_orders,
       sum(total_amount) AS total_spent,
       sum(total_amount) / count(*) AS avg_order_value,
       max(order_date) AS last_order_date,
       CAST(count(DISTINCT product_id) AS BIGINT) AS unique_products,
       {SEGMENT_SQL_EXPR} AS customer_segment
FROM ({ENRICHED_ORDERS_SQL})
GROUP BY customer_id, customer_age, customer_gender
"""

CUSTOMER_METRICS_BY_ID_SQL = f"""
SELECT customer_id,
       (list(customer_age ORDER BY order_date DESC NULLS LAST, order_id DESC))[1] AS customer_age,
       (list(customer_gender ORDER BY order_date DESC NULLS LAST, order_id DESC))[1] AS customer_gender,
       CAST(count(*) AS BIGINT) AS total_orders,
       sum(total_amount) AS total_spent,
       sum(total_amount) / count(*) AS avg_order_value,
       max(order_date) AS last_order_date,
       CAST(count(DISTINCT product_id) AS BIGINT) AS unique_products,
       {SEGMENT_SQL_EXPR} AS customer_segment
FROM ({ENRICHED_ORDERS_SQL}) GROUP BY customer_id
"""

CHURN_RISK_SQL = f"""
SELECT customer_id, max(order_date) AS last_order_date,
       CAST(DATE '2024-12-31' - max(order_date) AS INTEGER) AS days_since_last_order,
       CAST(count(*) AS BIGINT) AS total_orders, sum(total_amount) AS total_spent
FROM ({ENRICHED_ORDERS_SQL}) GROUP BY customer_id HAVING max(order_date) < DATE '2024-12-31' - 90
"""

VALUE_SEGMENT_SQL = f"""
SELECT customer_id, sum(total_amount) AS total_spent, {SEGMENT_SQL_EXPR} AS customer_segment
FROM ({ENRICHED_ORDERS_SQL}) GROUP BY customer_id
"""

TOP_CUSTOMERS_SQL = f"""
SELECT * FROM ({CUSTOMER_METRICS_SQL})
ORDER BY total_spent DESC, customer_id ASC NULLS FIRST, customer_age ASC NULLS FIRST,
         customer_gender ASC NULLS FIRST
LIMIT 5
"""

CUSTOMER_SPEND_QUARTILES_SQL = f"""
SELECT customer_id, customer_age, customer_gender, total_spent,
       CAST(ntile(4) OVER (ORDER BY total_spent DESC, customer_id ASC NULLS FIRST,
                           customer_age ASC NULLS FIRST, customer_gender ASC NULLS FIRST) AS INTEGER)
         AS spending_quartile
FROM ({CUSTOMER_METRICS_SQL})
"""

SEGMENT_SUMMARY_SQL = f"""
WITH recent AS (
  SELECT * FROM ({ENRICHED_ORDERS_SQL}) WHERE order_date >= DATE '2024-12-31' - INTERVAL 1 YEAR
), groups AS (
  SELECT customer_id, customer_age, customer_gender, count(*) AS total_orders,
         sum(total_amount) AS total_spent, {SEGMENT_SQL_EXPR} AS customer_segment
  FROM recent GROUP BY customer_id, customer_age, customer_gender
)
SELECT customer_segment, CAST(count(*) AS BIGINT) AS customer_count,
       avg(total_spent) AS avg_customer_value, avg(total_orders) AS avg_orders_per_customer
FROM groups GROUP BY customer_segment ORDER BY avg_customer_value DESC
"""

REPEAT_CUSTOMERS_SQL = f"""
WITH e AS ({ENRICHED_ORDERS_SQL}),
latest AS (
  SELECT customer_id, total_amount AS latest_order_value FROM (
    SELECT customer_id, total_amount,
           row_number() OVER (PARTITION BY customer_id
                              ORDER BY order_date DESC NULLS LAST, order_id DESC) AS rn
    FROM e) WHERE rn = 1
)
SELECT g.customer_id, g.total_orders, g.total_spent, g.avg_order_value, l.latest_order_value,
       g.highest_order_value, g.customer_lifetime_days
FROM (
  SELECT customer_id, CAST(count(*) AS BIGINT) AS total_orders, sum(total_amount) AS total_spent,
         avg(total_amount) AS avg_order_value, max(total_amount) AS highest_order_value,
         CAST(date_diff('day', min(order_date), max(order_date)) AS INTEGER) AS customer_lifetime_days
  FROM e GROUP BY customer_id HAVING count(*) > 1
) g JOIN latest l ON g.customer_id = l.customer_id
ORDER BY g.total_spent DESC
"""

PURCHASE_HISTORY_SQL = f"""
WITH e AS ({ENRICHED_ORDERS_SQL}),
per_product AS (
  SELECT customer_id, product_id, sum(total_amount) AS revenue FROM e GROUP BY customer_id, product_id
),
top AS (
  SELECT customer_id, product_id AS top_product_id FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY revenue DESC, product_id ASC) AS rn
    FROM per_product) WHERE rn = 1
)
SELECT g.customer_id, g.unique_products_count, g.unique_categories_count, t.top_product_id,
       g.customer_lifespan_days, g.total_orders
FROM (
  SELECT customer_id, CAST(count(DISTINCT product_id) AS BIGINT) AS unique_products_count,
         CAST(count(DISTINCT category) AS BIGINT) AS unique_categories_count,
         CAST(date_diff('day', min(order_date), max(order_date)) AS INTEGER) AS customer_lifespan_days,
         CAST(count(*) AS BIGINT) AS total_orders
  FROM e GROUP BY customer_id HAVING count(DISTINCT product_id) > 1
) g JOIN top t ON g.customer_id = t.customer_id
"""

CUSTOMER_FEATURES_SQL = f"""
SELECT customer_id,
       CAST(date_diff('day', max(order_date), DATE '2024-12-31') AS INTEGER) AS days_since_last_order,
       CAST(count(*) AS BIGINT) AS total_orders,
       count(*) / NULLIF(date_diff('day', min(order_date), max(order_date)), 0) * 365.0 AS orders_per_year,
       sum(total_amount) AS total_spent,
       avg(total_amount) AS avg_order_value,
       stddev_samp(total_amount) AS order_value_stddev,
       max(total_amount) AS max_order_value,
       CAST(count(DISTINCT product_id) AS BIGINT) AS unique_products,
       CAST(count(DISTINCT category) AS BIGINT) AS unique_categories,
       avg(quantity) AS avg_quantity_per_order,
       count(*) / NULLIF(count(DISTINCT strftime(order_date, '%Y-%m')), 0) AS orders_per_active_month,
       CAST(month(min(order_date)) AS INTEGER) AS first_order_month,
       CAST(count(DISTINCT strftime(order_date, '%Y-%m')) AS BIGINT) AS active_months
FROM ({ENRICHED_ORDERS_SQL})
GROUP BY customer_id HAVING count(*) >= 2
"""

ORDERS_WITH_FIRST_ORDER_SQL = f"""
SELECT order_id, customer_id, order_date,
       min(order_date) OVER (PARTITION BY customer_id) AS first_order_date,
       strftime(min(order_date) OVER (PARTITION BY customer_id), '%Y-%m') AS cohort_month
FROM ({ENRICHED_ORDERS_SQL})
"""

COHORT_RETENTION_SQL = f"""
WITH d AS (SELECT * FROM ({ENRICHED_ORDERS_SQL}) WHERE order_date IS NOT NULL),
firsts AS (SELECT customer_id, min(order_date) AS first_date FROM d GROUP BY customer_id),
monthly AS (
  SELECT customer_id, date_trunc('month', order_date) AS month_start, sum(total_amount) AS revenue
  FROM d GROUP BY customer_id, date_trunc('month', order_date)
),
periods AS (
  SELECT strftime(f.first_date, '%Y-%m') AS cohort_month,
         CAST((year(m.month_start) - year(f.first_date)) * 12
              + (month(m.month_start) - month(f.first_date)) AS INTEGER) AS period_number,
         m.revenue
  FROM monthly m JOIN firsts f ON m.customer_id = f.customer_id
)
SELECT cohort_month, period_number, CAST(count(*) AS BIGINT) AS customers,
       sum(revenue) AS total_revenue, sum(revenue) / count(*) AS avg_revenue_per_customer
FROM periods WHERE period_number BETWEEN 0 AND 12
GROUP BY cohort_month, period_number ORDER BY cohort_month, period_number
"""

CUSTOMER_ORDER_TIMELINE_SQL = f"""
WITH e AS (
  SELECT order_id, customer_id, product_id, total_amount AS order_value, order_date
  FROM ({ENRICHED_ORDERS_SQL})
)
SELECT order_id, customer_id, product_id, order_value, order_date,
       CAST(row_number() OVER (PARTITION BY customer_id
                               ORDER BY order_date DESC NULLS LAST, order_id DESC) AS INTEGER)
         AS customer_order_rank,
       CAST(dense_rank() OVER (PARTITION BY customer_id ORDER BY order_value DESC) AS INTEGER)
         AS customer_value_rank,
       CAST(count(*) OVER (PARTITION BY product_id) AS BIGINT) AS product_total_orders,
       avg(order_value) OVER (PARTITION BY product_id) AS product_avg_value,
       lag(order_value) OVER (PARTITION BY customer_id ORDER BY order_date ASC NULLS FIRST, order_id ASC)
         AS prev_order_value,
       lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date ASC NULLS FIRST, order_id ASC)
         AS next_order_date
FROM e
"""

"""Time-series analytics: daily series, moving averages, growth and trailing periods.

The daily series has one row per calendar day, so the ordered windows over
it are bounded by the calendar, not by the order volume; the heavy work is
the partial-then-final daily aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import growth_pct
from orderlens.operators.distinct import with_distinct_count
from orderlens.plans.orders import ENRICHED_ORDERS_SQL, enriched_orders

# The as-of date for trailing-period filters.
TRAILING_AS_OF = dt.date(2024, 12, 31)

_PERIODS = {"1 year": ("months", 12), "30 days": ("days", 30)}


def trailing_period(df: DataFrame, as_of: dt.date | None = None, period: str = "1 year") -> DataFrame:
    """Rows with order_date on or after as_of minus the period; no upper bound.

    ``period`` is '1 year' or '30 days'. Without ``as_of`` the session's
    current date is used. Null dates are dropped.
    """
    unit, amount = _PERIODS[period]
    ref = F.lit(as_of) if as_of is not None else F.current_date()
    cutoff = F.add_months(ref, -amount) if unit == "months" else F.date_sub(ref, amount)
    return df.filter(F.col("order_date") >= cutoff)


def daily_totals(enriched: DataFrame) -> DataFrame:
    """One row per order_date with orders: rows, revenue, distinct buyers."""
    dated = enriched.filter(F.col("order_date").isNotNull())
    totals = dated.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("daily_orders"), F.sum("total_amount").alias("daily_revenue")
    )
    return with_distinct_count(totals, dated, ["order_date"], "customer_id", "daily_unique_customers")


def _by_date() -> Window:
    return Window.orderBy("order_date")


def daily_metrics(enriched: DataFrame) -> DataFrame:
    """Daily totals with seven-row moving averages (days without orders have no row)."""
    return with_moving_averages(daily_totals(enriched))


def with_moving_averages(daily: DataFrame) -> DataFrame:
    """Daily totals with the mean order value and averages over the latest seven rows."""
    ma = _by_date().rowsBetween(-6, 0)
    return daily.select(
        "order_date",
        "daily_orders",
        "daily_revenue",
        "daily_unique_customers",
        (F.col("daily_revenue") / F.col("daily_orders")).alias("daily_avg_order_value"),
        F.avg("daily_revenue").over(ma).alias("revenue_7day_ma"),
        F.avg("daily_orders").over(ma).alias("orders_7day_ma"),
    )


def daily_metrics_gap_filled(enriched: DataFrame) -> DataFrame:
    """Daily metrics over every calendar day between the first and last order date.

    Empty days count as zero, so the moving averages span seven calendar days.
    """
    daily = daily_totals(enriched)
    calendar = daily.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("order_date")
    )
    filled = calendar.join(daily, "order_date", "left").select(
        "order_date",
        F.coalesce("daily_orders", F.lit(0).cast("long")).alias("daily_orders"),
        F.coalesce("daily_revenue", F.lit(0.0)).alias("daily_revenue"),
        F.coalesce("daily_unique_customers", F.lit(0).cast("long")).alias("daily_unique_customers"),
    )
    ma = _by_date().rowsBetween(-6, 0)
    return filled.select(
        "order_date",
        "daily_orders",
        "daily_revenue",
        "daily_unique_customers",
        F.try_divide(F.col("daily_revenue"), F.col("daily_orders")).alias("daily_avg_order_value"),
        F.avg("daily_revenue").over(ma).alias("revenue_7day_ma"),
        F.avg("daily_orders").over(ma).alias("orders_7day_ma"),
    )


def weekly_growth(enriched: DataFrame) -> DataFrame:
    """Daily revenue, its seven-row average, the revenue seven rows back and the growth."""
    w = _by_date()
    daily = daily_totals(enriched)
    prev = F.lag("daily_revenue", 7).over(w)
    return (
        daily.select(
            "order_date",
            "daily_orders",
            "daily_revenue",
            F.avg("daily_revenue").over(w.rowsBetween(-6, 0)).alias("revenue_7day_ma"),
            prev.alias("revenue_prev_week"),
        )
        .withColumn(
            "wow_growth_pct", growth_pct("daily_revenue", "revenue_prev_week", allow_negative_base=True)
        )
        .orderBy("order_date")
    )


def revenue_growth(enriched: DataFrame) -> DataFrame:
    """Daily revenue with moving average, 1/7/28-row growth, running total and share."""
    w = _by_date()
    daily = daily_totals(enriched).select("order_date", "daily_revenue")
    lagged = daily.select(
        "order_date",
        "daily_revenue",
        F.avg("daily_revenue").over(w.rowsBetween(-6, 0)).alias("ma_7_revenue"),
        F.lag("daily_revenue", 1).over(w).alias("p1"),
        F.lag("daily_revenue", 7).over(w).alias("p7"),
        F.lag("daily_revenue", 28).over(w).alias("p28"),
        F.sum("daily_revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_revenue"),
    )
    return (
        lagged.select(
            "order_date",
            "daily_revenue",
            "ma_7_revenue",
            growth_pct("daily_revenue", "p1").alias("dod_growth_pct"),
            growth_pct("daily_revenue", "p7").alias("wow_growth_pct"),
            growth_pct("daily_revenue", "p28").alias("mom_growth_pct"),
            "cumulative_revenue",
            (
                F.col("daily_revenue") / F.max("cumulative_revenue").over(Window.partitionBy()) * F.lit(100.0)
            ).alias("pct_of_total_revenue"),
        )
        .orderBy("order_date")
    )


def run_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_metrics(enriched_orders(spark, tables_dir))


def run_daily_metrics_gap_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_metrics_gap_filled(enriched_orders(spark, tables_dir))


def run_weekly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_growth(enriched_orders(spark, tables_dir))


def run_revenue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_growth(enriched_orders(spark, tables_dir))


# Reference SQL (DuckDB) over the stored order_feed table.

DAILY_TOTALS_SQL = f"""
SELECT order_date, CAST(count(*) AS BIGINT) AS daily_orders, sum(total_amount) AS daily_revenue,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS daily_unique_customers
FROM ({ENRICHED_ORDERS_SQL}) WHERE order_date IS NOT NULL GROUP BY order_date
"""

DAILY_METRICS_SQL = f"""
SELECT order_date, daily_orders, daily_revenue, daily_unique_customers,
       daily_revenue / daily_orders AS daily_avg_order_value,
       avg(daily_revenue) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS revenue_7day_ma,
       avg(daily_orders) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS orders_7day_ma
FROM ({DAILY_TOTALS_SQL})
"""

DAILY_METRICS_GAP_FILLED_SQL = f"""
WITH daily AS ({DAILY_TOTALS_SQL}),
calendar AS (
  SELECT CAST(d AS DATE) AS order_date
  FROM (SELECT min(order_date) AS lo, max(order_date) AS hi FROM daily) b,
       generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS t(d)
),
filled AS (
  SELECT c.order_date, CAST(coalesce(daily_orders, 0) AS BIGINT) AS daily_orders,
         CAST(coalesce(daily_revenue, 0) AS DOUBLE) AS daily_revenue,
         CAST(coalesce(daily_unique_customers, 0) AS BIGINT) AS daily_unique_customers
  FROM calendar c LEFT JOIN daily d ON c.order_date = d.order_date
)
SELECT order_date, daily_orders, daily_revenue, daily_unique_customers,
       daily_revenue / NULLIF(daily_orders, 0) AS daily_avg_order_value,
       avg(daily_revenue) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS revenue_7day_ma,
       avg(daily_orders) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS orders_7day_ma
FROM filled
"""

WEEKLY_GROWTH_SQL = f"""
SELECT order_date, daily_orders, daily_revenue,
       avg(daily_revenue) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS revenue_7day_ma,
       lag(daily_revenue, 7) OVER (ORDER BY order_date) AS revenue_prev_week,
       (daily_revenue - lag(daily_revenue, 7) OVER (ORDER BY order_date))
         / NULLIF(lag(daily_revenue, 7) OVER (ORDER BY order_date), 0) * 100 AS wow_growth_pct
FROM ({DAILY_TOTALS_SQL}) ORDER BY order_date
"""

REVENUE_GROWTH_SQL = f"""
WITH l AS (
  SELECT order_date, daily_revenue,
         avg(daily_revenue) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma_7_revenue,
         lag(daily_revenue, 1) OVER (ORDER BY order_date) AS p1,
         lag(daily_revenue, 7) OVER (ORDER BY order_date) AS p7,
         lag(daily_revenue, 28) OVER (ORDER BY order_date) AS p28,
         sum(daily_revenue) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS cumulative_revenue
  FROM ({DAILY_TOTALS_SQL})
)
SELECT order_date, daily_revenue, ma_7_revenue,
       CASE WHEN p1 > 0 THEN (daily_revenue - p1) / p1 * 100 END AS dod_growth_pct,
       CASE WHEN p7 > 0 THEN (daily_revenue - p7) / p7 * 100 END AS wow_growth_pct,
       CASE WHEN p28 > 0 THEN (daily_revenue - p28) / p28 * 100 END AS mom_growth_pct,
       cumulative_revenue,
       daily_revenue / max(cumulative_revenue) OVER () * 100 AS pct_of_total_revenue
FROM l ORDER BY order_date
"""

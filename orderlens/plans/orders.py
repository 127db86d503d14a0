"""Order cleaning queries and the enriched orders every analytic starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import cleaning
from orderlens.runtime import work_path
from orderlens.sinks.writers import write_parquet
from orderlens.sources.tables import order_feed


def enriched_orders(spark: SparkSession, tables_dir: str, audit: cleaning.CleaningAudit | None = None) -> DataFrame:
    """Clean and enrich the stored order feed (the input of the marts)."""
    return cleaning.enrich_orders(cleaning.clean_orders(order_feed(spark, tables_dir), audit))


def uncleaned_enriched_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw feed row with the enrichment columns, as the SQL reports see it."""
    return cleaning.enrich_orders(order_feed(spark, tables_dir))


def run_require_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.require_keys(order_feed(spark, tables_dir))


def run_require_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.require_positive(order_feed(spark, tables_dir))


def run_dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.dedup_by_key(order_feed(spark, tables_dir))


def run_clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned order feed; row counts before and after are logged when it is first computed."""
    audit = cleaning.CleaningAudit()
    cleaned = cleaning.clean_orders(order_feed(spark, tables_dir), audit)
    audit.log_when_computed()
    return cleaned


def run_cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(order_feed(spark, tables_dir))


def run_rejected_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rows that cleaning removes as a quarantine table, and return it."""
    rejected, path = cleaning.rejected_orders(order_feed(spark, tables_dir)), work_path(spark, "rejected_orders")
    write_parquet(rejected, path)
    return spark.read.schema(rejected.schema).parquet(path)


def run_drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_incomplete_rows(order_feed(spark, tables_dir))


def run_dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.dedup_rows(order_feed(spark, tables_dir))


def run_enrich_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched_orders(spark, tables_dir)


def run_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.add_age_band(order_feed(spark, tables_dir))


def distinct_categories(df: DataFrame, column: str = "category") -> DataFrame:
    """Distinct values of a column, compared exactly, null included once."""
    return df.select(column).distinct()


def run_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_categories(order_feed(spark, tables_dir))


def run_trailing_period_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    from orderlens.plans.trends import TRAILING_AS_OF, trailing_period

    return trailing_period(enriched_orders(spark, tables_dir), as_of=TRAILING_AS_OF, period="1 year")


# Reference SQL (DuckDB) over the stored order_feed table.

FEED_COLUMNS_SQL = (
    "order_id, customer_id, product_id, product_name, category, quantity, price, "
    "order_date, customer_age, customer_gender, loaded_at"
)

VALID_ORDERS_SQL = """
SELECT * FROM order_feed
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
  AND quantity > 0 AND price > 0 AND NOT isnan(price)
"""

VERSION_ORDER_SQL = """
loaded_at DESC NULLS LAST, order_date DESC NULLS LAST,
customer_id ASC NULLS LAST, product_id ASC NULLS LAST, product_name ASC NULLS LAST,
category ASC NULLS LAST, quantity ASC NULLS LAST, price ASC NULLS LAST,
customer_age ASC NULLS LAST, customer_gender ASC NULLS LAST
"""

LATEST_VERSION_SQL = f"""
SELECT {FEED_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {VERSION_ORDER_SQL}) AS version_rank
  FROM order_feed
) WHERE version_rank = 1
"""

CLEAN_ORDERS_SQL = f"""
SELECT {FEED_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {VERSION_ORDER_SQL}) AS version_rank
  FROM ({VALID_ORDERS_SQL})
) WHERE version_rank = 1
"""

REJECTED_ORDERS_SQL = f"""
SELECT {FEED_COLUMNS_SQL}, CASE
    WHEN order_id IS NULL OR customer_id IS NULL OR product_id IS NULL THEN 'missing_key'
    WHEN (quantity > 0 AND price > 0 AND NOT isnan(price)) IS NOT TRUE THEN 'invalid_amount'
    ELSE 'superseded' END AS reject_reason
FROM (SELECT {FEED_COLUMNS_SQL} FROM order_feed EXCEPT ALL {CLEAN_ORDERS_SQL})
"""

AGE_BAND_SQL_EXPR = "CASE WHEN customer_age < 25 THEN 'Young' WHEN customer_age < 35 THEN 'Adult' ELSE 'Senior' END"

ENRICHMENT_SQL_EXPRS = f"""
CAST(quantity AS DOUBLE) * price AS total_amount,
CAST(year(order_date) AS INTEGER) AS order_year,
CAST(month(order_date) AS INTEGER) AS order_month,
CAST(day(order_date) AS INTEGER) AS order_day,
{AGE_BAND_SQL_EXPR} AS customer_age_group
"""

ENRICHED_ORDERS_SQL = f"SELECT {FEED_COLUMNS_SQL}, {ENRICHMENT_SQL_EXPRS} FROM ({CLEAN_ORDERS_SQL})"

UNCLEANED_ENRICHED_ORDERS_SQL = f"SELECT {FEED_COLUMNS_SQL}, {ENRICHMENT_SQL_EXPRS} FROM order_feed"

REQUIRE_KEYS_SQL = """
SELECT * FROM order_feed
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
"""

REQUIRE_POSITIVE_SQL = "SELECT * FROM order_feed WHERE quantity > 0 AND price > 0 AND NOT isnan(price)"

CLEANING_AUDIT_SQL = f"""
SELECT CAST(b.n AS BIGINT) AS rows_before, CAST(a.n AS BIGINT) AS rows_after,
       CAST(b.n - a.n AS BIGINT) AS rows_removed
FROM (SELECT count(*) AS n FROM order_feed) b, (SELECT count(*) AS n FROM ({CLEAN_ORDERS_SQL})) a
"""

DROP_INCOMPLETE_ROWS_SQL = """
SELECT * FROM order_feed
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
  AND product_name IS NOT NULL AND category IS NOT NULL AND quantity IS NOT NULL
  AND price IS NOT NULL AND NOT isnan(price) AND order_date IS NOT NULL
  AND customer_age IS NOT NULL AND customer_gender IS NOT NULL AND loaded_at IS NOT NULL
"""

DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM order_feed"

AGE_BAND_SQL = f"SELECT *, {AGE_BAND_SQL_EXPR} AS customer_age_group FROM order_feed"

DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM order_feed"

TRAILING_YEAR_SQL = f"""
SELECT * FROM ({ENRICHED_ORDERS_SQL})
WHERE order_date >= DATE '2024-12-31' - INTERVAL 1 YEAR
"""

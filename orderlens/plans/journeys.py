"""Stored profiles of what each customer buys, and questions answered from them alone.

A profile has one row per customer: a map from each product to the revenue it
brought, and the products in the order in which the customer first bought
them. Both are bounded by the catalog, also for the largest account. Questions
about one customer stay within its row, so they need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.orders import ENRICHED_ORDERS_SQL, enriched_orders
from orderlens.runtime import work_path
from orderlens.sinks.writers import write_parquet


def product_profiles(enriched: DataFrame) -> DataFrame:
    """Per customer_id ``product_revenues`` (map) and ``product_sequence`` (array).

    The sequence follows the earliest order_date of each product, then its id.
    Products without any order_date are in the map only.
    """
    bought = enriched.groupBy("customer_id", "product_id").agg(
        F.sum("total_amount").alias("revenue"), F.min("order_date").alias("first_date")
    )
    dated = F.when(F.col("first_date").isNotNull(), F.struct("first_date", "product_id"))
    return bought.groupBy("customer_id").agg(
        F.map_from_entries(F.collect_list(F.struct("product_id", "revenue"))).alias("product_revenues"),
        F.transform(F.sort_array(F.collect_list(dated)), lambda one: one["product_id"]).alias("product_sequence"),
    )


def greatest_entry(amounts: Column) -> Column:
    """The (key, value) entry of a map with the greatest value, ties to the smallest key; null for an empty or null map."""
    entries = F.map_entries(amounts)
    better = lambda a, b: (a["value"] > b["value"]) | ((a["value"] == b["value"]) & (a["key"] < b["key"]))
    return F.reduce(entries, F.try_element_at(entries, F.lit(1)), lambda best, one: F.when(better(one, best), one).otherwise(best))


def product_journeys(profiles: DataFrame) -> DataFrame:
    """First, newest and most valuable product of every customer, and the favourite's share of its revenue.

    A null map or array counts as an empty one: no products, and null answers.
    """
    favourite = greatest_entry(F.col("product_revenues"))
    revenue = F.reduce(F.map_values("product_revenues"), F.lit(0.0), lambda total, one: total + one)
    return profiles.select(
        "customer_id",
        F.coalesce(F.cardinality(F.map_keys("product_revenues")), F.lit(0)).cast("long").alias("products"),
        F.try_element_at("product_sequence", F.lit(1)).alias("first_product_id"),
        F.try_element_at("product_sequence", F.lit(-1)).alias("newest_product_id"),
        favourite["key"].alias("top_product_id"),
        F.try_divide(favourite["value"], revenue).alias("top_product_share"),
    )


def customers_won_by_product(profiles: DataFrame) -> DataFrame:
    """Per product: its buyers, the customers whose first product it was, and what these spent on anything.

    Unnests the stored maps with a lateral join. A product that won no
    customer has none and a revenue of zero. The first product and the spend
    are taken from a profile before it is unnested, so that no product's row
    carries the whole profile with it.
    """
    everything = F.reduce(F.map_values("product_revenues"), F.lit(0.0), lambda total, one: total + one)
    buyers = profiles.select("product_revenues", F.try_element_at("product_sequence", F.lit(1)).alias("first_product_id"), everything.alias("spent"))
    unnested = buyers.lateralJoin(
        profiles.sparkSession.tvf.explode(F.col("product_revenues").outer()).toDF("product_id", "revenue")
    )
    won = F.col("product_id") == F.col("first_product_id")
    return unnested.groupBy("product_id").agg(
        F.count("*").alias("buyers"),
        F.count_if(won).alias("customers_won"),
        F.sum(F.when(won, F.col("spent")).otherwise(0.0)).alias("revenue_of_won_customers"),
    )


def stored_profiles(enriched: DataFrame, path: str) -> DataFrame:
    """Write the profiles as a table and read it again."""
    profiles = product_profiles(enriched)
    write_parquet(profiles, path)
    return enriched.sparkSession.read.schema(profiles.schema).parquet(path)


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_profiles(enriched_orders(spark, tables_dir), work_path(spark, "product_profiles"))


def run_customer_product_journey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_journeys(_profiles(spark, tables_dir))


def run_customers_won_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers_won_by_product(_profiles(spark, tables_dir))


_BOUGHT_SQL = f"""
bought AS (
  SELECT customer_id, product_id, sum(total_amount) AS revenue, min(order_date) AS first_date
  FROM ({ENRICHED_ORDERS_SQL}) GROUP BY customer_id, product_id
),
firsts AS (
  SELECT customer_id, first(product_id ORDER BY first_date, product_id) AS first_product_id,
         last(product_id ORDER BY first_date, product_id) AS newest_product_id
  FROM bought WHERE first_date IS NOT NULL GROUP BY customer_id
)"""

CUSTOMER_PRODUCT_JOURNEY_SQL = f"""
WITH {_BOUGHT_SQL}
SELECT customer_id, CAST(count(*) AS BIGINT) AS products, any_value(first_product_id) AS first_product_id,
       any_value(newest_product_id) AS newest_product_id,
       first(product_id ORDER BY revenue DESC, product_id) AS top_product_id, max(revenue) / sum(revenue) AS top_product_share
FROM bought LEFT JOIN firsts USING (customer_id) GROUP BY customer_id
"""

CUSTOMERS_WON_BY_PRODUCT_SQL = f"""
WITH {_BOUGHT_SQL},
spent AS (SELECT customer_id, sum(revenue) AS spent FROM bought GROUP BY customer_id)
SELECT product_id, CAST(count(*) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (product_id = first_product_id) AS BIGINT) AS customers_won,
       coalesce(sum(spent) FILTER (product_id = first_product_id), 0.0) AS revenue_of_won_customers
FROM bought JOIN spent USING (customer_id) LEFT JOIN firsts USING (customer_id) GROUP BY product_id
"""

"""Products that the same customers buy.

Only products with enough buyers of their own can be part of a frequent pair,
so all others leave the baskets before pairs are made. A large account's
basket is cut into parts, and each pair of parts is one row of work: no task
makes all pairs of a very long basket, and counting starts in each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.orders import ENRICHED_ORDERS_SQL, enriched_orders
from orderlens.runtime import cut_lineage

MIN_SUPPORT_PERCENT = 1
#: Products of a basket in one part: two parts give at most this squared pairs.
PART = 128


def _frequent(buyers: Column, customers: int, min_support: float) -> Column:
    return buyers * 100 >= F.lit(customers) * min_support


def basket_pairs(baskets: DataFrame, part: int = PART) -> DataFrame:
    """Rows (a, b), a < b, for every two products of each basket (customer_id, product_id), all distinct."""
    whole = baskets.groupBy("customer_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    starts = F.sequence(F.lit(1), F.size("products"), F.lit(part))
    firsts = whole.select("customer_id", "products", F.explode(starts).alias("i"))
    parts = firsts.select(
        F.slice("products", F.col("i"), F.lit(part)).alias("these"),
        F.explode(F.sequence(F.col("i"), F.size("products"), F.lit(part))).alias("j"),
        F.col("i"),
        "products",
        "customer_id",
    )
    work = parts.select("customer_id", "i", "j", "these", F.slice("products", F.col("j"), F.lit(part)).alias("those"))
    dealt = work.repartition("customer_id", "i", "j")
    return dealt.select(F.explode("these").alias("a"), "those").select("a", F.explode("those").alias("b")).filter("a < b")


def also_bought(enriched: DataFrame, min_support: float = MIN_SUPPORT_PERCENT) -> DataFrame:
    """Ordered pairs of products that at least ``min_support`` percent of all customers bought both of.

    ``confidence`` is the share of the product's buyers who bought the other
    one too, ``lift`` compares it with the other's share among all customers.
    A customer counts once per product, however often it ordered it.
    """
    bought = cut_lineage(enriched.select("customer_id", "product_id").distinct())
    customers = bought.agg(F.count_distinct("customer_id")).first()[0]
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers")).filter(_frequent(F.col("buyers"), customers, min_support))
    buyers = cut_lineage(buyers)
    pairs = basket_pairs(bought.join(buyers, "product_id", "left_semi")).groupBy("a", "b").agg(F.count("*").alias("shared_buyers"))
    pairs = pairs.filter(_frequent(F.col("shared_buyers"), customers, min_support))
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"), "shared_buyers")
    found = both.select(F.col("pair.a").alias("product_id"), F.col("pair.b").alias("also_bought_id"), "shared_buyers")
    found = found.join(buyers, "product_id").join(buyers.toDF("also_bought_id", "other_buyers"), "also_bought_id")
    confidence = F.col("shared_buyers") / F.col("buyers")
    return found.select(
        "product_id",
        "also_bought_id",
        "shared_buyers",
        confidence.alias("confidence"),
        (confidence / (F.col("other_buyers") / F.lit(customers))).alias("lift"),
    )


def run_also_bought_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return also_bought(enriched_orders(spark, tables_dir))


ALSO_BOUGHT_SQL = f"""
WITH bought AS (SELECT DISTINCT customer_id, product_id FROM ({ENRICHED_ORDERS_SQL})),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
customers AS (SELECT count(DISTINCT customer_id) AS n FROM bought)
SELECT a.product_id, b.product_id AS also_bought_id, CAST(count(*) AS BIGINT) AS shared_buyers,
       count(*) / any_value(p.n) AS confidence, count(*) / any_value(p.n) / (any_value(q.n) / any_value(c.n)) AS lift
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
JOIN buyers p ON p.product_id = a.product_id JOIN buyers q ON q.product_id = b.product_id, customers c
GROUP BY a.product_id, b.product_id HAVING count(*) * 100 >= any_value(c.n)
"""

"""Keeps stored orders and marts up to date with newly loaded feed rows.

Counts of distinct buyers, latest dates and ranks can't be corrected by
subtraction. So a load first finds the orders that it changes; then each mart
keeps its rows for all groups without such an order, and computes the others
anew from the stored orders. Ranks and moving averages follow from the new
totals.

Nothing is changed in place before its replacement is stored whole, under
the name of the load. A load that was stopped and runs again goes on from what
it had stored. One that has finished may be repeated, and changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.cleaning import clean_orders, version_preference
from orderlens.plans.customers import CUSTOMER_GROUP, customer_metrics
from orderlens.plans.orders import CLEAN_ORDERS_SQL
from orderlens.plans.products import PRODUCT_GROUP, product_totals, rank_in_category
from orderlens.plans.trends import daily_totals, with_moving_averages
from orderlens.runtime import path_exists, remove_folder, work_path
from orderlens.schema import ORDER_FEED_COLUMNS
from orderlens.sinks.writers import write_parquet
from orderlens.sources.tables import order_feed
from orderlens.streaming.orders import current_orders, merge_folder, merge_orders, stored_near

SINCE = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)


class Mart(NamedTuple):
    """Totals per group of orders, and what is derived from the totals of all groups."""

    group: Sequence[str]
    totals: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame] = lambda totals: totals


MARTS = {
    "customer_metrics": Mart(CUSTOMER_GROUP, customer_metrics),
    "product_metrics": Mart(PRODUCT_GROUP, product_totals, rank_in_category),
    "daily_metrics": Mart(["order_date"], daily_totals, with_moving_averages),
}


def known_orders(batch: DataFrame, root: str) -> DataFrame:
    """The order_id of each order of the batch that is already stored."""
    arrived = clean_orders(batch)
    return stored_near(arrived, root).select("order_id").join(arrived.select("order_id"), "order_id")


def changed_orders(batch: DataFrame, known: DataFrame, root: str) -> DataFrame:
    """Orders that the batch adds or changes: ``order_id``, and the row ``before`` (null if new) and ``after``.

    ``known`` holds the result of :func:`known_orders`, stored: so Spark sees
    its size, and if it is small, looks up the old rows without a shuffle of all stored orders.
    """
    arrived, row = clean_orders(batch), F.struct(*ORDER_FEED_COLUMNS)
    stored = stored_near(arrived, root).join(known, "order_id", "left_semi")
    new = arrived.select("order_id", row.alias("after"), version_preference().alias("new"))
    old = stored.select("order_id", row.alias("before"), version_preference().alias("old"))
    preferred = F.col("before").isNull() | (F.col("new") < F.col("old"))
    return new.join(old, "order_id", "left").filter(preferred).select("order_id", "after", "before")


def _same_group(a: DataFrame, b: DataFrame, group: Sequence[str]) -> Column:
    return reduce(Column.__and__, [a[c].eqNullSafe(b[c]) for c in group])


def refreshed(mart: Mart, stored: DataFrame | None, changes: DataFrame, orders: DataFrame) -> DataFrame:
    """The mart after the changes, from its stored rows and the current orders."""
    if stored is None:
        return mart.finish(mart.totals(orders))
    touched = [changes.filter(F.col(side).isNotNull()).select(*(F.col(side)[c].alias(c) for c in mart.group)) for side in ("before", "after")]
    groups = touched[0].union(touched[1]).distinct()
    again = mart.totals(orders.join(groups, _same_group(orders, groups, mart.group), "left_semi"))
    others = stored.join(groups, _same_group(stored, groups, mart.group), "left_anti")
    return mart.finish(others.select(*again.columns).unionByName(again))


def restated_days(changes: DataFrame, before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Orders and revenue, before and after, of each day on which an order is new, moved, or changed in quantity or price."""
    value = lambda side: F.struct(*(F.col(side)[c] for c in ("order_date", "quantity", "price")))
    moved = changes.filter(F.col("before").isNull() | ~value("before").eqNullSafe(value("after")))
    days = moved.select(F.explode(F.array("before.order_date", "after.order_date")).alias("order_date")).filter("order_date IS NOT NULL").distinct()
    before = after.limit(0) if before is None else before
    for side, mart in (("before", before), ("after", after)):
        totals = mart.select("order_date", F.col("daily_orders").alias(f"orders_{side}"), F.col("daily_revenue").alias(f"revenue_{side}"))
        days = days.join(totals, "order_date", "left")
    return days.fillna(0)


def load_orders(batch: DataFrame, load: str, root: str) -> DataFrame:
    """Take feed rows into ``<root>/orders`` and the marts beside it; returns the restated days.

    ``load`` names the batch. Loads of one root run one after another, and a
    load that was stopped is run again before the next.
    """
    spark, repeats = batch.sparkSession, 0
    while path_exists(spark, f"{root}/restated/{load}-{repeats}/finished"):
        repeats += 1
    name = f"{load}-{repeats}"
    work, report, new = f"{root}/loads/{name}", f"{root}/restated/{name}/days", not path_exists(spark, f"{root}/loads/{name}")

    def stored_once(path: str, rows: Callable[[], DataFrame]) -> DataFrame:
        if not path_exists(spark, f"{path}/_SUCCESS"):
            write_parquet(rows(), path)
        return spark.read.parquet(path)

    known = stored_once(f"{work}/known", lambda: known_orders(batch, root))
    changes = stored_once(f"{work}/changes", lambda: changed_orders(batch, known, root))
    replaced = stored_once(f"{work}/replaced", lambda: changes.filter("before IS NOT NULL").select("order_id"))
    merge_orders(changes.select("after.*"), name, root, replaced)
    orders, marts = current_orders(spark, root), {}
    old = {m: spark.read.parquet(f"{root}/{m}") if path_exists(spark, f"{root}/{m}/_SUCCESS") else None for m in MARTS}
    for m, mart in MARTS.items():
        marts[m] = stored_once(f"{work}/{m}", lambda: refreshed(mart, old[m], changes, orders))
    stored_once(report, lambda: restated_days(changes, old["daily_metrics"], marts["daily_metrics"]))
    for m, rows in marts.items():
        write_parquet(rows, f"{root}/{m}")
    spark.range(0).write.mode("overwrite").parquet(f"{root}/restated/{name}/finished")
    if new:
        for made in (work, merge_folder(root, name)):
            remove_folder(spark, made)
    return spark.read.parquet(report)


def run_incremental_mart_load(spark: SparkSession, tables_dir: str, since: dt.datetime = SINCE) -> DataFrame:
    """Store the state of the feed before ``since``, load the rows after it, and return the restated days."""
    root, feed = work_path(spark, "incremental_marts"), order_feed(spark, tables_dir)
    load_orders(feed.filter(F.col("loaded_at") < F.lit(since)), "first", root)
    days = load_orders(feed.filter(F.col("loaded_at") >= F.lit(since)), "new", root)
    return days.select("order_date", "orders_before", "revenue_before", "orders_after", "revenue_after")


_BEFORE_SQL = CLEAN_ORDERS_SQL.replace("WHERE order_id", "WHERE loaded_at < TIMESTAMPTZ '2024-12-01 00:00:00+00' AND order_id", 1)

RESTATED_DAYS_SQL = f"""
WITH a AS ({_BEFORE_SQL}), b AS ({CLEAN_ORDERS_SQL}),
changed AS (
  SELECT a.order_date AS old_date, b.order_date AS new_date FROM b LEFT JOIN a USING (order_id)
  WHERE a.order_id IS NULL OR a.order_date IS DISTINCT FROM b.order_date OR a.quantity <> b.quantity OR a.price <> b.price
),
days AS (SELECT old_date AS order_date FROM changed UNION SELECT new_date FROM changed),
old AS (SELECT order_date, count(*) AS n, sum(quantity * price) AS revenue FROM a GROUP BY order_date),
new AS (SELECT order_date, count(*) AS n, sum(quantity * price) AS revenue FROM b GROUP BY order_date)
SELECT order_date, CAST(coalesce(old.n, 0) AS BIGINT) AS orders_before, coalesce(old.revenue, 0.0) AS revenue_before,
       CAST(coalesce(new.n, 0) AS BIGINT) AS orders_after, coalesce(new.revenue, 0.0) AS revenue_after
FROM days LEFT JOIN old USING (order_date) LEFT JOIN new USING (order_date) WHERE order_date IS NOT NULL
"""

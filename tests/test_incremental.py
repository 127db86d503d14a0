"""Incremental loads against marts made from the whole feed."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from orderlens.jobs import incremental
from orderlens.operators.cleaning import clean_orders, enrich_orders
from orderlens.plans import customers, products, trends
from orderlens.schema import ORDER_FEED_SCHEMA
from orderlens.sources.tables import order_feed
from orderlens.streaming.orders import current_orders
from tests.compare import assert_matches, assert_same_rows, duck, rows_of_spark
from tests.conftest import data_root

WHOLE = {
    "customer_metrics": customers.customer_metrics,
    "product_metrics": products.product_metrics,
    "daily_metrics": trends.daily_metrics,
}


def assert_up_to_date(spark, root, feed):
    """The stored orders and marts equal those of all rows loaded so far."""
    enriched = enrich_orders(clean_orders(feed))
    assert_same_rows(rows_of_spark(current_orders(spark, root)), rows_of_spark(enriched))
    for name, build in WHOLE.items():
        want = build(enriched)
        stored = spark.read.parquet(f"{root}/{name}")
        assert stored.dtypes == want.dtypes
        assert_same_rows(rows_of_spark(stored), rows_of_spark(want))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restated_days(spark, folder):
    tables = os.path.join(data_root(), folder)
    assert_matches(incremental.run_incremental_mart_load(spark, tables), duck(tables), incremental.RESTATED_DAYS_SQL)


def test_loads_stops_and_repeats(spark, tmp_path, monkeypatch):
    """Three loads, of which the second stops at each step and goes on, and the third is repeated."""
    feed = order_feed(spark, os.path.join(data_root(), "odd")).filter("crc32(order_id) % 8 = 0 OR order_id IS NULL").cache()
    cuts = [F.col("loaded_at") < "2024-10-01", F.col("loaded_at").between("2024-10-01", "2024-11-30"), F.col("loaded_at") > "2024-11-30"]
    root = str(tmp_path / "marts")
    incremental.load_orders(feed.filter(cuts[0]), "a", root)
    assert_up_to_date(spark, root, feed.filter(cuts[0]))

    def stop(*_):
        raise RuntimeError("stopped")

    for step in ("changed_orders", "merge_orders", "refreshed", "restated_days"):
        with monkeypatch.context() as broken:
            broken.setattr(incremental, step, stop)
            with pytest.raises(RuntimeError, match="stopped"):
                incremental.load_orders(feed.filter(cuts[1]), "b", root)
    assert incremental.load_orders(feed.filter(cuts[1]), "b", root).count() > 0
    assert_up_to_date(spark, root, feed.filter(cuts[0] | cuts[1]))

    incremental.load_orders(feed.filter(cuts[2]), "c", root)
    assert_up_to_date(spark, root, feed.filter(cuts[0] | cuts[1] | cuts[2]))
    assert incremental.load_orders(feed.filter(cuts[2]), "c", root).count() == 0
    assert_up_to_date(spark, root, feed.filter(cuts[0] | cuts[1] | cuts[2]))


def test_late_corrected_and_new_orders_without_shuffling_the_stored(spark, tmp_path):
    """Made-up orders: an older version that comes late, a correction, an equal row and a new order."""
    day = lambda n: dt.datetime(2024, 5, n)
    order = lambda key, price, loaded: (key, "c1", "p1", "Ball", "Toys", 1, price, dt.date(2024, 5, 1), 30, None, day(loaded))
    first = [order("A1", 5.0, 3), order("A2", 6.0, 3), order("A3", 7.0, 3)]
    second = [order("A1", 1.0, 2), order("A2", 2.0, 4), order("A3", 7.0, 3), order("A4", 4.0, 4)]
    before, batch = (spark.createDataFrame(rows, ORDER_FEED_SCHEMA) for rows in (first, second))
    root, known = str(tmp_path / "marts"), str(tmp_path / "known")
    incremental.load_orders(before, "a", root)

    incremental.known_orders(batch, root).write.parquet(known)
    changes = incremental.changed_orders(batch, spark.read.parquet(known), root)
    assert "BroadcastHashJoin [order_id" in changes._jdf.queryExecution().executedPlan().toString()
    assert {(r.order_id, r.before and r.before.price, r.after.price) for r in changes.collect()} == {("A2", 6.0, 2.0), ("A4", None, 4.0)}

    days = incremental.load_orders(batch, "b", root).collect()
    assert [(r.orders_before, r.revenue_before, r.orders_after, r.revenue_after) for r in days] == [(3, 18.0, 4, 18.0)]
    assert_up_to_date(spark, root, before.union(batch))

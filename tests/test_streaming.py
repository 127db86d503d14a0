"""Streams give the batch result whatever the batch split, and survive a restart."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from orderlens.plans import orders as order_plans
from orderlens.plans import products
from orderlens.schema import ORDER_FEED_SCHEMA
from orderlens.streaming import orders as streams
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_root


def _split(table_file: str, sort_col: str, out_dir: str, parts: int) -> list[str]:
    t = pq.read_table(table_file)
    t = t.take(pc.sort_indices(t, sort_keys=[(sort_col, "ascending")]))
    size = (t.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        p = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * size, size), p)
        paths.append(p)
    return paths


def _stage(paths, landing, upto):
    os.makedirs(landing, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(landing, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def test_order_stream_restart_and_category_totals(spark, tmp_path):
    tables = os.path.join(data_root(), "odd")
    paths = _split(os.path.join(tables, "order_feed.parquet"), "loaded_at", str(tmp_path), 4)
    landing, root, cp = (str(tmp_path / name) for name in ("landing", "tables", "cp"))
    for upto in (2, 4):
        _stage(paths, landing, upto)
        streams.stream_orders(streams.order_feed_stream(spark, landing, max_files_per_trigger=1), root, cp).awaitTermination()

    stored = spark.read.parquet(f"{root}/orders")
    assert stored.count() == stored.select("order_id").distinct().count()
    want = order_plans.run_enrich_orders(spark, tables)
    assert_same_rows(rows_of_spark(streams.current_orders(spark, root)), rows_of_spark(want))
    assert_same_rows(
        rows_of_spark(streams.category_totals(spark, root)),
        rows_of_spark(products.run_category_performance(spark, tables)),
        rel=1e-9,
    )


def _order(order_id, price, day, category="Toys"):
    loaded = dt.datetime(2024, 1, day)
    return (order_id, "c1", "p1", "Ball", category, 1, price, dt.date(2024, 1, 1), 30, "F", loaded)


def test_merges_replace_versions_and_can_be_repeated(spark, tmp_path):
    root = str(tmp_path / "tables")
    first = [_order("A0000001", 5.0, 1), _order("B0000001", float("inf"), 1, ""), _order("", 2.0, 1)]
    second = [_order("A0000001", 7.0, 3, "Games"), _order("A0000001", 6.0, 2), _order("A0000002", 1.0, 3), _order(None, 1.0, 3)]
    for batch_id, rows in [(0, first), (1, second), (1, second), (2, [])]:
        streams.merge_orders(spark.createDataFrame(rows, ORDER_FEED_SCHEMA), batch_id, root)
    found = {r.order_id: (r.price, r.category) for r in streams.current_orders(spark, root).collect()}
    assert found == {"A0000001": (7.0, "Games"), "A0000002": (1.0, "Toys"), "B0000001": (float("inf"), ""), "": (2.0, "Toys")}
    assert [tuple(r) for r in streams.category_totals(spark, root).collect()] == [("", 1, float("inf")), ("Games", 1, 7.0), ("Toys", 2, 3.0)]


def test_stream_source_path_for_single_file(spark, sf001):
    path = os.path.join(sf001, "order_feed.parquet")
    assert streams.stream_source_path(spark, path).endswith("order_feed.parque[t]")
    assert streams.stream_source_path(spark, sf001) == sf001

"""Late corrections in the order stream: the same result for any batches and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from orderlens.schema import ORDER_FEED_SCHEMA
from orderlens.streaming.order_sessions import ORDER_SESSIONS_BY_DAY_SQL, orders_by_day, replay, stream_order_sessions
from orderlens.streaming.orders import order_feed_stream
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_root
from tests.test_streaming import _split, _stage


@pytest.mark.parametrize("folder, parts, stops", [("sf0.01", 1, [1]), ("odd", 5, [2, 3, 5])])
def test_any_batches_and_restarts_give_the_days_of_the_whole_feed(spark, tmp_path, folder, parts, stops):
    tables = os.path.join(data_root(), folder)
    paths = _split(os.path.join(tables, "order_feed.parquet"), "loaded_at", str(tmp_path), parts)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "sessions")
    for upto in stops:
        _stage(paths, landing, upto)
        stream_order_sessions(order_feed_stream(spark, landing, max_files_per_trigger=1), root).awaitTermination()
    assert_same_rows(rows_of_spark(orders_by_day(spark, root)), rows_of_duck(duck(tables), ORDER_SESSIONS_BY_DAY_SQL))
    # The state holds the orders of the last 30 days only.
    still_open = spark.read.format("statestore").load(f"{root}/checkpoint").count()
    assert 0 < still_open < spark.read.parquet(f"{root}/closed").count()


def test_gaps_of_the_delay_and_just_over_it(spark, tmp_path):
    """Made-up orders of which a second version comes after 30 days, a microsecond later, or with the same load time."""
    start, days = dt.datetime(2024, 1, 1), dt.timedelta(days=30)
    later = days + dt.timedelta(microseconds=1)

    def row(order, loaded, price, day, quantity=1):
        return (order, "c", "p", "Ball", "Toys", quantity, price, day and dt.date(2024, 1, day), 30, "F", start + loaded)

    batches = [
        [row("joined", 0 * days, 1.0, 1), row("again", 0 * days, 2.0, 2), row("spoilt", 0 * days, 4.0, 3), row(None, 0 * days, 9.0, 3)],
        [row("same", days, 8.0, 4), row("spoilt", days, 1.0, 3, quantity=0)],
        [row("joined", days, 16.0, 1), row("same", days, 7.0, 4), row("again", later, 32.0, 2), row("undated", later, 1.0, None)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, ORDER_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream_order_sessions(order_feed_stream(spark, str(tmp_path / "in")), str(tmp_path / "out")).awaitTermination()
    found = {r.order_date.day: (r.orders, r.revenue) for r in orders_by_day(spark, str(tmp_path / "out")).collect()}
    assert found == {1: (1, 16.0), 2: (2, 34.0), 3: (1, 4.0), 4: (1, 7.0)}


def test_a_stored_feed_is_replayed_in_load_order_and_the_state_stays_small(spark, tmp_path):
    """Made-up orders, one a day with a correction on the next, in files that each hold all times."""
    start = dt.datetime(2023, 1, 1)
    row = lambda day, price: (f"o{day}", "c", "p", "Ball", "Toys", 1, price, dt.date(2024, 1, 1 + day % 7), 30, "F")
    rows = [(*row(day, 1.0 + late), start + dt.timedelta(days=day + late)) for day in range(700) for late in (0, 1)]
    spark.createDataFrame(rows, ORDER_FEED_SCHEMA).repartition(3).write.parquet(str(tmp_path / "feed"))
    query = stream_order_sessions(replay(spark.read.parquet(str(tmp_path / "feed")), str(tmp_path / "replay"), batch_rows=200), str(tmp_path / "out"))
    query.awaitTermination()
    assert {r.order_date.day: (r.orders, r.revenue) for r in orders_by_day(spark, str(tmp_path / "out")).collect()} == dict.fromkeys(range(1, 8), (100, 200.0))
    assert max(p.stateOperators[0].numRowsTotal for p in query.recentProgress) < 350

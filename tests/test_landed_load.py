"""The load of all landed sources against a plain choice among the decoded records."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from orderlens.jobs.landed import PLACE, landed_orders, landed_records, load_landed_orders
from orderlens.schema import ORDER_FIELD_NAMES
from orderlens.sources.tables import api_responses, feed_lines
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_record_is_loaded_superseded_or_quarantined(spark, tmp_path, folder):
    tables, root = os.path.join(data_root(), folder), str(tmp_path / "landed")
    orders, read = load_landed_orders(feed_lines(spark, tables), api_responses(spark, tables), root)
    records = landed_records(feed_lines(spark, tables), api_responses(spark, tables)).collect()
    best = {}
    lowest = dt.datetime(1, 1, 1)
    for r in records:
        if r.reason is None:
            place = (r.source == "api", r.requested_at or lowest, r.request_id or 0, r.record_no or 0, r.source_file or "", r.line_no or 0)
            best[r.order_id] = max(best.get(r.order_id, (place, r)), (place, r), key=lambda x: x[0])
    expected = [tuple(r[c] for c in [*ORDER_FIELD_NAMES, "source"]) for _, r in best.values()]
    assert_same_rows(rows_of_spark(orders), expected)
    assert sum(read.values()) == len(records) and set(read) == {"csv", "jsonl", "api"}
    bad = spark.read.parquet(f"{root}/quarantine")
    assert bad.count() == sum(r.reason is not None for r in records)
    assert set(PLACE) < set(bad.columns) and {r[0] for r in bad.select("reason").distinct().collect()} <= {"unreadable", "missing_key", "invalid_amount"}
    again, _ = load_landed_orders(feed_lines(spark, tables), api_responses(spark, tables), root)
    assert_same_rows(rows_of_spark(again), expected)


def test_precedence_and_reasons(spark):
    """Made-up records of one order from all sources."""
    order = '"customer_id": "c", "product_id": "p", "price": 2.0'
    lines = [
        ("a.jsonl", 1, f'{{"order_id": "1", "quantity": 1, {order}}}'),
        ("b.csv", 2, "1,c,p,Ball,Toys,2,2.0,2024-01-01,,"),
        ("b.csv", 3, "2,c,p,Ball,Toys,3,2.0,2024-01-01,,"),
        ("b.csv", 4, "3,c,,Ball,Toys,3,2.0,2024-01-01,,"),
        ("c.jsonl", 1, '{"order_id": "4"'),
        ("c.jsonl", 2, f'{{"order_id": "5", "quantity": 0, {order}}}'),
    ]
    body = f'[{{"order_id": "2", "quantity": 7, {order}}}, {{"order_id": "2", "quantity": 8, {order}}}]'
    responses = [(1, "json", dt.datetime(2024, 1, 1), 200, body), (2, "json", dt.datetime(2023, 1, 1), 200, body.replace("8", "9"))]
    records = landed_records(
        spark.createDataFrame(lines, "source_file string, line_no int, line string"),
        spark.createDataFrame(responses, "request_id long, response_format string, requested_at timestamp, http_status int, body string"),
    )
    assert {(r.order_id, r.quantity, r.source) for r in landed_orders(records).collect()} == {("1", 2, "csv"), ("2", 8, "api")}
    reasons = {(r.source_file, r.line_no): r.reason for r in records.filter("reason IS NOT NULL").collect()}
    assert reasons == {("b.csv", 4): "missing_key", ("c.jsonl", 1): "unreadable", ("c.jsonl", 2): "invalid_amount"}

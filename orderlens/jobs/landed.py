"""Loads all landed order sources into one table, and quarantines what can't be loaded.

Every record of CSV files, JSON-lines files and API responses is decoded
once and stored with its source, its place there and the reason that keeps it
out, if any. The table of orders and the quarantine are both taken from there.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.cleaning import invalid_reason
from orderlens.runtime import work_path
from orderlens.schema import ORDER_FIELD_NAMES
from orderlens.sinks.writers import write_parquet
from orderlens.sources.files import csv_order_lines, json_order_lines
from orderlens.sources.payloads import api_order_records
from orderlens.sources.tables import api_responses, feed_lines

log = logging.getLogger(__name__)

PLACE = ["source", "source_file", "line_no", "requested_at", "request_id", "record_no"]


def landed_records(lines: DataFrame, responses: DataFrame) -> DataFrame:
    """Every record with ``source`` (csv, jsonl or api), its place, the order fields, ``bad_record`` and ``reason``.

    ``reason`` is null for a record that can be loaded, else unreadable,
    missing_key or invalid_amount.
    """
    api = api_order_records(responses).join(responses.select("request_id", "requested_at"), "request_id")
    every = csv_order_lines(lines).withColumn("source", F.lit("csv"))
    every = every.unionByName(json_order_lines(lines).withColumn("source", F.lit("jsonl")), allowMissingColumns=True)
    every = every.unionByName(api.withColumn("source", F.lit("api")), allowMissingColumns=True)
    reason = F.when(F.col("bad_record").isNotNull(), "unreadable").otherwise(invalid_reason())
    return every.select(*PLACE, *ORDER_FIELD_NAMES, "bad_record", reason.alias("reason"))


def _precedence() -> Column:
    """Greatest for the record that wins: API records before files, then the latest place."""
    return F.struct(F.col("source") == "api", "requested_at", "request_id", "record_no", "source_file", "line_no")


def landed_orders(records: DataFrame) -> DataFrame:
    """One row per order_id of the loadable records, from the record that takes precedence."""
    row = F.struct(*(c for c in ORDER_FIELD_NAMES if c != "order_id"), "source")
    best = records.filter(F.col("reason").isNull()).groupBy("order_id").agg(F.max_by(row, _precedence()).alias("row"))
    return best.select("order_id", "row.*")


def load_landed_orders(lines: DataFrame, responses: DataFrame, root: str) -> tuple[DataFrame, dict[str, int]]:
    """Write ``<root>/orders`` and ``<root>/quarantine``, replacing earlier ones; returns the orders and the records read per source.

    Of records that are loadable but superseded by another of their order_id, nothing is kept in either.
    """
    spark = lines.sparkSession
    write_parquet(landed_records(lines, responses), f"{root}/records")
    records = spark.read.parquet(f"{root}/records")
    write_parquet(landed_orders(records), f"{root}/orders")
    write_parquet(records.filter(F.col("reason").isNotNull()), f"{root}/quarantine")
    read = {source: n for source, n in records.groupBy("source").count().collect()}
    log.info("landed orders: records read by source: %s", read)
    return spark.read.parquet(f"{root}/orders"), read


def run_landed_order_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, _ = load_landed_orders(feed_lines(spark, tables_dir), api_responses(spark, tables_dir), work_path(spark, "landed_orders"))
    return orders

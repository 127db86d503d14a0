"""Streaming ingest of the order feed and of landed API responses.

Each stream runs with a checkpoint folder, so a restart resumes from the
last committed batch.

Current orders are a stored table with one row per order_id. A batch is
merged into it with the same version preference as batch cleaning, so the
result does not depend on how rows are split into batches. The table is cut
into blocks of neighbouring order ids, and a batch rewrites only the blocks
that hold its orders: its cost follows the orders it touches, not the number
of earlier batches. Category totals are kept per block, from the merged rows
of that block, so a corrected order needs no bookkeeping of its old amount.

A merge is first stored whole and then put in place block by block. A batch
that is replayed after a failure finishes from the stored merge. Merges carry
the id of their stream, so several streams, or a new one with a new checkpoint
folder, can continue the same table one after another.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.cleaning import clean_orders, enrich_orders
from orderlens.runtime import path_exists, remove_folder, work_path
from orderlens.schema import ORDER_FEED_COLUMNS, ORDER_FEED_SCHEMA
from orderlens.sources import payloads
from orderlens.sources.tables import table_path

_BATCH = "batch_id"
_BLOCK = "id_block"
#: Blocks of a current-orders table, at most; orders whose ids differ only in the last characters share one.
MAX_BLOCKS, BLOCK_ID_CHARS = 4096, 6

_ORDER_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_FEED_SCHEMA.fields)


def _batch_folder(path: str, batch_id: int | str) -> str:
    return f"{path.rstrip('/')}/{_BATCH}={batch_id}"


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a stream keeps over restarts from the same checkpoint folder."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def _id_block() -> Column:
    leading = F.expr(f"left(order_id, greatest(length(order_id) - {BLOCK_ID_CHARS}, 0))")
    return F.pmod(F.xxhash64(leading), F.lit(MAX_BLOCKS)).cast("int")


def _replace_blocks(rows: DataFrame, path: str) -> None:
    """Write rows in place of the blocks they belong to; other blocks stay."""
    rows.hint("rebalance", _BLOCK).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(_BLOCK).parquet(path)


def merge_folder(root: str, batch_id: int | str) -> str:
    """Where a merge is stored; only needed until the batch is committed."""
    return _batch_folder(f"{root}/merged", batch_id)


def stored_near(arrived: DataFrame, root: str) -> DataFrame:
    """The stored orders in the blocks of the arrived ones: all that share an order_id with them, and their neighbours."""
    spark, orders = arrived.sparkSession, f"{root}/orders"
    if not path_exists(spark, orders):
        # Known to be empty when the query is planned, so merging with it needs no shuffle.
        return arrived.select(*ORDER_FEED_COLUMNS).limit(0)
    # At most MAX_BLOCKS numbers; as literals they prune the folders that are read.
    touched = [r[0] for r in arrived.select(_id_block()).distinct().collect()]
    stored = spark.read.schema(f"{_ORDER_DDL}, {_BLOCK} int").parquet(orders)
    return stored.filter(F.col(_BLOCK).isin(touched)).select(*ORDER_FEED_COLUMNS)


def merge_orders(batch: DataFrame, batch_id: int | str, root: str, replaced: DataFrame | None = None) -> None:
    """Merge raw order rows into the current orders and category totals under ``root``.

    Merging a batch again under the same id changes nothing. ``replaced`` is
    given with rows that are clean, one per order, and already found to be the
    preferred versions: it holds the order_id of each stored order whose place
    they take. If these are few, Spark sends them to the stored orders instead
    of shuffling those.
    """
    spark, orders = batch.sparkSession, f"{root}/orders"
    merged = merge_folder(root, batch_id)
    if not path_exists(spark, f"{merged}/_SUCCESS"):
        if replaced is None:
            arrived = clean_orders(batch)
            current = clean_orders(arrived.unionByName(stored_near(arrived, root)))
        else:
            current = batch.unionByName(stored_near(batch, root).join(replaced, "order_id", "left_anti"))
        current.withColumn(_BLOCK, _id_block()).write.mode("overwrite").parquet(merged)
    rows = spark.read.schema(f"{_ORDER_DDL}, {_BLOCK} int").parquet(merged)
    _replace_blocks(rows, orders)
    revenue = F.sum(F.col("quantity") * F.col("price")).alias("revenue")
    _replace_blocks(rows.groupBy(_BLOCK, "category").agg(F.count("*").alias("orders"), revenue), f"{root}/categories")


def stream_orders(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Start the stream that keeps current orders and category totals under ``root``.

    Returns the running query; with ``available_now`` it stops when the
    input present at start is processed. Streams with different checkpoint
    folders may continue one table, but not at the same time. A merge is
    stored in ``<root>/merged`` until the next batch shows that it is committed.
    """
    root, made = root.rstrip("/"), []

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = f"{_stream_id(spark, checkpoint)}-{batch_id}"
        while made and made[0] != name:
            remove_folder(spark, merge_folder(root, made.pop(0)))
        new = not path_exists(spark, merge_folder(root, name))
        merge_orders(batch, name, root)
        if new:
            made.append(name)

    writer = stream.writeStream.foreachBatch(merge)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    """The stored current orders, one row per order_id, enriched."""
    stored = spark.read.schema(f"{_ORDER_DDL}, {_BLOCK} int").parquet(f"{root}/orders")
    return enrich_orders(stored.select(*ORDER_FEED_COLUMNS))


def category_totals(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per exact category value, greatest revenue first."""
    blocks = spark.read.schema(f"category string, orders long, revenue double, {_BLOCK} int").parquet(f"{root}/categories")
    totals = blocks.groupBy("category").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    return totals.orderBy(F.desc("revenue"))


def stream_payload_records(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Start the stream that decodes arriving API responses and appends their records."""

    def append(batch: DataFrame, batch_id: int) -> None:
        name = f"{_stream_id(batch.sparkSession, checkpoint)}-{batch_id}"
        payloads.api_order_records(batch).write.mode("overwrite").parquet(_batch_folder(table, name))

    writer = stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def payload_records(spark: SparkSession, table: str) -> DataFrame:
    records = spark.read.schema(", ".join(f"{n} {t}" for n, t in _RECORD_DDL)).parquet(table)
    return records.select(*payloads.RECORD_COLUMNS)


_RECORD_DDL = [
    ("request_id", "bigint"),
    ("record_no", "int"),
    ("order_id", "string"),
    ("customer_id", "string"),
    ("product_id", "string"),
    ("product_name", "string"),
    ("category", "string"),
    ("quantity", "int"),
    ("price", "double"),
    ("order_date", "date"),
    ("customer_age", "int"),
    ("customer_gender", "string"),
]

_RESPONSES_DDL = (
    "request_id bigint, url string, method string, response_format string, "
    "requested_at timestamp, http_status int, body string"
)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source can watch.

    The source lists a folder or a glob. A table stored as one file is
    addressed as a glob that matches just that file.
    """
    if any(ch in path for ch in "*?[]{}"):
        return path
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def order_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The order feed as a stream of files, oldest first."""
    reader = spark.readStream.schema(ORDER_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def responses_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed API responses as a stream of files, oldest first."""
    reader = spark.readStream.schema(_RESPONSES_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def _streamed_orders(spark: SparkSession, tables_dir: str) -> str:
    root = work_path(spark, "order_stream")
    feed = order_feed_stream(spark, table_path(tables_dir, "order_feed"))
    stream_orders(feed, f"{root}/tables", f"{root}/checkpoint").awaitTermination()
    return f"{root}/tables"


def run_order_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_orders(spark, _streamed_orders(spark, tables_dir))


def run_stream_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_totals(spark, _streamed_orders(spark, tables_dir))


def run_payload_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_path(spark, "payload_stream")
    q = stream_payload_records(
        responses_stream(spark, table_path(tables_dir, "api_responses")), f"{root}/records", f"{root}/checkpoint"
    )
    q.awaitTermination()
    return payload_records(spark, f"{root}/records")


"""Orders per day from the order stream, with state that is dropped when corrections have stopped.

Rows of one order belong together as long as each is loaded within a known
delay after the one before it: a session window over the load time. The
stream keeps one row per open session, its newest version so far, and writes
a session to a table when the watermark has passed its end. So state follows
the orders of the last weeks and not all orders. Totals are taken from the
written sessions and those still open in the stream's state, so they hold
while the stream goes on, and batch borders and restarts do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.cleaning import require_keys, require_positive, version_columns, version_preference
from orderlens.plans.orders import VALID_ORDERS_SQL, VERSION_ORDER_SQL
from orderlens.runtime import date_files_by_name, path_exists, work_path
from orderlens.schema import ORDER_FEED_COLUMNS
from orderlens.sources.tables import order_feed
from orderlens.streaming.orders import order_feed_stream

DELAY = "30 days"
#: How far a row may lag behind the latest load time. Watermarks count whole
#: milliseconds, so with this least value rows of equal load time are never late.
LATENESS = "1 millisecond"

#: Rows per batch when a stored feed is streamed: the state holds the orders of one batch and those still open before it.
BATCH_ROWS = 2_000_000

_SESSIONS_DDL = "order_date date, quantity int, price double"


def order_sessions(stream: DataFrame, delay: str = DELAY, lateness: str = LATENESS) -> DataFrame:
    """One row ``best`` per order and session, its newest valid version. A gap of exactly the delay still joins."""
    valid = require_positive(require_keys(stream.withWatermark("loaded_at", lateness)))
    return valid.groupBy("order_id", F.session_window("loaded_at", delay)).agg(F.min(version_preference()).alias("best"))


def stream_order_sessions(stream: DataFrame, root: str, delay: str = DELAY, lateness: str = LATENESS, available_now: bool = True):
    """Start the stream that writes each order to ``<root>/closed`` when its corrections have stopped.

    Progress and state are kept in ``<root>/checkpoint``. Rows must arrive in
    the order of loaded_at, but for the given lateness.
    """
    kept = version_columns(F.col("best"))
    closed = order_sessions(stream, delay, lateness).select(*(kept[name].alias(name) for name in ("order_date", "quantity", "price")))
    writer = closed.writeStream.format("parquet").outputMode("append").option("path", f"{root}/closed")
    writer = writer.option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def orders_by_day(spark: SparkSession, root: str) -> DataFrame:
    """``orders`` and ``revenue`` per non-null order_date, of all sessions that the stream has seen by its last batch."""
    sessions = spark.read.schema(_SESSIONS_DDL).parquet(f"{root}/closed")
    if path_exists(spark, f"{root}/checkpoint/state"):
        # The state keeps a session's aggregates after its window and key, under the aggregate's own name.
        kept = version_columns(F.col("value.min"))
        still_open = spark.read.format("statestore").load(f"{root}/checkpoint")
        sessions = sessions.unionByName(still_open.select(*(kept[name].alias(name) for name in sessions.columns)))
    revenue = F.sum(F.col("quantity") * F.col("price")).alias("revenue")
    return sessions.filter(F.col("order_date").isNotNull()).groupBy("order_date").agg(F.count("*").alias("orders"), revenue)


def replay(feed: DataFrame, path: str, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """A stream of stored feed rows in the order of loaded_at, about ``batch_rows`` at a time, through files under ``path``.

    A stored feed may hold rows of all times in each of its files. Taken as
    they are, these would have to be one batch, with all orders in the state.
    """
    spark = feed.sparkSession
    files = spark.sparkContext.defaultParallelism
    batches = max(1, round(feed.count() / batch_rows))
    # Rows of equal load time share a file, so a batch may end after any of them.
    feed.select(*ORDER_FEED_COLUMNS).repartitionByRange(batches * files, "loaded_at").write.parquet(path)
    return order_feed_stream(spark, path, max_files_per_trigger=max(1, -(-date_files_by_name(spark, path) // batches)))


def run_stream_current_orders_late_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored feed and return the orders and revenue of each day."""
    root = work_path(spark, "order_sessions")
    stream_order_sessions(replay(order_feed(spark, tables_dir), f"{root}/feed"), root).awaitTermination()
    return orders_by_day(spark, root)


ORDER_SESSIONS_BY_DAY_SQL = f"""
WITH valid AS (
  SELECT *, loaded_at > lag(loaded_at) OVER (PARTITION BY order_id ORDER BY loaded_at) + INTERVAL 30 DAY AS starts
  FROM ({VALID_ORDERS_SQL})
),
numbered AS (
  SELECT *, sum(CASE WHEN starts THEN 1 ELSE 0 END) OVER (PARTITION BY order_id ORDER BY loaded_at) AS session_no FROM valid
),
newest AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, session_no ORDER BY {VERSION_ORDER_SQL}) AS version_rank FROM numbered
)
SELECT order_date, CAST(count(*) AS BIGINT) AS orders, sum(quantity * price) AS revenue
FROM newest WHERE version_rank = 1 AND order_date IS NOT NULL GROUP BY order_date
"""

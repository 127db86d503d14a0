"""The main batch job: clean and enrich the order feed once, then publish everything.

Outputs under the base folder:

- ``bronze``, ``silver`` (by category), ``gold``: the layered lake
- ``marts/customer_metrics`` (by customer_segment), ``marts/product_metrics``
  (by category), ``marts/daily_metrics``
- ``business_reports/``: top products, top customers, category performance, summary
- ``api/records``: a page of orders as JSON records
- ``exports/customer_metrics_*`` and ``exports/product_metrics_*``: CSV, Parquet, JSON

The enriched orders are computed once and stored as bronze; every later
output reads bronze, so no output recomputes the cleaning. All outputs are
overwritten, so a rerun leaves the same state as one clean run.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs.exports import api_records_page, export_formats
from orderlens.jobs.lake import build_silver_and_gold
from orderlens.jobs.reports import write_business_report
from orderlens.operators.cleaning import CleaningAudit, clean_orders, enrich_orders
from orderlens.plans.customers import customer_metrics
from orderlens.plans.products import product_metrics
from orderlens.plans.trends import daily_metrics
from orderlens.runtime import work_path
from orderlens.sinks.writers import write_api_records, write_parquet
from orderlens.sources.tables import order_feed

log = logging.getLogger(__name__)


def _publish(mart: DataFrame, name: str, partition_column: str, base: str) -> DataFrame:
    """Export a mart and store it partitioned; return the export, which also tells empty partition values from nulls."""
    stored = export_formats(mart, base, name)
    write_parquet(stored, f"{base}/marts/{name}", partition_by=[partition_column], gather=False)
    return stored


def run_order_job(feed: DataFrame, base_path: str, parallel_outputs: int = 4) -> DataFrame:
    """Run the whole batch job over raw feed rows; return the business summary.

    Bronze is written first. The outputs that depend only on bronze then
    run as concurrent Spark jobs (up to ``parallel_outputs`` at a time), so
    small writes do not leave the cluster idle while one of them finishes.
    """
    spark = feed.sparkSession
    base = base_path.rstrip("/")
    audit = CleaningAudit()
    enriched = enrich_orders(clean_orders(feed, audit))
    write_parquet(enriched, f"{base}/bronze")
    audit.log()
    bronze = spark.read.schema(enriched.schema).parquet(f"{base}/bronze")

    with ThreadPoolExecutor(max_workers=parallel_outputs) as pool:
        lake = pool.submit(build_silver_and_gold, bronze, base)
        customers = pool.submit(_publish, customer_metrics(bronze), "customer_metrics", "customer_segment", base)
        products = pool.submit(_publish, product_metrics(bronze), "product_metrics", "category", base)
        daily = pool.submit(write_parquet, daily_metrics(bronze), f"{base}/marts/daily_metrics")
        records = pool.submit(write_api_records, api_records_page(bronze), f"{base}/api/records")
        summary = write_business_report(bronze, customers.result(), products.result(), base)
        for f in (lake, daily, records):
            f.result()
    log.info("order job: outputs written under %s", base)
    return summary


def run_order_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_order_job(order_feed(spark, tables_dir), work_path(spark, "order_batch_job"))

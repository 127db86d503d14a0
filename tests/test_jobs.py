"""Jobs write outputs that read back equal to the queries that define them."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from orderlens.jobs import batch, exports, lake, reports as report_jobs
from orderlens.operators.cleaning import clean_orders, enrich_orders
from orderlens.plans import customers, orders, products, reports, trends
from orderlens.schema import ENRICHED_COLUMNS
from orderlens.sources.tables import order_feed
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_root


def _same(a, b, rel=1e-9):
    assert_same_rows(rows_of_spark(a), rows_of_spark(b), rel)


def test_layered_lake_round_trip_and_rerun(spark, tmp_path):
    tables = os.path.join(data_root(), "odd")
    enriched = orders.enriched_orders(spark, tables)
    base = str(tmp_path / "lake")
    gold = lake.build_layered_lake(enriched, base)
    gold = lake.build_layered_lake(enriched, base)
    _same(gold, products.run_category_gold(spark, tables))
    _same(spark.read.parquet(f"{base}/bronze"), enriched)
    silver = spark.read.schema(enriched.schema).parquet(f"{base}/silver").select(*enriched.columns)
    _same(silver, products.silver_orders(enriched))
    assert any(name.startswith("category=") for name in os.listdir(f"{base}/silver"))


def test_empty_and_padded_categories_survive_partitioned_writes(spark, tmp_path):
    tables = os.path.join(data_root(), "odd")
    feed = order_feed(spark, tables).withColumn(
        "category", F.when(F.col("quantity") == 1, "").when(F.col("quantity") == 2, " Toys ").otherwise(F.col("category"))
    )
    base = str(tmp_path / "job")
    batch.run_order_job(feed, base)
    enriched = enrich_orders(clean_orders(feed))
    gold, metrics = products.category_gold(products.silver_orders(enriched)), products.product_metrics(enriched)
    assert "" in {r.category for r in gold.collect()}
    _same(spark.read.parquet(f"{base}/gold"), gold)
    exported = f"{base}/exports/product_metrics"
    _same(spark.read.schema(metrics.schema).parquet(f"{exported}_parquet"), metrics)
    _same(spark.read.schema(metrics.schema).json(f"{exported}_json"), metrics)


def test_business_report_files(spark, tmp_path):
    tables = os.path.join(data_root(), "sf0.01")
    enriched = orders.enriched_orders(spark, tables)
    cm, pm = customers.customer_metrics(enriched), products.product_metrics(enriched)
    summary = report_jobs.write_business_report(enriched, cm, pm, str(tmp_path))
    _same(summary, products.business_summary(enriched))
    root = tmp_path / "business_reports"
    top = spark.read.schema(pm.schema).option("header", True).csv(str(root / "top_products"))
    _same(top, products.top_products(pm))
    cats = spark.read.schema("category string, orders long, revenue double").option("header", True).csv(
        str(root / "category_performance")
    )
    _same(cats, products.category_performance(enriched))
    obj = json.loads((root / "business_summary.json").read_text().strip())
    assert set(obj) == {"business_summary"}
    assert set(obj["business_summary"]) == {
        "total_orders", "total_revenue", "unique_customers", "unique_products", "avg_order_value"}


def test_multi_format_export_reads_back(spark, tmp_path):
    tables = os.path.join(data_root(), "odd")
    cm = customers.run_customer_metrics(spark, tables)
    exports.export_formats(cm, str(tmp_path), "customer_metrics")
    root = tmp_path / "exports"
    _same(spark.read.schema(cm.schema).parquet(str(root / "customer_metrics_parquet")), cm)
    _same(spark.read.schema(cm.schema).option("header", True).csv(str(root / "customer_metrics_csv")), cm)
    _same(spark.read.schema(cm.schema).json(str(root / "customer_metrics_json")), cm)


def test_api_records_have_all_keys_nulls_and_dates(spark, tmp_path):
    tables = os.path.join(data_root(), "odd")
    enriched = orders.enriched_orders(spark, tables)
    records = exports.api_records_page(enriched).collect()
    smallest = [r.order_id for r in enriched.orderBy("order_id").limit(100).collect()]
    assert sorted(r.order_id for r in records) == sorted(smallest)
    for r in records:
        obj = json.loads(r.record)
        assert list(obj) == ENRICHED_COLUMNS
        assert obj["order_id"] == r.order_id
        if obj["order_date"] is not None:
            assert len(obj["order_date"]) == 10
        assert len(obj["loaded_at"]) == 10


def test_sql_report_exports(spark, tmp_path):
    tables = os.path.join(data_root(), "odd")
    uncleaned = orders.uncleaned_enriched_orders(spark, tables)
    counts = {r.report: r.row_count for r in report_jobs.export_sql_reports(spark, uncleaned, str(tmp_path)).collect()}
    assert counts["total_revenue_by_category"] == reports.run_revenue_by_category(spark, tables).count()
    assert counts["customer_analysis"] == reports.run_demographic_spend(spark, tables).count()
    assert counts["monthly_trends"] == reports.run_monthly_trends(spark, tables).count()
    for name in counts:
        back = spark.read.option("header", True).csv(str(tmp_path / "sql_results" / name))
        assert back.count() == counts[name]


def test_order_batch_job_outputs_equal_queries(spark, tmp_path):
    tables = os.path.join(data_root(), "odd")
    base = str(tmp_path / "job")
    summary = batch.run_order_job(order_feed(spark, tables), base)
    summary = batch.run_order_job(order_feed(spark, tables), base)
    enriched = orders.enriched_orders(spark, tables)
    _same(summary, products.business_summary(enriched))
    cm = customers.customer_metrics(enriched)
    got_cm = spark.read.schema(cm.schema).parquet(f"{base}/marts/customer_metrics").select(*cm.columns)
    _same(got_cm, cm)
    pm = products.product_metrics(enriched)
    got_pm = spark.read.schema(pm.schema).parquet(f"{base}/marts/product_metrics").select(*pm.columns)
    _same(got_pm, pm)
    dm = trends.daily_metrics(enriched)
    _same(spark.read.parquet(f"{base}/marts/daily_metrics"), dm)
    _same(spark.read.parquet(f"{base}/gold"), products.run_category_gold(spark, tables))
    assert spark.read.text(f"{base}/api/records").count() == 100
    for prefix in ["customer_metrics", "product_metrics"]:
        for fmt in ["csv", "parquet", "json"]:
            assert os.path.isdir(f"{base}/exports/{prefix}_{fmt}")

"""Report jobs: the business report folder and the named SQL report exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlens.plans import reports
from orderlens.plans.customers import customer_metrics, top_customers
from orderlens.plans.orders import enriched_orders, uncleaned_enriched_orders
from orderlens.plans.products import business_summary, category_performance, product_metrics, top_products
from orderlens.runtime import work_path
from orderlens.sinks.writers import write_csv, write_parquet, write_text_file


def write_business_report(
    enriched: DataFrame, metrics_by_customer: DataFrame, metrics_by_product: DataFrame, base_path: str
) -> DataFrame:
    """Write top products, top customers, category performance and the JSON summary.

    Files go under <base>/business_reports/. The summary is one JSON object
    {"business_summary": {...}}. Returns the summary row, read back.
    """
    spark = enriched.sparkSession
    root = f"{base_path.rstrip('/')}/business_reports"
    write_csv(top_products(metrics_by_product), f"{root}/top_products")
    write_csv(top_customers(metrics_by_customer), f"{root}/top_customers")
    write_csv(category_performance(enriched), f"{root}/category_performance")
    summary = business_summary(enriched)
    # The summary is one row of five numbers, so its JSON text is built once
    # and written as a single file.
    text = summary.select(F.to_json(F.struct(F.struct(*summary.columns).alias("business_summary")))).first()[0]
    write_text_file(spark, f"{root}/business_summary.json", text + "\n")
    stored = spark.read.schema(
        f"business_summary struct<{', '.join(f'{n}: {t}' for n, t in summary.dtypes)}>"
    ).json(f"{root}/business_summary.json")
    return stored.select("business_summary.*")


def run_business_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the feed once, store the orders and write the report from the stored copy."""
    base = work_path(spark, "business_report")
    orders = enriched_orders(spark, tables_dir)
    write_parquet(orders, f"{base}/orders")
    orders = spark.read.schema(orders.schema).parquet(f"{base}/orders")
    return write_business_report(orders, customer_metrics(orders), product_metrics(orders), base)


def export_sql_reports(spark: SparkSession, orders: DataFrame, base_path: str) -> DataFrame:
    """Run each named SQL report over ``orders`` and write it as CSV under sql_results/<report>.

    Returns one row per report with the number of data rows written, counted
    while writing.
    """
    counts = []
    for name in reports.REPORTS:
        seen = Observation(f"rows_{name}")
        report = reports.run_report(spark, orders, name).observe(seen, F.count(F.lit(1)).alias("rows"))
        write_csv(report, f"{base_path.rstrip('/')}/sql_results/{name}")
        counts.append((name, int(seen.get["rows"])))
    # Three (name, count) pairs: a small literal table.
    return spark.createDataFrame(counts, "report string, row_count bigint")


def run_sql_report_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_sql_reports(spark, uncleaned_enriched_orders(spark, tables_dir), work_path(spark, "sql_reports"))

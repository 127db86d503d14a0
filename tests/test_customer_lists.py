"""Per-customer lists and the distributed numbering they and the tiles rely on."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.operators.ranking import global_ntile, global_row_number
from orderlens.plans.customers import customer_order_timeline, customer_purchase_arrays
from orderlens.plans.orders import enriched_orders
from tests.conftest import data_root


def test_customer_purchase_arrays_brute_force(spark):
    enriched = enriched_orders(spark, os.path.join(data_root(), "odd"))
    rows = enriched.select("customer_id", "product_id", "category", "total_amount", "order_date").collect()
    prods, cats, rev, dates = defaultdict(set), defaultdict(set), defaultdict(lambda: defaultdict(float)), defaultdict(list)
    for r in rows:
        prods[r.customer_id].add(r.product_id)
        if r.category is not None:
            cats[r.customer_id].add(r.category)
        rev[r.customer_id][r.product_id] += r.total_amount
        if r.order_date is not None:
            dates[r.customer_id].append(r.order_date)
    got = {r.customer_id: r for r in customer_purchase_arrays(enriched).collect()}
    assert set(got) == set(prods)
    for c, r in got.items():
        assert r.purchased_products == sorted(prods[c])
        assert r.purchased_categories == sorted(cats[c])
        assert r.order_timeline == sorted(dates[c])
        assert set(r.product_revenues) == set(rev[c])
        for k, v in rev[c].items():
            assert abs(r.product_revenues[k] - v) <= 1e-9 * max(1.0, abs(v))


def test_global_row_number_matches_window(spark):
    # Many ties on the first key and a hot value that spans several ranges.
    df = spark.range(5000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 11).alias("k"), F.col("id")
    )
    order = [F.col("k").desc(), F.col("id").asc()]
    got = global_row_number(df, order, "rn", num_ranges=7).select("k", "id", "rn")
    want = df.withColumn("rn", F.row_number().over(Window.orderBy(*order)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_global_ntile_matches_window(spark):
    for n in [0, 1, 3, 4, 5, 10, 1001]:
        df = spark.range(n).select((F.col("id") * 7 % 13).alias("v"), "id")
        order = [F.col("v").desc(), F.col("id").asc()]
        got = global_ntile(df, order, 4, "q").select("v", "id", "q")
        want = df.withColumn("q", F.ntile(4).over(Window.orderBy(*order)))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_timeline_when_all_dates_null(spark):
    from orderlens.schema import ENRICHED_COLUMNS

    schema = ("order_id string, customer_id string, product_id string, product_name string, category string, "
              "quantity int, price double, order_date date, customer_age int, customer_gender string, "
              "loaded_at timestamp, total_amount double, order_year int, order_month int, order_day int, "
              "customer_age_group string")
    rows = [("O1", "C1", "P1", "n", None, 1, 2.0, None, 30, "F", dt.datetime(2024, 1, 1), 2.0, None, None, None, "Adult")]
    df = spark.createDataFrame(rows, schema).select(*ENRICHED_COLUMNS)
    r = customer_purchase_arrays(df).first()
    assert r.order_timeline == [] and r.purchased_categories == []


def test_global_row_number_random(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    @settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(
        st.lists(st.tuples(st.sampled_from([None, 1.0, 2.0, 2.0, 3.5]), st.sampled_from([None, "a", "b", "B"])), max_size=40),
        st.integers(min_value=1, max_value=9),
    )
    def check(rows, ranges):
        df = spark.createDataFrame([(i, v, s) for i, (v, s) in enumerate(rows)], "id long, v double, s string")
        order = [F.col("v").desc_nulls_last(), F.col("s").asc_nulls_first(), F.col("id").asc()]
        got = global_row_number(df, order, "rn", num_ranges=ranges).select("id", "rn")
        want = df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rn"))
        assert sorted(got.collect()) == sorted(want.collect())

    check()


def test_timeline_joins_split_a_customer_and_a_product_with_most_orders(spark):
    """Made-up orders, nine tenths of them by one customer, and as many for one product."""
    rows = spark.range(20_000).selectExpr(
        "concat('o', id) AS order_id",
        "if(id % 10 = 0, concat('c', id), 'hot') AS customer_id",
        "if(id % 10 = 1, concat('p', id), 'hot') AS product_id",
        "cast(id AS double) AS total_amount",
        "date_add(date'2024-01-01', cast(id % 300 AS int)) AS order_date",
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        timeline = customer_order_timeline(rows)
        assert len(timeline.collect()) == 20_000
        plan = timeline._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    split = [line for line in plan.splitlines() if "SortMergeJoin(skew=true)" in line]
    assert any("[customer_id" in line for line in split) and any("[product_id" in line for line in split)

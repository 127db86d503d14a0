"""Questions to stored product profiles: made-up profiles with ties, empty and null values."""

from __future__ import annotations

import datetime as dt

from orderlens.plans.journeys import customers_won_by_product, product_journeys, product_profiles

PROFILES = "customer_id string, product_revenues map<string,double>, product_sequence array<string>"


def test_answers_from_maps_and_arrays(spark):
    rows = [
        ("ties", {"b": 2.0, "a": 2.0, "c": 1.0}, ["c", "a", "b"]),
        ("one", {"a": 5.0}, ["a"]),
        ("undated", {"a": 1.0, "b": 3.0}, []),
        ("empty", {}, []),
        ("null", None, None),
    ]
    profiles = spark.createDataFrame(rows, PROFILES)
    assert {r[0]: tuple(r)[1:] for r in product_journeys(profiles).collect()} == {
        "ties": (3, "c", "b", "a", 0.4),
        "one": (1, "a", "a", "a", 1.0),
        "undated": (2, None, None, "b", 0.75),
        "empty": (0, None, None, None, None),
        "null": (0, None, None, None, None),
    }
    assert {tuple(r) for r in customers_won_by_product(profiles).collect()} == {("a", 3, 1, 5.0), ("b", 2, 0, 0.0), ("c", 1, 1, 5.0)}


def test_later_purchases_leave_the_sequence_as_it_is(spark):
    day = lambda n: dt.date(2024, 1, n)
    rows = [("x", "b", 1.0, day(2)), ("x", "a", 1.0, day(2)), ("x", "c", 1.0, None), ("x", "d", 1.0, day(1))]
    schema = "customer_id string, product_id string, total_amount double, order_date date"
    [before] = product_profiles(spark.createDataFrame(rows, schema)).collect()
    [after] = product_profiles(spark.createDataFrame([*rows, ("x", "d", 9.0, day(9))], schema)).collect()
    assert before.product_sequence == after.product_sequence == ["d", "a", "b"]
    assert before.product_revenues | {"d": 10.0} == after.product_revenues
    assert product_profiles(spark.createDataFrame([], schema)).count() == 0


def test_unnested_rows_do_not_carry_the_whole_profile(spark, tmp_path):
    spark.createDataFrame([("x", {"a": 1.0}, ["a"])], PROFILES).write.parquet(f"{tmp_path}/profiles")
    plan = customers_won_by_product(spark.read.schema(PROFILES).parquet(f"{tmp_path}/profiles"))._jdf.queryExecution().executedPlan().toString()
    [unnest] = [line for line in plan.splitlines() if "Generate explode" in line]
    assert unnest.count("product_revenues") == 1

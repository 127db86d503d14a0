"""Small hand-built inputs for the rules that the stored tables exercise only partly."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlens.operators import cleaning, features
from orderlens.plans import customers, products, trends
from orderlens.schema import ORDER_FEED_SCHEMA

D = dt.date
T = dt.datetime


def feed(spark, rows):
    return spark.createDataFrame(rows, ORDER_FEED_SCHEMA)


def row(oid="O1", cid="C1", pid="P1", name="N", cat="Cat", q=1, p=1.0, d=D(2024, 1, 1), age=30, g="F", at=T(2024, 1, 2)):
    return (oid, cid, pid, name, cat, q, p, d, age, g, at)


def test_invalid_rows_are_dropped(spark):
    rows = [row(oid=None), row(oid="O2", cid=None), row(oid="O3", pid=None), row(oid="O4", q=0), row(oid="O5", q=-1),
            row(oid="O6", q=None), row(oid="O7", p=0.0), row(oid="O8", p=-2.0), row(oid="O9", p=None),
            row(oid="O10", p=float("nan")), row(oid="O11")]
    got = [r.order_id for r in cleaning.clean_orders(feed(spark, rows)).collect()]
    assert got == ["O11"]


def test_filter_runs_before_version_choice(spark):
    rows = [row(oid="A", q=2, at=T(2024, 1, 1)), row(oid="A", q=0, at=T(2024, 2, 1)),
            row(oid="B", q=1, at=T(2024, 1, 1)), row(oid="B", q=5, at=T(2024, 3, 1))]
    got = {r.order_id: r.quantity for r in cleaning.clean_orders(feed(spark, rows)).collect()}
    assert got == {"A": 2, "B": 5}


def test_version_tie_breaks(spark):
    at = T(2024, 1, 1)
    rows = [row(oid="A", d=None, at=at), row(oid="A", d=D(2023, 1, 1), at=at),
            row(oid="B", cid=None, at=at), row(oid="B", cid="Z", at=at), row(oid="B", cid="Y", at=at),
            row(oid="C", p=float("nan"), at=at), row(oid="C", p=9.0, at=at),
            row(oid=None, q=3), row(oid=None, q=4, at=T(2025, 1, 1))]
    got = {r.order_id: r for r in cleaning.dedup_by_key(feed(spark, rows)).collect()}
    assert got["A"].order_date == D(2023, 1, 1)
    assert got["B"].customer_id == "Y"
    assert got["C"].price == 9.0
    assert got[None].quantity == 4
    again = cleaning.clean_orders(cleaning.clean_orders(feed(spark, rows)))
    assert sorted(again.collect()) == sorted(cleaning.clean_orders(feed(spark, rows)).collect())


def test_age_bands_and_segments(spark):
    rows = [row(oid=f"O{i}", age=a) for i, a in enumerate([24, 25, 34, 35, None])]
    bands = [r.customer_age_group for r in cleaning.add_age_band(feed(spark, rows)).orderBy("order_id").collect()]
    assert bands == ["Young", "Adult", "Adult", "Senior", "Senior"]
    spends = [500.0, 500.01, 1000.0, 1000.01]
    rows = [row(oid=f"O{i}", cid=f"C{i}", p=s) for i, s in enumerate(spends)]
    enriched = cleaning.enrich_orders(feed(spark, rows))
    seg = {r.customer_id: r.customer_segment for r in customers.customer_value_segments(enriched).collect()}
    assert [seg[f"C{i}"] for i in range(4)] == ["Low Value", "Medium Value", "Medium Value", "High Value"]


def test_customer_metrics_splits_on_age_and_keeps_case(spark):
    rows = [row(oid="O1", age=30), row(oid="O2", age=31), row(oid="O3", g="f"), row(oid="O4", g=None)]
    got = customers.customer_metrics(cleaning.enrich_orders(feed(spark, rows))).collect()
    assert len(got) == 4


def _amounts(spark, values):
    return spark.createDataFrame([(f"O{i}", v) for i, v in enumerate(values)], "order_id string, total_amount double")


def test_normalize_and_minmax(spark):
    z = [r.total_amount_normalized for r in features.normalize(_amounts(spark, [1.0, 2.0, 3.0]), "total_amount").orderBy("order_id").collect()]
    assert z == pytest.approx([-1.0, 0.0, 1.0])
    assert {r.total_amount_normalized for r in features.normalize(_amounts(spark, [5.0, 5.0]), "total_amount").collect()} == {None}
    assert features.normalize(_amounts(spark, [5.0]), "total_amount").first().total_amount_normalized is None
    mm = [r.total_amount_normalized for r in features.normalize_minmax(_amounts(spark, [1.0, 2.0, 3.0]), "total_amount").orderBy("order_id").collect()]
    assert mm == pytest.approx([0.0, 0.5, 1.0])


def test_bucketize(spark):
    got = [r.total_amount_bucket for r in features.bucketize(_amounts(spark, [0.0, 2.5, 9.9, 10.0, None]), "total_amount", 4).orderBy("order_id").collect()]
    assert got == [0, 1, 3, 3, None]
    assert {r.total_amount_bucket for r in features.bucketize(_amounts(spark, [7.0, 7.0]), "total_amount", 4).collect()} == {0}


def test_encode_categorical(spark):
    df = spark.createDataFrame([("O1", "b"), ("O2", None), ("O3", "a"), ("O4", "B"), ("O5", "a ")], "order_id string, category string")
    got = {r.order_id: r.category_encoded for r in features.encode_categorical(df, "category").collect()}
    # Code-point order: 'B' < 'a' < 'a ' < 'b'.
    assert got == {"O1": 3, "O2": None, "O3": 1, "O4": 0, "O5": 2}


def test_cohort_periods(spark):
    rows = [row(oid="O1", d=D(2024, 1, 31)), row(oid="O2", d=D(2024, 2, 1)), row(oid="O3", d=D(2025, 2, 1))]
    got = customers.cohort_retention(cleaning.enrich_orders(feed(spark, rows))).collect()
    assert [(r.cohort_month, r.period_number, r.customers) for r in got] == [("2024-01", 0, 1), ("2024-01", 1, 1)]


def test_lag_counts_rows_not_days(spark):
    days = [D(2024, 1, d) for d in (1, 2, 3, 5, 8, 9, 10, 20)]
    rows = [row(oid=f"O{i}", p=float(i + 1), d=d) for i, d in enumerate(days)]
    got = trends.weekly_growth(cleaning.enrich_orders(feed(spark, rows))).collect()
    assert got[-1].revenue_prev_week == 1.0 and got[6].revenue_prev_week is None


def test_growth_guards(spark):
    rows = [row(oid="O1", d=D(2024, 1, 1), p=2.0), row(oid="O2", d=D(2024, 1, 2), p=3.0)]
    got = trends.revenue_growth(cleaning.enrich_orders(feed(spark, rows))).collect()
    assert got[0].dod_growth_pct is None and got[1].dod_growth_pct == pytest.approx(50.0)
    assert sum(r.pct_of_total_revenue for r in got) == pytest.approx(100.0)


def test_orders_per_year_null_on_one_day(spark):
    rows = [row(oid="O1"), row(oid="O2")]
    got = customers.customer_features(cleaning.enrich_orders(feed(spark, rows))).first()
    assert got.orders_per_year is None and got.total_orders == 2


def test_top_product_sums_per_product(spark):
    rows = [row(oid="O1", pid="A", p=60.0), row(oid="O2", pid="A", p=60.0), row(oid="O3", pid="B", p=100.0)]
    got = customers.purchase_history(cleaning.enrich_orders(feed(spark, rows))).first()
    assert got.top_product_id == "A"


def test_cube_grouping_ids(spark):
    rows = [row(oid="O1", cat=None), row(oid="O2", cat="X")]
    got = products.sales_cube(cleaning.enrich_orders(feed(spark, rows))).collect()
    # Four sets keep category (two values each), four roll it up (one group each).
    assert len(got) == 12
    null_cat = [r for r in got if r.category is None and r.age_group == "Adult" and r.customer_gender == "F"]
    assert sorted(r.grouping_id for r in null_cat) == [0, 4]
    assert [r.order_count for r in got if r.grouping_id == 7] == [2]


def test_empty_summary_is_zeros(spark):
    empty = cleaning.enrich_orders(feed(spark, []))
    r = products.business_summary(empty).first()
    assert tuple(r) == (0, 0.0, 0, 0, 0.0)
    audit = cleaning.cleaning_audit(feed(spark, [])).first()
    assert tuple(audit) == (0, 0, 0)


def test_trailing_period_bounds(spark):
    as_of = D(2024, 12, 31)
    rows = [row(oid="O1", d=D(2023, 12, 31)), row(oid="O2", d=D(2023, 12, 30)), row(oid="O3", d=D(2025, 3, 1)), row(oid="O4", d=None)]
    got = sorted(r.order_id for r in trends.trailing_period(feed(spark, rows), as_of=as_of).collect())
    assert got == ["O1", "O3"]
    got30 = sorted(r.order_id for r in trends.trailing_period(feed(spark, rows + [row(oid="O5", d=D(2024, 12, 1))]), as_of=as_of, period="30 days").collect())
    assert got30 == ["O3", "O5"]


def test_cleaning_audit_observed_counts(spark):
    rows = [row(oid="A"), row(oid="A"), row(oid="B", q=0)]
    audit = cleaning.CleaningAudit()
    cleaning.clean_orders(feed(spark, rows), audit).write.format("noop").mode("overwrite").save()
    assert audit.counts() == {"rows_before": 3, "rows_after": 1, "rows_removed": 2}


def test_cleaning_counts_logged_after_first_action(spark, caplog):
    import logging

    rows = [row(oid="A"), row(oid="A"), row(oid="B", q=0)]
    audit = cleaning.CleaningAudit()
    cleaned = cleaning.clean_orders(feed(spark, rows), audit)
    with caplog.at_level(logging.INFO, logger="orderlens.operators.cleaning"):
        waiter = audit.log_when_computed()
        assert cleaned.count() == 1
        waiter.join(timeout=60)
    assert "3 rows before, 1 after, 2 removed" in caplog.text

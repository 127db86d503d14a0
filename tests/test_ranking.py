"""Whole-table ranks against the window functions that they stand in for."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.operators.ranking import global_rank, percent_rank_of


@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize("distinct", [1, 2, 7, 60, 5000])
def test_rank_equals_window_on_ties(spark, distinct, descending):
    draw = random.Random(distinct)
    odd = [None, None, float("nan"), float("nan"), -0.0, 0.0, float("inf")]
    values = [draw.randrange(distinct) / 4 for _ in range(500)] + odd * (distinct > 2)
    df = spark.createDataFrame(list(enumerate(values)), "id long, value double")
    by = Window.orderBy(F.desc("value") if descending else F.asc("value"))
    expected = df.select("id", F.rank().over(by), F.percent_rank().over(by)).collect()
    ranked = global_rank(df, "value", [F.col("id")], descending, num_ranges=9)
    found = ranked.select("id", "rank", percent_rank_of(F.col("rank"), F.col("_rows_total"))).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, expected))


def test_rank_of_one_row_and_none(spark):
    df = spark.createDataFrame([(1, 2.0)], "id long, value double")
    ranked = global_rank(df, "value", [])
    assert ranked.select("rank", percent_rank_of(F.col("rank"), F.col("_rows_total")).alias("p")).collect() == [(1, 0.0)]
    assert global_rank(df.limit(0), "value", []).count() == 0

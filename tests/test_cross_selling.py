"""Frequent pairs of products against all pairs of made-up baskets."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

from orderlens.plans.cross_selling import also_bought, basket_pairs


def test_pairs_and_measures_equal_all_pairs(spark):
    draw = random.Random(4)
    baskets = {f"c{i}": {f"p{min(int(draw.expovariate(0.15)), 30)}" for _ in range(draw.randint(1, 8))} for i in range(50)}
    baskets["everything"] = {f"p{i}" for i in range(31)}
    rows = [(customer, product) for customer, products in baskets.items() for product in products] * 2
    df = spark.createDataFrame(rows, "customer_id string, product_id string")
    shared = Counter(pair for products in baskets.values() for pair in permutations(products, 2))
    buyers, n = Counter(product for products in baskets.values() for product in products), len(baskets)
    # 3 of 51 buyers are exactly 300/51 percent.
    expected = {(a, b, k, round(k / buyers[a], 9), round(k * n / buyers[a] / buyers[b], 9)) for (a, b), k in shared.items() if k >= 3}
    found = also_bought(df, min_support=300 / 51).collect()
    assert {(r[0], r[1], r[2], round(r[3], 9), round(r[4], 9)) for r in found} == expected and len(found) == len(expected)


def test_long_baskets_are_cut_into_parts(spark):
    rows = [("all", f"p{i:02}") for i in range(23)] + [("one", "p01")]
    pairs = basket_pairs(spark.createDataFrame(rows, "customer_id string, product_id string"), part=5).collect()
    assert len(pairs) == len(set(pairs)) == 23 * 22 // 2 and all(r.a < r.b for r in pairs)


def test_no_orders(spark):
    assert also_bought(spark.createDataFrame([], "customer_id string, product_id string")).count() == 0

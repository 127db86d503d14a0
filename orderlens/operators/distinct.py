"""Exact distinct counts beside other totals of the same groups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_distinct_count(totals: DataFrame, rows: DataFrame, group: Sequence[str], column: str, out: str) -> DataFrame:
    """Append to the totals per group how many different values of ``column`` its rows have.

    Counted in one aggregate with sums, Spark would shuffle a partial sum for
    each pair of group and value. Here only the pairs are shuffled. For few
    groups with many values each; null is a group too.
    """
    pairs = rows.select(*(F.col(c).alias(f"_{c}") for c in group), column).distinct()
    counts = pairs.groupBy(*(f"_{c}" for c in group)).agg(F.count(column).alias(out))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group])
    return totals.join(counts, same).select(*totals.columns, out)

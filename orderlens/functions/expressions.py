"""Column expressions: money, bands, growth and calendar helpers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands: upper bound (exclusive) and label, then the label for the rest.
AGE_BANDS: list[tuple[float, str]] = [(25, "Young"), (35, "Adult")]
AGE_BAND_OTHER = "Senior"

# Customer value segments: lower bound (exclusive) and label, highest first.
VALUE_SEGMENT_HIGH = 1000.0
VALUE_SEGMENT_MEDIUM = 500.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_amount(quantity: Column | str = "quantity", price: Column | str = "price") -> Column:
    """quantity x price as a double; null when either side is null."""
    return _col(quantity).cast("double") * _col(price).cast("double")


def band(value: Column | str, upper_bounds: Sequence[tuple[float, str]], other: str) -> Column:
    """Label by the first strict upper bound the value is below.

    A null value compares false everywhere and so takes ``other``.
    """
    v = _col(value)
    expr = None
    for bound, label in upper_bounds:
        expr = F.when(v < F.lit(bound), F.lit(label)) if expr is None else expr.when(v < F.lit(bound), F.lit(label))
    return F.lit(other) if expr is None else expr.otherwise(F.lit(other))


def age_band(age: Column | str = "customer_age") -> Column:
    """'Young' below 25, 'Adult' below 35, else 'Senior' (null age too)."""
    return band(age, AGE_BANDS, AGE_BAND_OTHER)


def value_segment(
    spend: Column | str = "total_spent",
    high: float = VALUE_SEGMENT_HIGH,
    medium: float = VALUE_SEGMENT_MEDIUM,
) -> Column:
    """'High Value' above ``high``, 'Medium Value' above ``medium``, else 'Low Value'."""
    s = _col(spend)
    return (
        F.when(s > F.lit(high), F.lit("High Value"))
        .when(s > F.lit(medium), F.lit("Medium Value"))
        .otherwise(F.lit("Low Value"))
    )


def growth_pct(current: Column | str, previous: Column | str, *, allow_negative_base: bool = False) -> Column:
    """(current - previous) / previous x 100.

    Null when previous is null or zero, and, unless ``allow_negative_base``,
    also when it is negative. Never raises on a zero base.
    """
    cur, prev = _col(current), _col(previous)
    pct = F.try_divide(cur - prev, prev) * F.lit(100.0)
    guard = prev != F.lit(0) if allow_negative_base else prev > F.lit(0)
    return F.when(guard, pct)


def year_month(date: Column | str) -> Column:
    """A date as 'yyyy-MM' text."""
    return F.date_format(_col(date), "yyyy-MM")


def whole_months_between(later: Column | str, earlier: Column | str) -> Column:
    """Calendar-month difference: 12 x year difference + month difference."""
    a, b = _col(later), _col(earlier)
    return (F.year(a) - F.year(b)) * F.lit(12) + (F.month(a) - F.month(b))

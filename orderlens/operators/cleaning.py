"""Cleaning and enrichment of raw order rows.

Cleaning keeps rows with all three ids and a positive quantity and price,
then keeps one version per order_id: the most recently loaded one. The
filter runs before the choice, so a later invalid version never hides a
valid one, and cleaning is idempotent.

The version choice is an aggregation (``min`` over a struct whose fields
encode the preference), not a window. Spark aggregates it partially on the
map side, so an order_id delivered many times, or the null-key group, never
lands whole in one task.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from orderlens.functions.expressions import age_band, order_amount
from orderlens.schema import KEY_COLUMNS

log = logging.getLogger(__name__)

# Columns that break ties between versions with the same loaded_at and
# order_date, compared in this order, smallest first, nulls last.
VERSION_TIEBREAK_COLUMNS = [
    "customer_id",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "price",
    "customer_age",
    "customer_gender",
]


def require_keys(df: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Rows whose key columns are all non-null; empty strings are values."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def require_positive(df: DataFrame, quantity: str = "quantity", price: str = "price") -> DataFrame:
    """Rows with quantity > 0 and a real price > 0.

    Null, zero and negative values fail the comparison. A NaN price would
    pass ``> 0`` (Spark orders NaN above every number), so it is rejected
    explicitly.
    """
    return df.filter((F.col(quantity) > 0) & (F.col(price) > 0) & ~F.isnan(F.col(price)))


def version_preference() -> Column:
    """A struct that is smallest for the preferred version of an order.

    Greatest loaded_at first, then greatest order_date with null lowest,
    then the tie-break columns ascending with nulls last. Spark orders NaN
    above every number, so a NaN price loses to any real one. The struct
    holds every column except the key, so the winning row can be read back
    from it (:func:`version_columns`) without carrying a second copy.
    """
    fields = [
        F.col("loaded_at").isNull().alias("loaded_null"),
        (-F.unix_micros(F.col("loaded_at"))).alias("loaded_neg"),
        F.col("order_date").isNull().alias("date_null"),
        (-F.unix_date(F.col("order_date"))).alias("date_neg"),
    ]
    for c in VERSION_TIEBREAK_COLUMNS:
        fields += [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]
    return F.struct(*fields)


def version_columns(pref: Column) -> dict[str, Column]:
    """The order columns encoded in a :func:`version_preference` struct."""
    out = {c: pref[c] for c in VERSION_TIEBREAK_COLUMNS}
    out["order_date"] = F.date_from_unix_date(-pref["date_neg"])
    out["loaded_at"] = F.timestamp_micros(-pref["loaded_neg"])
    return out


def dedup_by_key(df: DataFrame, key: str = "order_id") -> DataFrame:
    """One row per key value, the most recently loaded version.

    Rows with a null key form one group. No value is checked, so an invalid
    row can win; use :func:`clean_orders` to filter first. Expects the order
    feed columns.
    """
    best = df.groupBy(key).agg(F.min(version_preference()).alias("best"))
    cols = version_columns(F.col("best"))
    return best.select(*[F.col(key) if c == key else cols[c].alias(c) for c in df.columns])


class CleaningAudit:
    """Row counts seen by a cleaning run, filled in by the run's first action.

    The counts come from ``DataFrame.observe``, so they cost no extra pass
    over the data.
    """

    def __init__(self) -> None:
        self.before = Observation("orders_before_cleaning")
        self.after = Observation("orders_after_cleaning")

    def counts(self) -> dict[str, int]:
        before = int(self.before.get["rows"])
        after = int(self.after.get["rows"])
        return {"rows_before": before, "rows_after": after, "rows_removed": before - after}

    def log(self) -> dict[str, int]:
        c = self.counts()
        log.info(
            "cleaning: %d rows before, %d after, %d removed",
            c["rows_before"],
            c["rows_after"],
            c["rows_removed"],
        )
        return c

    def log_when_computed(self) -> threading.Thread:
        """Log the counts from a background thread once the first action on the result finishes.

        For callers that hand the cleaned DataFrame on without running it
        themselves. The thread waits on the observation and costs no Spark work.
        """

        def wait_and_log() -> None:
            try:
                self.log()
            except Exception:
                log.debug("cleaning counts not logged: the session ended first")

        thread = threading.Thread(target=wait_and_log, name="cleaning-audit", daemon=True)
        thread.start()
        return thread


def clean_orders(df: DataFrame, audit: CleaningAudit | None = None) -> DataFrame:
    """Drop rows without ids or with invalid amounts, then keep one version per order.

    With ``audit``, row counts before and after are observed during the
    first action on the result; call ``audit.log()`` after it.
    """
    if audit is not None:
        df = df.observe(audit.before, F.count(F.lit(1)).alias("rows"))
    out = dedup_by_key(require_positive(require_keys(df)))
    if audit is not None:
        out = out.observe(audit.after, F.count(F.lit(1)).alias("rows"))
    return out


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row: rows received, rows kept by :func:`clean_orders`, rows removed.

    Both sides are one-row aggregates, so the join multiplies nothing.
    """
    before = raw.agg(F.count(F.lit(1)).alias("rows_before"))
    after = clean_orders(raw).agg(F.count(F.lit(1)).alias("rows_after"))
    return before.crossJoin(after).select(
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
    )


def invalid_reason() -> Column:
    """Why an order row can't be used: missing_key or invalid_amount; null if it can."""
    no_key = reduce(Column.__or__, [F.col(k).isNull() for k in KEY_COLUMNS])
    valid_amount = (F.col("quantity") > 0) & (F.col("price") > 0) & ~F.isnan("price")
    return F.when(no_key, "missing_key").when(~F.coalesce(valid_amount, F.lit(False)), "invalid_amount")


def rejected_orders(raw: DataFrame) -> DataFrame:
    """Every row that :func:`clean_orders` removes, with the first reason that applies.

    Reasons: ``missing_key``, ``invalid_amount``, and ``superseded`` for a
    valid row whose order keeps another one. Repeated rows count one by one,
    so these rows and the cleaned ones together are exactly ``raw``.
    """
    invalid = raw.withColumn("reject_reason", invalid_reason()).filter(F.col("reject_reason").isNotNull())
    superseded = require_positive(require_keys(raw)).exceptAll(clean_orders(raw))
    return invalid.unionByName(superseded.withColumn("reject_reason", F.lit("superseded")))


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Rows without a null in any column and without a NaN in any float column."""
    return df.dropna(how="any")


def dedup_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; nulls equal nulls and NaN equals NaN."""
    return df.distinct()


def dedup_stored_rows(df: DataFrame) -> DataFrame:
    """:func:`dedup_rows` for a stored table that rarely has copies.

    Equal rows have equal fingerprints. If no fingerprint repeats, there is
    nothing to remove, and the rows need no shuffle. Finding out reads the
    table once.
    """
    repeated = df.groupBy(F.xxhash64(*df.columns).alias("fingerprint")).count().filter("count > 1")
    return dedup_rows(df) if repeated.count() else df


def add_age_band(df: DataFrame, age: str = "customer_age", out: str = "customer_age_group") -> DataFrame:
    """Append the buyer's age band ('Young' < 25 <= 'Adult' < 35 <= 'Senior')."""
    return df.withColumn(out, age_band(age))


def enrich_orders(df: DataFrame) -> DataFrame:
    """Append total_amount, order_year, order_month, order_day and customer_age_group."""
    return df.withColumns(
        {
            "total_amount": order_amount("quantity", "price"),
            "order_year": F.year("order_date"),
            "order_month": F.month("order_date"),
            "order_day": F.dayofmonth("order_date"),
            "customer_age_group": age_band("customer_age"),
        }
    )

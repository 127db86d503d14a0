"""Ranks and tiles over a whole table without a single-task window.

A window with no partition key sorts every row in one task. Instead rows are
range-partitioned on the full sort key, each range is numbered on its own,
and the ranges are shifted by the running count of the ranges before them.
The partition assignment is materialized once, so the counts and the
numbering see the same ranges. Ranges split a hot key value across several
tasks, because the sort key includes the tie-breakers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.runtime import cut_lineage

_PART = "_range_part"
_POS = "_range_pos"
# monotonically_increasing_id() puts the partition id above bit 33 and the
# position within the partition below it.
_POS_MASK = (1 << 33) - 1


def global_row_number(
    df: DataFrame,
    order: Sequence[Column],
    out: str = "row_number",
    num_ranges: int | None = None,
) -> DataFrame:
    """Append 1-based row numbers in ``order`` across the whole DataFrame.

    ``order`` holds sort expressions (``F.col(c).desc()`` and the like). Rows
    equal on every sort expression get distinct numbers in no stated order,
    so callers end ``order`` with a unique key when they need determinism.
    Also appends ``_rows_total``, the number of rows.

    Rows are range-partitioned and sorted within each range; the range and
    the position inside it are stored once (a checkpoint), then shifted by
    the counts of the earlier ranges. There is one shuffle, and no window.
    """
    ranged = _in_ranges(df, order, num_ranges)
    # One row per range: at most n rows, so broadcasting it is bounded.
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_range_rows"))
    offsets = counts.select(_PART, *_offset_and_total())
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(out, F.col("_range_offset") + F.col(_POS) + F.lit(1))
        .drop(_PART, _POS, "_range_offset")
    )


def _in_ranges(df: DataFrame, order: Sequence[Column], num_ranges: int | None) -> DataFrame:
    """The rows with their range and their position in it, stored once."""
    n = num_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id().bitwiseAND(F.lit(_POS_MASK)))
    )


def _offset_and_total() -> list[Column]:
    """For a table with one row per range: the rows before each range, and all rows."""
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return [
        F.coalesce(F.sum("_range_rows").over(before), F.lit(0)).alias("_range_offset"),
        F.sum("_range_rows").over(Window.partitionBy()).alias("_rows_total"),
    ]


def global_rank(
    df: DataFrame,
    by: str,
    spread: Sequence[Column],
    descending: bool = True,
    out: str = "rank",
    num_ranges: int | None = None,
) -> DataFrame:
    """Append SQL's RANK() by one column over the whole DataFrame: equal values share the smallest number.

    ``spread`` orders rows of equal value, so that a very common value is
    split over several ranges. Rows that are equal there too stay together.
    Nulls rank last when descending and first otherwise. Also appends
    ``_rows_total``, the number of rows.

    Within a range, a value's first position is found by a window over that
    range and value. A value that goes on from earlier ranges takes its
    number from the range in which it starts; this needs one row per range.
    """
    order = [F.col(by).desc() if descending else F.col(by).asc(), *spread]
    tied = Window.partitionBy(_PART, by)
    ranged = _in_ranges(df, order, num_ranges).withColumn("_run", F.min(_POS).over(tied))
    ranges = ranged.groupBy(_PART).agg(
        F.count(F.lit(1)).alias("_range_rows"),
        F.min_by(F.struct(by), _POS).alias("_first"),
        F.max_by(F.struct(by), _POS).alias("_last"),
        F.max("_run").alias("_last_run"),
    )
    in_order = Window.orderBy(_PART)
    goes_on = F.coalesce(F.col("_first").eqNullSafe(F.lag("_last").over(in_order)), F.lit(False))
    ranges = ranges.select("*", *_offset_and_total(), goes_on.alias("_goes_on"))
    # Where the last value of a range starts; null if it fills the range and came from before.
    starts = F.when((F.col("_last_run") > 0) | ~F.col("_goes_on"), F.col("_range_offset") + F.col("_last_run"))
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    begun = F.last("_starts", ignorenulls=True).over(earlier)
    ranges = ranges.withColumn("_starts", starts).select(
        _PART, "_range_offset", "_rows_total", F.when(F.col("_goes_on"), begun).otherwise(F.col("_range_offset")).alias("_begun")
    )
    number = F.when(F.col("_run") == 0, F.col("_begun")).otherwise(F.col("_range_offset") + F.col("_run")) + 1
    return ranged.join(F.broadcast(ranges), _PART).withColumn(out, number).drop(_PART, _POS, "_run", "_begun", "_range_offset")


def percent_rank_of(rank: Column, total: Column) -> Column:
    """SQL's PERCENT_RANK from a rank and the number of rows; 0 for a single row."""
    return F.coalesce(F.try_divide(rank - 1, total - 1), F.lit(0.0))


def ntile_of(row_number: Column, total: Column, tiles: int) -> Column:
    """Tile 1..tiles of row ``row_number`` among ``total`` rows, as SQL's NTILE.

    With q = total div tiles and r = total mod tiles, the first r tiles hold
    q + 1 rows and the others q.
    """
    i = row_number.cast("long")
    q = F.floor(total / F.lit(tiles)).cast("long")
    r = (total % F.lit(tiles)).cast("long")
    head = r * (q + 1)
    return (
        F.when(i <= head, F.ceil(F.try_divide(i, q + 1)))
        .otherwise(r + F.ceil(F.try_divide(i - head, q)))
        .cast("int")
    )


def global_ntile(df: DataFrame, order: Sequence[Column], tiles: int, out: str) -> DataFrame:
    """Append SQL NTILE(tiles) in ``order`` over the whole DataFrame."""
    numbered = global_row_number(df, order, out="_row_number")
    return numbered.withColumn(out, ntile_of(F.col("_row_number"), F.col("_rows_total"), tiles)).drop(
        "_row_number", "_rows_total"
    )


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first k rows in ``order``; planned as a per-task top-k, not a full sort."""
    return df.orderBy(*order).limit(k)

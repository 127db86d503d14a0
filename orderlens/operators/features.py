"""Feature transforms: z-score, min-max scaling, dictionary codes and equal-width buckets.

Each statistic is a one-row global aggregate joined back to every row; the
one-row side is broadcast, so the input is scanned twice and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ranking import global_row_number


def _with_stats(df: DataFrame, *aggs) -> DataFrame:
    # A global aggregate has exactly one row, so broadcasting it is bounded.
    return df.crossJoin(F.broadcast(df.agg(*aggs)))


def normalize(df: DataFrame, column: str) -> DataFrame:
    """Append ``<column>_normalized`` = (x - mean) / sample stddev; null when the spread is 0 or undefined."""
    out = f"{column}_normalized"
    s = _with_stats(df, F.avg(column).alias("_mean"), F.stddev_samp(column).alias("_sd"))
    return s.withColumn(
        out, F.when(F.col("_sd") != 0, (F.col(column) - F.col("_mean")) / F.col("_sd"))
    ).drop("_mean", "_sd")


def normalize_minmax(df: DataFrame, column: str) -> DataFrame:
    """Append ``<column>_normalized`` = (x - min) / (max - min); null when max = min."""
    out = f"{column}_normalized"
    s = _with_stats(df, F.min(column).alias("_lo"), F.max(column).alias("_hi"))
    spread = F.col("_hi") - F.col("_lo")
    return s.withColumn(out, F.when(spread != 0, (F.col(column) - F.col("_lo")) / spread)).drop("_lo", "_hi")


def bucketize(df: DataFrame, column: str, buckets: int = 10) -> DataFrame:
    """Append ``<column>_bucket`` in 0..buckets-1 by equal-width ranges between min and max.

    The maximum falls in the last bucket, a constant column in bucket 0 and
    a null value in no bucket.
    """
    out = f"{column}_bucket"
    s = _with_stats(df, F.min(column).alias("_lo"), F.max(column).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(buckets))
    raw = F.floor((F.col(column) - F.col("_lo")) / width)
    bucket = (
        F.when(F.col(column).isNull(), F.lit(None))
        .when(F.col("_hi") == F.col("_lo"), F.lit(0))
        .when(raw >= buckets, F.lit(buckets - 1))
        .otherwise(raw)
    )
    return s.withColumn(out, bucket.cast("int")).drop("_lo", "_hi")


def category_dictionary(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values with dense 0-based codes in ascending code-point order.

    The distinct values are numbered with the distributed range numbering,
    so a high-cardinality column is not sorted in one task.
    """
    values = df.select(column).filter(F.col(column).isNotNull()).distinct()
    numbered = global_row_number(values, [F.col(column).asc()], out="_code")
    return numbered.select(column, (F.col("_code") - 1).cast("int").alias(f"{column}_encoded"))


def encode_categorical(df: DataFrame, column: str) -> DataFrame:
    """Append ``<column>_encoded``, the value's dictionary code; null stays null."""
    return df.join(category_dictionary(df, column), column, "left").select(*df.columns, f"{column}_encoded")

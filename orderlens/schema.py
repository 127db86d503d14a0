"""Column names and Spark schemas of the order data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields of one order record, as every source delivers them.
ORDER_FIELDS: list[tuple[str, T.DataType]] = [
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("product_id", T.StringType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("quantity", T.IntegerType()),
    ("price", T.DoubleType()),
    ("order_date", T.DateType()),
    ("customer_age", T.IntegerType()),
    ("customer_gender", T.StringType()),
]
ORDER_FIELD_NAMES = [name for name, _ in ORDER_FIELDS]

ORDER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ORDER_FIELDS])

# The order feed adds the landing time of each record.
ORDER_FEED_SCHEMA = T.StructType(
    ORDER_SCHEMA.fields + [T.StructField("loaded_at", T.TimestampType(), True)]
)
ORDER_FEED_COLUMNS = ORDER_FEED_SCHEMA.fieldNames()

# Columns that enrichment appends to a cleaned order.
ENRICHMENT_COLUMNS = [
    "total_amount",
    "order_year",
    "order_month",
    "order_day",
    "customer_age_group",
]
ENRICHED_COLUMNS = ORDER_FEED_COLUMNS + ENRICHMENT_COLUMNS

KEY_COLUMNS = ["order_id", "customer_id", "product_id"]

"""Declared schemas of the raw tables.

The order system delivers these columns and types; readers enforce them so
that a file with a drifted type fails loudly or is cast, never silently
re-typed by inference.
"""

from pyspark.sql import types as T

# One row per order line: the fact table.
ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_ts", T.TimestampNTZType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("segment", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("sales", T.DecimalType(18, 4)),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("discount", T.DecimalType(4, 2)),
        T.StructField("profit", T.DecimalType(18, 4)),
        T.StructField("delivery_mode", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# One row per logged return of a whole order; an order may be logged again.
ORDER_RETURNS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("returned", T.StringType()),
        T.StructField("return_reason", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

# Sales representatives by area and branch; area matches order_lines.region.
MANAGERS_SCHEMA = T.StructType(
    [
        T.StructField("area", T.StringType()),
        T.StructField("branch", T.StringType()),
        T.StructField("sales_rep", T.StringType()),
    ]
)

# What visitors of the web shop do; ts is local time.
EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

ORDER_LINES_COLUMNS = [f.name for f in ORDER_LINES_SCHEMA.fields]

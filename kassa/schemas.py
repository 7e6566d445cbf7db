"""Schemas of the retail tables, as DDL strings and StructTypes.

Two flows never meet: sales lines (batch, from CSV exports) and purchase
events (stream, from JSON files into a Parquet log).
"""

from __future__ import annotations

from pyspark.sql import types as T

SALE_COLUMNS = (
    "transaction_id",
    "customer_id",
    "product",
    "category",
    "price",
    "quantity",
    "transaction_date",
)

# Raw export: every cell as written.
SALE_RAW = T.StructType([T.StructField(c, T.StringType(), True) for c in SALE_COLUMNS])

# Declared types of a sales CSV export.  Columns bind by position.
SALE = T.StructType(
    [
        T.StructField("transaction_id", T.StringType(), True),
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("product", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("transaction_date", T.StringType(), True),
    ]
)

# The clean ("silver") layer.
CLEAN_SALE = T.StructType(
    [
        T.StructField("transaction_id", T.StringType(), True),
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("product", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("transaction_date", T.DateType(), True),
        T.StructField("total_amount", T.DoubleType(), True),
    ]
)
CLEAN_COLUMNS = tuple(f.name for f in CLEAN_SALE.fields)

EVENT_COLUMNS = ("user_id", "product", "price", "city", "timestamp")

# A purchase event as it travels through the stream and the log: the
# timestamp stays text in storage and is parsed on read.
EVENT_DDL = "user_id INT, product STRING, price DOUBLE, city STRING, timestamp STRING"
EVENT = T.StructType(
    [
        T.StructField("user_id", T.IntegerType(), True),
        T.StructField("product", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("timestamp", T.StringType(), True),
    ]
)

# An event with its time parsed to a local date-time without zone.
TIMED_EVENT = T.StructType(
    [
        T.StructField("user_id", T.IntegerType(), True),
        T.StructField("product", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("timestamp", T.TimestampNTZType(), True),
    ]
)

# One line of a landed JSON event file.
EVENT_DROP = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("dropped_at", T.TimestampNTZType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

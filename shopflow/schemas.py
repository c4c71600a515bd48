"""Declared schemas and fixed values of the storefront event model.

Events arrive as one flat UTF-8 JSON object per message on two topics, one per
event type.  The schemas below are applied on read; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Topic names: a fixed prefix followed by the event type.
TOPIC_PREFIX = "shop-"
VIEW_TOPIC = "shop-view"
PURCHASE_TOPIC = "shop-purchase"

# The only response code that counts as a successful event.
OK_CODES = (200,)

# Fixed USD to EUR rate applied to every amount, whatever its currency label.
EUR_RATE = 0.92

# Location given to an event whose address cannot be located.
UNKNOWN = "Unknown"
UNKNOWN_LOC = "0,0"

# Text layout of event timestamps on the wire (whole seconds, no zone).
WIRE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _fields(*pairs):
    return [StructField(name, dtype, True) for name, dtype in pairs]


VIEW_SCHEMA = StructType(
    _fields(
        ("timestamp", TimestampType()),
        ("event", StringType()),
        ("ip", StringType()),
        ("user_id", StringType()),
        ("product_id", StringType()),
        ("product_name", StringType()),
        ("product_price", DoubleType()),
        ("product_category", StringType()),
        ("currency", StringType()),
        ("product_section", StringType()),
        ("response_code", IntegerType()),
        ("device_type", StringType()),
        ("os", StringType()),
        ("browser", StringType()),
    )
)

# Purchase fields: quantity sits before response_code, so the view schema is not
# a positional prefix of this one.  Fields are always matched by name.
PURCHASE_SCHEMA = StructType(
    _fields(
        ("timestamp", TimestampType()),
        ("event", StringType()),
        ("ip", StringType()),
        ("user_id", StringType()),
        ("product_id", StringType()),
        ("product_name", StringType()),
        ("product_price", DoubleType()),
        ("product_category", StringType()),
        ("currency", StringType()),
        ("product_section", StringType()),
        ("quantity", IntegerType()),
        ("response_code", IntegerType()),
        ("device_type", StringType()),
        ("os", StringType()),
        ("browser", StringType()),
        ("payment_method", StringType()),
        ("total_amount", DoubleType()),
        ("shipping_method", StringType()),
        ("shipping_cost", IntegerType()),
    )
)

SCHEMA_BY_TOPIC = {VIEW_TOPIC: VIEW_SCHEMA, PURCHASE_TOPIC: PURCHASE_SCHEMA}

# One delivered message, as the library works with it.
WIRE_SCHEMA = StructType(
    _fields(
        ("topic", StringType()),
        ("kafka_partition", IntegerType()),
        ("kafka_offset", LongType()),
        ("broker_ts", TimestampType()),
        ("record_key", BinaryType()),
        ("payload", BinaryType()),
    )
)

# Stored layout of message files: broker time is a wall-clock value without zone.
WIRE_FILE_SCHEMA = StructType(
    _fields(
        ("topic", StringType()),
        ("kafka_partition", IntegerType()),
        ("kafka_offset", LongType()),
        ("broker_ts", TimestampNTZType()),
        ("record_key", BinaryType()),
        ("payload", BinaryType()),
    )
)

CATALOG_SCHEMA = StructType(
    _fields(
        ("row_no", LongType()),
        ("sku", StringType()),
        ("name", StringType()),
        ("price", DoubleType()),
        ("terms", StringType()),
        ("currency", StringType()),
        ("section", StringType()),
    )
)

# Catalog CSV columns as written by the storefront export (no row number).
CATALOG_CSV_SCHEMA = StructType([f for f in CATALOG_SCHEMA.fields if f.name != "row_no"])

IP_RANGE_SCHEMA = StructType(
    _fields(
        ("range_id", LongType()),
        ("ip_start", LongType()),
        ("ip_end", LongType()),
        ("city", StringType()),
        ("region", StringType()),
        ("country", StringType()),
        ("loc", StringType()),
    )
)

LOCATION_FIELDS = ("city", "region", "country", "loc")

COUNT_FILE_SCHEMA = StructType(
    _fields(
        ("file_path", StringType()),
        ("stream", StringType()),
        ("batch_id", LongType()),
        ("country", StringType()),
        ("product_category", StringType()),
        ("total", LongType()),
        ("written_at", TimestampType()),
    )
)

"""Batch readers for the stored storefront tables.

Each reader selects and casts its columns to the declared schema by name, so a
file with extra columns or a slightly different physical type still loads the
same way.  Readers only declare the plan; column pruning and filters reach the
Parquet scan through Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from shopflow.schemas import CATALOG_SCHEMA, COUNT_FILE_SCHEMA, IP_RANGE_SCHEMA, WIRE_SCHEMA
from shopflow.session import ensure_utc


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stored_schema(schema: StructType) -> StructType:
    """The schema as files hold it: timestamps are wall-clock values without a zone."""
    return StructType([StructField(f.name, TimestampNTZType() if isinstance(f.dataType, TimestampType) else f.dataType) for f in schema.fields])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_wire_records(spark: SparkSession, root: str) -> DataFrame:
    """Delivered messages: topic, partition, offset, broker time, key and payload."""
    ensure_utc(spark)
    return conform(spark.read.parquet(table_path(root, "wire_records")), WIRE_SCHEMA)


def read_products(spark: SparkSession, root: str) -> DataFrame:
    """The product catalog, one row per catalog line with its line number."""
    return conform(spark.read.schema(CATALOG_SCHEMA).parquet(table_path(root, "products")), CATALOG_SCHEMA)


def read_ip_ranges(spark: SparkSession, root: str) -> DataFrame:
    """IPv4 address ranges with the location they map to."""
    return conform(spark.read.parquet(table_path(root, "ip_ranges")), IP_RANGE_SCHEMA)


def read_count_files(spark: SparkSession, root: str) -> DataFrame:
    """Rows of a stored count folder, one per (file, key)."""
    ensure_utc(spark)
    return conform(spark.read.schema(stored_schema(COUNT_FILE_SCHEMA)).parquet(table_path(root, "count_files")), COUNT_FILE_SCHEMA)

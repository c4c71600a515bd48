"""Dashboard reports from a stored, append-only count folder.

The count folder holds one file per batch write and one row per key in a file.
Batches may have been written twice and batch ids reused after a restart, so a
reader never de-duplicates by batch id: every stored row counts and the totals
are plain sums per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.schemas import COUNT_FILE_SCHEMA
from shopflow.sources.tables import read_count_files

STREAM_KEYS = ["stream", "country", "product_category"]


def read_count_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every file of a count folder with the declared schema."""
    return spark.read.schema(COUNT_FILE_SCHEMA).parquet(path)


def merge_counts(counts: DataFrame) -> DataFrame:
    """Sum ``total`` per (stream, country, product_category); partial sums are taken map-side."""
    return counts.groupBy(*STREAM_KEYS).agg(F.sum("total").cast("long").alias("total"))


def views_and_purchases(counts: DataFrame, key: str) -> DataFrame:
    """Views and purchases per ``key``: sums over rows of each stream, 0 when a side has none."""
    def side(name: str):
        return F.coalesce(F.sum(F.when(F.col("stream") == name, F.col("total"))), F.lit(0)).cast("long")

    return counts.groupBy(key).agg(side("view").alias("total_views"), side("purchase").alias("total_purchases"))


def purchase_share(counts: DataFrame) -> DataFrame:
    """Each category's percentage of its country's stored purchases."""
    purchases = counts.where(F.col("stream") == "purchase")
    totals = purchases.groupBy("country", "product_category").agg(F.sum("total").cast("long").alias("total_purchases"))
    country_total = F.sum("total_purchases").over(Window.partitionBy("country"))
    pct = F.try_divide(F.lit(100.0) * F.col("total_purchases").cast("double"), country_total.cast("double"))
    return totals.withColumn("purchase_pct", pct)


def merge_batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sum the stored count folder over all batches so each key appears once."""
    return merge_counts(read_count_files(spark, root))


def dashboard_activity_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Chart one from stored counts: views and purchases per country."""
    return views_and_purchases(read_count_files(spark, root), "country")


def dashboard_activity_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Chart three from stored counts: views and purchases per product category."""
    return views_and_purchases(read_count_files(spark, root), "product_category")


def dashboard_purchase_share(spark: SparkSession, root: str) -> DataFrame:
    """Chart two from stored counts: each category's share of its country's purchases."""
    return purchase_share(read_count_files(spark, root))


# -- reference SQL (DuckDB) ----------------------------------------------------------------------

MERGE_BATCH_COUNTS_SQL = """SELECT stream, country, product_category, sum(total)::BIGINT AS total FROM count_files GROUP BY ALL"""

DASHBOARD_ACTIVITY_BY_COUNTRY_SQL = """SELECT country,
  coalesce(sum(total) FILTER (WHERE stream = 'view'), 0)::BIGINT AS total_views,
  coalesce(sum(total) FILTER (WHERE stream = 'purchase'), 0)::BIGINT AS total_purchases
FROM count_files GROUP BY ALL"""

DASHBOARD_ACTIVITY_BY_CATEGORY_SQL = """SELECT product_category,
  coalesce(sum(total) FILTER (WHERE stream = 'view'), 0)::BIGINT AS total_views,
  coalesce(sum(total) FILTER (WHERE stream = 'purchase'), 0)::BIGINT AS total_purchases
FROM count_files GROUP BY ALL"""

DASHBOARD_PURCHASE_SHARE_SQL = """WITH c AS (
  SELECT country, product_category, sum(total)::BIGINT AS total_purchases FROM count_files WHERE stream = 'purchase' GROUP BY ALL)
SELECT *, 100.0 * total_purchases / NULLIF(sum(total_purchases) OVER (PARTITION BY country), 0) AS purchase_pct FROM c"""

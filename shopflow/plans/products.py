"""Catalog jobs: load the catalog, attach it to events, and audit prices and unknown SKUs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.context import Storefront
from shopflow.operators.catalog import EVENT_PRODUCT_FIELDS, first_row_per_sku
from shopflow.operators.events import successful
from shopflow.plans.sqlbase import EVENTS
from shopflow.sources.catalog_csv import read_catalog_csv

_META = ["topic", "kafka_partition", "kafka_offset"]


def load_product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """First catalog row of every non-null SKU, with the number of rows that share the SKU."""
    return first_row_per_sku(Storefront(spark, root).products)


def load_product_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The same first-row-per-SKU catalog, read from the storefront's CSV export."""
    return first_row_per_sku(read_catalog_csv(spark, path))


def attach_product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every decoded record with its product fields replaced by the catalog's first row for its SKU."""
    sf = Storefront(spark, root)
    events = sf.events(["product_id"], _META)
    attached = sf.catalog.attach(events)
    return attached.select(*_META, "product_id", *EVENT_PRODUCT_FIELDS, "in_catalog")


def price_mismatch_vs_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Records whose sent product price differs from the catalog price of their SKU (null-aware)."""
    sf = Storefront(spark, root)
    events = sf.events(["product_id", "product_price"], _META)
    priced = sf.catalog.with_catalog_price(events)
    return priced.where(~F.col("product_price").eqNullSafe(F.col("catalog_price"))).select(
        *_META, "product_id", F.col("product_price").alias("event_price"), "catalog_price"
    )


def unknown_sku_events(spark: SparkSession, root: str) -> DataFrame:
    """Successful view and purchase counts per product id that is null or not in the catalog."""
    sf = Storefront(spark, root)
    events = successful(sf.events(["response_code", "product_id"], []))
    unknown = sf.catalog.unknown(events)
    return unknown.groupBy("product_id").agg(
        F.count(F.when(F.col("is_view"), F.lit(1))).alias("views"),
        F.count(F.when(~F.col("is_view"), F.lit(1))).alias("purchases"),
    )


# -- reference SQL (DuckDB) ----------------------------------------------------------------------

_FIRST_ROWS = """first_rows AS (
  SELECT sku, name, price, terms, currency, section, duplicate_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY row_no) AS k, count(*) OVER (PARTITION BY sku) AS duplicate_rows
    FROM products WHERE sku IS NOT NULL) WHERE k = 1)"""

LOAD_PRODUCT_CATALOG_SQL = f"""WITH {_FIRST_ROWS}
SELECT sku, name, price, terms, currency, section, duplicate_rows::BIGINT AS duplicate_rows FROM first_rows"""

ATTACH_PRODUCT_CATALOG_SQL = f"""WITH {EVENTS}, {_FIRST_ROWS}
SELECT e.topic, e.kafka_partition, e.kafka_offset, e.product_id, c.name AS product_name, c.price AS product_price,
  c.terms AS product_category, c.currency, c.section AS product_section, c.sku IS NOT NULL AS in_catalog
FROM events e LEFT JOIN first_rows c ON e.product_id = c.sku"""

PRICE_MISMATCH_VS_CATALOG_SQL = f"""WITH {EVENTS}, {_FIRST_ROWS}
SELECT e.topic, e.kafka_partition, e.kafka_offset, e.product_id, e.product_price AS event_price, c.price AS catalog_price
FROM events e JOIN first_rows c ON e.product_id = c.sku WHERE e.product_price IS DISTINCT FROM c.price"""

UNKNOWN_SKU_EVENTS_SQL = f"""WITH {EVENTS}
SELECT product_id, count(*) FILTER (WHERE is_view)::BIGINT AS views, count(*) FILTER (WHERE NOT is_view)::BIGINT AS purchases
FROM ok_events WHERE product_id IS NULL OR product_id NOT IN (SELECT sku FROM products WHERE sku IS NOT NULL)
GROUP BY ALL"""


def products_never_viewed(spark: SparkSession, root: str) -> DataFrame:
    """Catalog products (first row per SKU) that no successful view asked for.

    An anti join of the catalog against the viewed product ids; the distinct
    viewed ids are reduced map-side before the shuffle, so a best-selling product
    costs one row per task, not one per view.
    """
    sf = Storefront(spark, root)
    viewed = (
        successful(sf.views(["response_code", "product_id"], []))
        .where(F.col("product_id").isNotNull())
        .select(F.col("product_id").alias("__viewed"))
        .distinct()
    )
    catalog = first_row_per_sku(sf.products)
    return catalog.join(viewed, F.col("sku") == F.col("__viewed"), "left_anti").select(
        "sku", "name", "terms", "section", "price"
    )


PRODUCTS_NEVER_VIEWED_SQL = f"""WITH {EVENTS}, {_FIRST_ROWS}
SELECT sku, name, terms, section, price FROM first_rows
WHERE sku NOT IN (SELECT product_id FROM ok_events WHERE is_view AND product_id IS NOT NULL)"""

"""The product catalog: first row per SKU and the event-side lookup.

The catalog may repeat a SKU; the first line in file order is the one events
use.  ``min_by`` keeps that row in a partial (map-side) aggregate, so a SKU
repeated many times never gathers its rows in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.joins import DEFAULT_BROADCAST_LIMIT, SessionLookups, SizeBound, measure

CATALOG_FIELDS = ("name", "price", "terms", "currency", "section")
_TEXT = ("sku", "name", "terms", "currency", "section")
# Event product fields filled from the catalog, in the same order as CATALOG_FIELDS.
EVENT_PRODUCT_FIELDS = ("product_name", "product_price", "product_category", "currency", "product_section")


def first_row_per_sku(products: DataFrame) -> DataFrame:
    """One row per non-null SKU (exact text) with the smallest ``row_no``, and how many rows share it."""
    first = F.min_by(F.struct(*[F.col(c) for c in CATALOG_FIELDS]), F.col("row_no"))
    return (
        products.where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(first.alias("first"), F.count(F.lit(1)).alias("duplicate_rows"))
        .select("sku", *[F.col(f"first.{c}").alias(c) for c in CATALOG_FIELDS], "duplicate_rows")
    )


@dataclass
class Catalog:
    """First catalog row per SKU, with a measured size bound for the event join."""

    table: DataFrame
    bound: SizeBound
    limit_bytes: int = DEFAULT_BROADCAST_LIMIT

    @classmethod
    def from_products(cls, products: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> "Catalog":
        """First rows per SKU; the broadcast bound is measured from the catalog rows."""
        bound = measure(products, None, _TEXT, fixed_bytes=48)
        return cls(first_row_per_sku(products), bound, limit_bytes)

    @classmethod
    def built(cls, products: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> "Catalog":
        """First rows per SKU built once and cached; the bound is the cached table's exact size."""
        table = first_row_per_sku(products).persist()
        return cls(table, measure(table, None, _TEXT, fixed_bytes=48), limit_bytes)

    @classmethod
    def shared(cls, products: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> "Catalog":
        """The session's built catalog for these catalog files (built on first use)."""
        return SessionLookups.get(
            f"catalog:{limit_bytes}",
            products,
            lambda cacheable: cls.built(products, limit_bytes) if cacheable else cls.from_products(products, limit_bytes),
        )

    def release(self) -> None:
        self.table.unpersist()

    def _lookup(self, cols: list) -> DataFrame:
        lookup = self.table.select(*cols)
        return F.broadcast(lookup) if self.bound.fits(self.limit_bytes) else lookup

    def attach(self, events: DataFrame, product_col: str = "product_id") -> DataFrame:
        """Replace the event's product fields with the catalog's; adds ``in_catalog``.

        Every event is kept once.  With a null or unknown product id the product
        fields become null and ``in_catalog`` is false.
        """
        base = events.drop(*[c for c in EVENT_PRODUCT_FIELDS if c in events.columns])
        lookup = self._lookup(
            [F.col("sku").alias("__sku")]
            + [F.col(c).alias(f"__cat_{e}") for c, e in zip(CATALOG_FIELDS, EVENT_PRODUCT_FIELDS)]
        )
        joined = base.join(lookup, F.col(product_col) == F.col("__sku"), "left")
        out = [F.col(c) for c in base.columns]
        out += [F.col(f"__cat_{e}").alias(e) for e in EVENT_PRODUCT_FIELDS]
        out.append(F.col("__sku").isNotNull().alias("in_catalog"))
        return joined.select(*out)

    def with_catalog_price(self, events: DataFrame, product_col: str = "product_id") -> DataFrame:
        """Inner join adding ``catalog_price`` to events whose product id is a catalog SKU."""
        lookup = self._lookup([F.col("sku").alias("__sku"), F.col("price").alias("catalog_price")])
        return events.join(lookup, F.col(product_col) == F.col("__sku"), "inner").drop("__sku")

    def unknown(self, events: DataFrame, product_col: str = "product_id") -> DataFrame:
        """Events whose product id is null or no SKU (anti join)."""
        skus = self._lookup([F.col("sku").alias("__sku")])
        return events.join(skus, F.col(product_col) == F.col("__sku"), "left_anti")

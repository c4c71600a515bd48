"""One place that opens a storefront data folder for the jobs.

A :class:`Storefront` reads the four stored tables lazily and builds the two
lookup structures (address segments and first catalog rows) at most once, each
behind a measured size bound.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.catalog import Catalog
from shopflow.operators.events import decode_events, decode_topic, successful
from shopflow.operators.geo import IpLocator
from shopflow.schemas import PURCHASE_TOPIC, VIEW_TOPIC
from shopflow.session import ensure_utc
from shopflow.sources.tables import read_count_files, read_ip_ranges, read_products, read_wire_records


class Storefront:
    """Tables and lookups of one storefront data folder."""

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark = spark
        self.root = root

    @cached_property
    def wire(self) -> DataFrame:
        return read_wire_records(self.spark, self.root)

    @cached_property
    def products(self) -> DataFrame:
        return read_products(self.spark, self.root)

    @cached_property
    def ip_ranges(self) -> DataFrame:
        return read_ip_ranges(self.spark, self.root)

    @cached_property
    def count_files(self) -> DataFrame:
        return read_count_files(self.spark, self.root)

    @cached_property
    def locator(self) -> IpLocator:
        return IpLocator.shared(self.ip_ranges)

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog.shared(self.products)

    def views(self, fields: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
        """Decoded records of the view topic."""
        return decode_topic(self.wire, VIEW_TOPIC, fields, keep)

    def purchases(self, fields: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
        """Decoded records of the purchase topic."""
        return decode_topic(self.wire, PURCHASE_TOPIC, fields, keep)

    def events(self, fields: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
        """Decoded records of both topics in one pass, with an ``is_view`` flag."""
        keep = ["topic"] if keep is None else keep
        decoded = decode_events(self.wire, fields, list(dict.fromkeys(keep + ["topic"])))
        return decoded.withColumn("is_view", F.col("topic") == F.lit(VIEW_TOPIC))

    def located_events(self, fields: list[str], keep: list[str] | None = None) -> DataFrame:
        """Successful records of both topics with their location, in one scan and one join."""
        wanted = list(dict.fromkeys(list(fields) + ["response_code", "ip"]))
        return self.locator.locate(successful(self.events(wanted, keep)))

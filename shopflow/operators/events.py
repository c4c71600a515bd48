"""Event decoding, the success filter and row enrichment.

Both topics are decoded in a single pass over the message table: every view
field also exists, with the same type, in the purchase schema, so one parse with
the purchase schema serves both and purchase-only fields are nulled on views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopflow.functions.money import to_eur, total_with_shipping
from shopflow.functions.wire import with_decoded
from shopflow.operators.geo import IpLocator
from shopflow.schemas import (
    EUR_RATE,
    LOCATION_FIELDS,
    OK_CODES,
    PURCHASE_SCHEMA,
    PURCHASE_TOPIC,
    SCHEMA_BY_TOPIC,
    VIEW_SCHEMA,
    VIEW_TOPIC,
)

# Message columns carried next to decoded fields by default.
RECORD_META = ["topic", "kafka_partition", "kafka_offset", "broker_ts"]

VIEW_FIELDS = [f.name for f in VIEW_SCHEMA.fields]
PURCHASE_FIELDS = [f.name for f in PURCHASE_SCHEMA.fields]
PURCHASE_ONLY = [f for f in PURCHASE_FIELDS if f not in VIEW_FIELDS]

ENRICHED_VIEW_COLUMNS = [c for c in VIEW_FIELDS if c not in ("response_code", "event", "ip")] + list(LOCATION_FIELDS)
ENRICHED_PURCHASE_COLUMNS = (
    [c for c in PURCHASE_FIELDS if c not in ("response_code", "event", "ip", "currency")]
    + list(LOCATION_FIELDS)
    + ["total_price"]
)


def _narrow(schema: StructType, fields: list[str] | None) -> StructType:
    if fields is None:
        return schema
    wanted = set(fields)
    return StructType([f for f in schema.fields if f.name in wanted])


def decode_topic(wire: DataFrame, topic: str, fields: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Records of one topic with its schema's fields (or just ``fields``) decoded.

    The topic filter is pushed to the scan.  One output row per record.
    """
    keep = RECORD_META if keep is None else keep
    records = wire.where(F.col("topic") == F.lit(topic))
    return with_decoded(records, "payload", _narrow(SCHEMA_BY_TOPIC[topic], fields), keep)


def decode_events(wire: DataFrame, fields: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Records of both topics, each decoded by its own topic's schema, in one pass.

    Purchase-only fields are null on view records.  Records of other topics are
    left out.
    """
    keep = RECORD_META if keep is None else keep
    records = wire.where(F.col("topic").isin(VIEW_TOPIC, PURCHASE_TOPIC))
    decoded = with_decoded(records, "payload", _narrow(PURCHASE_SCHEMA, fields), list(dict.fromkeys(keep + ["topic"])))
    is_purchase = F.col("topic") == F.lit(PURCHASE_TOPIC)
    cols = [F.col(c) for c in keep]
    for f in _narrow(PURCHASE_SCHEMA, fields).fields:
        cols.append(F.when(is_purchase, F.col(f.name)).alias(f.name) if f.name in PURCHASE_ONLY else F.col(f.name))
    return decoded.select(*cols)


def successful(df: DataFrame, codes: tuple[int, ...] = OK_CODES) -> DataFrame:
    """Keep records whose decoded response code is one of ``codes`` (exactly 200 by default)."""
    return df.where(F.col("response_code").isin(*codes))


def convert_view_prices(views: DataFrame, rate: float = EUR_RATE) -> DataFrame:
    """Price in euros; the currency label is left as sent."""
    return views.withColumn("product_price", to_eur(F.col("product_price"), rate))


def convert_purchase_amounts(purchases: DataFrame, rate: float = EUR_RATE) -> DataFrame:
    """Price, amount and shipping each converted from its own sent value."""
    return purchases.withColumns(
        {
            "product_price": to_eur(F.col("product_price"), rate),
            "total_amount": to_eur(F.col("total_amount"), rate),
            "shipping_cost": to_eur(F.col("shipping_cost"), rate),
        }
    )


def add_total_price(purchases: DataFrame) -> DataFrame:
    """``total_price`` = converted amount + converted shipping, not rounded again."""
    return purchases.withColumn("total_price", total_with_shipping(F.col("total_amount"), F.col("shipping_cost")))


def enrich_views(views: DataFrame, locator: IpLocator, rate: float = EUR_RATE) -> DataFrame:
    """Enriched successful views: euro price and location; code, event and address dropped."""
    located = locator.locate(convert_view_prices(successful(views), rate))
    return located.select(*ENRICHED_VIEW_COLUMNS)


def enrich_purchases(purchases: DataFrame, locator: IpLocator, rate: float = EUR_RATE) -> DataFrame:
    """Enriched successful purchases: euro amounts, total with shipping and location."""
    converted = add_total_price(convert_purchase_amounts(successful(purchases), rate))
    return locator.locate(converted).select(*ENRICHED_PURCHASE_COLUMNS)

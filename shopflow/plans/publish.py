"""Publishing events back to topics: encode, route and write.

These are the producer's data steps run on stored events: optionally refresh
product fields from the catalog and recompute the purchase line total, encode
each event as one JSON object, and route it to ``shop-<event>``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.context import Storefront
from shopflow.functions.money import line_total
from shopflow.functions.wire import encode_json, route_topic
from shopflow.schemas import PURCHASE_SCHEMA, TOPIC_PREFIX, VIEW_SCHEMA
from shopflow.session import fresh_work_dir
from shopflow.sources.messages import TopicFiles, publish, read_published


def encode_records(events: DataFrame, schema, prefix: str = TOPIC_PREFIX, keep: list[str] | None = None) -> DataFrame:
    """Keyless ``(topic, key, value)`` records for events with a non-null ``event``."""
    keep = keep or []
    value = F.encode(encode_json(schema), "UTF-8")
    return events.where(F.col("event").isNotNull()).select(
        route_topic(F.col("event"), prefix).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        value.alias("value"),
        *keep,
    )


def republish_records(sf: Storefront, prefix: str = TOPIC_PREFIX) -> DataFrame:
    views = encode_records(sf.views(keep=[]), VIEW_SCHEMA, prefix)
    purchases = encode_records(sf.purchases(keep=[]), PURCHASE_SCHEMA, prefix)
    return views.unionByName(purchases)


def republish_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish every decoded event with an event type back as JSON; returns what was written."""
    sink = TopicFiles(out or os.path.join(fresh_work_dir(spark, "republish"), "topics"))
    publish(republish_records(Storefront(spark, root)), sink)
    return read_published(spark, sink, ["topic", "key", "value"])


def refreshed_records(sf: Storefront, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Events with catalog product fields and recomputed purchase totals, encoded and routed."""
    keep = ["kafka_partition", "kafka_offset"]
    meta = [F.col("kafka_partition").alias("source_partition"), F.col("kafka_offset").alias("source_offset")]

    views = sf.catalog.attach(sf.views(keep=keep))
    purchases = sf.catalog.attach(sf.purchases(keep=keep))
    purchases = purchases.withColumn("total_amount", line_total(F.col("product_price"), F.col("quantity")))
    out = []
    for df, schema in ((views, VIEW_SCHEMA), (purchases, PURCHASE_SCHEMA)):
        rec = encode_records(df, schema, prefix, keep)
        out.append(rec.select("topic", *meta, "value"))
    return out[0].unionByName(out[1])


def republish_with_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Refresh events from the catalog, recompute totals, publish them, and return what was written."""
    sink = TopicFiles(out or os.path.join(fresh_work_dir(spark, "republish_catalog"), "topics"))
    records = refreshed_records(Storefront(spark, root))
    publish(records.withColumn("key", F.lit(None).cast("binary")), sink)
    return read_published(spark, sink, ["topic", "source_partition", "source_offset", "value"])

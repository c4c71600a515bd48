"""Streaming jobs that append rows to tables with Spark's exactly-once file sink.

The Parquet file sink keeps a log of committed files next to the data, so a
restarted query neither loses nor repeats rows, and readers of the folder see
only committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions.wire import with_decoded
from shopflow.operators.events import enrich_purchases, enrich_views, successful
from shopflow.operators.geo import IpLocator
from shopflow.plans.records import quarantine_table
from shopflow.schemas import EUR_RATE, PURCHASE_SCHEMA, PURCHASE_TOPIC, VIEW_SCHEMA, VIEW_TOPIC
from shopflow.sources.messages import KafkaTopics, MessageFiles, read_message_stream
from shopflow.streaming.counts import TOPIC, VIEW, ensure_paired, only_topic


def append_to_table(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table with a checkpoint.

    A new checkpoint on a table that has data is refused: batch numbers start again,
    and the table would ignore those that it has seen.
    """
    ensure_paired(stream.sparkSession, path, checkpoint)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(path)


def replay_stream(spark: SparkSession, source: KafkaTopics | MessageFiles) -> DataFrame:
    """Stored or live topic records as a stream, every record once per stored copy."""
    return read_message_stream(spark, source)


def enriched_view_stream(spark: SparkSession, source: KafkaTopics | MessageFiles, locator: IpLocator, rate: float = EUR_RATE, topic: str = VIEW_TOPIC) -> DataFrame:
    """Enriched successful views as a stream (stream-static join against the address segments)."""
    records = read_message_stream(spark, only_topic(source, topic))
    return enrich_views(with_decoded(records, "payload", VIEW_SCHEMA, keep=[]), locator, rate)


def enriched_purchase_stream(spark: SparkSession, source: KafkaTopics | MessageFiles, locator: IpLocator, rate: float = EUR_RATE, topic: str = PURCHASE_TOPIC) -> DataFrame:
    """Enriched successful purchases as a stream: euro amounts, total with shipping and location."""
    records = read_message_stream(spark, only_topic(source, topic))
    return enrich_purchases(with_decoded(records, "payload", PURCHASE_SCHEMA, keep=[]), locator, rate)


def quarantine_stream(spark: SparkSession, source: KafkaTopics | MessageFiles) -> DataFrame:
    """Records whose payload is missing or not one JSON object, as a stream."""
    return quarantine_table(read_message_stream(spark, source))


def windowed_counts(
    spark: SparkSession,
    source: KafkaTopics | MessageFiles,
    locator: IpLocator,
    window: str = "1 hour",
    delay: str = "2 hours",
    topics: dict[str, str] = TOPIC,
) -> DataFrame:
    """Event-time counts per (window, stream, country, category), closed by a watermark.

    The watermark trails the newest event time seen by ``delay``.  A record whose
    event time is behind the watermark in force when its batch starts (the one
    computed after the batch before) is dropped; a window is emitted once the
    watermark reaches its end, and never changes after that.
    """
    records = read_message_stream(spark, source)
    decoded = with_decoded(records, "payload", PURCHASE_SCHEMA, keep=["topic"])
    events = successful(decoded.select("topic", "timestamp", "response_code", "ip", "product_category"))
    events = events.where(F.col("timestamp").isNotNull() & F.col("topic").isin(*topics.values()))
    located = locator.locate(events)
    stream = F.when(F.col("topic") == F.lit(topics[VIEW]), F.lit("view")).otherwise(F.lit("purchase"))
    counted = (
        located.withWatermark("timestamp", delay)
        .groupBy(F.window("timestamp", window).alias("w"), stream.alias("stream"), "country", "product_category")
        .agg(F.count(F.lit(1)).alias("total"))
    )
    return counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "stream", "country", "product_category", "total"
    )

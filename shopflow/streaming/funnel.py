"""The funnel pairing while both topics stream, exact however late a record comes.

Every batch is stored and paired with the events of the same visitors and products around it, so
a late view also reaches purchases of earlier batches.  A batch writes the best view that it
knows for each purchase concerned; of all that were written for a purchase, the best one counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.plans.funnel import pair_events
from shopflow.sources.messages import KafkaTopics, MessageFiles, read_message_stream
from shopflow.streaming.counts import TOPIC, ensure_paired
from shopflow.streaming.visitor_events import MESSAGE_COLUMNS, VisitorEvents, read_batches

_PURCHASE = ["purchase_partition", "purchase_offset"]
_VIEW = ["view_partition", "view_offset", "view_code", "seconds_between"]
_PAIRS = "purchase_partition int, purchase_offset long, view_partition int, view_offset long, view_code int, seconds_between long, batch_id long"


def start_pairing(
    spark: SparkSession,
    source: KafkaTopics | MessageFiles,
    path: str,
    checkpoint: str,
    window_s: int = 60,
    topics: dict[str, str] = TOPIC,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Stream both topics and keep the pairs of purchases and views below ``path`` up to date."""
    ensure_paired(spark, path, checkpoint)
    events = VisitorEvents(f"{path}/events", topics)

    def pair_batch(batch: DataFrame, batch_id: int) -> None:
        new = events.add(batch, batch_id)
        pairs = pair_events(events.around(new, batch_id, window_s), window_s).where(F.col("view_offset").isNotNull())
        pairs.write.mode("overwrite").parquet(f"{path}/pairs/batch_id={int(batch_id)}")

    writer = read_message_stream(spark, source).select(*MESSAGE_COLUMNS).writeStream.foreachBatch(pair_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored purchase record, repeated ones included, with its view or nulls."""
    found = read_batches(spark, f"{path}/pairs", _PAIRS)
    # The latest view has the fewest seconds to the purchase; ties go to the smallest partition and offset.
    best = found.groupBy(*_PURCHASE).agg(F.min(F.struct("seconds_between", "view_partition", "view_offset", "view_code")).alias("best"))
    purchases = VisitorEvents(f"{path}/events").read(spark).where(~F.col("is_view"))
    purchases = purchases.select(F.col("kafka_partition").alias("purchase_partition"), F.col("kafka_offset").alias("purchase_offset"))
    return purchases.join(best, _PURCHASE, "left").select(*_PURCHASE, *(F.col("best")[c].alias(c) for c in _VIEW))

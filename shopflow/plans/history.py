"""One clean event table that grows with every delivery of raw messages.

A run stores what its messages contribute: for each distinct message its first
arrival and the number of copies, under the run's name and the event's date.  Copies of a message
carry the same date, so the history of a date is worked out from that date's
contributions alone, and only dates that a run touches are written again.  Both
steps replace what an earlier attempt of the same run left, so a repeated run
changes nothing, and the order of runs does not matter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.context import Storefront
from shopflow.functions.money import to_eur, total_with_shipping
from shopflow.functions.wire import payload_problem
from shopflow.operators.events import decode_events
from shopflow.operators.geo import IpLocator
from shopflow.plans.sqlbase import EVENTS, LOCATED, eur
from shopflow.schemas import PURCHASE_TOPIC, VIEW_TOPIC
from shopflow.session import fresh_work_dir

HISTORY = (
    "topic string, kafka_partition int, kafka_offset long, copies long, event_time timestamp, event_date date, user_id string, product_id string, "
    "product_category string, response_code int, country string, price_eur double, order_eur double"
)
QUARANTINE = "topic string, kafka_partition int, kafka_offset long, broker_ts timestamp, record_key binary, payload binary, reason string, run string"

_ARRIVAL = ("broker_ts", "kafka_partition", "kafka_offset")
_EVENT = ("event_time", "user_id", "product_id", "product_category", "response_code", "country", "price_eur", "order_eur")
_DECODED = ["timestamp", "ip", "user_id", "product_id", "product_price", "product_category", "response_code", "total_amount", "shipping_cost"]


def merge_copies(rows: DataFrame, copies) -> DataFrame:
    """One row per topic and message digest: the event as it first arrived and the sum of ``copies``."""
    first = F.min(F.struct(*_ARRIVAL, *_EVENT)).alias("first")
    return rows.groupBy("topic", "digest", "event_date").agg(first, copies.cast("long").alias("copies")).select("topic", "digest", "event_date", "first.*", "copies")


class EventHistory:
    """The history table, its contributions and its quarantine below one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table, self.parts, self.quarantine = (os.path.join(folder, name) for name in ("history", "contributions", "quarantine"))

    def add(self, messages: DataFrame, locator: IpLocator, run: str) -> None:
        """Add the messages of one delivery under the name ``run``; the same name replaces its earlier attempt."""
        ours = messages.where(F.col("topic").isin(VIEW_TOPIC, PURCHASE_TOPIC)).withColumn("reason", payload_problem(F.col("payload")))
        bad = ours.where(F.col("reason").isNotNull()).withColumn("run", F.lit(run))
        bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(self.quarantine)

        good = ours.where(F.col("reason").isNull()).withColumn("digest", F.sha2("payload", 256))
        events = locator.locate(decode_events(good, _DECODED, ["topic", "digest", *_ARRIVAL]))
        priced = events.withColumns(
            {
                "event_time": F.col("timestamp"),
                "event_date": F.to_date("timestamp"),
                "price_eur": to_eur(F.col("product_price")),
                "order_eur": total_with_shipping(to_eur(F.col("total_amount")), to_eur(F.col("shipping_cost"))),
            }
        )
        merged = merge_copies(priced, F.count("*")).withColumn("run", F.lit(run))
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date", "run").parquet(self.parts)
        self._rebuild(run)

    def _rebuild(self, run: str) -> None:
        """Write the dates of ``run`` again, each from all of its contributions."""
        parts = self.spark.read.schema(f"{HISTORY}, broker_ts timestamp, digest string, run string").parquet(self.parts)
        dates = [r[0] for r in parts.where(F.col("run") == run).select("event_date").distinct().collect()]
        touched = F.col("event_date").isin([d for d in dates if d is not None])
        touched = (touched | F.col("event_date").isNull()) if None in dates else touched
        merged = merge_copies(parts.where(touched), F.sum("copies"))
        merged.drop("digest", "broker_ts").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(self.table)

    def read(self) -> DataFrame:
        """One row per distinct message, whatever its response code."""
        names = [field.split()[0] for field in HISTORY.split(", ")]
        return self.spark.read.schema(HISTORY).parquet(self.table).select(*names)

    def quarantined(self) -> DataFrame:
        """Messages that are missing or not one JSON object, with the reason and the run that brought them."""
        return self.spark.read.schema(QUARANTINE).parquet(self.quarantine)


def maintain_event_history(spark: SparkSession, root: str, out: str | None = None, run: str = "stored") -> DataFrame:
    """Add all stored messages to the event history below ``out`` and return it."""
    store = Storefront(spark, root)
    history = EventHistory(spark, out or fresh_work_dir(spark, "event-history"))
    history.add(store.wire, store.locator, run)
    return history.read()


# -- reference SQL (DuckDB) ----------------------------------------------------------------------

# The location rule applies to successful events there; here it applies to all.
_LOCATED_ALL = LOCATED.replace(EVENTS, EVENTS.replace("WHERE response_code = 200", ""))

MAINTAIN_EVENT_HISTORY_SQL = f"""WITH {_LOCATED_ALL}, m AS (
  SELECT l.*, w.payload, row_number() OVER (PARTITION BY l.topic, w.payload ORDER BY l.broker_ts, l.kafka_partition, l.kafka_offset) AS pick,
    count(*) OVER (PARTITION BY l.topic, w.payload) AS copies
  FROM located l JOIN wire_json w ON l.rid = w.rid WHERE w.j IS NOT NULL)
SELECT topic, kafka_partition, kafka_offset, copies, timestamp AS event_time, CAST(timestamp AS DATE) AS event_date, user_id, product_id,
  product_category, response_code, country, {eur('product_price')} AS price_eur, {eur('total_amount')} + {eur('shipping_cost')} AS order_eur
FROM m WHERE pick = 1"""

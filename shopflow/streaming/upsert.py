"""Running totals merged from each streamed batch, instead of appended per batch.

There is no transactional table format here, so the totals table is versioned:
batch ``n`` writes ``version=<n>`` as the previous version plus the batch's
counts.  A version depends only on earlier versions and on its own batch, which
Spark replays with the same offsets after a failure, so a retried batch rewrites
the same version and is never added twice.  Each version row records the batch
id it applied; readers take the newest version.  The table holds one row per
key, so rewriting it per batch stays small.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions.wire import with_decoded
from shopflow.operators.geo import IpLocator
from shopflow.schemas import EUR_RATE, PURCHASE_SCHEMA
from shopflow.sources.messages import KafkaTopics, MessageFiles, read_message_stream
from shopflow.streaming.counts import COUNT_KEYS, PURCHASE, TOPIC, VIEW, ensure_paired, purchase_batch_counts, view_batch_counts

TOTAL_KEYS = ["stream", *COUNT_KEYS]
_SCHEMA = "stream string, country string, product_category string, total long, applied_batch long, version long"


def _versions(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(_SCHEMA).parquet(path)
    except AnalysisException:
        return None


def read_totals(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version of the totals table."""
    versions = _versions(spark, path)
    if versions is None:
        return None
    newest = versions.agg(F.max("version").alias("v")).first()["v"]
    if newest is None:
        return None
    return versions.where(F.col("version") == newest).select(*TOTAL_KEYS, "total", "applied_batch")


def batch_counts(batch: DataFrame, locator: IpLocator, rate: float = EUR_RATE, topics: dict[str, str] = TOPIC) -> DataFrame:
    """Counts of one batch holding records of both topics, tagged with their stream."""
    decoded = with_decoded(batch, "payload", PURCHASE_SCHEMA, keep=["topic"])
    views = view_batch_counts(decoded.where(F.col("topic") == F.lit(topics[VIEW])), locator, rate)
    purchases = purchase_batch_counts(decoded.where(F.col("topic") == F.lit(topics[PURCHASE])), locator, rate)
    return views.select(F.lit(VIEW).alias("stream"), *COUNT_KEYS, F.col("total_views").alias("total")).unionByName(
        purchases.select(F.lit(PURCHASE).alias("stream"), *COUNT_KEYS, F.col("total_purchases").alias("total"))
    )


class TotalsMerger:
    """``foreachBatch`` function merging a batch's counts into the versioned totals table."""

    def __init__(self, path: str, locator: IpLocator, rate: float = EUR_RATE, topics: dict[str, str] = TOPIC):
        self.path = path
        self.locator = locator
        self.rate = rate
        self.topics = topics

    def version_path(self, batch_id: int) -> str:
        return f"{self.path}/version={int(batch_id)}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = batch_counts(batch, self.locator, self.rate, self.topics)
        # Batch numbers have no gaps, so the batch before holds all totals so far.
        merged = counts
        if batch_id > 0:
            merged = merged.unionByName(spark.read.schema(counts.schema).parquet(self.version_path(batch_id - 1)))
        # Union then aggregate keeps a null key as one group (a join would split it).
        totals = merged.groupBy(*TOTAL_KEYS).agg(F.sum("total").cast("long").alias("total"))
        out = totals.withColumn("applied_batch", F.lit(int(batch_id)).cast("long"))
        out.write.mode("overwrite").parquet(self.version_path(batch_id))


def start_running_totals(
    spark: SparkSession,
    source: KafkaTopics | MessageFiles,
    locator: IpLocator,
    path: str,
    checkpoint: str,
    rate: float = EUR_RATE,
    trigger: dict | None = None,
    topics: dict[str, str] = TOPIC,
) -> StreamingQuery:
    """Stream both topics and merge every batch into the totals table at ``path``.

    Like the count jobs, it refuses a new checkpoint on a totals folder that
    already holds versions: batch ids would restart at 0 beside newer versions.
    """
    ensure_paired(spark, path, checkpoint)
    stream = read_message_stream(spark, source).select("topic", "payload", "kafka_partition", "kafka_offset")
    writer = stream.writeStream.foreachBatch(TotalsMerger(path, locator, rate, topics)).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()

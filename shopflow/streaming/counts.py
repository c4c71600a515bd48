"""The two streaming count jobs and the entry point that runs them together.

Each job streams one topic, decodes it with the declared schema, and for every
micro-batch keeps code-200 records, converts money, locates the visitor and
counts records per (country, product category).  Each batch's counts go to
their own ``batch_id=<n>`` folder of a Parquet count table, written with
overwrite: a batch retried after a failure replaces its folder instead of
adding to it.  The checkpoint records committed batches, so a restart resumes
after the last committed one.

A checkpoint and its count folder belong together: batch ids restart at 0 with
a new checkpoint, so a job refuses to start on a count folder that already has
data when its checkpoint is new.
"""

from __future__ import annotations

import logging
import os
import time
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions.wire import with_decoded
from shopflow.operators.events import add_total_price, convert_purchase_amounts, convert_view_prices, successful
from shopflow.operators.geo import IpLocator
from shopflow.schemas import EUR_RATE, PURCHASE_SCHEMA, PURCHASE_TOPIC, VIEW_SCHEMA, VIEW_TOPIC
from shopflow.sources.messages import KafkaTopics, MessageFiles, read_message_stream

log = logging.getLogger(__name__)

VIEW = "view"
PURCHASE = "purchase"
MEASURE = {VIEW: "total_views", PURCHASE: "total_purchases"}
TOPIC = {VIEW: VIEW_TOPIC, PURCHASE: PURCHASE_TOPIC}
SCHEMA = {VIEW: VIEW_SCHEMA, PURCHASE: PURCHASE_SCHEMA}
COUNT_KEYS = ["country", "product_category"]


def view_batch_counts(views: DataFrame, locator: IpLocator, rate: float = EUR_RATE) -> DataFrame:
    """One batch of decoded views: success filter, euro price, location, count per key."""
    enriched = locator.locate(convert_view_prices(successful(views), rate)).drop("response_code", "event", "ip")
    return enriched.groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias(MEASURE[VIEW]))


def purchase_batch_counts(purchases: DataFrame, locator: IpLocator, rate: float = EUR_RATE) -> DataFrame:
    """One batch of decoded purchases: success filter, euro amounts, total, location, count per key."""
    converted = add_total_price(convert_purchase_amounts(successful(purchases), rate))
    enriched = locator.locate(converted).drop("response_code", "event", "ip", "currency")
    return enriched.groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias(MEASURE[PURCHASE]))


BATCH_PLAN = {VIEW: view_batch_counts, PURCHASE: purchase_batch_counts}


def decoded_stream(
    spark: SparkSession, source: KafkaTopics | MessageFiles, kind: str, keep: list[str] | None = None, topics: dict[str, str] = TOPIC
) -> DataFrame:
    """The topic that ``topics`` names for ``kind`` as a stream of decoded events (declared schema, every record kept).

    A Kafka job subscribes to its own topic only; stored files are filtered by topic.
    """
    records = read_message_stream(spark, only_topic(source, topics[kind]))
    return with_decoded(records, "payload", SCHEMA[kind], keep=keep or [])


def only_topic(source: KafkaTopics | MessageFiles, topic: str) -> KafkaTopics | MessageFiles:
    """The same source restricted to one topic."""
    return replace(source, topics=(topic,))


def has_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one file (any file system Spark can read)."""
    from pyspark.errors import AnalysisException

    try:
        listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        return listing.select("path").limit(1).count() > 0
    except AnalysisException:
        return False


def ensure_paired(spark: SparkSession, out: str, checkpoint: str) -> None:
    """Refuse a new checkpoint on a count folder that already holds batches."""
    if has_files(spark, out) and not has_files(spark, checkpoint):
        raise RuntimeError(
            f"count folder {out} already has batches but checkpoint {checkpoint} is new; "
            "retire the count folder together with its checkpoint and start both afresh"
        )


class CountSink:
    """``foreachBatch`` writer: one overwritten ``batch_id=<n>`` folder per micro-batch.

    ``on_error='fail'`` (the default) lets a failed batch stop the query, so it is
    retried from the checkpoint after a restart.  ``on_error='skip'`` records the
    batch id under ``_skipped_batches`` and goes on; nothing is skipped silently.
    ``after_write`` is called with the batch id once its folder is written.
    ``preview_rows`` > 0 prints that many count rows per batch; the counts are then
    persisted for the batch so the preview and the write share one computation.
    """

    def __init__(
        self,
        out: str,
        plan: Callable[[DataFrame], DataFrame],
        on_error: str = "fail",
        after_write: Callable[[int], None] | None = None,
        preview_rows: int = 0,
    ):
        if on_error not in ("fail", "skip"):
            raise ValueError("on_error must be 'fail' or 'skip'")
        self.out = out
        self.plan = plan
        self.on_error = on_error
        self.after_write = after_write
        self.preview_rows = preview_rows

    def batch_path(self, batch_id: int) -> str:
        return os.path.join(self.out, f"batch_id={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        try:
            counts = self.plan(batch)
            if self.preview_rows > 0:
                counts = counts.persist()
                print(f"batch {batch_id} of {self.out}")
                counts.show(self.preview_rows, truncate=False)
            try:
                counts.write.mode("overwrite").parquet(self.batch_path(batch_id))
            finally:
                if self.preview_rows > 0:
                    counts.unpersist()
        except Exception as err:
            if self.on_error == "fail":
                raise
            log.error("skipping batch %s of %s: %s", batch_id, self.out, err)
            spark = batch.sparkSession
            skipped = spark.createDataFrame([(int(batch_id), str(err))], "batch_id long, error string")
            skipped.write.mode("overwrite").parquet(os.path.join(self.out, "_skipped_batches", f"batch={batch_id}"))
            return
        if self.after_write is not None:
            self.after_write(batch_id)


@dataclass
class CountJob:
    """Where one count job keeps its checkpoint and its count folder."""

    kind: str
    out: str
    checkpoint: str


def start_count_job(
    spark: SparkSession,
    source: KafkaTopics | MessageFiles,
    job: CountJob,
    locator: IpLocator,
    rate: float = EUR_RATE,
    trigger: dict | None = None,
    on_error: str = "fail",
    after_write: Callable[[int], None] | None = None,
    topics: dict[str, str] = TOPIC,
    preview_rows: int = 0,
) -> StreamingQuery:
    """Start the view or purchase count job.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; ``topics`` names the topic of each
    kind; ``preview_rows`` count rows of every batch are printed.
    """
    ensure_paired(spark, job.out, job.checkpoint)
    stream = read_message_stream(spark, only_topic(source, topics[job.kind])).select("payload")

    def count(batch: DataFrame) -> DataFrame:
        # Decoded inside the batch, where Spark leaves out the fields that no count needs.
        return BATCH_PLAN[job.kind](with_decoded(batch, "payload", SCHEMA[job.kind], keep=[]), locator, rate)

    sink = CountSink(job.out, count, on_error, after_write, preview_rows)
    writer = (
        stream.writeStream.queryName(f"{job.kind}_counts_{abs(hash(job.checkpoint)) % 10**8}")
        .foreachBatch(sink)
        .option("checkpointLocation", job.checkpoint)
        .outputMode("append")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_count_table(spark: SparkSession, out: str, kind: str) -> DataFrame:
    """A count folder read back and summed per key over all batches."""
    measure = MEASURE[kind]
    schema = f"country string, product_category string, {measure} long, batch_id long"
    df = spark.read.schema(schema).parquet(out)
    return df.groupBy(*COUNT_KEYS).agg(F.sum(measure).cast("long").alias(measure))


def both_jobs(root: str) -> dict[str, CountJob]:
    """Standard layout of the two jobs under one folder: a checkpoint and a count folder each."""
    return {
        kind: CountJob(kind, os.path.join(root, "counts", kind), os.path.join(root, "checkpoints", kind))
        for kind in (VIEW, PURCHASE)
    }


def print_schemas(spark: SparkSession, source: KafkaTopics | MessageFiles, topics: dict[str, str] = TOPIC) -> None:
    """Print the decoded view and purchase schemas, as the jobs do at start."""
    for kind in (VIEW, PURCHASE):
        decoded_stream(spark, source, kind, topics=topics).printSchema()


def run_both_streams(
    spark: SparkSession,
    source: KafkaTopics | MessageFiles,
    ranges: DataFrame,
    root: str,
    rate: float = EUR_RATE,
    trigger: dict | None = None,
    timeout_s: float | None = None,
    on_error: str = "fail",
    after_write: dict[str, Callable[[int], None]] | None = None,
    topics: dict[str, str] = TOPIC,
    preview_rows: int = 0,
) -> dict[str, CountJob]:
    """Run the view and purchase jobs together until both stop; fail as a whole if either fails.

    With ``trigger={'availableNow': True}`` both jobs process what is stored and
    stop by themselves.  ``topics`` names the topic of the views and of the
    purchases.  When one query fails, the other is stopped and the
    failure is raised.
    """
    jobs = both_jobs(root)
    # Built and cached once per session, so every micro-batch reuses the segments.
    locator = IpLocator.shared(ranges, reused=True)
    print_schemas(spark, source, topics)
    queries: list[StreamingQuery] = []
    try:
        for kind, job in jobs.items():
            hook = (after_write or {}).get(kind)
            queries.append(start_count_job(spark, source, job, locator, rate, trigger, on_error, hook, topics, preview_rows))
        _await_all(queries, timeout_s)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    return jobs


def _await_all(queries: list[StreamingQuery], timeout_s: float | None) -> None:
    """Wait until every query has stopped; raise the first failure after stopping the rest."""
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    pending = list(queries)
    while pending:
        left = None if deadline is None else max(0.0, deadline - time.monotonic())
        if left == 0.0:
            break
        for q in list(pending):
            done = q.awaitTermination(0.2 if left is None else min(0.2, left))
            if done or not q.isActive:
                pending.remove(q)
                err = q.exception()
                if err is not None:
                    for other in queries:
                        if other.isActive:
                            other.stop()
                    raise err


def both_totals(spark: SparkSession, jobs: dict[str, CountJob]) -> DataFrame:
    """Both count tables read back and summed: one row per (stream, country, product_category)."""
    parts = []
    for kind, job in jobs.items():
        totals = read_count_table(spark, job.out, kind)
        parts.append(totals.select(F.lit(kind).alias("stream"), *COUNT_KEYS, F.col(MEASURE[kind]).alias("total")))
    return parts[0].unionByName(parts[1])

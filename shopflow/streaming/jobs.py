"""Streaming jobs run over a stored storefront folder.

Each function streams the stored message file as if it were the live topics,
with ``availableNow`` so it processes everything present and stops, writes
through the same sinks and checkpoints as the live jobs, and returns the
written table as read back.  Work folders are fresh sub-folders of the
session's checkpoint directory; a job that is given the ``work`` folder of an
earlier run resumes it.
"""

from __future__ import annotations

import os
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.wire import with_decoded
from shopflow.operators.events import ENRICHED_PURCHASE_COLUMNS, ENRICHED_VIEW_COLUMNS
from shopflow.operators.geo import IpLocator
from shopflow.schemas import PURCHASE_TOPIC, VIEW_SCHEMA, VIEW_TOPIC
from shopflow.plans.activity import PURCHASES_BY_COUNTRY_CATEGORY_SQL, VIEWS_BY_COUNTRY_CATEGORY_SQL
from shopflow.plans.funnel import PAIR_PURCHASES_WITH_VIEWS_SQL
from shopflow.plans.records import QUARANTINE_BAD_PAYLOADS_SQL
from shopflow.plans.revenue import ENRICHED_PURCHASES_SQL, ENRICHED_VIEWS_SQL
from shopflow.plans.sqlbase import LOCATED
from shopflow.session import fresh_work_dir
from shopflow.sources.messages import MessageFiles
from shopflow.sources.tables import read_ip_ranges, read_wire_records
from shopflow.streaming.counts import (
    PURCHASE,
    VIEW,
    CountJob,
    CountSink,
    both_totals,
    print_schemas,
    read_count_table,
    run_both_streams,
    start_count_job,
    view_batch_counts,
)
from shopflow.streaming.funnel import read_pairs, start_pairing
from shopflow.streaming.reminders import read_reminders, start_reminders
from shopflow.streaming.tables import append_to_table, enriched_purchase_stream, enriched_view_stream, quarantine_stream, replay_stream, windowed_counts
from shopflow.streaming.upsert import read_totals, start_running_totals

AVAILABLE_NOW = {"availableNow": True}
TOPICS = (VIEW_TOPIC, PURCHASE_TOPIC)


def stored_topics(root: str, max_files_per_trigger: int | None = None) -> MessageFiles:
    """The stored message table of a storefront folder, one file or a folder of files, standing in for both topics.

    The file stream lists a folder but not a single file, unless it is named by a pattern.
    """
    return MessageFiles(os.path.join(root, "wire_records.parque[t]"), TOPICS, max_files_per_trigger=max_files_per_trigger)


def _run_one(spark: SparkSession, root: str, kind: str) -> DataFrame:
    work = fresh_work_dir(spark, f"stream_{kind}_counts")
    job = CountJob(kind, os.path.join(work, "counts"), os.path.join(work, "checkpoint"))
    locator = IpLocator.shared(read_ip_ranges(spark, root), reused=True)
    print_schemas(spark, stored_topics(root))
    query = start_count_job(spark, stored_topics(root), job, locator, trigger=AVAILABLE_NOW)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_count_table(spark, job.out, kind)


def stream_view_counts(spark: SparkSession, root: str) -> DataFrame:
    """The view job over the stored topic; its count table summed per key."""
    return _run_one(spark, root, VIEW)


def stream_purchase_counts(spark: SparkSession, root: str) -> DataFrame:
    """The purchase job over the stored topic; its count table summed per key."""
    return _run_one(spark, root, PURCHASE)


def run_both_streams_job(spark: SparkSession, root: str) -> DataFrame:
    """Both jobs together until done; both count tables read back and summed."""
    work = fresh_work_dir(spark, "both_streams")
    jobs = run_both_streams(spark, stored_topics(root), read_ip_ranges(spark, root), work, trigger=AVAILABLE_NOW)
    return both_totals(spark, jobs)


def backfill_counts_available_now(spark: SparkSession, root: str) -> DataFrame:
    """Both jobs once over everything stored, then a second run on the same checkpoints that adds nothing."""
    work = fresh_work_dir(spark, "backfill")
    ranges = read_ip_ranges(spark, root)
    jobs = run_both_streams(spark, stored_topics(root), ranges, work, trigger=AVAILABLE_NOW)
    run_both_streams(spark, stored_topics(root), ranges, work, trigger=AVAILABLE_NOW)
    return both_totals(spark, jobs)


def run_streams_by_topic_name(spark: SparkSession, root: str, shops: list[tuple[str, str]], work: str | None = None, preview_rows: int = 0) -> DataFrame:
    """Both jobs once for each pair of view and purchase topics; the counts of every topic, read back and summed.

    A topic's place in its pair decides how its records are decoded, whatever its name.  Each pair keeps
    checkpoints and count tables of its own below ``work``; ``preview_rows`` count rows of every batch are printed.
    """
    work, totals = work or fresh_work_dir(spark, "topics"), []
    for views, purchases in shops:
        topics = {VIEW: views, PURCHASE: purchases}
        source = replace(stored_topics(root), topics=(views, purchases))
        jobs = run_both_streams(spark, source, read_ip_ranges(spark, root), os.path.join(work, f"{views}+{purchases}"), trigger=AVAILABLE_NOW, topics=topics, preview_rows=preview_rows)
        names = F.when(F.col("stream") == VIEW, F.lit(views)).otherwise(F.lit(purchases))
        totals.append(both_totals(spark, jobs).select(names.alias("topic"), "country", "product_category", "total"))
    return reduce(DataFrame.unionByName, totals)


class CrashAfterWrite(RuntimeError):
    """Raised on purpose after a batch folder is written but before the batch commits."""


def _crash_once(batch_to_crash: int):
    def hook(batch_id: int) -> None:
        if batch_id == batch_to_crash:
            raise CrashAfterWrite(f"stopped after writing batch {batch_id}")

    return hook


def stream_restart_recovery(spark: SparkSession, root: str, crash_batch: int = 0) -> DataFrame:
    """Crash both jobs after a batch is written but not committed, restart them, and sum the totals.

    The restart resumes from the checkpoints: the crashed batch is replayed and
    rewrites its own folder, so no record is lost or counted twice.
    """
    work = fresh_work_dir(spark, "restart_recovery")
    ranges = read_ip_ranges(spark, root)
    hooks = {VIEW: _crash_once(crash_batch), PURCHASE: _crash_once(crash_batch)}
    try:
        run_both_streams(spark, stored_topics(root), ranges, work, trigger=AVAILABLE_NOW, after_write=hooks)
    except Exception as err:
        if "stopped after writing batch" not in str(err):
            raise
    jobs = run_both_streams(spark, stored_topics(root), ranges, work, trigger=AVAILABLE_NOW)
    return both_totals(spark, jobs)


def parquet_count_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write all stored views as one batch through the count sink, twice, as a retry would.

    The retry replaces the batch folder, so the table read back holds each key once.
    """
    out = os.path.join(fresh_work_dir(spark, "count_sink"), "counts")
    locator = IpLocator.shared(read_ip_ranges(spark, root), reused=True)
    wire = read_wire_records(spark, root).where(F.col("topic") == F.lit(VIEW_TOPIC))
    batch = with_decoded(wire, "payload", VIEW_SCHEMA, keep=[])
    sink = CountSink(out, lambda b: view_batch_counts(b, locator))
    sink(batch, 0)
    sink(batch, 0)
    schema = "country string, product_category string, total_views long, batch_id long"
    return spark.read.schema(schema).parquet(out).select("batch_id", "country", "product_category", "total_views")


def stream_source_replay(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Every stored record streamed from the earliest position into a table, read back unchanged."""
    work = work or fresh_work_dir(spark, "replay")
    out, ckpt = os.path.join(work, "records"), os.path.join(work, "checkpoint")
    query = append_to_table(replay_stream(spark, stored_topics(root)), out, ckpt, AVAILABLE_NOW)
    query.awaitTermination()
    return spark.read.parquet(out).select("topic", "kafka_partition", "kafka_offset", "broker_ts", "record_key", "payload")


def stream_enriched_views(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Enriched successful views streamed into their own table, read back."""
    work = work or fresh_work_dir(spark, "enriched_view_stream")
    out, ckpt = os.path.join(work, "enriched_views"), os.path.join(work, "checkpoint")
    locator = IpLocator.shared(read_ip_ranges(spark, root), reused=True)
    query = append_to_table(enriched_view_stream(spark, stored_topics(root), locator), out, ckpt, AVAILABLE_NOW)
    query.awaitTermination()
    return spark.read.parquet(out).select(*ENRICHED_VIEW_COLUMNS)


def stream_enriched_purchases(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Enriched successful purchases streamed into their own table, read back."""
    work = work or fresh_work_dir(spark, "enriched_purchase_stream")
    out, ckpt = os.path.join(work, "enriched_purchases"), os.path.join(work, "checkpoint")
    locator = IpLocator.shared(read_ip_ranges(spark, root), reused=True)
    query = append_to_table(enriched_purchase_stream(spark, stored_topics(root), locator), out, ckpt, AVAILABLE_NOW)
    query.awaitTermination()
    return spark.read.parquet(out).select(*ENRICHED_PURCHASE_COLUMNS)


def stream_quarantine_bad_payloads(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Undecodable records streamed into the quarantine table, read back."""
    work = work or fresh_work_dir(spark, "quarantine_stream")
    out, ckpt = os.path.join(work, "quarantine"), os.path.join(work, "checkpoint")
    query = append_to_table(quarantine_stream(spark, stored_topics(root)), out, ckpt, AVAILABLE_NOW)
    query.awaitTermination()
    return spark.read.parquet(out)


def windowed_counts_with_watermark(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Hourly event-time counts streamed with a watermark; the windows emitted so far, read back."""
    work = work or fresh_work_dir(spark, "windowed_counts")
    out, ckpt = os.path.join(work, "windows"), os.path.join(work, "checkpoint")
    locator = IpLocator.shared(read_ip_ranges(spark, root), reused=True)
    query = append_to_table(windowed_counts(spark, stored_topics(root), locator), out, ckpt, AVAILABLE_NOW)
    query.awaitTermination()
    return spark.read.parquet(out)


def stream_pair_purchases_with_views(spark: SparkSession, root: str, window_s: int = 60, work: str | None = None) -> DataFrame:
    """The funnel pairing kept up to date batch by batch; one row per stored purchase record, read back."""
    work = work or fresh_work_dir(spark, "pair_stream")
    path, ckpt = os.path.join(work, "funnel"), os.path.join(work, "checkpoint")
    start_pairing(spark, stored_topics(root), path, ckpt, window_s, trigger=AVAILABLE_NOW).awaitTermination()
    return read_pairs(spark, path)


def remind_of_abandoned_views(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Reminders of viewed products that a visitor left alone for a day, kept up to date batch by batch, read back."""
    work = work or fresh_work_dir(spark, "reminders")
    path, ckpt = os.path.join(work, "reminders"), os.path.join(work, "checkpoint")
    start_reminders(spark, stored_topics(root), path, ckpt, trigger=AVAILABLE_NOW).awaitTermination()
    return read_reminders(spark, path)


def upsert_running_totals(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Both topics streamed and merged batch by batch into one running totals table."""
    work = work or fresh_work_dir(spark, "running_totals")
    path, ckpt = os.path.join(work, "totals"), os.path.join(work, "checkpoint")
    locator = IpLocator.shared(read_ip_ranges(spark, root), reused=True)
    query = start_running_totals(spark, stored_topics(root), locator, path, ckpt, trigger=AVAILABLE_NOW)
    query.awaitTermination()
    totals = read_totals(spark, path)
    if totals is None:
        return spark.createDataFrame([], "stream string, country string, product_category string, total long")
    return totals.select("stream", "country", "product_category", "total")


# -- reference SQL (DuckDB): streamed results equal the batch results ---------------------------

STREAM_VIEW_COUNTS_SQL = VIEWS_BY_COUNTRY_CATEGORY_SQL
STREAM_PURCHASE_COUNTS_SQL = PURCHASES_BY_COUNTRY_CATEGORY_SQL

BOTH_STREAM_TOTALS_SQL = f"""WITH {LOCATED}
SELECT CASE WHEN is_view THEN 'view' ELSE 'purchase' END AS stream, country, product_category, count(*)::BIGINT AS total
FROM located GROUP BY ALL"""

PARQUET_COUNT_SINK_SQL = f"""WITH {LOCATED}
SELECT 0::BIGINT AS batch_id, country, product_category, count(*)::BIGINT AS total_views FROM located WHERE is_view GROUP BY ALL"""

STREAM_PAIR_PURCHASES_WITH_VIEWS_SQL = PAIR_PURCHASES_WITH_VIEWS_SQL
STREAM_SOURCE_REPLAY_SQL = "SELECT topic, kafka_partition, kafka_offset, broker_ts, record_key, payload FROM wire_records"
STREAM_ENRICHED_VIEWS_SQL = ENRICHED_VIEWS_SQL
STREAM_ENRICHED_PURCHASES_SQL = ENRICHED_PURCHASES_SQL
STREAM_QUARANTINE_BAD_PAYLOADS_SQL = QUARANTINE_BAD_PAYLOADS_SQL

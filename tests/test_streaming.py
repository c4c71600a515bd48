"""Streaming jobs over message files: batch boundaries, restarts, merges and watermarks."""

from __future__ import annotations

import json
import os
import random
from collections import Counter
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopflow.plans.dashboard import purchase_share, views_and_purchases
from shopflow.schemas import IP_RANGE_SCHEMA, WIRE_FILE_SCHEMA
from shopflow.sources.messages import MessageFiles
from shopflow.streaming.counts import both_totals, run_both_streams
from shopflow.streaming.funnel import read_pairs, start_pairing
from shopflow.streaming.jobs import stream_source_replay
from shopflow.streaming.tables import append_to_table, replay_stream, windowed_counts
from shopflow.streaming.upsert import read_totals, start_running_totals
from shopflow.operators.geo import IpLocator

TOPICS = ("shop-view", "shop-purchase")
# Documentation address blocks, made up for the test: 192.0.2.0-127 is ES, 198.51.100.0-255 is FR.
RANGES = [(1, 3221225984, 3221226111, "Luvel", "Casq", "ES", "1,1"), (2, 3325256704, 3325256959, "Lyon", "Rh", "FR", "2,2")]

# (batch, event, ip, category, code)
SCENARIO = [
    (0, "view", "192.0.2.0", "jackets", 200),
    (0, "view", "192.0.2.127", "jackets", 200),
    (0, "view", "192.0.2.128", "jackets", 200),
    (0, "view", "198.51.100.7", "shoes", 500),
    (0, "purchase", "198.51.100.7", "shoes", 200),
    (1, "view", "192.0.2.5", "jackets", 200),
    (1, "purchase", "192.0.2.5", "jackets", 200),
    (1, "view", "192.0.2.9", "shoes", 200),
    (1, "purchase", "192.0.2.9", "shoes", 200),
    (1, "view", "192.0.2.10", None, 200),
    (1, "purchase", "192.0.2.10", None, 404),
    (1, "view", None, "shoes", 200),
]


def _write_batches(folder: str, scenario=SCENARIO, ts="2026-03-02 10:00:00") -> None:
    os.makedirs(folder, exist_ok=True)
    for batch in sorted({b for b, *_ in scenario}):
        rows = []
        for i, (b, event, ip, cat, code) in enumerate(scenario):
            if b != batch:
                continue
            payload = {"timestamp": ts if isinstance(ts, str) else ts[i], "event": event, "ip": ip, "user_id": f"u{i}",
                       "product_id": "SKU-1", "product_price": 10.0, "product_category": cat, "currency": "USD",
                       "response_code": code}
            if event == "purchase":
                payload.update({"quantity": 1, "total_amount": 10.0, "shipping_cost": 3})
            rows.append({"topic": f"shop-{event}", "kafka_partition": 0, "kafka_offset": i,
                         "broker_ts": datetime(2026, 3, 2, 10, 0, batch), "record_key": None,
                         "payload": json.dumps(payload).encode()})
        pdf = pd.DataFrame(rows)
        pdf["kafka_partition"] = pdf["kafka_partition"].astype("int32")
        path = os.path.join(folder, f"part-{batch:03d}.parquet")
        pdf.to_parquet(path, index=False, coerce_timestamps="us")
        # The file source takes files oldest first; space their times so batches keep this order.
        stamp = 1_700_000_000 + 10 * batch
        os.utime(path, (stamp, stamp))


def _as_count_files(totals):
    return totals.select("stream", "country", "product_category", F.col("total"))


@pytest.fixture()
def ranges(spark):
    return spark.createDataFrame(RANGES, IP_RANGE_SCHEMA)


def _source(folder):
    return MessageFiles(folder, TOPICS, max_files_per_trigger=1, file_schema=WIRE_FILE_SCHEMA)


def test_two_batches_end_to_end(spark, work, ranges):
    src = os.path.join(work, "in")
    _write_batches(src)
    jobs = run_both_streams(spark, _source(src), ranges, os.path.join(work, "job"), trigger={"availableNow": True})
    totals = both_totals(spark, jobs)
    got = {(r["stream"], r["country"], r["product_category"]): r["total"] for r in totals.collect()}
    assert got == {
        ("view", "ES", "jackets"): 3, ("view", "ES", "shoes"): 1, ("view", "ES", None): 1,
        ("view", "Unknown", "jackets"): 1, ("view", "Unknown", "shoes"): 1,
        ("purchase", "ES", "jackets"): 1, ("purchase", "ES", "shoes"): 1, ("purchase", "FR", "shoes"): 1,
    }
    batches = {r["batch_id"] for r in spark.read.parquet(jobs["view"].out).select("batch_id").distinct().collect()}
    assert batches == {0, 1}
    counts = _as_count_files(totals)
    by_country = {r["country"]: (r["total_views"], r["total_purchases"]) for r in views_and_purchases(counts, "country").collect()}
    assert by_country == {"ES": (5, 2), "FR": (0, 1), "Unknown": (2, 0)}
    by_cat = {r["product_category"]: (r["total_views"], r["total_purchases"]) for r in views_and_purchases(counts, "product_category").collect()}
    assert by_cat == {"jackets": (4, 1), "shoes": (2, 2), None: (1, 0)}
    share = {(r["country"], r["product_category"]): r["purchase_pct"] for r in purchase_share(counts).collect()}
    assert share == {("ES", "jackets"): 50.0, ("ES", "shoes"): 50.0, ("FR", "shoes"): 100.0}


def test_restart_after_crash_counts_once(spark, work, ranges):
    src = os.path.join(work, "in")
    _write_batches(src)
    root = os.path.join(work, "job")

    def crash(batch_id):
        if batch_id == 1:
            raise RuntimeError("crash after write")

    with pytest.raises(Exception):
        run_both_streams(spark, _source(src), ranges, root, trigger={"availableNow": True}, after_write={"view": crash})
    jobs = run_both_streams(spark, _source(src), ranges, root, trigger={"availableNow": True})
    views = {(r["country"], r["product_category"]): r["total"] for r in both_totals(spark, jobs).where("stream = 'view'").collect()}
    assert sum(views.values()) == 7 and views[("ES", "jackets")] == 3
    # A second run on the same checkpoints adds nothing.
    run_both_streams(spark, _source(src), ranges, root, trigger={"availableNow": True})
    again = {(r["country"], r["product_category"]): r["total"] for r in both_totals(spark, jobs).where("stream = 'view'").collect()}
    assert again == views


def test_new_checkpoint_on_used_folder_is_refused(spark, work, ranges):
    src = os.path.join(work, "in")
    _write_batches(src)
    root = os.path.join(work, "job")
    jobs = run_both_streams(spark, _source(src), ranges, root, trigger={"availableNow": True})
    from shopflow.streaming.counts import CountJob, start_count_job

    moved = CountJob("view", jobs["view"].out, os.path.join(work, "fresh-checkpoint"))
    with pytest.raises(RuntimeError):
        start_count_job(spark, _source(src), moved, IpLocator.from_ranges(ranges))


def test_topics_under_other_names_are_counted(spark, work, ranges):
    src = os.path.join(work, "in")
    _write_batches(src)
    renamed = os.path.join(work, "renamed")
    rows = spark.read.parquet(src)
    rows.withColumn("topic", F.replace("topic", F.lit("shop-"), F.lit("store."))).write.parquet(renamed)
    names = {"view": "store.view", "purchase": "store.purchase"}
    source = MessageFiles(renamed, tuple(names.values()), file_schema=WIRE_FILE_SCHEMA)
    jobs = run_both_streams(spark, source, ranges, os.path.join(work, "job"), trigger={"availableNow": True}, topics=names)
    totals = {r["stream"]: r["n"] for r in both_totals(spark, jobs).groupBy("stream").agg(F.sum("total").alias("n")).collect()}
    assert totals == {"view": 7, "purchase": 3}


@pytest.mark.parametrize("files", [1, 5])
def test_stored_topics_read_a_file_and_a_folder_of_files(spark, work, data_dir, files):
    stored = os.path.join(data_dir, "sf0.001")
    rows = spark.read.parquet(os.path.join(stored, "wire_records.parquet"))
    root = stored
    if files > 1:
        root = os.path.join(work, "store")
        rows.repartition(files).write.parquet(os.path.join(root, "wire_records.parquet"))
    assert stream_source_replay(spark, root).count() == rows.count()


def test_table_job_resumes_and_refuses_a_new_checkpoint(spark, work):
    src, out, ckpt = (os.path.join(work, x) for x in ("typed", "job/records", "job/checkpoint"))
    _write_batches(os.path.join(work, "in"))
    spark.read.parquet(os.path.join(work, "in")).withColumn("record_key", F.lit(None).cast("binary")).write.parquet(src)
    for _ in range(2):
        append_to_table(replay_stream(spark, _source(src)), out, ckpt, {"availableNow": True}).awaitTermination()
        assert spark.read.parquet(out).count() == len(SCENARIO)
    with pytest.raises(RuntimeError):
        append_to_table(replay_stream(spark, _source(src)), out, os.path.join(work, "other"), {"availableNow": True})


def test_running_totals_merge_each_batch_once(spark, work, ranges):
    src = os.path.join(work, "in")
    _write_batches(src)
    path, ckpt = os.path.join(work, "totals"), os.path.join(work, "ckpt")
    locator = IpLocator.from_ranges(ranges)
    for _ in range(2):
        start_running_totals(spark, _source(src), locator, path, ckpt, trigger={"availableNow": True}).awaitTermination()
    got = {(r["stream"], r["country"], r["product_category"]): r["total"] for r in read_totals(spark, path).collect()}
    assert got[("view", "ES", "jackets")] == 3 and got[("purchase", "FR", "shoes")] == 1
    assert sum(v for (s, *_), v in got.items() if s == "view") == 7
    versions = {r["version"] for r in spark.read.parquet(path).select("version").distinct().collect()}
    assert versions == {0, 1}


def test_watermark_drops_late_records(spark, work, ranges):
    src = os.path.join(work, "in")
    scenario = [(0, "view", "192.0.2.1", "jackets", 200), (0, "view", "192.0.2.2", "jackets", 200),
                (1, "view", "192.0.2.3", "jackets", 200), (2, "view", "192.0.2.6", "jackets", 200),
                (3, "view", "192.0.2.4", "jackets", 200), (3, "view", "192.0.2.5", "jackets", 200)]
    times = ["2026-03-02 10:10:00", "2026-03-02 10:20:00", "2026-03-02 15:00:00", "2026-03-02 16:00:00",
             "2026-03-02 09:00:00", "2026-03-02 18:00:00"]
    _write_batches(src, scenario, times)
    out, ckpt = os.path.join(work, "windows"), os.path.join(work, "ckpt")
    query = append_to_table(windowed_counts(spark, _source(src), IpLocator.from_ranges(ranges)), out, ckpt,
                            {"availableNow": True})
    query.awaitTermination()
    rows = {(r["window_start"], r["total"]) for r in spark.read.parquet(out).collect()}
    # Late records are judged against the watermark of the batch before (13:00 by
    # batch 3), so the 09:00 record is dropped.  The 10:00 and 15:00 windows close
    # once the watermark (newest time - 2 h) reaches their end; later ones stay open.
    assert rows == {(datetime(2026, 3, 2, 10, 0), 2), (datetime(2026, 3, 2, 15, 0), 1)}


def test_skipped_batches_are_recorded(spark, work):
    from shopflow.streaming.counts import CountSink

    def failing_plan(batch):
        raise ValueError("bad batch")

    out = os.path.join(work, "counts")
    batch = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        CountSink(out, failing_plan)(batch, 3)
    CountSink(out, failing_plan, on_error="skip")(batch, 4)
    skipped = spark.read.parquet(os.path.join(out, "_skipped_batches")).collect()
    assert [(r["batch_id"], "bad batch" in r["error"]) for r in skipped] == [(4, True)]


def test_preview_prints_counts_and_writes_them(spark, work, capsys):
    from shopflow.streaming.counts import CountSink

    out = os.path.join(work, "counts")
    batch = spark.createDataFrame([("ES", "jackets", 2)], "country string, product_category string, total_views long")
    CountSink(out, lambda b: b, preview_rows=5)(batch, 0)
    assert "batch 0" in capsys.readouterr().out
    assert spark.read.parquet(out).count() == 1


def test_daily_snapshot_rewrites_only_the_dates_given(spark, work):
    from datetime import date

    from shopflow.plans.activity import read_daily_snapshot, write_daily_snapshot

    schema = "event_date date, country string, product_category string, total_views long, total_purchases long"
    path = os.path.join(work, "daily")
    first = [(date(2026, 3, 2), "ES", "jackets", 5, 1), (date(2026, 3, 3), "ES", "jackets", 7, 2), (None, "FR", None, 1, 0)]
    write_daily_snapshot(spark.createDataFrame(first, schema), path)
    write_daily_snapshot(spark.createDataFrame([(date(2026, 3, 3), "ES", "jackets", 9, 3)], schema), path)
    got = {tuple(r) for r in read_daily_snapshot(spark, path).collect()}
    assert got == {(date(2026, 3, 2), "ES", "jackets", 5, 1), (date(2026, 3, 3), "ES", "jackets", 9, 3), (None, "FR", None, 1, 0)}


@pytest.fixture()
def shuffled(work):
    """Made-up events of a few visitors over four days, in any order over five files, with repeated records.

    Returns the folder and the events as (is_view, user, product, time, code, offset)."""
    rng = random.Random(5)
    start, folder, events = datetime(2026, 3, 2, 23, 0), os.path.join(work, "shuffled"), []
    for i in range(160):
        hours, seconds = rng.choice([0, 0, 1, 2, 24, 25, 48, 72]), rng.choice([0, 10, 59, 60, 61, 3599, 3600])
        user = rng.choice(["u1", "u2", "u3", "u4", None])
        events.append((rng.random() < 0.6, user, f"SKU-{rng.randint(1, 4)}", start + timedelta(hours=hours, seconds=seconds), rng.choice([200, 200, 200, 404]), i))
    events += events[:15]
    rng.shuffle(events)
    os.makedirs(folder)
    for n in range(5):
        rows = []
        for is_view, user, product, time, code, offset in events[n::5]:
            kind = "view" if is_view else "purchase"
            payload = {"timestamp": f"{time:%Y-%m-%d %H:%M:%S}", "event": kind, "user_id": user, "product_id": product, "response_code": code}
            rows.append({"topic": f"shop-{kind}", "kafka_partition": 0, "kafka_offset": offset, "broker_ts": start, "record_key": None, "payload": json.dumps(payload).encode()})
        path = os.path.join(folder, f"part-{n}.parquet")
        pd.DataFrame(rows).astype({"kafka_partition": "int32"}).to_parquet(path, index=False, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + 10 * n,) * 2)
    return folder, events


def test_streamed_pairs_are_exact_however_late_records_come(spark, work, shuffled):
    folder, events = shuffled
    expected = []
    for is_view, user, product, time, _, offset in events:
        if not is_view:
            near = [((time - t).seconds, o, c) for v, u, p, t, c, o in events if v and user and (u, p) == (user, product) and timedelta(0) <= time - t <= timedelta(minutes=1)]
            seconds, view, code = min(near, default=(None, None, None))
            expected.append((offset, view, code, seconds))
    assert sum(e[1] is not None for e in expected) > 10
    path, ckpt = os.path.join(work, "pairs"), os.path.join(work, "ckpt")
    for _ in range(2):  # the second run resumes and adds nothing
        start_pairing(spark, _source(folder), path, ckpt, trigger={"availableNow": True}).awaitTermination()
        got = read_pairs(spark, path).select("purchase_offset", "view_offset", "view_code", "seconds_between").collect()
        assert Counter(map(tuple, got)) == Counter(expected)
    assert spark.read.parquet(os.path.join(path, "events")).select("batch_id").distinct().count() == 5


def test_running_totals_follow_the_topic_names_given(spark, work, ranges):
    src, renamed = os.path.join(work, "in"), os.path.join(work, "renamed")
    _write_batches(src)
    spark.read.parquet(src).withColumn("topic", F.replace("topic", F.lit("shop-"), F.lit("store."))).write.parquet(renamed)
    names = {"view": "store.view", "purchase": "store.purchase"}
    source = MessageFiles(renamed, tuple(names.values()), file_schema=WIRE_FILE_SCHEMA)
    path, locator = os.path.join(work, "totals"), IpLocator.from_ranges(ranges)
    start_running_totals(spark, source, locator, path, os.path.join(work, "ckpt"), trigger={"availableNow": True}, topics=names).awaitTermination()
    totals = {r["stream"]: r["n"] for r in read_totals(spark, path).groupBy("stream").agg(F.sum("total").alias("n")).collect()}
    assert totals == {"view": 7, "purchase": 3}

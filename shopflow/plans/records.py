"""Jobs over the raw message table: decoding, quarantine, routing, health and de-duplication."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.context import Storefront
from shopflow.functions.ip import is_ipv4
from shopflow.functions.wire import encode_json, payload_problem, route_topic, with_decoded
from shopflow.operators.events import PURCHASE_FIELDS, VIEW_FIELDS, successful
from shopflow.operators.geo import describe_addresses
from shopflow.schemas import OK_CODES, PURCHASE_SCHEMA, TOPIC_PREFIX, VIEW_SCHEMA
from shopflow.functions.ip import IPV6_PATTERN
from shopflow.plans.sqlbase import EVENTS, IPV4, LOCATED
from shopflow.session import fresh_work_dir

_META = ["topic", "kafka_partition", "kafka_offset"]


def _pct(part, whole):
    return F.try_divide(F.lit(100.0) * part.cast("double"), whole.cast("double"))


# -- decoding ----------------------------------------------------------------------------------


def decode_view_events(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the view topic as the 14 typed view fields; no record dropped."""
    return Storefront(spark, root).views(keep=[]).select(*VIEW_FIELDS)


def decode_purchase_events(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the purchase topic as the 19 typed purchase fields; no record dropped."""
    return Storefront(spark, root).purchases(keep=[]).select(*PURCHASE_FIELDS)


def filter_successful_events(spark: SparkSession, root: str, codes: tuple[int, ...] = OK_CODES) -> DataFrame:
    """Records of both topics whose decoded response code is exactly 200."""
    events = Storefront(spark, root).events(["response_code", "user_id", "product_id"], _META)
    return successful(events, codes).select(*_META, "user_id", "product_id")


def split_quarantine(wire: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined, passed): records whose payload is missing or not one JSON object, and the rest.

    Every record lands in exactly one of the two.  Quarantined rows carry a
    ``reason`` of ``missing`` or ``malformed``; passed rows are unchanged.
    """
    flagged = wire.withColumn("reason", payload_problem(F.col("payload")))
    quarantined = flagged.where(F.col("reason").isNotNull())
    passed = flagged.where(F.col("reason").isNull()).drop("reason")
    return quarantined, passed


def quarantine_table(wire: DataFrame) -> DataFrame:
    quarantined, _ = split_quarantine(wire)
    return quarantined.select(*_META, "broker_ts", "payload", "reason")


def write_quarantine(wire: DataFrame, path: str) -> DataFrame:
    """Write the quarantined records to their own table and return the records that pass on."""
    quarantined, passed = split_quarantine(wire)
    quarantined.select(*_META, "broker_ts", "payload", "reason").write.mode("overwrite").parquet(path)
    return passed


def quarantine_bad_payloads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the quarantine table of undecodable records and return it as stored."""
    out = out or os.path.join(fresh_work_dir(spark, "quarantine"), "table")
    write_quarantine(Storefront(spark, root).wire, out)
    return spark.read.parquet(out)


def route_events_by_type(spark: SparkSession, root: str, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Destination topic of every decoded record, and whether it differs from the topic it came on."""
    events = Storefront(spark, root).events(["event"], _META)
    target = route_topic(F.col("event"), prefix)
    return events.select(
        *_META,
        "event",
        target.alias("target_topic"),
        F.when(target.isNull(), F.lit(None).cast("boolean")).otherwise(target != F.col("topic")).alias("misrouted"),
    )


# -- encoding ----------------------------------------------------------------------------------


def _decoded_both(sf: Storefront, keep: list[str]) -> tuple[DataFrame, DataFrame]:
    """Each topic decoded by its own schema, with the JSON re-encoding of its fields."""
    views = sf.views(keep=keep).withColumn("json", encode_json(VIEW_SCHEMA))
    purchases = sf.purchases(keep=keep).withColumn("json", encode_json(PURCHASE_SCHEMA))
    return views, purchases


def _roundtrip(decoded: DataFrame, schema, keep: list[str]) -> DataFrame:
    fields = [f.name for f in schema.fields]
    again = with_decoded(
        decoded.select(*keep, "json", *[F.col(c).alias(f"__orig_{c}") for c in fields], F.col("json").cast("binary").alias("__bytes")),
        "__bytes",
        schema,
        keep + ["json"] + [f"__orig_{c}" for c in fields],
    )
    same = F.lit(True)
    for c in fields:
        same = same & F.col(c).eqNullSafe(F.col(f"__orig_{c}"))
    return again.select(*keep, "json", same.alias("same"))


def encode_event_json_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Every decoded record encoded as JSON, with proof that decoding the JSON restores it."""
    sf = Storefront(spark, root)
    views, purchases = _decoded_both(sf, _META)
    return _roundtrip(views, VIEW_SCHEMA, _META).unionByName(_roundtrip(purchases, PURCHASE_SCHEMA, _META))


# -- health ------------------------------------------------------------------------------------


def response_code_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Records per (topic, decoded response code) and their share of the topic."""
    events = Storefront(spark, root).events(["response_code"], ["topic"])
    counts = events.groupBy("topic", "response_code").agg(F.count(F.lit(1)).alias("records"))
    return counts.withColumn("share_pct", _pct(F.col("records"), F.sum("records").over(Window.partitionBy("topic"))))


def hourly_error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Failed records (code not 200, null included) per topic and broker arrival hour."""
    events = Storefront(spark, root).events(["response_code"], ["topic", "broker_ts"])
    failed = ~F.coalesce(F.col("response_code").isin(*OK_CODES), F.lit(False))
    counts = events.groupBy("topic", F.date_trunc("hour", F.col("broker_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(failed, F.lit(1))).alias("failed")
    )
    return counts.withColumn("error_pct", _pct(F.col("failed"), F.col("records")))


def late_arrivals_report(spark: SparkSession, root: str, late_after_s: int = 3600) -> DataFrame:
    """Broker delay after event time per (topic, event day): records, late records, largest delay."""
    events = Storefront(spark, root).events(["timestamp"], ["topic", "broker_ts"]).where(F.col("timestamp").isNotNull())
    micros = F.unix_micros(F.col("broker_ts")) - F.unix_micros(F.col("timestamp"))
    delay = F.floor(micros / F.lit(1_000_000)).cast("long")
    rows = events.select("topic", F.to_date("timestamp").alias("event_date"), delay.alias("delay"))
    return rows.groupBy("topic", "event_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("delay") > late_after_s, F.lit(1))).alias("late_records"),
        F.max("delay").alias("max_delay_s"),
    )


def kafka_partition_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Offset coverage per topic partition: range, rows, distinct and missing offsets, broker times."""
    wire = Storefront(spark, root).wire
    # Offsets are marked in bitmaps of 32,768 each, merged before and after the shuffle, instead of being sent row by row.
    buckets = wire.groupBy("topic", "kafka_partition", F.bitmap_bucket_number("kafka_offset").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("kafka_offset")).alias("offsets"),
        F.min("kafka_offset").alias("low"),
        F.max("kafka_offset").alias("high"),
        F.count(F.lit(1)).alias("n"),
        F.min("broker_ts").alias("first"),
        F.max("broker_ts").alias("last"),
    )
    summary = buckets.groupBy("topic", "kafka_partition").agg(
        F.min("low").alias("min_offset"),
        F.max("high").alias("max_offset"),
        F.sum("n").alias("rows"),
        F.sum(F.bitmap_count("offsets")).alias("distinct_offsets"),
        F.min("first").alias("first_broker_ts"),
        F.max("last").alias("last_broker_ts"),
    )
    missing = F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")
    return summary.select(
        "topic",
        "kafka_partition",
        "min_offset",
        "max_offset",
        "rows",
        "distinct_offsets",
        missing.alias("missing_offsets"),
        "first_broker_ts",
        "last_broker_ts",
    )


# -- addresses ---------------------------------------------------------------------------------


def validate_ip_addresses(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct address text of both topics: valid, version, IPv4 number, records."""
    events = Storefront(spark, root).events(["ip"], [])
    return describe_addresses(events)


def locate_distinct_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct valid IPv4 text of successful records located once, with its record count."""
    sf = Storefront(spark, root)
    events = successful(sf.events(["response_code", "ip"], []))
    distinct = events.where(is_ipv4(F.col("ip"))).groupBy("ip").agg(F.count(F.lit(1)).alias("records"))
    return sf.locator.locate(distinct).select("ip", "city", "region", "country", "loc", "records")


# -- de-duplication ----------------------------------------------------------------------------


def dedupe_records(wire: DataFrame) -> DataFrame:
    """One row per (topic, identical payload) group: its first arrival and the number of copies.

    Payloads are compared by their SHA-256 digests, so only short keys are sorted and hashed.
    ``min_by`` is merged map-side, so a payload delivered a great many times is
    collapsed inside each task before the shuffle.
    """
    first = F.min_by(
        F.struct("kafka_partition", "kafka_offset", "broker_ts", "payload"),
        F.struct("broker_ts", "kafka_partition", "kafka_offset"),
    )
    grouped = (
        wire.where(F.col("payload").isNotNull())
        .groupBy("topic", F.unhex(F.sha2("payload", 256)).alias("digest"))
        .agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
    )
    return grouped.select(
        "topic", "first.kafka_partition", "first.kafka_offset", "first.broker_ts", "first.payload", "copies"
    )


def dedupe_redelivered_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the first arrival of every distinct payload per topic and return the kept rows."""
    out = out or os.path.join(fresh_work_dir(spark, "deduplicated"), "table")
    dedupe_records(Storefront(spark, root).wire).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("topic", "kafka_partition", "kafka_offset", "broker_ts", "copies")


# -- reference SQL (DuckDB) ----------------------------------------------------------------------

_VIEW_COLS = ", ".join(VIEW_FIELDS)
_PURCHASE_COLS = ", ".join(PURCHASE_FIELDS)

DECODE_VIEW_EVENTS_SQL = f"""WITH {EVENTS}
SELECT {_VIEW_COLS} FROM events WHERE is_view"""

DECODE_PURCHASE_EVENTS_SQL = f"""WITH {EVENTS}
SELECT {_PURCHASE_COLS} FROM events WHERE NOT is_view"""

FILTER_SUCCESSFUL_EVENTS_SQL = f"""WITH {EVENTS}
SELECT topic, kafka_partition, kafka_offset, user_id, product_id FROM ok_events"""

QUARANTINE_BAD_PAYLOADS_SQL = """WITH w AS (SELECT *, try(decode(payload)) AS t FROM wire_records)
SELECT topic, kafka_partition, kafka_offset, broker_ts, payload,
  CASE WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'missing' ELSE 'malformed' END AS reason
FROM w WHERE payload IS NULL OR octet_length(payload) = 0 OR t IS NULL OR NOT json_valid(t)
  OR json_type(t::JSON) <> 'OBJECT'"""

ROUTE_EVENTS_BY_TYPE_SQL = f"""WITH {EVENTS}
SELECT topic, kafka_partition, kafka_offset, event, 'shop-' || event AS target_topic,
  CASE WHEN event IS NULL THEN NULL ELSE 'shop-' || event <> topic END AS misrouted FROM events"""

RESPONSE_CODE_BREAKDOWN_SQL = f"""WITH {EVENTS}, c AS (SELECT topic, response_code, count(*)::BIGINT AS records FROM events GROUP BY ALL)
SELECT *, 100.0 * records / sum(records) OVER (PARTITION BY topic) AS share_pct FROM c"""

HOURLY_ERROR_RATE_SQL = f"""WITH {EVENTS}, c AS (
  SELECT topic, date_trunc('hour', broker_ts) AS hour, count(*)::BIGINT AS records,
    count(*) FILTER (WHERE response_code IS DISTINCT FROM 200)::BIGINT AS failed FROM events GROUP BY ALL)
SELECT *, 100.0 * failed / records AS error_pct FROM c"""

LATE_ARRIVALS_REPORT_SQL = f"""WITH {EVENTS}, d AS (
  SELECT topic, CAST(timestamp AS DATE) AS event_date,
    CAST(floor((epoch_us(broker_ts) - epoch_us(timestamp)) / 1000000) AS BIGINT) AS delay
  FROM events WHERE timestamp IS NOT NULL)
SELECT topic, event_date, count(*)::BIGINT AS records, count(*) FILTER (WHERE delay > 3600)::BIGINT AS late_records,
  max(delay) AS max_delay_s FROM d GROUP BY ALL"""

KAFKA_PARTITION_OFFSETS_SQL = """SELECT topic, kafka_partition, min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
  count(*)::BIGINT AS rows, count(DISTINCT kafka_offset)::BIGINT AS distinct_offsets,
  (max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset))::BIGINT AS missing_offsets,
  min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM wire_records GROUP BY ALL"""

LOCATE_DISTINCT_ADDRESSES_SQL = f"""WITH {LOCATED}
SELECT ip, any_value(city) AS city, any_value(region) AS region, any_value(country) AS country, any_value(loc) AS loc,
  count(*)::BIGINT AS records FROM located WHERE ip_num IS NOT NULL GROUP BY ip"""

DEDUPE_REDELIVERED_MESSAGES_SQL = """SELECT topic, arg_min(kafka_partition, (broker_ts, kafka_partition, kafka_offset)) AS kafka_partition,
  arg_min(kafka_offset, (broker_ts, kafka_partition, kafka_offset)) AS kafka_offset, min(broker_ts) AS broker_ts,
  count(*)::BIGINT AS copies
FROM wire_records WHERE payload IS NOT NULL GROUP BY topic, payload"""

VALIDATE_IP_ADDRESSES_SQL = f"""WITH {EVENTS}, d AS (SELECT ip, count(*)::BIGINT AS records FROM events GROUP BY ip),
v AS (SELECT *, CASE WHEN regexp_full_match(ip, '{IPV4}') THEN 4
  WHEN regexp_full_match(ip, '{IPV6_PATTERN[2:-2]}') THEN 6 END AS version FROM d)
SELECT ip, version IS NOT NULL AS is_valid, version::INTEGER AS version,
  CASE WHEN version = 4 THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
    + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END AS ip_num,
  records FROM v"""

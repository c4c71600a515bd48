"""Locating events: the range-table lookup, its fallback, range checks and resolver lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.context import Storefront
from shopflow.operators.events import successful
from shopflow.operators.geo import BLOCK_BITS, MAX_IPV4
from shopflow.operators.resolver import locate_by_block
from shopflow.functions.ip import IPV6_PATTERN
from shopflow.plans.sqlbase import LOCATED

_META = ["topic", "kafka_partition", "kafka_offset"]


def geolocate_events_df(sf: Storefront) -> DataFrame:
    events = successful(sf.events(["response_code", "ip"], _META))
    return sf.locator.locate(events).select(*_META, "ip", "city", "region", "country", "loc")


def geolocate_events(spark: SparkSession, root: str) -> DataFrame:
    """One location for every successful record of both topics; none dropped or repeated."""
    return geolocate_events_df(Storefront(spark, root))


def geolocate_unknown_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Successful records that got the Unknown location, with the reason."""
    sf = Storefront(spark, root)
    events = successful(sf.events(["response_code", "ip"], _META))
    located = sf.locator.locate(events, with_reason=True)
    return located.where(F.col("reason").isNotNull()).select(*_META, "ip", "reason")


def count_at_or_below(markers: DataFrame, queries: DataFrame) -> DataFrame:
    """For each ``(range_id, pos)`` query, the number of marker positions <= pos.

    A distributed prefix sum: markers and queries are sorted inside their /16
    block (queries after markers at the same position), a running count gives
    the rank inside the block, and the block's offset - a running total over at
    most 65,537 block counts, broadcast back - adds everything in earlier blocks.
    """
    tagged = markers.select("pos", F.lit(0).alias("is_query"), F.lit(None).cast("long").alias("range_id")).unionByName(
        queries.select("pos", F.lit(1).alias("is_query"), "range_id")
    )
    tagged = tagged.withColumn("block", F.shiftright("pos", BLOCK_BITS))
    is_marker = F.when(F.col("is_query") == 0, F.lit(1)).otherwise(F.lit(0))
    totals = tagged.groupBy("block").agg(F.sum(is_marker).alias("n"))
    offsets = totals.select("block", (F.sum("n").over(Window.orderBy("block")) - F.col("n")).alias("offset"))
    inside = Window.partitionBy("block").orderBy("pos", "is_query").rowsBetween(Window.unboundedPreceding, 0)
    running = tagged.withColumn("upto", F.sum(is_marker).over(inside))
    answered = running.where(F.col("is_query") == 1).join(F.broadcast(offsets), "block")
    return answered.select("range_id", (F.col("offset") + F.col("upto")).alias("n"))


def check_ip_ranges(ranges: DataFrame) -> DataFrame:
    """Flag range rows with bad bounds and count the other valid rows each one overlaps.

    A row is valid when both bounds are present and 0 <= ip_start <= ip_end <=
    4294967295.  For a valid range r the valid rows sharing an address with it
    are those with start <= r.end and end >= r.start; since every range that
    ends before r.start also starts before r.end, their number is
    #(start <= r.end) - #(end + 1 <= r.start) - 1 (r itself is in the first set).
    Both counts come from :func:`count_at_or_below`, so no pair of ranges is
    ever formed.
    """
    valid = (
        F.col("ip_start").isNotNull()
        & F.col("ip_end").isNotNull()
        & (F.col("ip_start") >= 0)
        & (F.col("ip_start") <= F.col("ip_end"))
        & (F.col("ip_end") <= F.lit(MAX_IPV4))
    )
    flagged = ranges.select("range_id", "ip_start", "ip_end", F.coalesce(valid, F.lit(False)).alias("valid"))
    good = flagged.where("valid")
    starts_le_end = count_at_or_below(
        good.select(F.col("ip_start").alias("pos")), good.select("range_id", F.col("ip_end").alias("pos"))
    ).withColumnRenamed("n", "starts_le_end")
    ends_before_start = count_at_or_below(
        good.select((F.col("ip_end") + 1).alias("pos")), good.select("range_id", F.col("ip_start").alias("pos"))
    ).withColumnRenamed("n", "ends_before_start")
    counts = starts_le_end.join(ends_before_start, "range_id").select(
        "range_id", (F.col("starts_le_end") - F.col("ends_before_start") - 1).alias("overlap_count")
    )
    out = flagged.join(counts, "range_id", "left")
    return out.select(
        "range_id",
        "ip_start",
        "ip_end",
        "valid",
        F.when(F.col("valid"), F.col("overlap_count") > 0).alias("overlaps"),
        F.when(F.col("valid"), F.col("overlap_count")).cast("long").alias("overlap_count"),
    )


def load_ip_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Every range row with its validity, whether it overlaps another valid row and with how many."""
    return check_ip_ranges(Storefront(spark, root).ip_ranges)


def geolocate_with_resolver(spark: SparkSession, root: str) -> DataFrame:
    """Locate successful records through an address resolver instead of the range join.

    The resolver here answers from the range table, of which each task gets the
    address blocks that it looks up, so its answers can be compared with the range join.
    """
    sf = Storefront(spark, root)
    events = successful(sf.events(["response_code", "ip"], _META))
    located = locate_by_block(events, sf.ip_ranges)
    return located.select(*_META, "ip", "city", "region", "country", "loc", "geo_status")


# -- reference SQL (DuckDB) ----------------------------------------------------------------------

GEOLOCATE_EVENTS_SQL = f"""WITH {LOCATED}
SELECT topic, kafka_partition, kafka_offset, ip, city, region, country, loc FROM located"""

GEOLOCATE_UNKNOWN_FALLBACK_SQL = f"""WITH {LOCATED}
SELECT topic, kafka_partition, kafka_offset, ip,
  CASE WHEN ip_num IS NOT NULL THEN 'no_range' WHEN regexp_full_match(ip, '{IPV6_PATTERN[2:-2]}') THEN 'ipv6'
    ELSE 'invalid_ip' END AS reason
FROM located WHERE NOT matched"""

LOAD_IP_RANGES_SQL = """WITH v AS (
  SELECT *, coalesce(ip_start IS NOT NULL AND ip_end IS NOT NULL AND ip_start >= 0 AND ip_start <= ip_end
    AND ip_end <= 4294967295, false) AS valid FROM ip_ranges),
o AS (
  SELECT a.range_id, count(b.range_id) AS n FROM v a LEFT JOIN v b
    ON b.valid AND a.range_id <> b.range_id AND b.ip_start <= a.ip_end AND b.ip_end >= a.ip_start
  WHERE a.valid GROUP BY a.range_id)
SELECT v.range_id, v.ip_start, v.ip_end, v.valid, CASE WHEN v.valid THEN o.n > 0 END AS overlaps,
  CAST(CASE WHEN v.valid THEN o.n END AS BIGINT) AS overlap_count
FROM v LEFT JOIN o USING (range_id)"""

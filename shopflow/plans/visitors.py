"""What single visitors do: their visits, and places too far apart to travel between."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.context import Storefront
from shopflow.functions.money import to_eur, total_with_shipping
from shopflow.operators.events import successful
from shopflow.operators.timeline import with_previous, with_visits
from shopflow.plans.sqlbase import EVENTS, LOCATED, eur
from shopflow.schemas import UNKNOWN_LOC

VISIT_GAP_SECONDS = 30 * 60
EARTH_RADIUS_KM = 6371.0

# Shorter distances are never flagged: ranges of one provider can lie in neighbouring towns.
LEAST_KM, FASTEST_KM_H = 100.0, 900.0


def visits_of(events: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """One row per visit from rows (user_id, timestamp, is_view, product_id, spend)."""
    numbered = with_visits(events, "user_id", "timestamp", gap_seconds)
    return numbered.groupBy("user_id", "visit_no").agg(
        F.min("timestamp").alias("visit_start"),
        F.max("timestamp").alias("visit_end"),
        F.count(F.when(F.col("is_view"), 1)).alias("views"),
        F.count(F.when(~F.col("is_view"), 1)).alias("purchases"),
        F.count_distinct("product_id").alias("products"),
        F.sum("spend").alias("spend_eur"),
    )


def sessionize_visits(spark: SparkSession, root: str) -> DataFrame:
    """Successful views and purchases grouped into visits that end after 30 minutes without activity."""
    fields = ["timestamp", "user_id", "product_id", "total_amount", "shipping_cost", "response_code"]
    events = successful(Storefront(spark, root).events(fields)).where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    spend = total_with_shipping(to_eur(F.col("total_amount")), to_eur(F.col("shipping_cost")))
    return visits_of(events.select("user_id", "timestamp", "is_view", "product_id", spend.alias("spend")))


def degrees(loc: Column, place: int) -> Column:
    """Latitude (0) or longitude (1) of a ``latitude,longitude`` text; null where either is no such number."""
    number = r"\s*[-+]?[0-9]+(?:\.[0-9]+)?\s*"
    parts = F.when(loc.rlike(f"^{number},{number}$"), F.split(loc, ","))
    latitude, longitude = (F.trim(parts[i]).cast("double") for i in (0, 1))
    return F.when((F.abs(latitude) <= 90) & (F.abs(longitude) <= 180), (latitude, longitude)[place])


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """The great-circle distance between two places given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def impossible_travel(events: DataFrame, least_km: float = LEAST_KM, fastest: float = FASTEST_KM_H) -> DataFrame:
    """Events that come from too far away from their visitor's event just before.

    Takes rows (user_id, timestamp, topic, kafka_partition, kafka_offset, loc).  Events without a known
    place are left out.  A repeated row follows its own copy, at no distance, so it adds nothing.
    """
    placed = events.withColumns({"lat": degrees(F.col("loc"), 0), "lon": degrees(F.col("loc"), 1)}).where(F.col("lat").isNotNull() & (F.col("loc") != UNKNOWN_LOC))
    found = with_previous(placed, "user_id", ["timestamp", "topic", "kafka_partition", "kafka_offset"], ["loc", "lat", "lon"])
    seconds = F.unix_timestamp("timestamp") - F.unix_timestamp("previous.timestamp")
    km = distance_km(F.col("previous.lat"), F.col("previous.lon"), F.col("lat"), F.col("lon"))
    measured = found.withColumns({"km": km, "seconds_between": seconds})
    return measured.where((F.col("km") >= least_km) & (F.col("km") * 3600 > fastest * F.col("seconds_between"))).select(
        "user_id",
        "topic",
        "kafka_partition",
        "kafka_offset",
        F.col("previous.timestamp").alias("previous_timestamp"),
        "timestamp",
        F.col("previous.loc").alias("previous_loc"),
        "loc",
        "km",
        "seconds_between",
    )


def flag_impossible_travel(spark: SparkSession, root: str) -> DataFrame:
    """Successive events of one visitor that lie at least 100 km apart and would need more than 900 km/h."""
    meta = ["topic", "kafka_partition", "kafka_offset"]
    events = Storefront(spark, root).located_events(["timestamp", "user_id"], meta)
    return impossible_travel(events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).select("user_id", "timestamp", *meta, "loc"))


# -- reference SQL (DuckDB) ----------------------------------------------------------------------

SESSIONIZE_VISITS_SQL = f"""WITH {EVENTS}, e AS (
  SELECT user_id, timestamp, is_view, product_id, {eur('total_amount')} + {eur('shipping_cost')} AS spend,
    coalesce(timestamp - lag(timestamp) OVER w > INTERVAL 30 MINUTE, true) AS new
  FROM ok_events WHERE user_id IS NOT NULL AND timestamp IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY timestamp)),
v AS (SELECT *, sum(new::INTEGER) OVER (PARTITION BY user_id ORDER BY timestamp)::BIGINT AS visit_no FROM e)
SELECT user_id, visit_no, min(timestamp) AS visit_start, max(timestamp) AS visit_end, count(*) FILTER (WHERE is_view) AS views,
  count(*) FILTER (WHERE NOT is_view) AS purchases, count(DISTINCT product_id) AS products, sum(spend) AS spend_eur
FROM v GROUP BY ALL"""

FLAG_IMPOSSIBLE_TRAVEL_SQL = f"""WITH {LOCATED}, p AS (
  SELECT DISTINCT user_id, topic, kafka_partition, kafka_offset, timestamp, loc,
    try_cast(split_part(loc, ',', 1) AS DOUBLE) AS lat, try_cast(split_part(loc, ',', 2) AS DOUBLE) AS lon
  FROM located WHERE user_id IS NOT NULL AND timestamp IS NOT NULL AND loc <> '0,0'),
q AS (SELECT *, lag(timestamp) OVER w AS previous_timestamp, lag(loc) OVER w AS previous_loc, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
  FROM p WHERE abs(lat) <= 90 AND abs(lon) <= 180
  WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, topic, kafka_partition, kafka_offset)),
d AS (SELECT *, 2 * 6371 * asin(sqrt(sin(radians(lat - lat0) / 2) ** 2 + cos(radians(lat0)) * cos(radians(lat)) * sin(radians(lon - lon0) / 2) ** 2)) AS km,
  date_diff('second', previous_timestamp, timestamp) AS seconds_between FROM q WHERE previous_loc IS NOT NULL)
SELECT user_id, topic, kafka_partition, kafka_offset, previous_timestamp, timestamp, previous_loc, loc, km, seconds_between
FROM d WHERE km >= 100 AND km * 3600 > 900 * seconds_between"""

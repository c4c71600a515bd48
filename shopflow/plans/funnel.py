"""Funnel: pair each purchase with the view the same visitor sent for the same product just before.

Pairing never forms view-purchase pairs.  Views and purchases of a (user,
product) are put in one time-ordered sequence and each purchase takes the last
view at or before it; if that view is older than the window there is no pair.
The sequence is cut into time buckets so that a visitor with a great many
events is spread over many tasks: a view is copied into the next bucket only
when it lies within one window of that bucket's start, which is exactly when a
purchase there could pair with it.  By default a bucket is ten windows long, so
about one view in ten is sent twice, and a task never holds more than eleven windows of
one visitor's events for one product.  Both topics are decoded in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.context import Storefront
from shopflow.plans.sqlbase import EVENTS, LOCATED

_US = 1_000_000


def pair_events(events: DataFrame, window_s: int = 60, bucket_s: int | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per purchase with its paired view's partition, offset, code and distance in seconds.

    ``events`` needs is_view, user_id, product_id, timestamp, kafka_partition,
    kafka_offset and response_code.  Among views with purchase time - ``window_s``
    <= t <= purchase time the latest wins, then the smallest partition, then the
    smallest offset.  Purchases without a candidate (or with a null user, product or
    time) get null view columns.  ``carry`` names purchase columns passed through to
    the output.  ``bucket_s`` (at least the window, ten windows by default) trades
    copied views against group size.
    """
    bucket_s = 10 * window_s if bucket_s is None else bucket_s
    if bucket_s < window_s:
        raise ValueError("a bucket must be at least one window long")
    keyed = F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("timestamp").isNotNull()
    bucket_us, window_us = F.lit(bucket_s * _US), F.lit(window_s * _US)
    own = F.floor(F.col("t") / bucket_us)
    # A view also serves the next bucket when it lies within one window of its start.
    serves_next = F.col("is_view") & (F.col("t") >= (own + 1) * bucket_us - window_us)
    # Purchases without a key pair with nothing: they are spread by their offsets.
    spread = F.array(F.pmod("kafka_offset", F.lit(1000)))
    buckets = F.when(~keyed, spread).when(serves_next, F.array(own, own + 1)).otherwise(F.array(own))
    timed = events.where(keyed | ~F.col("is_view")).withColumn("t", F.unix_micros("timestamp"))
    rows = timed.select(
        "user_id", "product_id", "t", "is_view", "kafka_partition", "kafka_offset", "response_code", *carry, F.explode(buckets).alias("bucket")
    )
    seq = Window.partitionBy("user_id", "product_id", "bucket").orderBy(
        "t", F.desc("is_view"), F.desc("kafka_partition"), F.desc("kafka_offset")
    ).rowsBetween(Window.unboundedPreceding, 0)
    view = F.when(F.col("is_view"), F.struct("t", "kafka_partition", "kafka_offset", "response_code"))
    paired = rows.withColumn("view", F.last(view, ignorenulls=True).over(seq)).where(~F.col("is_view"))
    near = F.col("t") - F.col("view.t") <= window_us
    return paired.select(
        F.col("kafka_partition").alias("purchase_partition"),
        F.col("kafka_offset").alias("purchase_offset"),
        F.when(near, F.col("view.kafka_partition")).alias("view_partition"),
        F.when(near, F.col("view.kafka_offset")).alias("view_offset"),
        F.when(near, F.col("view.response_code")).alias("view_code"),
        F.when(near, F.floor((F.col("t") - F.col("view.t")) / F.lit(_US)).cast("long")).alias("seconds_between"),
        *carry,
    )


def pair_purchases_with_views_df(views: DataFrame, purchases: DataFrame, window_s: int = 60, bucket_s: int | None = None) -> DataFrame:
    """:func:`pair_events` for views and purchases that come as two tables."""
    both = views.withColumn("is_view", F.lit(True)).unionByName(purchases.withColumn("is_view", F.lit(False)), allowMissingColumns=True)
    return pair_events(both, window_s, bucket_s)


_PAIR_FIELDS = ["user_id", "product_id", "timestamp", "response_code"]


def pair_purchases_with_views(spark: SparkSession, root: str, window_s: int = 60) -> DataFrame:
    """Every decoded purchase with the view it follows (same visitor and product, within the window)."""
    return pair_events(Storefront(spark, root).events(_PAIR_FIELDS, ["kafka_partition", "kafka_offset"]), window_s)


def purchases_without_counted_view(spark: SparkSession, root: str, window_s: int = 60) -> DataFrame:
    """Successful purchases whose paired view is missing or unsuccessful, per country and category."""
    sf = Storefront(spark, root)
    events = sf.events(_PAIR_FIELDS + ["ip", "product_category"], ["kafka_partition", "kafka_offset"])
    counted = events.where(F.col("is_view") | (F.col("response_code") == 200))
    pairs = sf.locator.locate(pair_events(counted, window_s, carry=("ip", "product_category")))
    orphan = ~F.coalesce(F.col("view_code") == 200, F.lit(False))
    counts = pairs.groupBy("country", "product_category").agg(
        F.count(F.when(orphan, F.lit(1))).alias("orphan_purchases"),
        F.count(F.lit(1)).alias("all_purchases"),
    )
    return counts.where(F.col("orphan_purchases") > 0)


# -- reference SQL (DuckDB): brute-force candidate pairs, then the best per purchase -----------

def _pairs_sql(purchases: str) -> str:
    return f"""v AS (SELECT * FROM events WHERE is_view AND user_id IS NOT NULL AND product_id IS NOT NULL AND timestamp IS NOT NULL),
p AS ({purchases}),
c AS (
  SELECT p.rid, v.kafka_partition AS vp, v.kafka_offset AS vo, v.response_code AS vcode,
    CAST(floor((epoch_us(p.timestamp) - epoch_us(v.timestamp)) / 1000000) AS BIGINT) AS secs,
    row_number() OVER (PARTITION BY p.rid ORDER BY v.timestamp DESC, v.kafka_partition ASC, v.kafka_offset ASC) AS pick
  FROM p JOIN v ON p.user_id = v.user_id AND p.product_id = v.product_id
    AND v.timestamp BETWEEN p.timestamp - INTERVAL 60 SECOND AND p.timestamp),
paired AS (
  SELECT p.*, c.vp, c.vo, c.vcode, c.secs FROM p LEFT JOIN (SELECT * FROM c WHERE pick = 1) c ON p.rid = c.rid)"""


PAIR_PURCHASES_WITH_VIEWS_SQL = f"""WITH {EVENTS}, {_pairs_sql("SELECT * FROM events WHERE NOT is_view")}
SELECT kafka_partition AS purchase_partition, kafka_offset AS purchase_offset, vp AS view_partition, vo AS view_offset,
  vcode AS view_code, secs AS seconds_between FROM paired"""

PURCHASES_WITHOUT_COUNTED_VIEW_SQL = f"""WITH {LOCATED}, {_pairs_sql("SELECT * FROM located WHERE NOT is_view")}
SELECT country, product_category, count(*) FILTER (WHERE vcode IS DISTINCT FROM 200)::BIGINT AS orphan_purchases,
  count(*)::BIGINT AS all_purchases FROM paired GROUP BY ALL HAVING count(*) FILTER (WHERE vcode IS DISTINCT FROM 200) > 0"""

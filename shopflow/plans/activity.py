"""Activity reports from successful events: counts, shares, rates and rankings.

Every job reads the message table once, decodes only the fields it needs, keeps
code-200 records, locates them when the report is per place, and aggregates
with partial (map-side) aggregation, so a hot key - the ``Unknown`` country, a
best-selling product - is summed inside each task before any shuffle.

Groups compare exact text and a null key is a group of its own; every stored
record counts, repeated and redelivered ones included.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.context import Storefront
from shopflow.functions.money import to_eur
from shopflow.operators.events import successful
from shopflow.operators.ranking import top_k_per_group
from shopflow.schemas import EUR_RATE
from shopflow.plans.sqlbase import EVENTS, LOCATED, eur
from shopflow.session import fresh_work_dir

GEO_KEYS = ["country", "product_category"]


def _n(cond: Column | None = None) -> Column:
    """Count of rows (matching ``cond``) as a long; 0 when none match."""
    return F.count(F.lit(1)) if cond is None else F.count(F.when(cond, F.lit(1)))


def _pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as an unrounded double; null when whole is 0 or null."""
    return F.try_divide(F.lit(100.0) * part.cast("double"), whole.cast("double"))


def share_of_all(df: DataFrame, measure: str, name: str) -> DataFrame:
    """Append 100 * measure / (sum of measure over all rows).

    The total is a scalar subquery: a distributed (partial, then final)
    aggregate evaluated once, so no task has to see the whole table.
    """
    total = df.agg(F.sum(measure)).scalar()
    return df.withColumn(name, _pct(F.col(measure), total))


def share_within(df: DataFrame, measure: str, within: list[str], name: str) -> DataFrame:
    """Append 100 * measure / (sum of measure over rows sharing ``within``); null keys form one group."""
    w = Window.partitionBy(*within)
    return df.withColumn(name, _pct(F.col(measure), F.sum(measure).over(w)))


# -- counts per visitor country and product category -------------------------------------------


def views_by_country_category_df(sf: Storefront) -> DataFrame:
    located = sf.locator.locate(successful(sf.views(["response_code", "ip", "product_category"])))
    return located.groupBy(*GEO_KEYS).agg(_n().alias("total_views"))


def purchases_by_country_category_df(sf: Storefront) -> DataFrame:
    located = sf.locator.locate(successful(sf.purchases(["response_code", "ip", "product_category"])))
    return located.groupBy(*GEO_KEYS).agg(_n().alias("total_purchases"))


def views_by_country_category(spark: SparkSession, root: str) -> DataFrame:
    """Successful product views per visitor country and product category."""
    return views_by_country_category_df(Storefront(spark, root))


def purchases_by_country_category(spark: SparkSession, root: str) -> DataFrame:
    """Successful purchases (records, not units) per visitor country and product category."""
    return purchases_by_country_category_df(Storefront(spark, root))


def _activity(sf: Storefront, keys: list[str], extra_fields: tuple[str, ...] = ()) -> DataFrame:
    """Views and purchases per ``keys`` from one pass over both topics."""
    located = sf.located_events(list(extra_fields))
    return located.groupBy(*keys).agg(
        _n(F.col("is_view")).alias("total_views"), _n(~F.col("is_view")).alias("total_purchases")
    )


def activity_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Chart one: successful views and purchases per country seen on either side."""
    return _activity(Storefront(spark, root), ["country"])


def activity_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Chart three: successful views and purchases per product category seen on either side."""
    sf = Storefront(spark, root)
    events = successful(sf.events(["response_code", "product_category"]))
    return events.groupBy("product_category").agg(
        _n(F.col("is_view")).alias("total_views"), _n(~F.col("is_view")).alias("total_purchases")
    )


def activity_by_region_city(spark: SparkSession, root: str) -> DataFrame:
    """Successful views and purchases per (country, region, city)."""
    return _activity(Storefront(spark, root), ["country", "region", "city"]).select(
        "country", "region", "city", "total_views", "total_purchases"
    )


def conversion_rate_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Purchases per hundred views in each visitor country; null when there are no views."""
    df = activity_by_country(spark, root)
    return df.withColumn("conversion_pct", _pct(F.col("total_purchases"), F.col("total_views")))


def conversion_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Purchases per hundred views in each product category; null when there are no views."""
    df = activity_by_category(spark, root)
    return df.withColumn("conversion_pct", _pct(F.col("total_purchases"), F.col("total_views")))


# -- purchase shares ---------------------------------------------------------------------------


def purchase_share_by_country_category(spark: SparkSession, root: str) -> DataFrame:
    """Chart two: each category's percentage of its country's successful purchases."""
    counts = purchases_by_country_category_df(Storefront(spark, root))
    return share_within(counts, "total_purchases", ["country"], "purchase_pct")


def purchase_share_within_category(spark: SparkSession, root: str) -> DataFrame:
    """Each country's percentage of a category's successful purchases."""
    counts = purchases_by_country_category_df(Storefront(spark, root))
    return share_within(counts, "total_purchases", ["product_category"], "purchase_pct")


def purchase_share_of_total(spark: SparkSession, root: str) -> DataFrame:
    """Each (country, category) pair's percentage of all successful purchases."""
    counts = purchases_by_country_category_df(Storefront(spark, root))
    return share_of_all(counts, "total_purchases", "purchase_pct")


# -- rankings ----------------------------------------------------------------------------------


def top_categories_per_country(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` categories with most successful purchases in each visitor country."""
    counts = purchases_by_country_category_df(Storefront(spark, root))
    order = [F.col("total_purchases").desc(), F.col("product_category").asc_nulls_last()]
    ranked = top_k_per_group(counts, ["country"], order, ["product_category"], k)
    return ranked.select("country", "rank", "product_category", "total_purchases")


def top_products_by_views(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed products of each category, from successful views."""
    sf = Storefront(spark, root)
    views = successful(sf.views(["response_code", "product_id", "product_category"])).where(
        F.col("product_id").isNotNull()
    )
    counts = views.groupBy("product_category", "product_id").agg(_n().alias("views"))
    order = [F.col("views").desc(), F.col("product_id").asc()]
    ranked = top_k_per_group(counts, ["product_category"], order, ["product_id"], k)
    return ranked.select("product_category", "rank", "product_id", "views")


def approx_top_products_by_views(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Products holding more than ``share`` of all successful views.

    Counts are summed map-side per product, so the shuffle carries one row per
    product and task; the reported counts are exact, well inside the allowed error.
    """
    sf = Storefront(spark, root)
    views = successful(sf.views(["response_code", "product_id"])).where(F.col("product_id").isNotNull())
    counts = views.groupBy("product_id").agg(_n().alias("approx_views"))
    total = counts.agg(F.sum("approx_views")).scalar()
    return counts.where(F.col("approx_views") > F.lit(share) * total).select("product_id", "approx_views")


# -- visitors ----------------------------------------------------------------------------------


def distinct_users_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct viewers and buyers (non-null user ids) per country."""
    located = Storefront(spark, root).located_events(["user_id"])
    # De-duplicate (country, side, user) first - map-side, so a hot visitor costs one
    # row per task - then count per country; a country whose records all lack a user
    # keeps its row with zeros.
    pairs = located.select("country", "is_view", "user_id").distinct()
    has_user = F.col("user_id").isNotNull()
    return pairs.groupBy("country").agg(
        F.count(F.when(F.col("is_view") & has_user, F.lit(1))).alias("viewers"),
        F.count(F.when(~F.col("is_view") & has_user, F.lit(1))).alias("buyers"),
    )


def approx_distinct_users_by_country(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct viewers per country with a HyperLogLog++ sketch (relative error ``rsd``)."""
    sf = Storefront(spark, root)
    located = sf.locator.locate(successful(sf.views(["response_code", "ip", "user_id"])))
    return located.groupBy("country").agg(F.approx_count_distinct("user_id", rsd).alias("approx_viewers"))


def user_activity_summary(spark: SparkSession, root: str, rate: float = EUR_RATE) -> DataFrame:
    """Per visitor: views, purchases, euro spend, first and last activity, distinct countries."""
    located = Storefront(spark, root).located_events(["user_id", "timestamp", "total_amount", "shipping_cost"])
    price = to_eur(F.col("total_amount"), rate) + to_eur(F.col("shipping_cost"), rate)
    return (
        located.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            _n(F.col("is_view")).alias("views"),
            _n(~F.col("is_view")).alias("purchases"),
            F.sum(F.when(~F.col("is_view"), price)).alias("spend_eur"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.count_distinct("country").alias("countries"),
        )
    )


# -- breakdowns --------------------------------------------------------------------------------


def device_os_browser_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Successful views and purchases per (device type, operating system, browser)."""
    events = successful(Storefront(spark, root).events(["response_code", "device_type", "os", "browser"]))
    return events.groupBy("device_type", "os", "browser").agg(
        _n(F.col("is_view")).alias("views"), _n(~F.col("is_view")).alias("purchases")
    )


def units_sold_by_product(spark: SparkSession, root: str, rate: float = EUR_RATE) -> DataFrame:
    """Per product: successful views, purchases, units and euro amount (without shipping)."""
    events = successful(Storefront(spark, root).events(["response_code", "product_id", "quantity", "total_amount"]))
    return events.groupBy("product_id").agg(
        _n(F.col("is_view")).alias("views"),
        _n(~F.col("is_view")).alias("purchases"),
        F.coalesce(F.sum(F.when(~F.col("is_view"), F.col("quantity").cast("long"))), F.lit(0).cast("long")).alias("units"),
        F.sum(F.when(~F.col("is_view"), to_eur(F.col("total_amount"), rate))).alias("amount_eur"),
    )


# -- time series -------------------------------------------------------------------------------


def hourly_views_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Successful views per event hour and visitor country (null timestamps left out)."""
    sf = Storefront(spark, root)
    views = successful(sf.views(["response_code", "ip", "timestamp"])).where(F.col("timestamp").isNotNull())
    located = sf.locator.locate(views)
    hour = F.date_trunc("hour", F.col("timestamp")).alias("window_start")
    return located.groupBy(hour, "country").agg(_n().alias("total_views"))


def sliding_category_trend(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """Successful views per category over ``hours``-long windows starting every hour.

    Views are first counted per (hour, category); each hourly count is then added
    to the windows that contain its hour.  Only the pre-aggregated rows are
    multiplied by the window length, never the events themselves.
    """
    sf = Storefront(spark, root)
    views = successful(sf.views(["response_code", "timestamp", "product_category"])).where(
        F.col("timestamp").isNotNull()
    )
    hourly = views.groupBy(F.date_trunc("hour", F.col("timestamp")).alias("hour"), "product_category").agg(
        _n().alias("n")
    )
    back = F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("back")
    spread = hourly.select("hour", "product_category", "n", back)
    start = F.col("hour") - F.make_interval(hours=F.col("back"))
    return spread.groupBy(start.alias("window_start"), "product_category").agg(F.sum("n").alias("views"))


def daily_activity(sf: Storefront) -> DataFrame:
    """Successful views and purchases per (event date, country, category)."""
    located = sf.located_events(["timestamp", "product_category"])
    return located.groupBy(F.to_date("timestamp").alias("event_date"), *GEO_KEYS).agg(
        _n(F.col("is_view")).alias("total_views"), _n(~F.col("is_view")).alias("total_purchases")
    )


def write_daily_snapshot(daily: DataFrame, path: str) -> None:
    """Write daily counts partitioned by event date; rewriting a date replaces only that date."""
    (
        daily.repartition("event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )


def read_daily_snapshot(spark: SparkSession, path: str) -> DataFrame:
    schema = "country string, product_category string, total_views long, total_purchases long, event_date date"
    df = spark.read.schema(schema).parquet(path)
    return df.select("event_date", *GEO_KEYS, "total_views", "total_purchases")


def daily_activity_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the daily snapshot table and return it as read back from storage."""
    out = out or os.path.join(fresh_work_dir(spark, "daily_activity"), "snapshot")
    write_daily_snapshot(daily_activity(Storefront(spark, root)), out)
    return read_daily_snapshot(spark, out)


# -- reference SQL (DuckDB) ----------------------------------------------------------------------

_VIEW_N = "count(*) FILTER (WHERE is_view)::BIGINT"
_BUY_N = "count(*) FILTER (WHERE NOT is_view)::BIGINT"

VIEWS_BY_COUNTRY_CATEGORY_SQL = f"""WITH {LOCATED}
SELECT country, product_category, count(*)::BIGINT AS total_views FROM located WHERE is_view GROUP BY ALL"""

PURCHASES_BY_COUNTRY_CATEGORY_SQL = f"""WITH {LOCATED}
SELECT country, product_category, count(*)::BIGINT AS total_purchases FROM located WHERE NOT is_view GROUP BY ALL"""

ACTIVITY_BY_COUNTRY_SQL = f"""WITH {LOCATED}
SELECT country, {_VIEW_N} AS total_views, {_BUY_N} AS total_purchases FROM located GROUP BY ALL"""

ACTIVITY_BY_CATEGORY_SQL = f"""WITH {EVENTS}
SELECT product_category, {_VIEW_N} AS total_views, {_BUY_N} AS total_purchases FROM ok_events GROUP BY ALL"""

ACTIVITY_BY_REGION_CITY_SQL = f"""WITH {LOCATED}
SELECT country, region, city, {_VIEW_N} AS total_views, {_BUY_N} AS total_purchases FROM located GROUP BY ALL"""

CONVERSION_RATE_BY_COUNTRY_SQL = f"""WITH {LOCATED}, a AS (
  SELECT country, {_VIEW_N} AS total_views, {_BUY_N} AS total_purchases FROM located GROUP BY ALL)
SELECT *, 100.0 * total_purchases / NULLIF(total_views, 0) AS conversion_pct FROM a"""

CONVERSION_RATE_BY_CATEGORY_SQL = f"""WITH {EVENTS}, a AS (
  SELECT product_category, {_VIEW_N} AS total_views, {_BUY_N} AS total_purchases FROM ok_events GROUP BY ALL)
SELECT *, 100.0 * total_purchases / NULLIF(total_views, 0) AS conversion_pct FROM a"""

_PURCHASE_COUNTS = f"""WITH {LOCATED}, c AS (
  SELECT country, product_category, count(*)::BIGINT AS total_purchases FROM located WHERE NOT is_view GROUP BY ALL)"""

PURCHASE_SHARE_BY_COUNTRY_CATEGORY_SQL = f"""{_PURCHASE_COUNTS}
SELECT *, 100.0 * total_purchases / sum(total_purchases) OVER (PARTITION BY country) AS purchase_pct FROM c"""

PURCHASE_SHARE_WITHIN_CATEGORY_SQL = f"""{_PURCHASE_COUNTS}
SELECT *, 100.0 * total_purchases / sum(total_purchases) OVER (PARTITION BY product_category) AS purchase_pct FROM c"""

PURCHASE_SHARE_OF_TOTAL_SQL = f"""{_PURCHASE_COUNTS}
SELECT *, 100.0 * total_purchases / sum(total_purchases) OVER () AS purchase_pct FROM c"""

TOP_CATEGORIES_PER_COUNTRY_SQL = f"""{_PURCHASE_COUNTS}, r AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY total_purchases DESC, product_category ASC NULLS LAST) AS rank FROM c)
SELECT country, rank::INTEGER AS rank, product_category, total_purchases FROM r WHERE rank <= 3"""

TOP_PRODUCTS_BY_VIEWS_SQL = f"""WITH {EVENTS}, c AS (
  SELECT product_category, product_id, count(*)::BIGINT AS views FROM ok_events
  WHERE is_view AND product_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_category ORDER BY views DESC, product_id ASC) AS rank FROM c)
SELECT product_category, rank::INTEGER AS rank, product_id, views FROM r WHERE rank <= 10"""

DISTINCT_USERS_BY_COUNTRY_SQL = f"""WITH {LOCATED}
SELECT country, count(DISTINCT user_id) FILTER (WHERE is_view)::BIGINT AS viewers,
       count(DISTINCT user_id) FILTER (WHERE NOT is_view)::BIGINT AS buyers
FROM located GROUP BY ALL"""

USER_ACTIVITY_SUMMARY_SQL = f"""WITH {LOCATED}
SELECT user_id, {_VIEW_N} AS views, {_BUY_N} AS purchases,
  sum(CASE WHEN NOT is_view THEN {eur("total_amount")} + {eur("shipping_cost")} END) AS spend_eur,
  min(timestamp) AS first_seen, max(timestamp) AS last_seen, count(DISTINCT country)::BIGINT AS countries
FROM located WHERE user_id IS NOT NULL GROUP BY ALL"""

DEVICE_OS_BROWSER_BREAKDOWN_SQL = f"""WITH {EVENTS}
SELECT device_type, os, browser, {_VIEW_N} AS views, {_BUY_N} AS purchases FROM ok_events GROUP BY ALL"""

UNITS_SOLD_BY_PRODUCT_SQL = f"""WITH {EVENTS}
SELECT product_id, {_VIEW_N} AS views, {_BUY_N} AS purchases,
  coalesce(sum(CASE WHEN NOT is_view THEN quantity END), 0)::BIGINT AS units,
  sum(CASE WHEN NOT is_view THEN {eur("total_amount")} END) AS amount_eur
FROM ok_events GROUP BY ALL"""

HOURLY_VIEWS_BY_COUNTRY_SQL = f"""WITH {LOCATED}
SELECT date_trunc('hour', timestamp) AS window_start, country, count(*)::BIGINT AS total_views
FROM located WHERE is_view AND timestamp IS NOT NULL GROUP BY ALL"""

SLIDING_CATEGORY_TREND_SQL = f"""WITH {EVENTS}, spread AS (
  SELECT date_trunc('hour', timestamp) - to_hours(k) AS window_start, product_category
  FROM ok_events, (SELECT unnest(range(0, 24)) AS k) AS ks WHERE is_view AND timestamp IS NOT NULL)
SELECT window_start, product_category, count(*)::BIGINT AS views FROM spread GROUP BY ALL"""

DAILY_ACTIVITY_SNAPSHOT_SQL = f"""WITH {LOCATED}
SELECT CAST(timestamp AS DATE) AS event_date, country, product_category,
  {_VIEW_N} AS total_views, {_BUY_N} AS total_purchases FROM located GROUP BY ALL"""

# The exact heavy hitters; the approximate query is held to these within its allowed error.
APPROX_TOP_PRODUCTS_BY_VIEWS_SQL = f"""WITH {EVENTS}, c AS (
  SELECT product_id, count(*)::BIGINT AS approx_views FROM ok_events WHERE is_view AND product_id IS NOT NULL GROUP BY ALL)
SELECT product_id, approx_views FROM c WHERE approx_views > 0.01 * (SELECT sum(approx_views) FROM c)"""

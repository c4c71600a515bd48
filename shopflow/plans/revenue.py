"""Money views of successful events: converted rows, enriched rows and revenue reports.

Amounts are converted to euros at the fixed rate, each from its own sent value
and rounded to cents; the total with shipping adds the two rounded amounts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.context import Storefront
from shopflow.functions.money import amounts_agree, line_total, to_eur
from shopflow.operators.events import (
    ENRICHED_PURCHASE_COLUMNS,
    ENRICHED_VIEW_COLUMNS,
    add_total_price,
    convert_purchase_amounts,
    enrich_purchases,
    enrich_views,
    successful,
)
from shopflow.schemas import EUR_RATE
from shopflow.plans.sqlbase import EVENTS, LOCATED, eur
from shopflow.session import fresh_work_dir

_ROW_KEYS = ["kafka_partition", "kafka_offset"]


def _pct(part: Column, whole: Column) -> Column:
    return F.try_divide(F.lit(100.0) * part.cast("double"), whole.cast("double"))


# -- row-level conversions ---------------------------------------------------------------------


def convert_view_prices(spark: SparkSession, root: str, rate: float = EUR_RATE) -> DataFrame:
    """Euro price of each successful view; the currency label is returned as sent."""
    views = successful(Storefront(spark, root).views(["response_code", "currency", "product_price"], _ROW_KEYS))
    return views.select(*_ROW_KEYS, "currency", to_eur(F.col("product_price"), rate).alias("product_price"))


def _converted_purchases(sf: Storefront, rate: float) -> DataFrame:
    fields = ["response_code", "product_price", "total_amount", "shipping_cost"]
    return convert_purchase_amounts(successful(sf.purchases(fields, _ROW_KEYS)), rate)


def convert_purchase_amounts_job(spark: SparkSession, root: str, rate: float = EUR_RATE) -> DataFrame:
    """Price, amount and shipping of each successful purchase in euros, each rounded on its own."""
    converted = _converted_purchases(Storefront(spark, root), rate)
    return converted.select(*_ROW_KEYS, "product_price", "total_amount", "shipping_cost")


def purchase_total_price(spark: SparkSession, root: str, rate: float = EUR_RATE) -> DataFrame:
    """Converted amount plus converted shipping of each successful purchase."""
    totals = add_total_price(_converted_purchases(Storefront(spark, root), rate))
    return totals.select(*_ROW_KEYS, "total_amount", "shipping_cost", "total_price")


def purchase_line_total(spark: SparkSession, root: str) -> DataFrame:
    """Price times quantity in the source currency, compared with the sent total amount."""
    purchases = Storefront(spark, root).purchases(["product_price", "quantity", "total_amount"], _ROW_KEYS)
    lt = line_total(F.col("product_price"), F.col("quantity"))
    return purchases.select(
        *_ROW_KEYS,
        lt.alias("line_total"),
        "total_amount",
        amounts_agree(lt, F.col("total_amount")).alias("agrees"),
    )


# -- enriched rows -----------------------------------------------------------------------------


def enriched_views_df(sf: Storefront, rate: float = EUR_RATE) -> DataFrame:
    return enrich_views(sf.views(), sf.locator, rate)


def enriched_purchases_df(sf: Storefront, rate: float = EUR_RATE) -> DataFrame:
    return enrich_purchases(sf.purchases(), sf.locator, rate)


def write_table(df: DataFrame, path: str) -> None:
    """Write rows as a Parquet table, replacing what was at ``path``."""
    df.write.mode("overwrite").parquet(path)


def enriched_views(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every successful view's enriched row as a table and return the table."""
    out = out or os.path.join(fresh_work_dir(spark, "enriched_views"), "table")
    write_table(enriched_views_df(Storefront(spark, root)), out)
    return spark.read.parquet(out).select(*ENRICHED_VIEW_COLUMNS)


def enriched_purchases(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every successful purchase's enriched row as a table and return the table."""
    out = out or os.path.join(fresh_work_dir(spark, "enriched_purchases"), "table")
    write_table(enriched_purchases_df(Storefront(spark, root)), out)
    return spark.read.parquet(out).select(*ENRICHED_PURCHASE_COLUMNS)


def _located_purchases(sf: Storefront, fields: list[str], rate: float) -> DataFrame:
    """Successful purchases with location, euro amounts and total price, decoding only ``fields``."""
    wanted = list(dict.fromkeys(fields + ["response_code", "ip", "total_amount", "shipping_cost"]))
    purchases = successful(sf.purchases(wanted, []))
    converted = purchases.withColumns(
        {
            "total_amount": to_eur(F.col("total_amount"), rate),
            "shipping_cost": to_eur(F.col("shipping_cost"), rate),
        }
    )
    return sf.locator.locate(add_total_price(converted))


# -- revenue reports ---------------------------------------------------------------------------


def revenue_by_country(spark: SparkSession, root: str, rate: float = EUR_RATE) -> DataFrame:
    """Euro revenue including shipping, priced orders and units per visitor country."""
    rows = _located_purchases(Storefront(spark, root), ["quantity"], rate)
    return rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count("total_price").alias("priced"),
        F.sum("total_price").alias("revenue_eur"),
        F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0).cast("long")).alias("units"),
    )


def revenue_by_section_category(spark: SparkSession, root: str, rate: float = EUR_RATE) -> DataFrame:
    """Euro revenue and units per (product section, product category) as sent."""
    sf = Storefront(spark, root)
    fields = ["response_code", "product_section", "product_category", "quantity", "total_amount", "shipping_cost"]
    purchases = successful(sf.purchases(fields, []))
    converted = purchases.withColumns(
        {"total_amount": to_eur(F.col("total_amount"), rate), "shipping_cost": to_eur(F.col("shipping_cost"), rate)}
    )
    rows = add_total_price(converted)
    return rows.groupBy("product_section", "product_category").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("total_price").alias("revenue_eur"),
        F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0).cast("long")).alias("units"),
    )


def average_order_value_by_country(spark: SparkSession, root: str, rate: float = EUR_RATE) -> DataFrame:
    """Mean and largest euro order total per visitor country."""
    rows = _located_purchases(Storefront(spark, root), [], rate)
    return rows.groupBy("country").agg(
        F.count("total_price").alias("orders"),
        F.avg("total_price").alias("avg_total_price"),
        F.max("total_price").alias("max_total_price"),
    )


def approx_order_value_quantiles(spark: SparkSession, root: str, rate: float = EUR_RATE, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the euro order total per country.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a large
    country never has its values sorted in one task.  Relative rank error is
    about 1 / ``accuracy``.
    """
    rows = _located_purchases(Storefront(spark, root), [], rate).where(F.col("total_price").isNotNull())
    q = F.percentile_approx("total_price", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("country")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select("country", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def payment_method_mix(spark: SparkSession, root: str, rate: float = EUR_RATE) -> DataFrame:
    """Successful purchases, euro revenue and share per (visitor country, payment method)."""
    rows = _located_purchases(Storefront(spark, root), ["payment_method"], rate)
    counts = rows.groupBy("country", "payment_method").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("total_price").alias("revenue_eur")
    )
    share = _pct(F.col("purchases"), F.sum("purchases").over(Window.partitionBy("country")))
    return counts.withColumn("share_pct", share)


def shipping_cost_by_method(spark: SparkSession, root: str, rate: float = EUR_RATE) -> DataFrame:
    """Purchases, free-shipping count and euro shipping statistics per shipping method."""
    sf = Storefront(spark, root)
    rows = successful(sf.purchases(["response_code", "shipping_method", "shipping_cost"], []))
    cost = to_eur(F.col("shipping_cost"), rate)
    return rows.groupBy("shipping_method").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count(F.when(cost == 0, F.lit(1))).alias("free_shipping"),
        F.avg(cost).alias("avg_shipping_eur"),
        F.max(cost).alias("max_shipping_eur"),
    )


def currency_label_audit(spark: SparkSession, root: str, rate: float = EUR_RATE) -> DataFrame:
    """Records and price sums per (topic, currency label as sent) of successful events."""
    events = successful(Storefront(spark, root).events(["response_code", "currency", "product_price"]))
    return events.groupBy("topic", "currency").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("product_price").alias("sum_price_sent"),
        F.sum(to_eur(F.col("product_price"), rate)).alias("sum_price_eur"),
    )


# -- reference SQL (DuckDB) ----------------------------------------------------------------------

CONVERT_VIEW_PRICES_SQL = f"""WITH {EVENTS}
SELECT kafka_partition, kafka_offset, currency, {eur("product_price")} AS product_price FROM ok_events WHERE is_view"""

CONVERT_PURCHASE_AMOUNTS_SQL = f"""WITH {EVENTS}
SELECT kafka_partition, kafka_offset, {eur("product_price")} AS product_price, {eur("total_amount")} AS total_amount,
  {eur("shipping_cost")} AS shipping_cost FROM ok_events WHERE NOT is_view"""

PURCHASE_TOTAL_PRICE_SQL = f"""WITH {EVENTS}
SELECT kafka_partition, kafka_offset, {eur("total_amount")} AS total_amount, {eur("shipping_cost")} AS shipping_cost,
  {eur("total_amount")} + {eur("shipping_cost")} AS total_price FROM ok_events WHERE NOT is_view"""

PURCHASE_LINE_TOTAL_SQL = f"""WITH {EVENTS}, p AS (
  SELECT kafka_partition, kafka_offset, CAST(product_price AS DOUBLE) * CAST(quantity AS DOUBLE) AS line_total, total_amount
  FROM events WHERE NOT is_view)
SELECT *, CASE WHEN line_total IS NULL OR total_amount IS NULL THEN NULL
  ELSE abs(line_total - total_amount) <= 1e-9 * greatest(abs(line_total), abs(total_amount)) END AS agrees FROM p"""

_ENRICHED_PURCHASES = f"""WITH {LOCATED}, ep AS (
  SELECT timestamp, user_id, product_id, product_name, {eur("product_price")} AS product_price, product_category,
    product_section, quantity, device_type, os, browser, payment_method, {eur("total_amount")} AS total_amount,
    shipping_method, {eur("shipping_cost")} AS shipping_cost, city, region, country, loc,
    {eur("total_amount")} + {eur("shipping_cost")} AS total_price
  FROM located WHERE NOT is_view)"""

ENRICHED_VIEWS_SQL = f"""WITH {LOCATED}
SELECT timestamp, user_id, product_id, product_name, {eur("product_price")} AS product_price, product_category, currency,
  product_section, device_type, os, browser, city, region, country, loc FROM located WHERE is_view"""

ENRICHED_PURCHASES_SQL = f"""{_ENRICHED_PURCHASES}
SELECT * FROM ep"""

REVENUE_BY_COUNTRY_SQL = f"""{_ENRICHED_PURCHASES}
SELECT country, count(*)::BIGINT AS purchases, count(total_price)::BIGINT AS priced, sum(total_price) AS revenue_eur,
  coalesce(sum(quantity), 0)::BIGINT AS units FROM ep GROUP BY ALL"""

REVENUE_BY_SECTION_CATEGORY_SQL = f"""{_ENRICHED_PURCHASES}
SELECT product_section, product_category, count(*)::BIGINT AS purchases, sum(total_price) AS revenue_eur,
  coalesce(sum(quantity), 0)::BIGINT AS units FROM ep GROUP BY ALL"""

AVERAGE_ORDER_VALUE_BY_COUNTRY_SQL = f"""{_ENRICHED_PURCHASES}
SELECT country, count(total_price)::BIGINT AS orders, avg(total_price) AS avg_total_price, max(total_price) AS max_total_price
FROM ep GROUP BY ALL"""

PAYMENT_METHOD_MIX_SQL = f"""{_ENRICHED_PURCHASES}, c AS (
  SELECT country, payment_method, count(*)::BIGINT AS purchases, sum(total_price) AS revenue_eur FROM ep GROUP BY ALL)
SELECT *, 100.0 * purchases / sum(purchases) OVER (PARTITION BY country) AS share_pct FROM c"""

SHIPPING_COST_BY_METHOD_SQL = f"""WITH {EVENTS}, s AS (SELECT shipping_method, {eur("shipping_cost")} AS cost FROM ok_events WHERE NOT is_view)
SELECT shipping_method, count(*)::BIGINT AS purchases, count(*) FILTER (WHERE cost = 0)::BIGINT AS free_shipping,
  avg(cost) AS avg_shipping_eur, max(cost) AS max_shipping_eur FROM s GROUP BY ALL"""

CURRENCY_LABEL_AUDIT_SQL = f"""WITH {EVENTS}
SELECT topic, currency, count(*)::BIGINT AS records, sum(product_price) AS sum_price_sent,
  sum({eur("product_price")}) AS sum_price_eur FROM ok_events GROUP BY ALL"""


def daily_revenue_by_country(spark: SparkSession, root: str, rate: float = EUR_RATE) -> DataFrame:
    """Euro revenue with shipping, orders and units per event date and visitor country."""
    rows = _located_purchases(Storefront(spark, root), ["timestamp", "quantity"], rate)
    return rows.groupBy(F.to_date("timestamp").alias("event_date"), "country").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("total_price").alias("revenue_eur"),
        F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0).cast("long")).alias("units"),
    )


DAILY_REVENUE_BY_COUNTRY_SQL = f"""{_ENRICHED_PURCHASES}
SELECT CAST(timestamp AS DATE) AS event_date, country, count(*)::BIGINT AS purchases, sum(total_price) AS revenue_eur,
  coalesce(sum(quantity), 0)::BIGINT AS units FROM ep GROUP BY ALL"""

"""Queries without reference SQL, checked by round trips and by exact answers on stored data."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopflow.context import Storefront
from shopflow.functions.wire import with_decoded
from shopflow.operators.events import PURCHASE_FIELDS, VIEW_FIELDS
from shopflow.plans import activity, locations, publish, records, revenue
from shopflow.schemas import PURCHASE_SCHEMA, VIEW_SCHEMA
from shopflow.streaming import jobs
from tests.helpers import multiset


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.exists(os.path.join(path, "wire_records.parquet")):
        pytest.skip(f"no {request.param} tables")
    return path


def test_json_round_trip_restores_every_record(spark, root):
    out = records.encode_event_json_roundtrip(spark, root)
    total = Storefront(spark, root).wire.where(F.col("topic").isin("shop-view", "shop-purchase")).count()
    assert out.count() == total
    assert out.where(~F.col("same")).count() == 0


def test_republished_values_decode_to_the_same_events(spark, root):
    published = publish.republish_events(spark, root)
    assert published.where(F.col("key").isNotNull()).count() == 0
    sf = Storefront(spark, root)
    for schema, fields, topic in ((VIEW_SCHEMA, VIEW_FIELDS, "shop-view"), (PURCHASE_SCHEMA, PURCHASE_FIELDS, "shop-purchase")):
        source = sf.views(keep=[]) if topic == "shop-view" else sf.purchases(keep=[])
        expected = multiset(source.where(F.col("event").isNotNull()).select(*fields).collect())
        events = set(source.where(F.col("event").isNotNull()).select("event").distinct().toPandas()["event"])
        mine = published.where(F.col("topic").isin([f"shop-{e}" for e in events]))
        # Every event of this topic is among the records routed by its event text, decoded
        # with this topic's schema (records of the other topic may share a destination).
        decoded = with_decoded(mine, "value", schema, keep=["topic"])
        got = multiset(decoded.select(*fields).where(F.col("event").isNotNull()).collect())
        assert expected - got == Counter()


def test_republish_with_catalog_refreshes_products(spark, root):
    out = publish.republish_with_catalog(spark, root)
    decoded = with_decoded(out.where(F.col("topic") == "shop-purchase"), "value", PURCHASE_SCHEMA, keep=[])
    rows = decoded.select("product_price", "quantity", "total_amount").collect()
    for r in rows:
        if r["product_price"] is None or r["quantity"] is None:
            assert r["total_amount"] is None
        else:
            assert r["total_amount"] == r["product_price"] * r["quantity"]
    assert out.count() == Storefront(spark, root).events(["event"]).where(F.col("event").isNotNull()).count()


def test_approx_distinct_viewers_within_bounds(spark, root):
    approx = {r["country"]: r["approx_viewers"] for r in activity.approx_distinct_users_by_country(spark, root).collect()}
    exact = {r["country"]: r["viewers"] for r in activity.distinct_users_by_country(spark, root).collect()}
    views = {r["country"] for r in activity.views_by_country_category(spark, root).collect()}
    assert set(approx) == views
    for country, est in approx.items():
        n = exact[country]
        if n > 1000:
            assert abs(est - n) <= 0.05 * n
        elif n == 1:
            assert est == 1
        else:
            assert abs(est - n) <= max(0.10 * n, 3)


def test_order_value_quantiles_have_allowed_ranks(spark, root):
    rows = revenue.enriched_purchases(spark, root).where(F.col("total_price").isNotNull()).select("country", "total_price")
    values = {}
    for r in rows.collect():
        values.setdefault(r["country"], []).append(r["total_price"])
    for r in revenue.approx_order_value_quantiles(spark, root).collect():
        vals = sorted(values[r["country"]])
        n = len(vals)
        assert r["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            assert v in vals
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            target = q * n
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else 1e9) <= 0.01 * n + 1


def test_heavy_hitters(spark, root):
    sf = Storefront(spark, root)
    views = sf.views(["response_code", "product_id"]).where((F.col("response_code") == 200) & F.col("product_id").isNotNull())
    counts = {r["product_id"]: r["count"] for r in views.groupBy("product_id").count().collect()}
    n = sum(counts.values())
    got = {r["product_id"]: r["approx_views"] for r in activity.approx_top_products_by_views(spark, root).collect()}
    for pid, c in counts.items():
        if c > 0.01 * n:
            assert pid in got and abs(got[pid] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert pid not in got


def test_resolver_query_agrees_with_range_join(spark, root):
    by_resolver = locations.geolocate_with_resolver(spark, root).drop("geo_status")
    by_join = locations.geolocate_events(spark, root)
    assert multiset(by_resolver.collect()) == multiset(by_join.collect())


def test_windowed_counts_never_exceed_event_counts(spark, root):
    windows = jobs.windowed_counts_with_watermark(spark, root)
    per_window = windows.groupBy("stream").agg(F.sum("total").alias("n")).collect()
    daily = activity.daily_activity(Storefront(spark, root)).agg(F.sum("total_views"), F.sum("total_purchases")).first()
    limits = {"view": daily[0], "purchase": daily[1]}
    for r in per_window:
        assert r["n"] <= limits[r["stream"]]

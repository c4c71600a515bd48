"""Demand forecasts against plain sums, and against repeating the week before."""

from __future__ import annotations

import os
from datetime import date, timedelta

import pytest

from shopflow.context import Storefront
from shopflow.operators.events import successful
from shopflow.plans import demand

SCHEMA = "product_category string, day date, units long"


def test_weekday_pattern_is_learnt(spark):
    start = date(2026, 3, 2)
    rows = [("coats", start + timedelta(days=i), 10 if i % 7 < 5 else 40) for i in range(28)]
    rows += [("hats", start + timedelta(days=3), 8)]  # sold once, long ago
    got = {(r["product_category"], r["forecast_date"]): r["expected_units"] for r in demand.forecast_demand(spark.createDataFrame(rows, SCHEMA)).collect()}
    ahead = [start + timedelta(days=28 + i) for i in range(7)]
    assert [got["coats", d] for d in ahead] == [10.0] * 5 + [40.0] * 2
    assert {c for c, _ in got} == {"coats", "hats"} and len(got) == 14
    assert sum(got["hats", d] for d in ahead) == pytest.approx(2.0)


def test_few_or_no_purchases(spark):
    one = demand.forecast_demand(spark.createDataFrame([("hats", date(2026, 3, 2), 7)], SCHEMA)).collect()
    assert len(one) == 7 and all(r["expected_units"] >= 0 for r in one)
    assert demand.forecast_demand(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_hidden_week_is_forecast_no_worse_than_by_the_week_before(spark, data_dir, tables):
    fields = ["timestamp", "product_category", "quantity", "response_code"]
    daily = demand.daily_demand(successful(Storefront(spark, os.path.join(data_dir, tables)).purchases(fields, []))).cache()
    last = daily.agg({"day": "max"}).first()[0]
    known = {(r["product_category"], r["day"]): r["units"] for r in daily.collect()}
    hidden = last - timedelta(days=7)
    errors = repeated = 0.0
    for r in demand.forecast_demand(daily.where(daily.day <= hidden)).collect():
        category, day = r["product_category"], r["forecast_date"]
        errors += abs(r["expected_units"] - known.get((category, day), 0))
        repeated += abs(known.get((category, day - timedelta(days=7)), 0) - known.get((category, day), 0))
    assert errors <= repeated

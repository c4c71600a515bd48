"""How many units of each product category will sell on each of the next seven days.

A forecast mixes a category's usual demand on that day of the week with its usual demand on any
day, both over the last weeks.  How much the day of the week counts is learnt from how well
each mixture would have forecast the last seven known dates.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.context import Storefront
from shopflow.operators.events import successful

WEEKS = 4
SHARES = (0.0, 0.25, 0.5, 0.75, 1.0)
WEEK = timedelta(days=7)


def daily_demand(purchases: DataFrame) -> DataFrame:
    """``product_category``, ``day`` and ``units`` of decoded successful purchases with a time and a category."""
    known = purchases.where(F.col("timestamp").isNotNull() & F.col("product_category").isNotNull())
    return known.groupBy("product_category", F.to_date("timestamp").alias("day")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))


def usual_demand(daily: DataFrame, first: date, last: date) -> DataFrame:
    """For every category up to ``last`` and each of the seven ``forecast_date`` after it: ``same_weekday`` and ``any_day``, means over whole weeks, and ``week_before``.

    Days without a sale count as 0.  Whole weeks since ``first`` are used, ``WEEKS`` at most and one at least.
    """
    weeks = min(WEEKS, max(1, ((last - first).days + 1) // 7))
    age = F.datediff(F.lit(last), "day")

    def units(when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col("units"))), F.lit(0)).cast("double")

    recent = age < 7 * weeks
    days = [
        F.struct(
            F.lit(last + timedelta(days=ahead)).alias("forecast_date"),
            (units(recent & ((age + ahead) % 7 == 0)) / weeks).alias("same_weekday"),
            (units(recent) / (7 * weeks)).alias("any_day"),
            units(age == 7 - ahead).alias("week_before"),
        )
        for ahead in range(1, 8)
    ]
    return daily.where(F.col("day") <= F.lit(last)).groupBy("product_category").agg(F.array(*days).alias("days")).select("product_category", F.inline("days"))


def mixed(share: float) -> Column:
    return F.col("same_weekday") * share + F.col("any_day") * (1 - share)


def hidden_week_errors(daily: DataFrame, first: date, last: date) -> tuple[list[float], float]:
    """Summed absolute errors on the seven dates up to ``last``, learnt from earlier ones: of each mixture, and of repeating the week before."""
    sold = daily.withColumnRenamed("day", "forecast_date")
    both = usual_demand(daily, first, last - WEEK).join(sold, ["product_category", "forecast_date"], "left")
    units = F.coalesce("units", F.lit(0))
    errors = both.agg(*(F.coalesce(F.sum(F.abs(e - units)), F.lit(0.0)) for e in [*map(mixed, SHARES), F.col("week_before")])).first()
    return list(errors[:-1]), errors[-1]


def forecast_demand(daily: DataFrame) -> DataFrame:
    """``product_category``, ``forecast_date`` and ``expected_units`` for the seven dates after the latest one.

    Prints the errors on the last seven dates when these are hidden, the choice of mixture included.
    """
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if last is None:
        return daily.select("product_category", F.col("day").alias("forecast_date"), F.col("units").cast("double").alias("expected_units"))
    earlier, _ = hidden_week_errors(daily, first, last - WEEK)
    errors, repeated = hidden_week_errors(daily, first, last)
    print(f"hidden week: error {errors[earlier.index(min(earlier))]:.1f}, of repeating the week before {repeated:.1f}")
    share = SHARES[errors.index(min(errors))]
    return usual_demand(daily, first, last).select("product_category", "forecast_date", mixed(share).alias("expected_units"))


def forecast_category_demand(spark: SparkSession, root: str) -> DataFrame:
    """The forecast for every category of the stored purchases."""
    purchases = successful(Storefront(spark, root).purchases(["timestamp", "product_category", "quantity", "response_code"], []))
    # A few rows for each category, read several times.
    return forecast_demand(daily_demand(purchases).cache())

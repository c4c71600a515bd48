"""A visitor's events in time order, without one task per visitor.

A time line is cut into hours, so that events of a very active visitor are ordered
in many tasks.  What an hour needs to know of the ones before it is a single row for
each hour that has events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SLICE_SECONDS = 3600


def hour_of(time: Column) -> Column:
    return F.floor(F.unix_timestamp(time) / SLICE_SECONDS)


def with_previous(events: DataFrame, visitor: str, order: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Add ``previous``, a struct of the ``order`` and ``carry`` columns of the visitor's event just before, or null.

    ``order`` begins with a timestamp; events that agree in all of it count as equal and follow one another.
    """
    sliced = events.withColumn("slice", hour_of(F.col(order[0]))).withColumn("own", F.struct(*order, *carry))
    last = sliced.groupBy(visitor, "slice").agg(F.max("own").alias("last"))
    earlier = last.withColumn("earlier", F.lag("last").over(Window.partitionBy(visitor).orderBy("slice"))).drop("last")
    inside = Window.partitionBy(visitor, "slice").orderBy("own")
    found = sliced.join(earlier, [visitor, "slice"]).withColumn("previous", F.coalesce(F.lag("own").over(inside), F.col("earlier")))
    return found.drop("slice", "own", "earlier")


def with_visits(events: DataFrame, visitor: str, time: str, gap_seconds: int) -> DataFrame:
    """Add ``visit_no``: a visitor's events belong to one visit until more than ``gap_seconds`` pass without any.

    Gaps are first looked for inside each hour.  That leaves a few stretches for
    every hour, which are then joined to visits across hours.
    """
    second = F.unix_timestamp(time)
    inside = Window.partitionBy(visitor, "slice").orderBy(time)
    late = F.coalesce(second - F.lag(second).over(inside) > gap_seconds, F.lit(False)).cast("int")
    stretched = events.withColumn("slice", hour_of(F.col(time))).withColumn("late", late).withColumn("stretch", F.sum("late").over(inside)).drop("late")
    stretches = stretched.groupBy(visitor, "slice", "stretch").agg(F.min(second).alias("begin"), F.max(second).alias("end"))
    order = Window.partitionBy(visitor).orderBy("begin")
    new = F.coalesce(F.col("begin") - F.lag("end").over(order) > gap_seconds, F.lit(True)).cast("long")
    visits = stretches.withColumn("new", new).withColumn("visit_no", F.sum("new").over(order)).select(visitor, "slice", "stretch", "visit_no")
    return stretched.join(visits, [visitor, "slice", "stretch"]).drop("slice", "stretch")

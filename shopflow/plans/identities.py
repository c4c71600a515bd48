"""Visitor ids: which of them belong together, and erasing the messages of visitors who ask for it."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopflow.context import Storefront
from shopflow.functions.ip import is_ipv4, is_ipv6
from shopflow.functions.wire import with_decoded
from shopflow.operators.links import linked_groups
from shopflow.schemas import VIEW_SCHEMA
from shopflow.session import fresh_work_dir

DEVICE = ["ip", "device_type", "os", "browser"]
UUID = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


def group_visitor_ids(events: DataFrame) -> DataFrame:
    """``user_id``, ``group_id`` and ``group_size`` of every visitor id in ``events``.

    Ids that share a valid address, device type, system and browser are linked; a null in any of them links nothing.
    Groups hold whatever is linked through others too, and are named by their smallest id.
    """
    known = events.where(F.col("user_id").isNotNull()).select("user_id", *DEVICE).distinct()
    devices = known.where((is_ipv4(F.col("ip")) | is_ipv6(F.col("ip"))) & F.expr(" AND ".join(f"{c} IS NOT NULL" for c in DEVICE)))
    # Everyone is linked with the device's smallest id only, so a shared device costs one link for each visitor.
    first = devices.groupBy(*DEVICE).agg(F.min("user_id").alias("b"), F.max("user_id").alias("last")).where("b != last").drop("last")
    groups = linked_groups(devices.join(first, DEVICE).select(F.col("user_id").alias("a"), "b"))
    ids = known.select("user_id").distinct().join(groups.withColumnRenamed("node", "user_id"), "user_id", "left")
    ids = ids.select("user_id", F.coalesce("group", "user_id").alias("group_id"))
    return ids.join(ids.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id").select("user_id", "group_id", "group_size")


def link_visitor_ids(spark: SparkSession, root: str) -> DataFrame:
    """All visitor ids of the stored messages, grouped by shared addresses and devices."""
    return group_visitor_ids(Storefront(spark, root).events(["user_id", *DEVICE], []))


def _ids_in(data: Column) -> Column:
    """Every UUID in a message's bytes, overlapping ones included."""
    return F.coalesce(F.regexp_extract_all(data.cast("string"), F.lit(f"(?=({UUID}))"), F.lit(1)), F.array().cast("array<string>"))


def without_visitors(messages: DataFrame, user_ids: DataFrame) -> DataFrame:
    """The messages that name none of ``user_ids`` (one column of lower-case UUIDs), in the payload, broken or not, or in the key.

    Whether a message goes depends on its bytes alone, so all copies of it go together.
    """
    gone = user_ids.toDF("user_id").distinct()
    if not gone.where(~F.coalesce(F.col("user_id").rlike(f"^{UUID}\\z"), F.lit(False))).isEmpty():
        raise ValueError("visitor ids must be lower-case UUIDs")
    decoded = with_decoded(messages, "payload", StructType([VIEW_SCHEMA["user_id"]]))
    named = F.array_union(_ids_in(F.col("payload")), _ids_in(F.col("record_key")))
    named = F.array_compact(F.array_union(named, F.array("user_id")))  # an id can also be written with JSON escapes
    content = F.sha2(F.concat_ws("/", F.hex("payload"), F.lit("key"), F.hex("record_key")), 256)
    # A message without any id has a key of its own, so that the many empty ones do not meet in one task.
    place = F.concat_ws("/", "topic", "kafka_partition", "kafka_offset")
    marked = decoded.withColumn("named", named).withColumn("content", F.when(F.size("named") > 0, content).otherwise(place))
    erased = marked.select("content", F.explode("named").alias("user_id")).join(gone, "user_id", "left_semi").select("content").distinct()
    return marked.join(erased, "content", "left_anti").select(*messages.columns)


def erase_visitors(messages: DataFrame, user_ids: DataFrame, out: str | None = None) -> DataFrame:
    """Write all messages but those of the given visitors as a new table and return it; the erased rows of each topic are printed.

    No other table is written, so no message of an erased visitor stays behind in one.
    """
    spark = messages.sparkSession
    out = out or os.path.join(fresh_work_dir(spark, "messages"), "table")
    without_visitors(messages, user_ids).write.parquet(out)
    left = spark.read.schema(messages.schema).parquet(out)
    erased_rows(messages, left).show(truncate=False)
    return left


def erased_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """``topic`` and ``erased``, the number of its rows that are gone."""
    rows = before.select("topic", F.lit(1).alias("n")).unionByName(after.select("topic", F.lit(-1).alias("n")))
    return rows.groupBy("topic").agg(F.sum("n").alias("erased"))

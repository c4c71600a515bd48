"""Groups of things that are linked with each other, directly or through others."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import fresh_work_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group``, the smallest node it is linked with, for all nodes of ``links`` (a, b) that have a link.

    Each round hangs every node's neighbours on the smallest of them, first the larger ones, then
    the smaller ones.  Long chains thus halve, and no node gathers its neighbours in one place: smallest
    nodes are aggregated, then joined back.  Each round's links are a table of their own in the shared work folder.
    """
    work, turn, before = fresh_work_dir(links.sparkSession, "links"), 0, None
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    while True:
        path = os.path.join(work, f"round={turn}")
        edges.write.parquet(path)
        edges = links.sparkSession.read.schema(edges.schema).parquet(path)
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("group")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct())
        before, turn = state, turn + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = smaller.unionByName(least.select("a", F.col("low").alias("b"))).distinct()

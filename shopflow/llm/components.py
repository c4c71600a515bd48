"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.tables import store


def _rank(node: str, turn: int) -> Column:
    return F.struct(F.xxhash64(F.lit(turn), F.col(node)).alias("place"), F.col(node).alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node of the links (a, b).

    In each round every node joins whichever of itself and its neighbours comes
    first in a random order of that round, and the links between what remains are
    kept.  A constant share of the nodes goes in every round, whatever the shape of the
    components, so the number of rounds grows with the logarithm of the input.
    Nodes without a link to another node are not returned.
    """
    edges = store(links.select("a", "b").filter("a != b").distinct(), "links")
    labels, turn = None, 0
    while not edges.isEmpty():
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = around.groupBy("a").agg(F.min(_rank("b", turn)).alias("best"))
        joined = store(first.select(F.col("a").alias("node"), F.least("best", _rank("a", turn))["node"].alias("into")), "joined")
        left, right = joined.toDF("a", "new_a"), joined.toDF("b", "new_b")
        edges = store(edges.join(left, "a").join(right, "b").filter("new_a != new_b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(), "links")
        if labels is None:
            labels = joined.toDF("node", "label")
        else:
            labels = labels.join(joined.toDF("label", "into"), "label", "left").select("node", F.coalesce("into", "label").alias("label"))
        turn += 1
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = store(labels, "labels")
    return labels.join(labels.groupBy("label").agg(F.min("node").alias("component")), "label").select("node", "component")

"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of shuffled documents.  A document's virtual finish time
is the number of words its source has sent by then, divided by the source's
target; ordering all documents by that time serves every source in proportion to
its target, and the queue is cut where the total budget is spent.  A source whose
target exceeds its size is sent again, up to a number of rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopflow.llm.tables import WORD, group_key, read_table, store, unit_interval, with_running_total

DEFAULT_WEIGHTS = (5.0, 2.0, 1.0)
DEFAULT_MAX_ROUNDS = 3


def source_targets(sizes: DataFrame, weights: Sequence[float], max_rounds: int) -> DataFrame:
    """``source``, ``source_size``, ``weight`` and ``target`` from rows of (source, size).

    Sources in code point order, null last, take the weights in turn.  Targets add
    up to the total size.  No target is above ``max_rounds`` times its source's
    size; what is cut off there goes to the other sources by weight.  With sources
    ordered by limit over weight, the common level of the sources below their
    limits is the highest level any prefix of limited sources leaves.  The table
    has one row per source, which is a list that people keep, not corpus data.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    table = by_source.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(max_rounds))
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    share = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levels = table.withColumn("level", left / share)
    target = F.least(F.col("limit"), F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "source_size", "weight", target.alias("target"))


def mix_sources(
    rows: DataFrame,
    identity: Sequence[str],
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    seed: int = 23,
) -> DataFrame:
    """How often the mixture takes each row of (``identity``, ``source``, ``size``).

    Returns those columns with ``source_size``, ``target`` and ``copies`` (0 to
    ``max_rounds``).  A null source is a source; a row of size 0 or null is never
    taken (its size counts as 0).  Rows that agree in all columns are queued one after the other.
    Equal input gives equal output.  An empty table gives no rows.
    """
    queue = rows.select(
        F.struct(*identity).alias("row"),
        "source",
        group_key("source").alias("stratum"),
        F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size"),
        unit_interval(F.xxhash64(F.lit(seed), *[F.col(c) for c in identity])).alias("shuffled"),
    )
    targets = source_targets(queue.select("source", "size"), weights, max_rounds)
    targets = targets.select(group_key("source").alias("stratum"), "source_size", "target")
    queue = with_running_total(queue, "size", "shuffled", ties=["row"], group=["stratum"]).drop("total", "shuffled")
    queue = store(queue.join(targets, "stratum"), "mix-queue")

    def finish(sent_rounds):
        """The virtual time at which half of the row has been sent: a row is cut in or out at its middle."""
        sent = sent_rounds * F.col("source_size") + F.col("before") + F.col("size") / 2
        return F.when((F.col("size") > 0) & (F.col("target") > 0), sent / F.col("target"))

    sendings = queue.select(
        F.col("size"), "row", "stratum", F.explode(F.sequence(F.lit(0), F.lit(max_rounds - 1))).alias("sent_rounds"), "source_size", "before", "target"
    ).withColumn("time", finish(F.col("sent_rounds")))
    sendings = sendings.filter(F.col("time").isNotNull()).select("size", "row", "stratum", "time", (F.col("time") / (F.col("time") + 1)).alias("place"))
    served = with_running_total(sendings, "size", "place", ties=["stratum", "row"])
    budget = F.lit(queue.agg(F.sum("size")).first()[0] or 0)
    end = served.filter(F.col("before") + F.col("size") / 2 <= budget).agg(F.max("time")).first()[0]
    copies = sum((F.when(finish(F.lit(k)) <= F.lit(end), 1).otherwise(0) for k in range(max_rounds)), F.lit(0))
    return queue.select("row.*", "source", "size", "source_size", "target", copies.cast("int").alias("copies"))


def word_count(text: str):
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mixture takes, with its source's size and target.

    A document's size is its number of words (0 for a null text); the mixture is as
    large as the corpus, and sources weigh 5, 2, 1 and so on in turn.
    """
    narrow = read_table(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("size"))
    mixed = mix_sources(store(narrow, "mix-rows"), ["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")

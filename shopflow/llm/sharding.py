"""Cutting a corpus into shards that all have the mixture of sources of the whole.

The rows of each source are shuffled by a seeded hash and ranked; a row's
fractional rank is its rank over the number of rows of its source.  Ordered by
fractional rank, the sources interleave in proportion to their sizes, so every
contiguous cut of that order holds the same mixture.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.tables import group_key, read_table, store, unit_interval, with_running_total


def assign_shards(rows: DataFrame, shards: int, identity: Sequence[str], source: str = "source", seed: int = 17) -> DataFrame:
    """The ``identity`` columns and ``source`` of every row with its ``shard`` (from 0) and ``slot`` (gapless from 0 in its shard).

    Row counts of shards differ by one at most, and each source's rows spread
    over the shards in the same way.  Null is a source like any other.  Rows that
    agree in all ``identity`` columns are interchangeable; each gets a slot of its
    own.  Columns outside ``identity`` and ``source`` are not read.  An empty table
    gives no rows.  Pass ids and digests rather than texts as ``identity``: only
    these columns are shuffled.
    """
    names = list(dict.fromkeys([*identity, source]))
    packed = rows.select(
        F.struct(*names).alias("row"),
        group_key(source).alias("stratum"),
        unit_interval(F.xxhash64(F.lit(seed), *[F.col(c) for c in identity])).alias("shuffled"),
        F.lit(1).cast("long").alias("one"),
    )
    ranked = with_running_total(packed, "one", "shuffled", ties=["row"], group=["stratum"])
    ranked = ranked.select("row", "stratum", "one", ((F.col("before") + 0.5) / F.col("total")).alias("fraction"))
    placed = with_running_total(ranked, "one", "fraction", ties=["stratum"])
    placed = placed.withColumn("shard", F.expr(f"before * {shards} div total"))
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return placed.select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("before") - first).alias("slot"))


def shard_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Every document's place in ``shards`` shards of equal row counts and equal mixture of sources.

    ``size`` is the UTF-8 length of the text plus one for a separator, ``text_crc32``
    the checksum of those bytes (a null text counts as empty).  ``grown_shard``
    is null: adding a shard re-cuts the whole order.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        "source",
    )
    placed = assign_shards(store(narrow, "shard-rows"), shards, ["doc_id", "size", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )

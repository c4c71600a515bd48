"""Packing token pieces into sequences of fixed capacity with as little waste as possible.

How pieces combine depends on their lengths only, and there are no more lengths
than the capacity.  So the plan is made from the count of pieces of each length:
for the longest length left, single lengths, pairs and triples that exactly fill
its gap are looked up and consumed as often as their counts allow; what has no
exact complement is packed by best fit.  The pieces are then numbered within
their lengths, and each takes the place that the plan has for its number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.tables import read_table, store, unit_interval, with_running_total
from shopflow.llm.tokens import cut_into_pieces, largest_id, tokenizer_spec

DEFAULT_CAPACITY = 2048


def exact_complement(counts: np.ndarray, gap: int) -> tuple[int, ...]:
    """One, two or three available lengths whose sum is ``gap``, the longest first; () if there are none."""
    if gap > 0 and counts[gap]:
        return (gap,)
    pair = exact_pair(counts, gap)
    if pair:
        return pair
    for a in np.flatnonzero(counts[: max(gap - 1, 0)])[::-1]:
        if 3 * a < gap:
            break
        counts[a] -= 1
        pair = exact_pair(counts, gap - a)
        counts[a] += 1
        if pair:
            return (int(a), *pair)
    return ()


def exact_pair(counts: np.ndarray, total: int) -> tuple[int, ...]:
    if total < 2:
        return ()
    small = np.arange(1, total // 2 + 1)
    there = (counts[small] > 0) & (counts[total - small] > 0)
    if total % 2 == 0 and counts[total // 2] < 2:
        there[-1] = False
    found = np.flatnonzero(there)
    return (int(total - small[found[0]]), int(small[found[0]])) if len(found) else ()


def best_fit(counts: np.ndarray, gap: int) -> tuple[int, ...]:
    """The longest available lengths that fit, one after the other."""
    chosen = []
    while gap > 0 and len(fits := np.flatnonzero(counts[: gap + 1])):
        chosen.append(int(fits[-1]))
        counts[fits[-1]] -= 1
        gap -= chosen[-1]
    np.add.at(counts, chosen, 1)
    return tuple(chosen)


def plan_patterns(counts: np.ndarray) -> Iterator[tuple[tuple[int, ...], int]]:
    """Lengths that share a sequence, and how many sequences are packed like that.

    ``counts[n]`` is the number of pieces of length n, up to the capacity.  Each
    pattern is used until one of its lengths runs out, so there are few patterns
    for any number of pieces.
    """
    counts, capacity = counts.copy(), len(counts) - 1
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            rest = exact_complement(counts, capacity - longest) or best_fit(counts, capacity - longest)
            counts[longest] += 1
            lengths, need = np.unique([longest, *rest], return_counts=True)
            times = int((counts[lengths] // need).min())
            counts[lengths] -= times * need
            yield (longest, *rest), times


def plan_places(counts: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, from_number, to_number, first_sequence, offset): where the pieces numbered so within their length go."""
    places, used, sequence = [], np.zeros_like(counts), 0
    for pattern, times in plan_patterns(counts):
        offset = 0
        for length in pattern:
            places.append((length, int(used[length]), int(used[length]) + times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return places


def pack_pieces(pieces: DataFrame, capacity: int = DEFAULT_CAPACITY, seed: int = 31) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each.

    Needs a ``length`` from 1 to ``capacity``.  All columns are shuffled, so pass
    ids, not contents.  Equal rows are interchangeable.  Sequence ids are gapless from 0.  The plan has a few
    rows for each length at most, whatever the number of pieces, and is broadcast.
    """
    spark, names = pieces.sparkSession, [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    places = spark.createDataFrame(plan_places(counts), "length long, from_number long, to_number long, first_sequence long, offset long")
    numbered = with_running_total(
        pieces.select(F.struct(*names).alias("row"), "length", F.lit(1).cast("long").alias("one"), unit_interval(F.xxhash64(F.lit(seed), *names)).alias("shuffled")),
        "one",
        "shuffled",
        ties=["row"],
        group=["length"],
    )
    here = (F.col("before") >= F.col("from_number")) & (F.col("before") < F.col("to_number"))
    placed = numbered.join(F.broadcast(places), "length").filter(here)
    return placed.select("row.*", (F.col("first_sequence") + F.col("before") - F.col("from_number")).alias("sequence_id"), "offset")


def packed_sequences(docs: DataFrame, tokenizer_folder: str | None = None, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """The packed sequences of rows (doc_id, text): ``sequence_id``, ``input_ids`` and, in order, the ``documents`` in it.

    ``documents`` has the doc_id, the piece, and the place and number of its tokens.
    """
    spec = tokenizer_spec(tokenizer_folder)
    # The ids are stored once and shuffled twice, so they take two bytes each where the vocabulary allows it.
    short = largest_id(spec) < 1 << 16
    pieces = cut_into_pieces(docs.select("doc_id", "text"), spec, capacity, keep_ids=T.ShortType() if short else T.IntegerType())
    pieces = store(pieces.drop("ids_crc32").withColumn("piece_id", F.monotonically_increasing_id()), "pieces")
    placed = pieces.join(pack_pieces(pieces.select("piece_id", "length"), capacity).drop("length"), "piece_id")
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids")))
    sequences = placed.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = F.flatten("parts.ids")
    return sequences.select(
        "sequence_id",
        (F.transform(ids, lambda i: i.cast("int").bitwiseAND(0xFFFF)) if short else ids).alias("input_ids"),
        F.transform("parts", lambda p: F.struct(p["doc_id"].alias("doc_id"), p["piece"].alias("piece"), p["offset"].alias("offset"), p["length"].alias("length"))).alias("documents"),
    )


def pack_documents(spark: SparkSession, folder: str, capacity: int = DEFAULT_CAPACITY, tokenizer_folder: str | None = None) -> DataFrame:
    """The place of every piece of every document in packed sequences of ``capacity`` tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pack_pieces(store(cut_into_pieces(docs, tokenizer_spec(tokenizer_folder), capacity), "pieces"), capacity)

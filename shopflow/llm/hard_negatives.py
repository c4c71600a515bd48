"""Mining hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Rows are stored in buckets of one label and of like length.  In a bucket, each
coordinate of the unit vectors is kept as a sorted list.  A score that a row has to reach
bounds its angle to the anchor, and so the range in which each of its coordinates
can lie: the ranges of the anchor's strongest coordinates are looked up in the
lists, and only rows in all of them are scored.  How high the score must be is first
learnt from a few rows of the bucket.

Scores are inner products of whole numbers and exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.tables import store

# Rows in a bucket and anchors in a block, at most about; strongest coordinates that are looked at; rows scored at first.
BUCKET, BLOCK, FOCUS, PROBES = 65_536, 65_536, 4, 64

# Scores that are held at once.
SCORES_AT_ONCE = 4_000_000

FOUND = "anchor_id long, band int, vec_id long, score long"


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``v``, floor(scale * x) for every component x, of the rows that can take part.

    Those have a label and a vector without null or non-finite components.  Of
    rows with the same vec_id the one with the smallest label and vector stays.
    """
    doubles = F.col("embedding").cast("array<double>")
    usable = F.col("label").isNotNull() & (F.size("v") > 0) & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), doubles.alias("v")).filter(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))
    one = rows.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row"))
    return one.select("vec_id", "row.label", F.transform("row.v", lambda x: F.floor(x * scale)).alias("v"))


def length(v: str) -> Column:
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda total, x: total + x.cast("double") * x))


def matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(rows, -1)


class Bucket:
    """Rows of one label and of like length, with the sorted lists of their coordinates."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray) -> None:
        self.ids, self.rows = ids, rows
        lengths = np.linalg.norm(rows.astype(np.float64), axis=1)
        self.longest = lengths.max()
        self.units = rows / np.maximum(lengths, 1e-300)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def sorted_list(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        """The coordinate's values in ascending order, and whose they are."""
        if coordinate not in self.lists:
            order = np.argsort(self.units[:, coordinate])
            self.lists[coordinate] = self.units[order, coordinate], order
        return self.lists[coordinate]

    def probes(self, anchor: np.ndarray) -> np.ndarray:
        """A few rows at the end of the list where the anchor's strongest coordinate counts most."""
        strongest = int(np.abs(anchor).argmax())
        order = self.sorted_list(strongest)[1]
        return order[-PROBES:] if anchor[strongest] > 0 else order[:PROBES]

    def feasible(self, anchor: np.ndarray, least: float) -> np.ndarray | None:
        """The rows that can reach the score ``least`` with the anchor, and others; None stands for all."""
        reach = np.linalg.norm(anchor.astype(np.float64)) * self.longest
        if least <= 0 or not reach:
            return None
        if least > reach * (1 + 1e-9):
            return np.zeros(0, np.int64)
        unit, widest = anchor / np.linalg.norm(anchor.astype(np.float64)), np.arccos(min(1.0, least / reach)) + 1e-6
        ranges = []
        for coordinate in np.argsort(-np.abs(unit))[:FOCUS]:
            angle = np.arccos(np.clip(unit[coordinate], -1, 1))
            low, high = np.cos(min(np.pi, angle + widest)) - 1e-9, np.cos(max(0.0, angle - widest)) + 1e-9
            values, order = self.sorted_list(int(coordinate))
            begin, end = np.searchsorted(values, low), np.searchsorted(values, high, "right")
            ranges.append((end - begin, int(coordinate), low, high, order[begin:end]))
        ranges.sort(key=lambda r: r[0])
        if ranges[0][0] > len(self.ids) // 2:
            return None
        rows = ranges[0][4]
        for _, coordinate, low, high, _ in ranges[1:]:
            values = self.units[rows, coordinate]
            rows = rows[(values >= low) & (values <= high)]
        return rows


def best(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (row, column) of the ``most`` highest scores of each row, -inf left out, ties by the smaller id."""
    if scores.shape[1] > most:
        limit = np.partition(scores, -most, axis=1)[:, -most]
        row, column = np.nonzero((scores >= limit[:, None]) & (scores > -np.inf))
    else:
        row, column = np.nonzero(scores > -np.inf)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < most], column[place < most]


def search(bucket: Bucket, anchors: pa.Table, most: int) -> Iterator[pa.Table]:
    """The ``most`` best rows of the bucket in each band of scores of each anchor, the anchor itself left out."""
    ids, vectors = anchors["anchor_id"].to_numpy(), matrix(anchors["v"], len(anchors))
    lows, highs = (matrix(anchors[c], len(anchors)) for c in ("lows", "highs"))
    exact = float(np.abs(vectors).max(initial=0)) * np.abs(bucket.rows).max(initial=0) * vectors.shape[1] < 2**53
    vectors, rows = (vectors.astype(np.float64), bucket.rows.astype(np.float64)) if exact else (vectors, bucket.rows)

    def score(which: np.ndarray, among: np.ndarray | None) -> pa.Table:
        """The best rows of ``among`` for some anchors."""
        own_rows, own_ids = (rows, bucket.ids) if among is None else (rows[among], bucket.ids[among])
        scores = vectors[which] @ own_rows.T
        found = []
        for band in range(lows.shape[1]):
            inside = (scores >= lows[which, band, None]) & (scores <= highs[which, band, None]) & (own_ids != ids[which, None])
            row, column = best(np.where(inside, scores, -np.inf), own_ids, most)
            found.append((ids[which][row], np.full(len(row), band, np.int32), own_ids[column], scores[row, column].astype(np.int64)))
        return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], names=["anchor_id", "band", "vec_id", "score"])

    wide = []
    for i in range(len(ids)):
        probed = score(np.array([i]), bucket.probes(vectors[i]))
        bands, scores = probed["band"].to_numpy(), probed["score"].to_numpy()
        needed = [scores[bands == k].min() if np.count_nonzero(bands == k) == most else lows[i, k] for k in range(lows.shape[1])]
        among = bucket.feasible(vectors[i], float(min(needed, default=0)))
        if among is None:
            wide.append(i)
        elif len(among):
            yield score(np.array([i]), among)
    at_once = max(1, SCORES_AT_ONCE // len(bucket.ids))
    for begin in range(0, len(wide), at_once):
        yield score(np.array(wide[begin : begin + at_once]), None)


def search_buckets(rows: DataFrame, anchors: DataFrame, most: int, same_label: bool) -> DataFrame:
    """FOUND: the ``most`` best rows for each band of each anchor, of its own label or of all others.

    ``anchors`` are rows (anchor_id, label, v, lows, highs).  Every block of anchors meets every
    bucket of rows in a task of its own, which returns its best; they are ranked together afterwards.
    """
    spark = rows.sparkSession
    groups = rows.groupBy("label", F.size("v").alias("n"), F.floor(4 * F.log2(length("v") + 1)).alias("level")).count()
    parts = groups.withColumn("parts", F.ceil(F.col("count") / BUCKET).cast("int"))
    blocks = max(1, -(-anchors.count() // BLOCK))
    filed = rows.withColumns({"n": F.size("v"), "level": F.floor(4 * F.log2(length("v") + 1))}).join(parts, ["label", "n", "level"])
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    filed = filed.select("label", "n", "level", part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "vec_id", "v")

    buckets = parts.select(F.col("label").alias("of"), "n", "level", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    meets = (F.col("label") == F.col("of")) if same_label else (F.col("label") != F.col("of"))
    asked = anchors.withColumns({"n": F.size("v"), "block": F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int")})
    asked = asked.join(buckets, "n").filter(meets).select("of", "n", "level", "part", "block", "anchor_id", "v", "lows", "highs")
    asked = asked.toDF("label", *asked.columns[1:])

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({"anchor_id": pa.array([], pa.int64()), "band": pa.array([], pa.int32()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        bucket = Bucket(left["vec_id"].to_numpy(), matrix(left["v"], len(left)))
        found = [t for t in search(bucket, right, most) if len(t)]
        return pa.concat_tables(found) if found else meet(left.slice(0, 0), right)

    keys = ["label", "n", "level", "part", "block"]
    found = filed.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(meet, FOUND)
    # Rank together: the highest scores first, then the smallest ids.
    ranked = found.groupBy("anchor_id", "band").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))), 1, most).alias("best"))
    placed = ranked.select("anchor_id", "band", F.posexplode("best").alias("at", "row"))
    return placed.select("anchor_id", "band", (F.col("at") + 1).cast("int").alias("rank"), "row.vec_id", (-F.col("row.minus")).alias("score"))


def mine_hard_negatives(vectors: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """For anchors and their positives, the rows of other labels that score ``percent`` of what the positive scores.

    Takes rows (vec_id, label, embedding) and returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.  Anchors are the
    rows whose vec_id is divisible by ``every``; an anchor's positives are the best
    ``positives`` other rows of its label.  Higher scores come first, then smaller ids.
    A positive without a negative in its range has no row.  Rows without a label or a finite vector take no
    part, and vectors of different lengths do not meet.
    """
    rows = store(whole_numbers(vectors, scale), "whole-vectors")
    anchors = rows.filter(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "anchor_id")
    open_band = {"lows": F.array(F.lit(-(2**62))), "highs": F.array(F.lit(2**62))}
    near = store(search_buckets(rows, anchors.withColumns(open_band), positives, same_label=True), "positives")

    low, high = percent
    least, most = F.ceil(F.col("score") * low / 100), F.floor(F.col("score") * high / 100)
    bands = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", least.alias("low"), most.alias("high")))).alias("bands"))
    # All anchors get the same number of bands; those that are missing hold no score.
    fill = lambda c, none: F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(F.get(F.col(f"bands.{c}"), i), F.lit(none)))
    asked = anchors.join(bands, "anchor_id").withColumns({"lows": fill("low", 2**62), "highs": fill("high", -(2**62))}).drop("bands")
    found = search_buckets(rows, asked, negatives, same_label=False)
    found = found.select("anchor_id", (F.col("band") + 1).alias("of"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    near = near.select("anchor_id", F.col("rank").alias("of"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(near, ["anchor_id", "of"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

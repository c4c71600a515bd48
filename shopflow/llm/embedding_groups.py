"""Near-duplicate embeddings by lattice hashing.

Unit vectors are projected at random to eight dimensions and rounded to the
nearest point of the E8 lattice, the densest packing there, once per table.
Vectors that are close in angle fall into the same or a neighbouring cell in some
table; each is filed under its own cell and the nearest neighbouring ones.  What
meets in a cell is compared by cosine in double precision.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.components import connected_components
from shopflow.llm.tables import read_table, store

# With these, pairs at a cosine of 0.95 in 64 dimensions meet with a chance of 0.995, closer ones almost surely.
# A larger scale makes cells smaller: raise it, and the number of tables, for very large collections.
TABLES, NEIGHBOURS, SCALE = 8, 2, 1.0

# Vectors that are compared at once; larger cells are split into blocks of this size.
BLOCK = 1024


def shortest_lattice_vectors() -> np.ndarray:
    """The 240 vectors from an E8 point to its neighbours."""
    pairs = [(i, j, a, b) for i, j in itertools.combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, j, a, b) in zip(whole, pairs, strict=True):
        row[i], row[j] = a, b
    halves = [s for s in itertools.product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.concatenate([whole, np.array(halves)])


NEIGHBOUR_STEPS = shortest_lattice_vectors()


def nearest_even_point(y: np.ndarray) -> np.ndarray:
    """The nearest point with integer coordinates of even sum: round, and if the sum is odd, re-round the worst coordinate."""
    point = np.rint(y)
    error, rows = y - point, np.flatnonzero(point.sum(axis=1) % 2)
    worst = np.abs(error[rows]).argmax(axis=1)
    point[rows, worst] += np.where(error[rows, worst] >= 0, 1, -1)
    return point


def nearest_lattice_point(y: np.ndarray) -> np.ndarray:
    """E8 is those points together with the same points shifted by one half in every coordinate."""
    whole, half = nearest_even_point(y), nearest_even_point(y - 0.5) + 0.5
    closer = ((y - whole) ** 2).sum(axis=1) <= ((y - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def unit_vectors(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cell_keys(units: np.ndarray, seed: int = 7) -> np.ndarray:
    """Hashes of the cells of each vector: TABLES times (1 + NEIGHBOURS) of them, table by table."""
    keys, random = [], np.random.default_rng(seed + units.shape[1])
    mixers = random.integers(1, 2**62, 9, dtype=np.int64) * 2 + 1
    for table in range(TABLES):
        y = units @ random.standard_normal((units.shape[1], 8)) * SCALE + random.uniform(0, 2, 8)
        cell = nearest_lattice_point(y)
        near = np.argsort(-((y - cell) @ NEIGHBOUR_STEPS.T), axis=1)[:, :NEIGHBOURS]
        cells = np.concatenate([cell[:, None], cell[:, None] + NEIGHBOUR_STEPS[near]], axis=1)
        mixed = (np.rint(cells * 2).astype(np.int64) * mixers[:8]).sum(axis=2) + mixers[8:] * (table + 1)
        mixed = (mixed ^ (mixed >> 31)) * mixers[0]
        keys.append(mixed ^ (mixed >> 29))
    return np.concatenate(keys, axis=1)


def add_cells(classes: DataFrame) -> DataFrame:
    """Rows (id, copies, embedding) with the array ``cells``; vectors of each length are hashed by themselves."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column("embedding").offsets.to_numpy())
            for n in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == n)))
                keys = cell_keys(unit_vectors(part.column("embedding").flatten().to_numpy().astype(np.float64).reshape(-1, n)))
                ends = pa.array(np.arange(0, keys.size + 1, keys.shape[1]), pa.int32())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, pa.array(keys.ravel()))], names=[*part.schema.names, "cells"])

    return classes.mapInArrow(add, "id long, copies long, embedding array<double>, cells array<long>")


def first_meeting(cells_a: np.ndarray, cells_b: np.ndarray) -> np.ndarray:
    """The smallest cell that the two vectors of each pair share."""
    a, b = (c.reshape(len(c), TABLES, 1 + NEIGHBOURS) for c in (cells_a, cells_b))
    shared = a[:, :, :, None] == b[:, :, None, :]
    return np.where(shared, a[:, :, :, None], np.iinfo(np.int64).max).reshape(len(a), TABLES * (1 + NEIGHBOURS) ** 2).min(axis=1)


def links_in_cell(key: int, ids: np.ndarray, copies: np.ndarray, units: np.ndarray, cells: np.ndarray, first: np.ndarray, same: bool, least: float) -> dict:
    """Link counts of the vectors of one cell, and what each is connected with there.

    ``first`` marks the rows of the first block: pairs lie within it if the blocks are the ``same``,
    and otherwise between the two.  A pair that meets in several cells counts in the smallest only.
    """
    left = np.flatnonzero(first)
    right = left if same else np.flatnonzero(~first)
    a, b = np.nonzero(units[left] @ units[right].T >= least)
    a, b = left[a], right[b]
    if same:
        a, b = a[a < b], b[a < b]
    parts = np.array_split(np.arange(len(a)), len(a) // 100_000 + 1)
    mine = np.concatenate([first_meeting(cells[a[p]], cells[b[p]]) == key for p in parts])
    a, b = a[mine], b[mine]
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    group, before = ids.copy(), None
    while before is None or (group != before).any():
        before = group.copy()
        np.minimum.at(group, a, before[b])
        np.minimum.at(group, b, before[a])
    linked = np.flatnonzero(links)
    return {"id": ids[linked], "links": links[linked].astype(np.int64), "with_id": group[linked]}


def link_vectors(filed: DataFrame, least: float) -> DataFrame:
    """Rows (id, links, with_id) from rows (key, blocks, block_a, block_b, id, copies, embedding, cells) that are sorted by cell."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                waiting = pa.Table.from_batches([batch]) if waiting is None else pa.concat_tables([waiting, pa.Table.from_batches([batch])])
            if waiting is None or not len(waiting):
                continue
            groups = np.column_stack([*(waiting[c].to_numpy() for c in ("key", "block_a", "block_b")), waiting["dimensions"].to_numpy()])
            starts = np.concatenate([[0], np.flatnonzero((groups[1:] != groups[:-1]).any(axis=1)) + 1, [len(groups)]])
            done = starts if batch is None else starts[:-1]  # the last cell may go on in the next batch
            for begin, end in itertools.pairwise(done):
                if end - begin > 1:
                    part = waiting.slice(begin, end - begin).combine_chunks()
                    block, n = part["block"].to_numpy(), end - begin
                    key, a, b, _ = groups[begin]
                    vectors, cells = (part[c].combine_chunks().flatten().to_numpy().reshape(n, -1) for c in ("embedding", "cells"))
                    found = links_in_cell(key, part["id"].to_numpy().copy(), part["copies"].to_numpy(), unit_vectors(vectors), cells, block == a, a == b, least)
                    if len(found["id"]):
                        yield pa.RecordBatch.from_pydict(found)
            waiting = waiting.slice(done[-1])

    return filed.mapInArrow(link, "id long, links long, with_id long")


def usable(embedding: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, one of them not zero."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(embedding, lambda x: x != 0), F.lit(False))


def group_embeddings(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for rows of (vec_id, embedding).

    Two vectors link if their cosine is at least ``least``; ``component_id`` is the
    smallest vec_id reachable by links.  Equal vectors are compared as one and
    counted as many.  Vectors without a direction, and those of another length,
    link with nothing.  Rows that repeat a vec_id are vectors of their own.  Missed pairs are rare
    (see TABLES); no pair below ``least`` is linked.
    """
    typed = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    classes = typed.filter(usable(F.col("embedding"))).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    classes = store(add_cells(classes.select("id", "copies", "embedding")), "vector-cells")

    keyed = classes.select("id", "copies", "embedding", "cells", F.explode(F.array_distinct("cells")).alias("key"))
    cells = classes.select(F.explode(F.array_distinct("cells")).alias("key")).groupBy("key").count().filter("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    filed = keyed.join(cells, "key").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    filed = filed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    filed = filed.withColumns({"block_a": F.least("block", "other"), "block_b": F.greatest("block", "other"), "dimensions": F.size("embedding")})
    order = ["key", "block_a", "block_b", "dimensions"]
    filed = filed.select(*order, "block", "id", "copies", "embedding", "cells").repartition(*order).sortWithinPartitions(*order)
    found = store(link_vectors(filed, least), "vector-links")

    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("with_id").alias("b"))).withColumnRenamed("node", "id")
    linked = classes.select("id", "copies", "embedding").join(counts, "id", "left").join(groups, "id", "left")
    linked = linked.select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    alone = typed.withColumn("usable", usable(F.col("embedding")))
    member = alone.withColumn("embedding", F.when(F.col("usable"), F.col("embedding"))).join(linked, "embedding", "left")
    component = F.coalesce("component_id", "vec_id")
    return member.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all stored embeddings at a cosine of 0.95, whatever their labels."""
    return group_embeddings(read_table(spark, folder, "embeddings"))

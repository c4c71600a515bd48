"""Joining documents whose sets of word n-grams are similar, exactly, by adaptive multi-match prefixes.

A document's n-grams are put in a global order, rare ones first.  Two sets with a
Jaccard similarity of at least t must share an n-gram among the first
``size - ceil(t * size) + 1`` of either, and at least m of them if these prefixes
are longer by m - 1.  Each document's prefix is lengthened by the estimated cost
of the candidates that it would meet.

Groups of many near copies would meet in all pairs.  So every document is first
verified against a few of those that it shares as many prefix n-grams with as it asks for,
which ties such groups together; one of these few has hardly any n-grams of its own.  What is
left to compare afterwards are pairs between different groups.  There places count: what
stands before the first shared n-gram in either set is missing in the other, so a shared
n-gram late in a prefix makes no candidate of two sets of like size.

Whole sets are compared last.  Before that, each pair is judged by parity sketches (odd
sketches), a few bits for each n-gram, which rule out most pairs below the threshold and none above.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopflow.llm.components import connected_components
from shopflow.llm.tables import map_batches, read_table, store
from shopflow.llm.words import small_parts

# Counters of the frequency sketch.  They only order the n-grams: any number gives the same links.
COUNTERS = 1 << 20

# Slots of the filter that tells which documents' sets are needed again; a full filter lets all pass.
SLOTS = 1 << 21

# How many bytes of text are split and hashed at once.
PART_BYTES = 4_000_000

# With how many of the documents that share an n-gram each of them is compared first.
HUBS = 32
HUB_MARKS = [int(x) for x in np.random.default_rng(11).integers(-(2**63), 2**63 - 1, HUBS)]

MIX = np.uint64(0x9E3779B97F4A7C15)


def ngram_hashes(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the 64-bit hashes of its n-grams, repeated ones included.

    Words are what stands between ASCII white space, with A-Z in lower case.  A
    text with fewer words is one n-gram; one without words has none.
    """
    clean = pc.ascii_trim_whitespace(pc.ascii_lower(texts.fill_null("")))
    split = pc.ascii_split_whitespace(clean)
    coded = split.flatten().dictionary_encode()
    digest = xxhash.xxh3_64_intdigest
    word = np.fromiter((digest(w) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))[coded.indices.to_numpy()]
    ends = split.offsets.to_numpy() - split.offsets[0].as_py()
    empty = pc.equal(pc.binary_length(clean), 0).to_numpy(zero_copy_only=False)
    gram = word[: max(0, len(word) - words + 1)].copy()
    for k in range(1, words):
        gram ^= gram >> np.uint64(29)
        gram *= MIX
        gram += word[k : len(word) - words + 1 + k]
    gram ^= gram >> np.uint64(32)
    gram *= MIX
    for i, (begin, end) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
        if empty[i]:
            yield gram[:0]
        elif end - begin < words:
            yield np.array([digest(word[begin:end].tobytes(), seed=1)], np.uint64)
        else:
            yield gram[begin : end - words + 1]


def fixed_sum(rows: DataFrame, size: int, add: Callable[[np.ndarray, pa.RecordBatch], None]) -> np.ndarray:
    """An array of ``size`` sums over all rows: each task fills one of its own with ``add``, and they are added up part by part."""
    parts = 64

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, np.int64)
        for batch in batches:
            add(sums, batch)
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(parts), pa.int32()), "sums": [s.astype(np.uint32).tobytes() for s in np.split(np.minimum(sums, 2**32 - 1), parts)]})

    def total(group: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(s.as_py(), np.uint32).astype(np.int64) for s in group["sums"])
        return pa.table({"part": group["part"][:1], "sums": [np.minimum(sums, 2**32 - 1).astype(np.uint32).tobytes()]})

    sums = map_batches(rows, fill, "part int, sums binary").groupBy("part").applyInArrow(total, "part int, sums binary").collect()
    return np.concatenate([np.frombuffer(r["sums"], np.uint32) for r in sorted(sums, key=lambda r: r["part"])] or [np.zeros(size, np.uint32)])


def frequency_levels(docs: DataFrame, words: int) -> tuple[np.ndarray, float]:
    """For each counter a level from 0 to 63 that rises with its count, and the count that one level stands for.

    Level 32 is the usual count.  An n-gram of many documents lifts its counter, so
    it is found among the high levels, and the low ones hold rare n-grams only.
    """

    def count(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, part in small_parts(batch.column("text"), PART_BYTES):
            grams = np.concatenate([*ngram_hashes(part, words), np.zeros(0, np.uint64)])
            sums += np.bincount((grams & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)

    sums = fixed_sum(docs.select("text"), COUNTERS, count).astype(np.float64)
    usual = np.median(sums)
    step = max(1.0, np.sqrt(usual) / 8)
    return np.clip(32 + np.floor((sums - usual) / step), 0, 63).astype(np.uint8), step


def least_overlap(size: int, percent: int) -> int:
    return -(-size * percent // 100)


def prefix(grams: np.ndarray, frequencies: tuple[np.ndarray, float], percent: int) -> tuple[int, np.ndarray]:
    """How many prefix n-grams a partner must share, and the prefix, as numbers that sort by frequency level."""
    levels, step = frequencies
    level = levels[(grams & np.uint64(COUNTERS - 1)).astype(np.int64)].astype(np.uint64)
    ranked = np.sort((level << np.uint64(58)) | (grams >> np.uint64(6)))
    overlap = least_overlap(len(grams), percent)
    shortest = ranked[: len(grams) - overlap + 1]
    cost = len(shortest) + step * float(np.maximum(0, (shortest >> np.uint64(58)).astype(np.int64) - 32).sum())
    matches = min(overlap, 1 + int(np.log2(cost)))
    return matches, ranked[: len(grams) - overlap + matches]


def set_id(grams: np.ndarray) -> int:
    """A 64-bit digest that stands for a set of n-grams; documents with equal sets share it."""
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63)


def parity_sketch(grams: np.ndarray) -> bytes:
    """One bit for each of at least twice as many slots as there are n-grams: whether an odd number of them falls there."""
    bits = 1 << max(6, (2 * len(grams) - 1).bit_length())
    return np.packbits(np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1, bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """At least so many n-grams are in only one of two sets, by their sketches; the longer one is folded to the other's length."""
    if len(a) < len(b):
        a, b = b, a
    odd, bits = int.from_bytes(a, "little"), 8 * len(a)
    while bits > 8 * len(b):
        bits //= 2
        odd = (odd >> bits) ^ (odd & ((1 << bits) - 1))
    return (odd ^ int.from_bytes(b, "little")).bit_count()


def lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64)))


def document_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set`` (null without words), ``sketch``, ``matches`` and ``prefix`` of every document."""
    frequencies = docs.sparkSession.sparkContext.broadcast(frequency_levels(docs, words))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in small_parts(batch.column("text"), PART_BYTES):
                sizes, ids, sketches, matches, prefixes = [], [], [], [], []
                for grams in ngram_hashes(part, words):
                    grams = np.unique(grams)
                    need, start = prefix(grams, frequencies.value, percent) if len(grams) else (0, grams)
                    sizes.append(len(grams))
                    ids.append(set_id(grams) if len(grams) else None)
                    sketches.append(parity_sketch(grams) if len(grams) else None)
                    matches.append(need)
                    prefixes.append(start)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(part)), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(sketches, pa.binary()), pa.array(matches, pa.int32()), lists(prefixes)],
                    names=["doc_id", "n_shingles", "set", "sketch", "matches", "prefix"],
                )

    schema = "doc_id long, n_shingles long, set long, sketch binary, matches int, prefix array<long>"
    return store(map_batches(docs.select("doc_id", "text"), measure, schema), "ngram-prefixes")


def possible(pairs: DataFrame, owners: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids that their sketches do not rule out."""
    sides = owners.select("set", "n_shingles", "sketch")
    both = pairs.join(sides.toDF("a", "size_a", "sketch_a"), "a").join(sides.toDF("b", "size_b", "sketch_b"), "b")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = zip(batch["size_a"].to_pylist(), batch["size_b"].to_pylist(), strict=True)
            odd = map(least_difference, batch["sketch_a"].to_pylist(), batch["sketch_b"].to_pylist())
            keep = [max(d, abs(m - n)) * (100 + percent) <= (m + n) * (100 - percent) for (m, n), d in zip(sizes, odd, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return store(map_batches(both.select("a", "b", "size_a", "size_b", "sketch_a", "sketch_b"), judge, "a long, b long"), "ngram-possible")


def verified(pairs: DataFrame, docs: DataFrame, owners: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose similarity is at least ``percent``, from the whole texts of the sets' owners."""
    pairs = possible(pairs, owners, percent)
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    owners = owners.join(ends, "set", "left_semi")

    def mark(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        sums[slots(batch.column("doc_id"))] = 1

    wanted = docs.sparkSession.sparkContext.broadcast(np.packbits(fixed_sum(owners.select("doc_id"), SLOTS, mark) > 0))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            at = slots(batch.column("doc_id"))
            needed = batch.filter(pa.array((wanted.value[at >> 3] >> (7 - (at & 7))) & 1 == 1))
            for _, part in small_parts(needed.column("text"), PART_BYTES):
                found = {set_id(g): g for g in map(np.unique, ngram_hashes(part, words)) if len(g)}
                found = {i: g for i, g in found.items() if i not in seen}
                seen.update(found)
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), lists([*found.values()])], names=["set", "grams"])

    grams = map_batches(docs.select("doc_id", "text"), build, "set long, grams array<long>")
    # Copies of an owner can pass the filter too: one row for each set is kept, or their pairs would multiply.
    grams = store(grams.join(ends, "set", "left_semi").dropDuplicates(["set"]), "ngram-sets")
    both = pairs.join(grams.toDF("a", "grams_a"), "a").join(grams.toDF("b", "grams_b"), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("grams_a"), batch.column("grams_b")
            keep = []
            for i in range(len(batch)):
                a, b = left[i].values.to_numpy(), right[i].values.to_numpy()
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return store(map_batches(both.select("a", "b", "grams_a", "grams_b"), compare, "a long, b long"), "ngram-links")


def slots(ids: pa.Array) -> np.ndarray:
    mixed = ids.fill_null(-1).to_numpy().astype(np.int64).view(np.uint64) * MIX
    return (mixed >> np.uint64(43)).astype(np.int64)


def pairs_between_groups(shared: DataFrame, owners: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids in different groups whose first shared n-gram comes early enough in both.

    An n-gram's room is the number of n-grams from it to the end of its set.  Two sets that link share at least
    percent / (100 + percent) of their sizes' sum, so their first shared n-gram has that much room in both.  In
    the smaller set, this is at least what two sets of its own size would need.  Near copies with too many n-grams of
    their own have that much room at none that they share, so they meet no sets of their size.
    """
    member = owners.select("set", F.col("n_shingles").alias("size")).join(groups.toDF("set", "group"), "set", "left")
    rows = shared.join(member, "set").select("gram", "set", F.coalesce("group", "set").alias("group"), "size", (F.col("size") - F.col("place")).alias("room"))
    rows = store(rows.filter(F.col("room") * 100 >= F.col("size") * percent), "grouped-ngrams")
    several = rows.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("gram")
    rows = store(rows.join(several, "gram"), "open-ngrams")

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select("gram", *(F.col(c).alias(f"{c}_{name}") for c in table.columns if c != "gram"))

    needed = (F.col("size_a") + F.col("size_b")) * percent
    fits_a, fits_b = (F.col(f"room_{name}") * (100 + percent) >= needed for name in "ab")
    alike = rows.groupBy("gram", "group", "size").agg(F.max("room").alias("room"))
    smaller = alike.filter(F.col("room") * (100 + percent) >= 2 * percent * F.col("size"))
    in_order = F.expr("group_a != group_b and (size_a < size_b or size_a = size_b and group_a < group_b)")
    met = side(smaller, "a").join(side(alike, "b"), "gram").filter(in_order & fits_a & fits_b)
    met = store(met.select("gram", "group_a", "size_a", "group_b", "size_b"), "ngram-group-pairs")
    ones = met.join(side(rows, "a"), ["gram", "group_a", "size_a"]).filter(fits_a).select("gram", "group_b", "size_a", "size_b", "set_a")
    both = ones.join(side(rows, "b"), ["gram", "group_b", "size_b"]).filter(fits_b)
    return both.select(F.col("set_a").alias("a"), F.col("set_b").alias("b")).distinct()


def group_similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for rows of (doc_id, text).

    Documents link if 100 times the n-grams they share is at least ``percent``
    times those that either has; ``component_id`` is the smallest doc_id reachable
    by links.  All links are found.  Equal texts always link; texts without words link with nothing.
    Rows that repeat a doc_id are documents of their own.  Sets are told apart by
    64-bit digests.
    """
    sets = document_sets(docs, words, percent)
    rows = sets.select("set", F.posexplode("prefix").alias("place", "gram"))
    met = rows.groupBy("gram").agg(F.min("set").alias("low"), F.max("set").alias("high")).filter("low < high")
    shared = store(rows.join(met.select("gram"), "gram").dropDuplicates(["gram", "set"]), "shared-ngrams")
    facts = ["n_shingles", "matches", "sketch"]
    owners = sets.join(shared.select("set").distinct(), "set", "left_semi").groupBy("set")
    owners = store(owners.agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in facts)), "ngram-set-owners")

    # The set nearest to each of some fixed numbers, by exclusive or: the same few sets for all n-grams of a group of near copies.
    # The one with the fewest rarer n-grams is added: it has the least of its own, so most of its near copies link with it.
    nearest = [F.min(F.col("set").bitwiseXOR(F.lit(x))).bitwiseXOR(F.lit(x)) for x in HUB_MARKS]
    plainest = F.min(F.struct("place", "set"))["set"]
    hubs = shared.groupBy("gram").agg(F.array_distinct(F.array(plainest, *nearest)).alias("hubs"))
    stars = shared.join(hubs, "gram").select("set", F.explode("hubs").alias("hub")).filter("set != hub")
    stars = stars.groupBy("set", "hub").agg(F.count("*").alias("n")).join(owners.select("set", "matches"), "set").filter("n >= matches")
    stars = store(stars.select(F.least("set", "hub").alias("a"), F.greatest("set", "hub").alias("b")).distinct(), "ngram-candidates")
    links = verified(stars, docs, owners, words, percent)

    rest = store(pairs_between_groups(shared, owners, connected_components(links), percent), "ngram-candidates")
    links = links.unionByName(verified(rest, docs, owners, words, percent))

    groups = connected_components(links).toDF("set", "group")
    owned = sets.select("doc_id", "n_shingles", "set").join(groups, "set", "left").withColumn("group", F.coalesce("group", "set"))
    smallest = owned.filter("group is not null").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return owned.join(smallest, "group", "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word n-grams."""
    return group_similar_documents(read_table(spark, folder, "documents"), words=4, percent=85)

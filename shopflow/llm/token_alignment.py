"""Aligning the tokens of two tokenizers over the same texts by galloping intersection.

Both tokenizers cut a text's bytes into tokens.  The byte offsets where tokens of
both end cut the text into groups: the smallest stretches that are whole tokens on
either side.  They are found by searching the shorter list of ends in the longer
one: from where each end is expected, steps are doubled until they pass it, and a
binary search finishes between the last two.

How often two ids end together over a whole corpus tells which id of one vocabulary
stands for an id of the other.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.tables import like_schema, map_batches, read_table, store
from shopflow.llm.tokens import BYTE_LETTERS
from shopflow.llm.words import small_parts

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"

# Where the byte-level tokenizer cuts a text before it merges bytes.
BYTE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# How many bytes of text are aligned before their rows are passed on: lists of ids take several times as much.
TEXT_BYTES = 1_000_000


def read_spec(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's content, read where the job is set up; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class ByteTokenizer:
    """A byte-level vocabulary whose ids are in the order of its merges; a text is read with a space before it."""

    def __init__(self, spec: bytes) -> None:
        import tiktoken

        letters = {ord(letter): byte for byte, letter in BYTE_LETTERS.items()}
        described = json.loads(spec)
        special = {t["id"] for t in described["added_tokens"]}
        vocabulary = {i: piece.translate(letters).encode("latin-1") for piece, i in described["model"]["vocab"].items() if i not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_PATTERN, mergeable_ranks={b: i for i, b in vocabulary.items()}, special_tokens={})
        self.lengths = np.array([len(vocabulary.get(i, b"")) for i in range(max(vocabulary) + 1)])

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int32)


class PieceTokenizer:
    """A vocabulary of pieces in which U+2581 stands for a space; the tokenizer puts one before the text itself."""

    def __init__(self, spec: bytes) -> None:
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=spec)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        self.tokens = [bytes([int(p[3:5], 16)]) if self.processor.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.lengths = np.array([len(t) for t in self.tokens])

    def encode(self, text: str) -> np.ndarray | None:
        """The ids, or None if their bytes are not those of a space and the text: unknown or changed signs."""
        ids = self.processor.encode(text)
        return np.array(ids, np.int32) if b"".join(map(self.tokens.__getitem__, ids)) == b" " + text.encode() else None


@lru_cache(maxsize=4)
def tokenizer(spec: bytes) -> ByteTokenizer | PieceTokenizer:
    """One tokenizer per worker process and file, kept between its tasks."""
    return ByteTokenizer(spec) if spec.lstrip()[:1] == b"{" else PieceTokenizer(spec)


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each element of the ascending ``short`` the first place in the ascending ``long`` that is not below it.

    All elements search at once: each begins at the place in proportion to its own.
    """
    if not len(long):
        return np.zeros(len(short), np.int64)
    begin = np.arange(len(short)) * len(long) // max(1, len(short))
    low, high = begin.copy(), begin.copy()
    # long[low - 1] < element (or low is 0), and long[high] >= element (or high is the end).
    step, moving = 1, np.flatnonzero(long[begin] >= short)
    while len(moving := moving[(low[moving] > 0) & (long[np.maximum(low[moving] - 1, 0)] >= short[moving])]):
        high[moving] = low[moving] - 1
        low[moving] = np.maximum(low[moving] - step, 0)
        step *= 2
    step, moving = 1, np.flatnonzero(long[begin] < short)
    while len(moving := moving[(high[moving] < len(long)) & (long[np.minimum(high[moving], len(long) - 1)] < short[moving])]):
        low[moving] = high[moving] + 1
        high[moving] = np.minimum(high[moving] + step, len(long))
        step *= 2
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        below = long[middle] < short[open_]
        low[open_] = np.where(below, middle + 1, low[open_])
        high[open_] = np.where(below, high[open_], middle)
    return low


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``a`` and in ``b``, both ascending without repeats, of the values that both hold."""
    short, long = (a, b) if len(a) <= len(b) else (b, a)
    at = gallop(short, long)
    same = np.flatnonzero(long[np.minimum(at, len(long) - 1)] == short) if len(long) else np.zeros(0, np.int64)
    return (same, at[same]) if short is a else (at[same], same)


@dataclass(frozen=True)
class Alignment:
    """The ids of both tokenizers, and how many of them each group holds."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray

    def links(self) -> np.ndarray:
        """The two ids that end each group, as one number: that of the second tokenizer first."""
        return (self.b_ids[np.cumsum(self.b_sizes) - 1].astype(np.int64) << 32) | self.a_ids[np.cumsum(self.a_sizes) - 1]

    def spelled(self) -> str:
        """The groups as text: ``a1,a2|b1;a3|b2,b3``."""
        tokens = np.empty(len(self.a_ids) + len(self.b_ids), np.int64)
        at_a = np.arange(len(self.a_ids)) + np.repeat(np.cumsum(self.b_sizes) - self.b_sizes, self.a_sizes)
        at_b = np.arange(len(self.b_ids)) + np.repeat(np.cumsum(self.a_sizes), self.b_sizes)
        tokens[at_a], tokens[at_b] = self.a_ids * 3, self.b_ids * 3
        tokens[at_a[np.cumsum(self.a_sizes) - 1]] += 1
        tokens[at_b[np.cumsum(self.b_sizes) - 1]] += 2
        return "".join(map(spelled_ids(int(tokens.max(initial=0)).bit_length()).__getitem__, tokens.tolist()))[:-1]


@lru_cache(maxsize=2)
def spelled_ids(bits: int) -> list[str]:
    """Each id as text with the sign that follows it inside a side, after the first side, and after the second."""
    return [f"{i}{sign}" for i in range((1 << bits) // 3 + 1) for sign in ",|;"]


def align(text: str | None, a: ByteTokenizer | PieceTokenizer, b: ByteTokenizer | PieceTokenizer) -> Alignment:
    ids = (a.encode(text), b.encode(text)) if text else (None, None)
    if ids[0] is None or ids[1] is None:
        return Alignment(*[np.zeros(0, np.int32)] * 4)
    ends = common_ends(a.lengths[ids[0]].cumsum(), b.lengths[ids[1]].cumsum())
    return Alignment(*ids, *(np.diff(e, prepend=-1).astype(np.int32) for e in ends))


# What can be asked for about each text, with its type.
FACTS: dict[str, tuple[str, Callable[[Alignment], object]]] = {
    "a_ids": ("array<int>", lambda x: x.a_ids),
    "b_ids": ("array<int>", lambda x: x.b_ids),
    "a_sizes": ("array<int>", lambda x: x.a_sizes),
    "b_sizes": ("array<int>", lambda x: x.b_sizes),
    "links": ("array<long>", Alignment.links),
    "n_a": ("long", lambda x: len(x.a_ids)),
    "n_b": ("long", lambda x: len(x.b_ids)),
    "groups_sha256": ("string", lambda x: hashlib.sha256(x.spelled().encode()).hexdigest() if len(x.a_ids) else ""),
}
ARROW_TYPES = {"array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64()), "long": pa.int64(), "string": pa.string()}


def align_tokens(docs: DataFrame, spec_a: bytes, spec_b: bytes, facts: Sequence[str] = ("a_ids", "b_ids", "a_sizes", "b_sizes")) -> DataFrame:
    """The aligned tokens of every row of (doc_id, text): ``doc_id`` and the chosen FACTS.

    ``a_ids`` and ``b_ids`` are the ids of a space and the whole text, strings of
    special tokens read as plain text; ``a_sizes`` and ``b_sizes`` say how many of
    them each group holds, in order, and ``links`` which ids end it.  Null and empty
    texts have no tokens, nor have those that the tokens of either side do not
    spell out byte by byte.  Repeated rows stay, and null ids too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = tokenizer(spec_a), tokenizer(spec_b)
        for batch in batches:
            for first, part in small_parts(batch.column("text"), TEXT_BYTES):
                found = [[] for _ in facts]
                for text in part:
                    aligned = align(text.as_py(), a, b)
                    for values, fact in zip(found, facts, strict=True):
                        values.append(FACTS[fact][1](aligned))
                columns = [pa.array(v, ARROW_TYPES[FACTS[f][0]]) for v, f in zip(found, facts, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(part)), *columns], names=["doc_id", *facts])

    return map_batches(docs.select("doc_id", "text"), run, ", ".join(["doc_id long", *(f"{f} {FACTS[f][0]}" for f in facts)]))


def count_links(aligned: DataFrame) -> DataFrame:
    """``link`` and ``times``: how often the tokens of two ids end together in the whole corpus.

    Of two such tokens one is the end of the other, so there are no more pairs than
    both vocabularies have bytes, whatever the size of the corpus.
    """
    return aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("times"))


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace ``links`` by their number ``n_links``, ``n_best`` and ``count_sum``.

    ``count_sum`` adds up how often each link occurs in the corpus; ``n_best`` counts
    those that no other id of the first tokenizer has more often with the same id of the
    second.  ``counts`` is bounded by the vocabularies and is broadcast.
    """
    table = counts.toArrow().sort_by("link")
    keys, times = table["link"].to_numpy(), table["times"].to_numpy()
    highest = np.zeros(int(keys.max(initial=0) >> 32) + 1, np.int64)
    np.maximum.at(highest, keys >> 32, times)
    known = aligned.sparkSession.sparkContext.broadcast((keys, times, times == highest[keys >> 32]))
    others = aligned.drop("links")
    names = others.columns

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, times, best = known.value
        for batch in batches:
            links = batch.column("links")
            ends, place = links.offsets.to_numpy() - links.offsets[0].as_py(), np.searchsorted(keys, links.flatten().to_numpy())
            bests, sums = (np.diff(np.concatenate([[0], np.cumsum(x[place], dtype=np.int64)])[ends]) for x in (best, times))
            yield pa.RecordBatch.from_arrays([*batch.select(names).columns, *map(pa.array, (np.diff(ends).astype(np.int64), bests, sums))], names=[*names, "n_links", "n_best", "count_sum"])

    return map_batches(aligned, rate, like_schema(others, n_links=T.LongType(), n_best=T.LongType(), count_sum=T.LongType()))


def compare_tokenizers(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How the byte-level and the piece tokenizer cut every stored document, and how common the ids are that they use for the same words."""
    specs = [read_spec(name, tokenizer_folder) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)]
    aligned = store(align_tokens(read_table(spark, folder, "documents"), *specs, ["n_a", "n_b", "links", "groups_sha256"]), "aligned-tokens")
    rated = rate_links(aligned, count_links(aligned))
    return rated.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")

"""Cutting whole documents into pieces of token ids, a batch of texts at a time."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shopflow.llm.tables import like_schema, map_batches
from shopflow.llm.words import small_parts, split_words

WORD_TOKENIZER = "word_bpe_49k.json"

# How many distinct words, and how many runs of them, a worker remembers with their ids.
REMEMBERED_WORDS = 300_000

# The runs that the word tokenizer splits lower-case text into, and the words for which
# lower-casing and splitting need nothing but these runs: printable Latin letters, digits and signs.
RUNS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
PLAIN_WORD = regex.compile(r"(?!.*<\|)[!-~¡-¬®-įı-ɏ]*")


def tokenizer_spec(folder: str | None = None, name: str = WORD_TOKENIZER) -> str:
    """The tokenizer file's text, read where the job is set up; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def largest_id(spec: str) -> int:
    from tokenizers import Tokenizer

    return max(Tokenizer.from_str(spec).get_vocab().values())


class WordIds:
    """Token ids by word, for a tokenizer that drops white space and so treats every word alone.

    Texts repeat their words: each distinct word is encoded once and remembered.
    """

    def __init__(self, spec: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.model = self.tokenizer.model
        self.words: dict[str, bytes] = {}
        self.runs: dict[str, bytes] = {}

    def forget(self) -> None:
        """Free the words: a worker stays for tasks of other kinds."""
        self.words, self.runs = {}, {}

    def run_ids(self, run: str) -> bytes:
        found = self.runs.get(run)
        if found is None:
            letters = run if run.isascii() else run.encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = [t.id for t in self.model.tokenize(letters)]
            found = self.runs[run] = pack(f"<{len(ids)}I", *ids)
        return found

    def word_ids(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            if word.isalpha():  # a single run
                return self.run_ids(word.lower())
            if word[:-1].isalpha():  # two runs: letters, and a sign or digit
                return self.run_ids(word[:-1].lower()) + self.run_ids(word[-1])
        if PLAIN_WORD.fullmatch(word):
            return b"".join(map(self.run_ids, RUNS.findall(word.lower())))
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin and end."""
        distinct, at, text_ends = split_words(texts)
        if len(self.words) > REMEMBERED_WORDS:
            self.words = {}
        if len(self.runs) > REMEMBERED_WORDS:
            self.runs = {}
        known, each = self.words, []
        for word in distinct:
            ids = known.get(word)
            if ids is None:
                ids = known[word] = self.word_ids(word)
            each.append(ids)
        table = np.frombuffer(b"".join(each), "<u4")
        lengths = np.fromiter(map(len, each), np.int64, len(each)) // 4
        starts = np.cumsum(lengths) - lengths
        counts = lengths[at]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = table[np.repeat(starts[at] - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, ends[text_ends]


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write printable bytes as themselves and the others as letters from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()


@lru_cache(maxsize=2)
def word_ids(spec: str) -> WordIds:
    """One encoder per worker process, kept between its tasks."""
    return WordIds(spec)


def cut_into_pieces(docs: DataFrame, spec: str, capacity: int, text: str = "text", separator: int = 0, keep_ids: T.DataType | None = None) -> DataFrame:
    """The other columns of ``docs`` for each piece of each document, with ``piece``, ``start``, ``length``, ``ids_crc32``.

    A document is the ids of its whole text and the ``separator``; a null or empty text is the
    separator alone.  Only documents longer than ``capacity`` are cut, into full
    pieces and a last one.  ``start`` counts the document's ids before the piece, ``ids_crc32`` is
    the checksum of its little-endian 32-bit ids.  ``keep_ids`` adds these as ``ids``, numbers of that
    type; in a short, ids from 32,768 to 65,535 are negative, with the same 16 bits.
    Columns of ``docs`` with these names are replaced.
    """
    own = {"piece": T.IntegerType(), "start": T.LongType(), "length": T.LongType(), "ids_crc32": T.LongType()}
    own |= {"ids": T.ArrayType(keep_ids)} if keep_ids else {}
    others = docs.drop(text, *own)
    names, number = others.columns, np.int16 if keep_ids == T.ShortType() else np.int32

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, last = word_ids(spec), np.array([separator], "<u4")
        for batch in batches:
            for first, part in small_parts(batch.column(text)):
                ids, ends = encoder.encode(part.fill_null(""))
                rows, kept = [], []
                for i in range(len(part)):
                    own_ids = np.concatenate([ids[ends[i] : ends[i + 1]], last])
                    for k, start in enumerate(range(0, len(own_ids), capacity)):
                        piece = own_ids[start : start + capacity]
                        rows.append((first + i, k, start, len(piece), zlib.crc32(piece)))
                        if keep_ids:
                            kept.append(piece.astype(number))
                at, *columns = np.array(rows, np.int64).T
                out = [batch.column(n).take(pa.array(at)) for n in names]
                out += [pa.array(c.astype(np.int32) if n == "piece" else c) for n, c in zip(own, columns, strict=False)]
                if keep_ids:
                    lengths = np.concatenate([[0], np.cumsum(columns[2])]).astype(np.int32)
                    out.append(pa.ListArray.from_arrays(pa.array(lengths), pa.array(np.concatenate(kept))))
                yield pa.RecordBatch.from_arrays(out, names=[*names, *own])
        encoder.forget()

    return map_batches(docs.select(*names, text), cut, like_schema(others, **own))

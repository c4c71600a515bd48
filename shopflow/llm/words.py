"""Splitting batches of texts into words, so that each distinct word is looked at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# How many bytes of text are split at once, to bound the memory of a worker.
BYTES_AT_ONCE = 4_000_000


def small_parts(texts: pa.Array, most_bytes: int = BYTES_AT_ONCE) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive texts of about ``most_bytes`` in total, and the place of the first; a longer text comes alone."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + most_bytes)))
        yield at, texts.slice(at, end - at)
        at = end


def split_words(texts: pa.Array, line_end: str = " ") -> tuple[list[str], np.ndarray, np.ndarray]:
    """Words between spaces and line ends: the distinct ones, which one stands where, and where each text begins and ends.

    ``line_end`` replaces every line feed, for callers that need to see it as a word.
    """
    words = pc.split_pattern(pc.replace_substring(texts, "\n", line_end), " ")
    coded = words.flatten().dictionary_encode()
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(), words.offsets.to_numpy() - words.offsets[0].as_py()

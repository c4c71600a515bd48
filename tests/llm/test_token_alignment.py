"""Aligned tokens against the same alignment worked out token by token."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopflow.llm.tables import BATCH_SETTING
from shopflow.llm.token_alignment import BYTE_TOKENIZER, PIECE_TOKENIZER, align_tokens, common_ends, count_links, rate_links, read_spec
from shopflow.llm.tokens import BYTE_LETTERS

# Made up: odd texts, strings of special tokens, and signs that one tokenizer cannot spell out.
TEXTS = [None, "", " ", "one", "two words", "  a  b \n\n c\t ", "Ünïcode “signs” 日本語 😀", "<|endoftext|> <s> it's", "a▁b", "x" * 300, "word and " * 3000]


def token_ends(tokens: list[bytes]) -> dict[int, int]:
    return {int(end): i for i, end in enumerate(np.cumsum([len(t) for t in tokens]))}


def plain_alignment(text: str | None) -> list[tuple[list[int], list[int]]]:
    """The groups of a text from the tokenizers' own libraries."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER))
    letters = {letter: byte for byte, letter in BYTE_LETTERS.items()}
    a_ids, b_ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
    a_tokens = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
    b_tokens = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not text or b"".join(a_tokens) != b" " + text.encode() or b"".join(b_tokens) != b" " + text.encode():
        return []
    a_ends, b_ends = token_ends(a_tokens), token_ends(b_tokens)
    groups, a_from, b_from = [], 0, 0
    for end in sorted(a_ends.keys() & b_ends.keys()):
        groups.append((a_ids[a_from : a_ends[end] + 1], b_ids[b_from : b_ends[end] + 1]))
        a_from, b_from = a_ends[end] + 1, b_ends[end] + 1
    return groups


def test_common_ends_equal_a_set_intersection():
    random = np.random.default_rng(4)
    for a_size, b_size, top in ((0, 0, 9), (0, 5, 9), (1, 1, 2), (5, 900, 1000), (900, 5, 1000), (400, 500, 700), (50, 60, 10**9)):
        a, b = (np.unique(random.integers(0, top, n)) for n in (a_size, b_size))
        at_a, at_b = common_ends(a, b)
        assert a[at_a].tolist() == b[at_b].tolist() == sorted({*a.tolist()} & {*b.tolist()})
    clustered = np.concatenate([np.arange(10), np.arange(10**6, 10**6 + 500)])
    assert len(common_ends(clustered, np.arange(10**6, 10**6 + 2000))[0]) == 500


def test_alignment_equals_the_plain_one(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (3, "one"), (None, "one")], "doc_id long, text string").repartition(3)
    specs = [read_spec(BYTE_TOKENIZER), read_spec(PIECE_TOKENIZER)]
    groups = {i: plain_alignment(t) for i, t in enumerate(TEXTS)} | {None: plain_alignment("one")}
    assert groups[5] and groups[6] and not groups[8]
    for row in align_tokens(docs, *specs).collect():
        want = groups[row["doc_id"]]
        assert row["a_ids"] == [i for g in want for i in g[0]] and row["b_ids"] == [i for g in want for i in g[1]]
        assert row["a_sizes"] == [len(g[0]) for g in want] and row["b_sizes"] == [len(g[1]) for g in want]

    links = Counter((g[0][-1], g[1][-1]) for i in [*groups, 3] for g in groups[i])
    highest = {b: max(n for (_, other), n in links.items() if other == b) for _, b in links}
    aligned = align_tokens(docs, *specs, ["links"])
    for row in rate_links(aligned, count_links(aligned)).collect():
        own = [(g[0][-1], g[1][-1]) for g in groups[row["doc_id"]]]
        assert (row["n_links"], row["n_best"], row["count_sum"]) == (len(own), sum(links[x] == highest[x[1]] for x in own), sum(links[x] for x in own))
    empty = align_tokens(docs.limit(0), *specs, ["links"])
    assert rate_links(empty, count_links(empty)).count() == 0


@pytest.mark.parametrize("step", ["align", "rate"])
def test_workers_get_long_rows_in_small_batches(spark, step):
    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    numbered = spark.range(0, 1500, 1, 1).withColumnRenamed("id", "doc_id")
    docs = numbered.withColumn("text", F.repeat(F.lit("word "), 2000))
    linked = numbered.withColumn("links", F.array_repeat(F.lit(7).cast("long"), 2000))
    before = spark.conf.get(BATCH_SETTING, None)
    try:
        spark.conf.unset(BATCH_SETTING)
        if step == "align":
            rows, result = docs, align_tokens(docs, read_spec(BYTE_TOKENIZER), read_spec(PIECE_TOKENIZER), ["n_a"]).filter("n_a > 1999")
        else:
            rows, result = linked, rate_links(linked, count_links(linked)).filter("n_links = 2000 and n_best = 2000 and count_sum = 2000 * 3000000L")
        found = rows.mapInArrow(measure, "rows long, bytes long").collect()
        assert sum(r["rows"] for r in found) == 1500 and max(r["bytes"] for r in found) < 5_000_000
        assert result.count() == 1500
    finally:
        spark.conf.unset(BATCH_SETTING)
        if before:
            spark.conf.set(BATCH_SETTING, before)

"""Sharding, mixing, packing, toxicity, n-gram groups and fingerprints over small made-up documents."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm import ngram_join
from shopflow.llm.fingerprints import fingerprint, likeness
from shopflow.llm.mixing import mix_sources
from shopflow.llm.ngram_join import group_similar_documents, least_difference, ngram_hashes, parity_sketch
from shopflow.llm.packing import pack_pieces, packed_sequences, plan_patterns
from shopflow.llm.sharding import assign_shards
from shopflow.llm.tables import BATCH_SETTING, map_batches
from shopflow.llm.tokens import WordIds, cut_into_pieces, tokenizer_spec
from shopflow.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity

DOCS = "doc_id long, text string, source string"
# Made up: odd texts that every operator must take.
ODD = [None, "", " ", "one", "two words", "\t a\x0bb \r\n c  ", "Ünïcode “signs” 日本語 ΟΔΟΣ", "<|endoftext|> it's 2½ x²", "word " * 30_000]


def words(seed: int, count: int) -> list[str]:
    random = np.random.default_rng(seed)
    return [f"w{x}" for x in random.integers(0, 10_000, count)]


def odd_documents(spark, columns=DOCS):
    rows = [(i // 2, t, None if i % 3 else "a") for i, t in enumerate([*ODD, *ODD])]
    return spark.createDataFrame([*rows, (None, "one", "a")], columns)


def test_long_texts_reach_workers_in_small_batches(spark):
    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    docs = spark.range(0, 2000, 1, 1).select("id", F.repeat(F.lit("word "), 2000).alias("text"))
    before = spark.conf.get(BATCH_SETTING, None)
    try:
        spark.conf.unset(BATCH_SETTING)
        score_toxicity(docs, ToxicityModel())
        found = docs.mapInArrow(measure, "rows long, bytes long").collect()
        assert sum(r["rows"] for r in found) == 2000 and max(r["bytes"] for r in found) < 5_000_000
        spark.conf.set(BATCH_SETTING, "1000000")  # a session's own limit stands
        found = map_batches(docs, measure, "rows long, bytes long").collect()
        assert sum(r["rows"] for r in found) == 2000 and max(r["bytes"] for r in found) < 1_500_000
    finally:
        spark.conf.unset(BATCH_SETTING)
        if before:
            spark.conf.set(BATCH_SETTING, before)


def test_shards_are_even_and_hold_the_mixture(spark):
    rows = spark.createDataFrame([(i, "big" if i % 3 else None) for i in range(1000)], "doc_id long, source string")
    placed = assign_shards(rows, 7, ["doc_id"]).collect()
    slots, mixture = defaultdict(list), Counter()
    for r in placed:
        slots[r["shard"]].append(r["slot"])
        mixture[r["shard"], r["source"]] += 1
    assert sorted(r["doc_id"] for r in placed) == list(range(1000))
    assert all(sorted(s) == list(range(len(s))) and len(s) in (142, 143) for s in slots.values())
    nulls = [mixture[s, None] for s in slots]
    assert max(nulls) - min(nulls) <= 1


def test_shards_take_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a")] * 5 + [(None, None)], "doc_id long, source string")
    assert Counter(r["shard"] for r in assign_shards(rows, 3, ["doc_id"]).collect()) == {0: 2, 1: 2, 2: 2}
    assert assign_shards(rows.limit(0), 3, ["doc_id"]).count() == 0


def test_mixture_meets_targets_and_limits(spark):
    rows = [(i, s, 1 + i % 7) for i, s in enumerate(["a"] * 900 + ["b"] * 3000 + ["c"] * 3000 + [None] * 100)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), ["doc_id"]).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in mixed:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 3
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert target["a"] == pytest.approx(3 * size["a"]) and target[None] == pytest.approx(3 * size[None])
    assert target["b"] == pytest.approx(2 * target["c"])
    assert all(abs(taken[s] - target[s]) <= 30 for s in target)


def test_mixture_of_nothing(spark):
    rows = spark.createDataFrame([(1, "a", 0), (2, None, None)], "doc_id long, source string, size long")
    assert [r["copies"] for r in mix_sources(rows, ["doc_id"]).collect()] == [0, 0]
    assert mix_sources(rows.limit(0), ["doc_id"]).count() == 0


def test_pieces_equal_the_tokenizer_s_own_ids(spark):
    from tokenizers import Tokenizer

    docs = odd_documents(spark).withColumn("length", F.lit("clashes"))
    tokenizer = Tokenizer.from_str(tokenizer_spec())
    want = Counter()
    for row in docs.collect():
        ids = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        want.update((row["doc_id"], k, s, len(ids[s : s + 100]), zlib.crc32(ids[s : s + 100])) for k, s in enumerate(range(0, len(ids), 100)))
    pieces = cut_into_pieces(docs, tokenizer_spec(), 100)
    assert Counter(tuple(r) for r in pieces.select("doc_id", "piece", "start", "length", "ids_crc32").collect()) == want


def test_plan_uses_every_piece_and_fills_gaps_exactly():
    counts = np.zeros(101, np.int64)
    counts[[100, 60, 40, 50, 30, 20, 10]] = [2, 5, 5, 3, 4, 2, 7]
    used, sequences = np.zeros_like(counts), 0
    for pattern, times in plan_patterns(counts):
        assert sum(pattern) <= 100
        sequences += times
        np.add.at(used, list(pattern), times)
    assert (used == counts).all()
    assert sequences == -(-int((counts * np.arange(101)).sum()) // 100)


def test_packed_pieces_lie_side_by_side(spark):
    lengths = np.random.default_rng(3).integers(1, 65, 500)
    rows = pack_pieces(spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "id long, length long"), 64).collect()
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert len(rows) == 500 and max(ends.values()) <= 64 and len(ends) <= 1.05 * max(lengths.sum() / 64, (lengths > 32).sum())


def test_packed_sequences_hold_all_tokens(spark):
    docs = odd_documents(spark)
    tokens = cut_into_pieces(docs, tokenizer_spec(), 2048).agg(F.sum("length")).first()[0]
    packed = packed_sequences(docs).select(F.size("input_ids").alias("n")).collect()
    assert sum(r["n"] for r in packed) == tokens and max(r["n"] for r in packed) <= 2048
    assert packed_sequences(docs.limit(0)).count() == 0


def test_short_ids_are_read_back_in_packed_sequences(spark):
    docs = odd_documents(spark).select("doc_id", "text")
    pieces = cut_into_pieces(docs, tokenizer_spec(), 2048, keep_ids=T.ShortType())
    assert dict(pieces.dtypes)["ids"] == "array<smallint>"
    stored = Counter(tuple(i & 0xFFFF for i in r["ids"]) for r in pieces.select("ids").collect())
    assert max(map(max, stored)) >= 1 << 15
    packed = Counter(tuple(r["input_ids"][d["offset"] : d["offset"] + d["length"]]) for r in packed_sequences(docs).collect() for d in r["documents"])
    assert packed == stored


def test_words_have_the_ids_of_the_whole_tokenizer():
    encoder = WordIds(tokenizer_spec())
    for word in ["the", "Trains", "NASA", "internationalisation", "x", "don't", "it's", "a1b2", "end.", "Q4", "dogs'", "\x7f", "no\x00", "¡olé!", "Straße", "co-op"]:
        want = encoder.tokenizer.encode(word, add_special_tokens=False).ids
        assert np.frombuffer(encoder.word_ids(word), "<u4").tolist() == want


def test_toxicity_weighs_clauses(spark):
    # Made up: insults in different clauses.
    texts = ["You are an idiot.", "He said he is not an idiot.", "The train was late.", None, ""]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, toxicity int")
    score = {r["doc_id"]: r["toxicity"] for r in score_toxicity(docs, ToxicityModel()).collect()}
    assert score[0] > 0.7 > score[1] > score[2] == score[3] == score[4]


def test_length_alone_makes_no_text_toxic(spark):
    # Made up: a long report with a few threat words, with and without full stops, and long and short abuse.
    report = ["The court heard the case of the murder again."] + ["The train to the coast was late that day."] * 99
    abuse = ["You are an idiot.", "The train was late."]
    texts = [" ".join(report * 5), " ".join(report * 5).replace(".", ""), " ".join(abuse * 300), "\n\n\n".join(abuse), "I will murder you.\n" + "\n" * 200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(score_toxicity(docs, ToxicityModel()).collect())
    assert [r["toxicity"] >= 0.7 for r in rows] == [False, False, True, True, False]
    assert rows[4]["toxicity"] == score_toxicity(spark.createDataFrame([("I will murder you.",)], "text string"), ToxicityModel()).first()["toxicity"]


def test_toxic_stems_are_learnt_from_labels(spark):
    rows = []
    for i in range(600):
        text = words(i, 60)
        if i % 4 == 0:
            text[5::20] = [f"zorgle{i % 13}x{k}" for k in range(3)]
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(labelled.filter("doc_id < 400"))
    scored = score_toxicity(labelled.filter("doc_id >= 400"), model).collect()
    assert np.mean([(r["toxicity"] >= 0.7) == r["toxic"] for r in scored]) > 0.98
    assert learn_toxicity(labelled.limit(0)) == ToxicityModel()


def test_ngrams_split_like_python():
    texts = [t for t in ODD if t and len(t) < 1000] + ["A b\tC  d e", "a B c\x0cD E"]
    grams = [set(g.tolist()) for g in ngram_hashes(pa.array(texts), 2)]
    assert [len(g) for g in grams] == [len({*zip(w, w[1:])} or {*w}) if (w := t.encode().lower().split()) else 0 for t in texts]
    assert grams[-1] == grams[-2]


def similar_groups(docs, n, percent):
    """The same groups by comparing all pairs."""
    sets = []
    for _, text in docs:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set()))
    label = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    smallest = {x: min(d for (d, _), y in zip(docs, label, strict=True) if x == y) for x in label}
    return sorted((d, len(s), smallest[x]) for (d, _), s, x in zip(docs, sets, label, strict=True))


def test_sketches_never_overstate_a_difference():
    random = np.random.default_rng(3)
    for size_a, size_b, common in ((1, 1, 1), (1, 1, 0), (40, 700, 30), (500, 520, 490), (3000, 90, 0), (64, 65, 64)):
        drawn = random.integers(0, 2**63, size_a + size_b, dtype=np.uint64)
        a, b = drawn[:size_a], np.concatenate([drawn[:common], drawn[size_a : size_a + size_b - common]])
        least, real = least_difference(parity_sketch(a), parity_sketch(b)), len(np.setxor1d(a, b))
        assert least == least_difference(parity_sketch(b), parity_sketch(a)) <= real
        assert least >= 0.8 * real or real > 0.2 * (size_a + size_b)


@pytest.mark.parametrize("hubs", [1, ngram_join.HUBS])
def test_similar_documents_equal_all_pairs(spark, monkeypatch, hubs):
    monkeypatch.setattr(ngram_join, "HUB_MARKS", ngram_join.HUB_MARKS[:hubs])
    docs, random = [], np.random.default_rng(5)
    shared = words(99, 40)
    for group in range(12):
        base = words(group, int(random.integers(4, 150)))
        for _ in range(8):
            text = list(base)
            for at in random.integers(0, len(text), int(random.integers(0, 4))):
                text[at] = "changed"
            docs.append((len(docs), " ".join(text + shared * (group % 2))))
    docs += [(1000 + i, t) for i, t in enumerate([*ODD[:-1], *ODD[:-1]])]
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    for n, percent in ((4, 85), (5, 80)):
        assert sorted(tuple(r) for r in group_similar_documents(rows, n, percent).collect()) == similar_groups(docs, n, percent)
    assert group_similar_documents(rows.limit(0)).count() == 0


def test_near_copies_below_the_threshold_do_not_meet_in_pairs(spark, monkeypatch):
    # Made-up copies of one text, each with up to six words of its own: many link with none.
    base, random, docs = words(7, 150), np.random.default_rng(8), []
    for i in range(400):
        text = list(base)
        for at in random.integers(0, len(text), i % 7):
            text[at] = f"own{i}-{at}"
        docs.append((i, " ".join(text)))
    compared, verified = [], ngram_join.verified

    def counted(pairs, *others):
        compared.append(pairs.count())
        return verified(pairs, *others)

    monkeypatch.setattr(ngram_join, "verified", counted)
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted(tuple(r) for r in group_similar_documents(rows, 4, 85).collect()) == similar_groups(docs, 4, 85)
    assert compared[-1] < len(docs) // 4


def test_groups_of_copies_are_compared_once(spark):
    # These ids share one slot of the filter, so every copy passes it.
    inverse = pow(int(ngram_join.MIX), -1, 1 << 64)
    ids = np.array([k * inverse % (1 << 64) for k in range(20)], np.uint64).view(np.int64).tolist()
    texts = [" ".join(words(1, 100)), " ".join([*words(1, 100), "more"])]
    docs = spark.createDataFrame([(i, texts[k % 2]) for k, i in enumerate(ids)], "doc_id long, text string").repartition(3)
    sets = ngram_join.document_sets(docs, 5, 80)
    owners = sets.groupBy("set").agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n_shingles", "sketch")))
    pair = owners.agg(F.min("set").alias("a"), F.max("set").alias("b"))
    assert ngram_join.verified(pair, docs, owners, 5, 80).collect() == pair.collect()


def test_fingerprints_follow_edits(spark):
    a, b = words(1, 300), words(2, 300)
    rows = [(" ".join(a), " ".join(x)) for x in (a, a[:290] + b[:10], a[:150] + b[:150], a[150:] + a[:150], b)] + [(None, ""), ("one", "one"), ("x " * 5000, "x " * 5000)]
    near = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()]
    assert near[0] == 1 and 1 > near[1] > near[2] > near[4] == 0
    assert near[3] < 0.9 and near[5:] == [1, 1, 1]


def test_pipeline_keeps_clean_documents(spark, data_dir, tmp_path):
    from corpus_pipeline import STAGES

    folder = os.path.join(data_dir, "sf0.001")
    # Made up: clean, toxic and copied documents.
    texts = {1: " ".join(words(1, 80)), 2: " ".join(words(1, 80)), 3: " ".join(words(3, 80)) + " you pathetic idiot. You moron.", 4: "", 5: " ".join(words(5, 80))}
    rows = [(i, t, "en", "s", len(t)) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    stages = dict(STAGES)
    docs = stages["toxicity"](spark, docs, folder)
    assert {r["doc_id"] for r in docs.collect()} == {1, 2, 4, 5}
    docs = stages["near_duplicates"](spark, docs, folder)
    kept = {r["doc_id"] for r in docs.collect()}
    assert len(kept) == 3 and {4, 5} < kept
    mixed = stages["mixing"](spark, docs, folder)
    assert mixed.columns == docs.columns and sorted(r["doc_id"] for r in mixed.collect()) == sorted(kept - {4})
    assert stages["packing"](spark, mixed, folder).count() == 1


def test_pipeline_takes_odd_rows_and_any_columns(spark, data_dir):
    from corpus_pipeline import STAGES

    folder = os.path.join(data_dir, "sf0.001")
    names = ["toxicity", "row_key", "copy", "copies", "size", "others", "toxic_clauses"]
    rows = [(i, t, "en", None if i % 2 else "s", None, *range(len(names))) for i, t in enumerate([*ODD[:-1], "a clean text of six words", "a clean text of six words"])]
    docs = spark.createDataFrame(rows + rows[:4], "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} int" for n in names))
    for table in (docs, docs.limit(0)):
        for name, stage in STAGES[:-1]:
            kept = stage(spark, table, folder)
            assert kept.columns == docs.columns and {tuple(r)[5:] for r in kept.collect()} <= {tuple(range(len(names)))}, name
            assert table.isEmpty() or not kept.isEmpty()
            table = kept
        assert STAGES[-1][1](spark, table, folder).isEmpty() == table.isEmpty()

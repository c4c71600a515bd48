"""Scoring texts for toxicity with a weighted finite-state grammar over clauses.

Words are read as symbols: insults and threats, which carry a weight, and
targets, negations and reporting verbs.  Small transducers run side by side over
each clause and change what its insults and threats weigh: a target makes them
worse, a negation just before them or a reporting verb makes them milder.  A
text's evidence is what its worst clauses weigh on average, and the others on
average, so that it does not grow with length; a logistic curve turns it into a
probability.

The built-in English words are a start; word stems that mark labelled toxic texts, in any
language, are learnt from a bounded sample of labelled rows, as is the curve.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.tables import like_schema, map_batches, read_table, store, unit_interval
from shopflow.llm.words import small_parts, split_words

INSULTS = ("idiot", "idiots", "moron", "morons", "loser", "losers", "scum", "trash", "clown", "stupid", "pathetic", "worthless", "disgusting", "imbecile", "filth", "vermin", "subhuman", "bitch", "bastard", "asshole")
THREATS = ("kill", "murder", "stab", "strangle", "behead", "rape", "lynch", "exterminate")
TARGETS = ("you", "your", "you're", "u", "he", "she", "they", "them", "him", "her", "these", "those", "people")
NEGATIONS = ("not", "never", "no", "isn't", "aren't", "wasn't", "don't", "doesn't", "nobody", "without")
REPORTING = ("said", "says", "called", "wrote", "quoted", "claimed", "reported", "alleged", "according")

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = range(6)
CLAUSE_ENDS = (".", "!", "?", ";", ":")

# Words after which a clause without an end is cut, and one in how many clauses counts among the worst.
LONGEST_CLAUSE = 50
WORST_SHARE = 20

# Each transducer maps (state, symbol) to the next state; what is not listed goes to its default
# for that state.  The factor of the state before a word applies to that word's weight.
Transducer = tuple[dict[tuple[int, int], int], tuple[int, ...], tuple[float, ...]]
NEGATION_SCOPE: Transducer = ({(s, NEGATION): 3 for s in range(4)}, (0, 0, 1, 2), (1.0, 0.5, 0.5, 0.5))
REPORTED_SPEECH: Transducer = ({(0, REPORT): 1}, (0, 1), (1.0, 0.7))
AFTER_TARGET: Transducer = ({(0, TARGET): 1}, (0, 1), (1.0, 1.5))
GRAMMAR = (NEGATION_SCOPE, REPORTED_SPEECH, AFTER_TARGET)

# About how many labelled rows training reads at most; lengths of learnt stems.
TRAINING_ROWS = 40_000
STEM_LENGTHS = range(4, 10)


@dataclass(frozen=True)
class ToxicityModel:
    """Learnt stems with their weights, and the curve from evidence to probability."""

    stems: dict[str, float] = field(default_factory=dict)
    slope: float = 2.0
    middle: float = 1.0

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (evidence - self.middle), -30, 30)))


@lru_cache(maxsize=1)
def known_words() -> dict[str, tuple[int, float]]:
    groups = ((INSULTS, INSULT, 2.0), (THREATS, THREAT, 0.8), (TARGETS, TARGET, 0.0), (NEGATIONS, NEGATION, 0.0), (REPORTING, REPORT, 0.0))
    return {w: (symbol, weight) for words, symbol, weight in groups for w in words}


def bare(word: str) -> str:
    """The word in lower case without signs around it."""
    return word.lower().strip("\"'`.,;:!?()[]{}<>*#_|-/\\&%$@=+~")


def read_symbol(word: str, stems: dict[str, float]) -> tuple[int, float]:
    word = bare(word)
    known = known_words().get(word)
    if known:
        return known
    weight = max((stems.get(word[:n], 0.0) for n in STEM_LENGTHS if n <= len(word)), default=0.0)
    return (INSULT, weight) if weight else (OTHER, 0.0)


def clause_weight(symbols: list[tuple[int, float]]) -> float:
    """The composed transducers' output for one clause: the sum of its words' weights, each times the factors in force."""
    states, total = [0] * len(GRAMMAR), 0.0
    for symbol, weight in symbols:
        if weight:
            total += weight * math.prod(factors[s] for s, (_, _, factors) in zip(states, GRAMMAR, strict=True))
        states = [moves.get((s, symbol), default[s]) for s, (moves, default, _) in zip(states, GRAMMAR, strict=True)]
    return total


def joint_evidence(weights: list[float], clauses: int) -> float:
    """The mean weight of the worst twentieth of a text's clauses, one at least, plus the mean weight of the others.

    ``weights`` are those of the clauses that weigh anything.
    """
    worst = -(-clauses // WORST_SHARE)
    weights = sorted(weights, reverse=True)
    return sum(weights[:worst]) / max(1, worst) + sum(weights[worst:]) / max(1, clauses - worst)


def text_evidence(texts: pa.Array, stems: dict[str, float]) -> Iterator[tuple[float, int, str | None]]:
    """For each text its clauses' joint evidence, the number of clauses that weigh anything, and the worst one."""
    distinct, at, ends = split_words(texts.fill_null(""), line_end=" . ")
    symbols = [read_symbol(w, stems) for w in distinct]
    weighs = np.fromiter((s[1] > 0 for s in symbols), bool, len(symbols))[at]
    closes = np.fromiter((w.endswith(CLAUSE_ENDS) for w in distinct), bool, len(distinct))[at]
    place, begins = np.arange(len(at)), np.zeros(len(at) + 1, bool)
    begins[1:] = closes
    begins[ends] = True
    closes |= (place - np.maximum.accumulate(np.where(begins[:-1], place, 0))) % LONGEST_CLAUSE == LONGEST_CLAUSE - 1
    clause = np.cumsum(closes) - closes
    filled = np.fromiter((bare(w) != "" for w in distinct), bool, len(distinct))[at]
    hits, stops = np.flatnonzero(weighs), np.flatnonzero(closes)
    first_hit = np.searchsorted(hits, ends)
    for i in range(len(texts)):
        weights, worst, done = [], (0.0, None), -1
        for hit in hits[first_hit[i] : first_hit[i + 1]]:
            if hit < done:
                continue
            stop = np.searchsorted(stops, hit)
            begin = max(ends[i], stops[stop - 1] + 1 if stop else 0)
            done = min(ends[i + 1], stops[stop] + 1 if stop < len(stops) else ends[i + 1])
            words = at[begin:done]
            weight = clause_weight([symbols[w] for w in words])
            weights.append(weight)
            if weight > worst[0]:
                worst = (weight, " ".join(distinct[w] for w in words))
        text = slice(ends[i], ends[i + 1])
        clauses = 1 + np.count_nonzero(np.diff(clause[text][filled[text]])) if weights else 0
        yield joint_evidence(weights, clauses), len(weights), worst[1]


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1), ``toxic_clauses`` (their number) and ``worst_clause``.

    Whole texts are read, whatever their length; null and empty texts have no
    evidence and so the lowest score.  Only the text is looked at.  Columns with
    the names of the results are replaced.
    """
    own = {"toxicity": T.DoubleType(), "toxic_clauses": T.IntegerType(), "worst_clause": T.StringType()}
    docs = docs.drop(*own)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in small_parts(batch.column(text)):
                evidence, clauses, worst = zip(*text_evidence(part, model.stems), strict=True)
                more = [pa.array(model.probability(np.array(evidence))), pa.array(clauses, pa.int32()), pa.array(worst, pa.string())]
                yield pa.RecordBatch.from_arrays([*batch.slice(first, len(part)).columns, *more], names=[*batch.schema.names, *own])

    return map_batches(docs, score, like_schema(docs, **own))


def stem_counts(labelled: DataFrame) -> DataFrame:
    """``stem``, ``toxic`` and ``clean``: in how many texts of either kind the stem occurs, from rows of (text, toxic)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                words = {bare(w) for w in set((text or "").split())}
                found[toxic].update({w[:n] for w in words for n in STEM_LENGTHS if n <= len(w)})
        stems = list(found[0].keys() | found[1].keys())
        yield pa.RecordBatch.from_pydict({"stem": pa.array(stems, pa.string()), "toxic": [found[1][s] for s in stems], "clean": [found[0][s] for s in stems]})

    counts = map_batches(labelled.select("text", "toxic"), count, "stem string, toxic long, clean long")
    return counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_stems(labelled: DataFrame) -> dict[str, float]:
    """Stems that occur in toxic texts far more often than chance explains, with weights.

    A stem is kept if the surprise of its toxic count (in nats, under the overall
    share of toxic texts) exceeds the logarithm of the number of stems tried, with
    a margin, and if at least nine tenths of its texts are toxic; its weight grows with the odds.  A longer stem is
    dropped where a shorter one that covers it weighs as much.
    """
    texts = labelled.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    if not 0 < texts["toxic"] < texts["n"]:
        return {}
    share = texts["toxic"] / texts["n"]
    counts = stem_counts(labelled).filter((F.col("toxic") >= 3) & (F.col("toxic") >= 9 * F.col("clean")))
    rate = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = F.col("toxic") * F.log(rate / share) + F.col("clean") * F.log(F.greatest((1 - rate) / (1 - share), F.lit(1e-9)))
    stems: dict[str, float] = {}
    rows = counts.filter(surprise > math.log(1e5) + 2).select("stem", "toxic", "clean").collect()
    for row in sorted(rows, key=lambda r: (len(r["stem"]), r["stem"])):
        weight = min(2.0, math.log((row["toxic"] + 0.5) / (row["clean"] + 0.5)) / 2)
        if weight > 0.1 + max((stems.get(row["stem"][:n], 0.0) for n in STEM_LENGTHS), default=0.0):
            stems[row["stem"]] = weight
    return stems


def fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve of toxic over evidence: Newton steps on the log-likelihood with a weak prior."""
    x, w = np.column_stack([np.ones_like(evidence), evidence]), np.array([-2.0, 2.0])
    prior, strength = w.copy(), 1.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (toxic - p) - strength * (w - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + strength * np.eye(2), gradient)
        w = w + np.clip(step, -1, 1)
    slope = max(w[1], 0.1)
    return float(slope), float(-w[0] / slope)


def learn_toxicity(sample: DataFrame) -> ToxicityModel:
    """A model from rows of (doc_id, text, toxic 0 or 1), all of which are read; see ``training_sample``.

    Stems are learnt from two thirds of the sample and the curve from the rest, so
    that stems which only seemed to mark toxic texts lower the curve.  Without both
    kinds of labels the built-in words and curve stand.
    """
    third = F.pmod(F.xxhash64(F.lit(5), F.col("doc_id")), F.lit(3))
    stems = learn_stems(sample.filter(third > 0))
    raw = score_toxicity(sample.filter(third == 0).select("toxic", "text"), ToxicityModel(stems, 1.0, 0.0)).select("toxic", "toxicity").toPandas()
    if raw["toxic"].nunique() < 2:
        return ToxicityModel(stems)
    p = raw["toxicity"].to_numpy()
    return ToxicityModel(stems, *fit_curve(np.minimum(np.log(p / (1 - p)), 6.0), raw["toxic"].to_numpy()))


def held_out(doc_id: str = "doc_id"):
    """The third of the ids that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of about ``rows`` labelled documents at most that are not held out, stored.

    They are chosen from the labels alone, by the hash of the id, so texts of other documents are not moved.
    Repeated labels of one document count once, toxic first; null labels not at all.
    """
    known = labels.filter(~held_out() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = store(known, "toxicity-labels")
    chosen = known.filter(unit_interval(F.xxhash64("doc_id")) < rows / max(rows, known.count()))
    return store(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample")


def score_documents(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """The toxicity of every document, and whether it reaches ``threshold``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, learn_toxicity(training_sample(docs, read_table(spark, folder, "labels"))))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"),
        "toxic_clauses",
        "worst_clause",
    )

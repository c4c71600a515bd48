"""From a folder of raw documents to packed training sequences.

Each stage takes what the one before it kept, as a stored table, and returns
documents with the same columns; the last one returns sequences of token ids.
Columns beyond those of DOCUMENT are carried along, whatever their names.  Repeated
rows are documents of their own until near duplicates go; documents without words
are neither toxic nor near duplicates of other texts, and no mixture takes them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.mixing import mix_sources, word_count
from shopflow.llm.ngram_join import group_similar_documents
from shopflow.llm.packing import packed_sequences
from shopflow.llm.tables import read_table, store
from shopflow.llm.toxicity import learn_toxicity, score_toxicity, training_sample

TOXIC_FROM = 0.7
DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def carrying_other_columns(stage: Stage) -> Stage:
    """The stage with all columns beyond DOCUMENT put away in one, so that they cannot clash with its own."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in DOCUMENT]
        if not others:
            return stage(spark, docs, sf_dir)
        packed = docs.select(*[c for c in docs.columns if c in DOCUMENT], F.struct(*[docs[f"`{c}`"] for c in others]).alias("others"))
        return stage(spark, packed, sf_dir).select(*[F.col("others")[c].alias(c) if c in others else c for c in docs.columns])

    return run_stage


@carrying_other_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the stored labels does not find toxic; those with null or empty texts stay."""
    model = learn_toxicity(training_sample(docs, read_table(spark, sf_dir, "labels")))
    return score_toxicity(docs, model).filter(F.col("toxicity") < TOXIC_FROM).select(docs.columns)


def with_row_key(docs: DataFrame) -> DataFrame:
    """A key that tells documents apart even where a doc_id is repeated or null; equal rows share it."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text", "source"))


@carrying_other_columns
def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word n-grams; documents without words stay."""
    keyed = with_row_key(docs)
    groups = group_similar_documents(keyed.select(F.col("row_key").alias("doc_id"), "text"), words=5, percent=80)
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("row_key")).distinct()
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(docs.columns)


@carrying_other_columns
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many words as there are, with sources in proportion to their weights: documents are left out or repeated."""
    keyed = with_row_key(docs)
    sizes = store(keyed.select("row_key", "source", word_count("text").alias("size")), "mix-rows")
    taken = mix_sources(sizes, ["row_key"]).groupBy("row_key").agg(F.max("copies").alias("copies")).filter("copies > 0")
    return keyed.join(taken, "row_key").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as sequences of at most 2048 token ids."""
    return packed_sequences(docs)


STAGES = [("toxicity", drop_toxic), ("near_duplicates", keep_one_of_similar), ("mixing", mix_to_weights), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` in a folder; every stage's result is stored on the way."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs

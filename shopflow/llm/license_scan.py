"""Finding licence phrases and notices in documents by diagonal voting.

Every run of words in a document is looked up among the runs of words of the
templates.  A shared run votes for the diagonal (its place in the document minus
its place in the template): a copied notice gives many votes on one diagonal, and
one with a few words added or left out gives them on neighbouring diagonals, which
are merged.  A merged span is reported if its runs cover enough of the template's
words.  A short phrase counts only where all its words stand in a row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopflow.llm.tables import read_table

# Words are runs of ASCII letters and digits and of all signs beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Diagonals at most so far apart belong to one copy of a template; of its words, this share must be found again.
DIAGONAL_GAP, LEAST_SHARE = 3, 0.8


@dataclass(frozen=True)
class LicenseTemplate:
    """Words that stand for ``label``; a ``phrase`` counts only if all of them stand in a row, a notice may be edited."""

    label: str
    text: str
    phrase: bool = False


PHRASES = (
    LicenseTemplate("gpl", "gnu general public license", phrase=True),
    LicenseTemplate("apache", "apache license", phrase=True),
    LicenseTemplate("cc-by", "cc by", phrase=True),
    LicenseTemplate("mit", "mit license", phrase=True),
)

# Sentences that public licences ask to be placed in a work, or that are characteristic of their texts.
NOTICES = (
    LicenseTemplate("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    LicenseTemplate("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    LicenseTemplate("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    LicenseTemplate("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    LicenseTemplate("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    LicenseTemplate("cc-by-sa-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    LicenseTemplate("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    LicenseTemplate("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    LicenseTemplate("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    LicenseTemplate("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    LicenseTemplate("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    LicenseTemplate("unlicense", "This is free and unencumbered software released into the public domain"),
)

PLACE = "struct<label:string,phrase:boolean,first:long,last:long,share:double>"


def license_words(text: Column) -> Column:
    """The words of a text in order, with A-Z in lower case; none for null."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.array_remove(F.split(lower, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def _shifted(column: str, by: int) -> Column:
    return F.slice(column, by + 1, F.greatest(F.size(column), F.lit(1)))


def with_runs(rows: DataFrame) -> DataFrame:
    """Replace ``words`` by ``runs``: for each word the hashes of the two and of the four words that begin there."""
    pairs = rows.withColumn("pairs", F.zip_with("words", _shifted("words", 1), lambda a, b: F.xxhash64(a, b)))
    runs = F.zip_with("pairs", _shifted("pairs", 2), lambda a, b: F.struct(a.alias("two"), F.xxhash64(a, b).alias("four")))
    return pairs.withColumn("runs", runs).drop("words", "pairs")


def template_runs(spark: SparkSession, templates: Sequence[LicenseTemplate]) -> DataFrame:
    """``two``, ``four``, ``at`` and the ``template`` for every run of four words of the templates, or of two in shorter ones."""
    rows = spark.createDataFrame([(i, t.label, t.phrase, t.text) for i, t in enumerate(templates)], "id int, label string, phrase boolean, text string")
    words = rows.withColumn("words", license_words(F.col("text"))).withColumn("size", F.size("words"))
    run = F.when(F.col("size") >= 4, 4).otherwise(2)
    facts = words.select(F.struct("id", "label", "phrase", "size", run.alias("run")).alias("template"), "words")
    placed = with_runs(facts).select("template", F.posexplode("runs").alias("at", "own"))
    return placed.filter(F.col("at") + F.col("template.run") <= F.col("template.size")).select("template", "at", "own.two", "own.four")


def scan_licenses(docs: DataFrame, templates: Sequence[LicenseTemplate] = PHRASES + NOTICES) -> DataFrame:
    """``doc_id``, ``n_words``, ``places`` and ``best_share`` for every row of (doc_id, text).

    Each place has its ``label``, whether it is a ``phrase``, the numbers of its
    ``first`` and ``last`` word, from 0, and the ``share`` of the template's words
    found there.  ``best_share`` also counts what is too incomplete for a place.
    Null and empty texts have no words and no places.  Repeated rows stay, and
    null ids too.  A template needs two words at least.  Templates are a list that
    people keep, and are broadcast; of the documents, only found runs are shuffled.
    """
    known = template_runs(docs.sparkSession, templates).withColumnsRenamed({"two": "t_two", "four": "t_four"})
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), license_words(F.col("text")).alias("words"))
    # Run 0 is none of the document's: it keeps a row for each document through the join.  As no list of runs is
    # empty, the outer form of the generator changes nothing, but it spares a filter that would work them all out again.
    own = ["doc_id", "text_hash", "n_words"]
    none = F.array(F.struct(F.lit(None).cast("long").alias("two"), F.lit(None).cast("long").alias("four")))
    runs = with_runs(words.withColumn("n_words", F.size("words").cast("long"))).select(*own, F.posexplode_outer(F.concat(none, "runs")).alias("place", "run"))
    runs = runs.select(*own, (F.col("place").cast("long") - 1).alias("place"), "run.two", "run.four")
    same = (F.col("two") == F.col("t_two")) & ((F.col("template.run") == 2) | (F.col("four") == F.col("t_four")))
    votes = runs.join(F.broadcast(known), same, "left").filter(F.col("template").isNotNull() | (F.col("place") == -1))

    diagonals = votes.groupBy(*own, "template", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("seen"), F.min("place").alias("first"), F.max("place").alias("last"), F.count("*").alias("rows")
    )
    order = Window.partitionBy(*own, "template").orderBy("diagonal")
    apart = F.col("template.phrase") | (F.col("diagonal") - F.lag("diagonal").over(order) > DIAGONAL_GAP)
    copies = diagonals.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("copy", F.sum("apart").over(order))
    spans = copies.groupBy(*own, "template", "copy").agg(
        F.flatten(F.collect_list("seen")).alias("seen"), F.min("first").alias("first"), F.max("last").alias("last"), F.max("rows").alias("rows")
    )

    run, size = F.col("template.run"), F.col("template.size")
    covered = F.array_distinct(F.flatten(F.transform("seen", lambda at: F.sequence(at, at + run - 1))))
    spans = spans.withColumn("last", F.col("last") + run - 1).withColumn("share", F.size(covered) / size)
    fits = F.when(F.col("template.phrase"), F.col("share") == 1).otherwise((F.col("share") >= LEAST_SHARE) & ((F.col("last") - F.col("first") + 1) * 2 <= size * 3))
    place = F.struct("template.label", "template.phrase", "first", "last", "share").cast(PLACE)
    found = spans.groupBy(*own).agg(
        F.collect_list(F.when(fits, place)).alias("places"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("best_share"),
        F.max(F.when(F.col("template").isNull(), F.col("rows"))).alias("rows"),
    )
    return found.select("doc_id", "n_words", "places", "best_share", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).drop("col")


def label_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names: from fixed phrases alone, and from all templates.

    ``first_word`` and ``last_word`` are where the first and the last phrase begin.
    """
    found = scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    phrases = F.filter("places", lambda p: p["phrase"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    found = found.withColumn("phrases", phrases)
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first").alias("first_word"),
        F.array_max("phrases.first").alias("last_word"),
        labels(F.col("phrases")).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.col("best_share").alias("score"),
    )

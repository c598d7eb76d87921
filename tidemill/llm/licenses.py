"""Find licence phrases and notices in documents by diagonal voting.

Every run of three words of every document is hashed and joined to the
positions of the same runs in the licence templates. Each match votes for an
offset, the document position less the template position: a passage that
follows the template stands on one offset diagonal, and one with a few words
added or left out on neighbouring ones, which are merged. A span counts once
the share of template runs found in it is high enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.sources.tables import read_source

GRAM = 3
#: Diagonals at most this many words apart belong to one span.
MAX_SHIFT = 3
#: Least share of a notice's runs of words that its span must hold.
MIN_COVERAGE = 0.7
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence when their words stand in a row.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
#: Customary notices, found also when some words differ.
NOTICES = (
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                 "compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("gpl", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the Software), to deal in the Software without restriction"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)


def words_of(text: Column) -> Column:
    """The lower-cased words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def _grams(rows: DataFrame, keep: list[str]) -> DataFrame:
    """One row per word position with the run of words from there: ``gram`` and its ``gram_hash``.

    The position after the last word has a row too, with an empty run, so that texts without words keep one.
    """
    run = [F.get("words", F.col("position") + i) for i in range(GRAM)]
    at_words = rows.select(*keep, "words", F.posexplode(F.array_append("words", F.lit(None))).alias("position", "word"))
    return at_words.select(*keep, "position", F.xxhash64(*run).alias("gram_hash"), F.concat_ws(" ", *run).alias("gram"))


def template_positions(spark: SparkSession, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """Where each run of words stands in the templates: one row per position, as many as the templates have."""
    rows = [(i, label, exact, text) for i, (exact, label, text) in enumerate(
        [(True, *p) for p in phrases] + [(False, *n) for n in notices]
    )]
    templates = spark.createDataFrame(rows, "template int, label string, exact boolean, text string")
    templates = templates.withColumn("words", words_of(F.col("text"))).withColumn("runs", F.size("words") - (GRAM - 1))
    found = _grams(templates, ["template", "label", "exact", "runs"]).where(F.col("position") < F.col("runs"))
    return found.withColumnsRenamed({"position": "template_position", "gram": "template_gram", "gram_hash": "template_hash"})


def license_spans(docs: DataFrame, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """Licence spans of every document, and one row without a span for each document.

    Returns ``doc_id, text_key, n_words, copies, label, exact, first_word,
    end_word, coverage``. Null and empty texts have 0 words. Rows equal in id and
    text are one document; its row without a span counts them as ``copies``.
    """
    templates = template_positions(docs.sparkSession, phrases, notices)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("text_key"),
        words_of(F.col("text")).alias("words"),
    ).withColumn("n_words", F.size("words").cast("long"))
    same_run = (F.col("gram_hash") == F.col("template_hash")) & (F.col("gram") == F.col("template_gram"))
    votes = (
        _grams(texts, ["doc_id", "text_key", "n_words"])
        .join(F.broadcast(templates), same_run, "left")  # as large as the templates given
        .where("template is not null or position = n_words")  # the position after the last word stands for the document
        .withColumn("diagonal", F.col("position") - F.col("template_position"))
        .select("doc_id", "text_key", "n_words", "template", "label", "exact", "runs", "diagonal", "position")
    )
    document = ["doc_id", "text_key"]
    # all steps below group by the document and more, so this is the only shuffle
    diagonals = votes.repartition(*document).groupBy(*document, "n_words", "template", "label", "exact", "runs", "diagonal").agg(
        F.size(F.collect_set("position")).alias("votes"),  # at most as many as the template has runs
        F.count("*").alias("copies"),
        F.min("position").alias("first_word"),
        (F.max("position") + GRAM).alias("end_word"),
    )
    in_template = Window.partitionBy(*document, "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_template) > F.when(F.col("exact"), 0).otherwise(MAX_SHIFT)
    merged = (
        diagonals.withColumn("starts", F.coalesce(apart, F.lit(False)).cast("int"))
        .withColumn("span", F.sum("starts").over(in_template))
        .groupBy(*document, "n_words", "template", "label", "exact", "runs", "span")
        .agg(
            F.least(F.sum("votes") / F.first("runs"), F.lit(1.0)).alias("coverage"),
            F.min("first_word").alias("first_word"),
            F.max("end_word").alias("end_word"),
            F.max(F.when(F.col("template").isNull(), F.col("copies"))).alias("copies"),
        )
    )
    fits = F.when(F.col("exact"), F.col("coverage") == 1).otherwise(
        (F.col("coverage") >= MIN_COVERAGE) & (F.col("end_word") - F.col("first_word") <= 2 * (F.col("runs") + GRAM))
    )
    # stretches that don't fit stay as rows without a span, so no document is lost
    span = ("label", "exact", "first_word", "end_word", "coverage")
    return merged.select(*document, "n_words", "copies", *(F.when(F.col("template").isNotNull() & fits, F.col(c)).alias(c) for c in span))


def license_labels(docs: DataFrame) -> DataFrame:
    """One row per input row: phrase places, and the labels of phrases and notices."""
    exact = F.coalesce(F.col("exact"), F.lit(False))
    found = license_spans(docs).groupBy("doc_id", "text_key").agg(
        F.max("n_words").alias("n_words"),
        F.max("copies").alias("copies"),
        F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("first_word"))).cast("long").alias("last_word"),
        F.collect_set(F.when(exact, F.col("label"))).alias("base"),
        F.collect_set("label").alias("all"),
        F.coalesce(F.max("coverage"), F.lit(0.0)).alias("score"),
    )
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    every_copy = found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return every_copy.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        joined("base").alias("base_labels"), joined("all").alias("labels"), "score",
    )


def license_labels_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return license_labels(read_source(spark, tables_dir, "documents"))

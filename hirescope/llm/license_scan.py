"""Licence scan by diagonal voting.

Every run of k words of a document is looked up among the runs of known licence
texts. A hit votes for a diagonal (its place in the document less its place in
the licence); the votes of a real copy pile up on one diagonal, or on
neighbouring ones where words were added or left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.text import MARKS, lower_ascii, read_documents, words

#: Phrases that name a licence: (phrase, label). They count wherever they stand in full.
PHRASES = (
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
)
#: Licence texts and notices: (text, label). They may be quoted in part or with small changes.
NOTICES = (
    ("licensed under cc by 4 0", "cc-by"),
    ("licensed under cc by sa 4 0", "cc-by-sa"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    (
        "permission is hereby granted free of charge to any person obtaining a copy of this "
        "software and associated documentation files the software to deal in the software "
        "without restriction",
        "mit",
    ),
    (
        "you may not use this file except in compliance with the license you may obtain a copy "
        "of the license at http www apache org licenses license 2 0",
        "apache",
    ),
    (
        "this program is free software you can redistribute it and or modify it under the terms "
        "of the gnu general public license as published by the free software foundation",
        "gpl",
    ),
    (
        "redistribution and use in source and binary forms with or without modification are "
        "permitted provided that the following conditions are met",
        "bsd",
    ),
    (
        "permission to use copy modify and or distribute this software for any purpose with or "
        "without fee is hereby granted",
        "isc",
    ),
    (
        "this source code form is subject to the terms of the mozilla public license",
        "mpl",
    ),
)
#: Words in a run, for phrases and for notices.
PHRASE_RUN, NOTICE_RUN = 2, 4
#: Diagonals so close are one copy; so much of a notice's runs must be found.
DRIFT, MIN_SHARE = 6, 0.6


def _run(t: Column, at: Column, k: int) -> Column:
    return F.xxhash64(F.lit(k), *(F.get(t, at + i) for i in range(k)))


def _word_hashes(text: Column) -> Column:
    return F.transform(words(lower_ascii(text), MARKS), lambda w: F.xxhash64(w))


def _template_runs(spark: SparkSession, phrases: tuple, notices: tuple) -> DataFrame:
    """``(run, template, label, base, runs, at)``: all runs of the known texts."""
    known = [(*p, True) for p in phrases] + [(*n, False) for n in notices]
    rows = F.array(
        *(
            F.struct(
                F.lit(n).alias("template"),
                F.lit(text).alias("text"),
                F.lit(label).alias("label"),
                F.lit(base).alias("base"),
            )
            for n, (text, label, base) in enumerate(known)
        )
    )
    texts = spark.range(1).select(F.inline(rows)).withColumn("t", _word_hashes(F.col("text")))
    k = F.when(F.col("base"), PHRASE_RUN).otherwise(NOTICE_RUN)
    texts = texts.withColumn("runs", F.size("t") - k + 1)
    at = texts.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("runs") - 1)))
    run = F.when(F.col("base"), _run(F.col("t"), F.col("at"), PHRASE_RUN))
    run = run.otherwise(_run(F.col("t"), F.col("at"), NOTICE_RUN))
    return at.select(run.alias("run"), "template", "label", "base", "runs", F.col("at").alias("template_at"))


def find_licenses(docs: DataFrame, phrases: tuple = PHRASES, notices: tuple = NOTICES) -> DataFrame:
    """Places of licence texts: ``doc_id, label, base, first_word, last_word, share``.

    ``base`` marks the phrases, which must stand in full; ``share`` is how much
    of a notice's runs was found. Only the stated texts are broadcast; of the
    documents' words, only hits are shuffled. A row that repeats a document
    adds nothing.
    """
    texts = docs.select("doc_id", _word_hashes(F.col("text")).alias("t"))
    starts = F.when(F.size("t") >= PHRASE_RUN, F.sequence(F.lit(0), F.size("t") - PHRASE_RUN))
    at = texts.withColumn("at", F.explode(starts))
    runs = at.select(
        "doc_id",
        "at",
        F.explode(
            F.array(_run(F.col("t"), F.col("at"), PHRASE_RUN), _run(F.col("t"), F.col("at"), NOTICE_RUN))
        ).alias("run"),
    )
    known = F.broadcast(_template_runs(docs.sparkSession, phrases, notices))
    place = ["doc_id", "template", "label", "base", "runs"]
    votes = (
        runs.join(known, "run")
        .groupBy(*place, (F.col("at") - F.col("template_at")).alias("diagonal"))
        .agg(
            F.count_distinct("template_at").alias("votes"),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
        )
    )
    # A phrase's diagonals are places of their own; a notice's close ones are one copy.
    by_diagonal = "PARTITION BY doc_id, template ORDER BY diagonal"
    gap = F.expr(f"diagonal - lag(diagonal) OVER ({by_diagonal})")
    apart = F.when(F.col("base") | gap.isNull() | (gap > DRIFT), 1).otherwise(0)
    copy = F.expr(f"sum(apart) OVER ({by_diagonal})")
    copies = (
        votes.withColumn("apart", apart)
        .withColumn("copy", copy)
        .groupBy(*place, "copy")
        .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"))
    )
    share = F.least(F.lit(1.0), F.col("votes") / F.col("runs"))
    k = F.when(F.col("base"), PHRASE_RUN).otherwise(NOTICE_RUN)
    length = F.col("last") - F.col("first") + k
    fits = F.when(F.col("base"), share == 1.0).otherwise(
        (share >= MIN_SHARE) & (length <= 1.5 * (F.col("runs") + k - 1))
    )
    return copies.filter(fits).select(
        "doc_id",
        "label",
        "base",
        F.col("first").alias("first_word"),
        (F.col("first") + length - 1).alias("last_word"),
        share.alias("share"),
    )


def document_licenses(docs: DataFrame) -> DataFrame:
    """One row per ``doc_id``: word count, phrase places, labels and the best share found.

    A NULL or empty text has no words and no labels. Rows that share a
    ``doc_id`` (NULL is one) are taken as one document, with the longest count.
    """
    n = F.size(words(lower_ascii(F.col("text")), MARKS)).cast("long")
    none = F.lit(None)
    sizes = docs.select(
        "doc_id", n.alias("n"), none.cast("string").alias("label"), F.lit(False).alias("base"),
        none.cast("long").alias("at"), F.lit(0.0).alias("share"),
    )
    found = find_licenses(docs).select(
        "doc_id", F.lit(0).cast("long").alias("n"), "label", "base",
        F.col("first_word").cast("long").alias("at"), "share",
    )
    base_at = F.when(F.col("base"), F.col("at"))

    def labels(which: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(which)), ",")

    return sizes.unionByName(found).groupBy("doc_id").agg(
        F.max("n").alias("n_words"),
        F.count(base_at).alias("n_base"),
        F.min(base_at).alias("first_word"),
        F.max(base_at).alias("last_word"),
        labels(F.when(F.col("base"), F.col("label"))).alias("base_labels"),
        labels(F.col("label")).alias("labels"),
        F.max("share").alias("score"),
    )


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents name or quote a licence, and which one."""
    return document_licenses(read_documents(spark, tables_dir))

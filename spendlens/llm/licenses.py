"""Licence notices inside documents, found by votes of matching word pairs.

Every pair of consecutive words of a document is joined with its places in the
notices below. A pair found at word ``i`` that stands at ``j`` of a notice
votes for the diagonal ``i - j``, where the notice would begin. A copied notice
gathers its votes on one diagonal, or on neighbouring ones where words were
added or left out; these are merged and the covered stretch is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.contamination import shingle_keys, words

GRAM = 2
SLACK = 3  # words that may be added or missing between two parts of a notice
COVERED = 0.9  # more than this share of a notice's word pairs must be there: a changed word in twenty, none in ten
STRETCH = 1.25  # longest stretch of document words, as a multiple of the notice
KELVIN = "\u212a"  # the only sign beyond ASCII that lower() turns into a plain letter

# Phrases that name a licence: all their words must stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Opening or naming sentences of well-known licences and of notices that refer to them, in lower-case words.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at "
    "http www apache org licenses license 2 0": "apache-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation": "gpl",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser "
    "general public license as published by the free software foundation": "lgpl",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by 4 0": "cc-by-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa-4.0",
    "licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc-4.0",
}


def notice_positions(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per word pair of each notice: its key and words, and the notice's number, label and pairs."""
    rows = []
    for number, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        parts = text.split()
        rows += [(number, label, number < len(phrases), len(parts) - GRAM + 1, at, parts[at:at + GRAM])
                 for at in range(len(parts) - GRAM + 1)]
    schema = "notice int, label string, is_phrase boolean, pairs int, at int, gram array<string>"
    return spark.createDataFrame(rows, schema).withColumn("known", F.xxhash64(F.get("gram", F.lit(0)), F.get("gram", F.lit(1))))


def _votes(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Word pairs of documents that stand in a notice, and one row without notice per document."""
    lowered = F.lower(F.replace(F.coalesce("text", F.lit("")), F.lit(KELVIN), F.lit("ß")))
    tokens = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words(lowered).alias("words"))
    last = F.array(F.lit(None).cast("long"))
    # A few hundred rows, fixed by the notices.
    return (tokens.select("*", F.posexplode(F.concat(shingle_keys("words", GRAM), last)).alias("i", "key"))
            .join(F.broadcast(positions), F.col("key") == F.col("known"), "left")
            .where(F.col("key").isNull() | (F.slice("words", F.col("i") + 1, F.lit(GRAM)) == F.col("gram")))
            .select("row", "doc_id", F.size("words").cast("long").alias("n_words"), "notice", "label", "is_phrase", "pairs",
                    "at", "i", (F.col("i") - F.col("at")).alias("diagonal")))


def _labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(labels)), ",")


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the licences that it names.

    n_words; n_base, first_word and last_word: places of ``phrases`` and where
    the first and last of them start (words from 0, else NULL); base_labels of
    the phrases found and labels of the notices too, sorted and comma-joined;
    notices: the matched stretches as (label, start, end, share); score: the
    largest share of a notice that was found, 1 for a whole one. Phrases and
    notices are lower-case words and have at least two. NULL, empty and
    wordless texts name none. Repeated rows and NULL ids are judged like any
    other row; other columns are ignored.
    """
    positions = notice_positions(docs.sparkSession, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    # All rows of a document stay together from here on.
    votes = _votes(docs, positions).repartition("row")
    of = ["row", "doc_id", "n_words", "notice", "label", "is_phrase", "pairs"]
    diagonals = (votes.groupBy(*of, "diagonal")
                 .agg(F.collect_set("at").alias("found"), F.min("i").alias("start"), (F.max("i") + GRAM).alias("end"))
                 # One pair alone is chance, unless it is all there is of a phrase.
                 .where(F.col("notice").isNull() | F.when(F.col("is_phrase"), F.size("found") == F.col("pairs"))
                        .otherwise(F.size("found") > 1)))
    # A new stretch begins where the diagonal moves by more than the slack; a phrase is never merged.
    along = Window.partitionBy("row", "notice").orderBy("diagonal")
    begins = F.col("is_phrase") | (F.col("diagonal") - F.lag("diagonal", 1, -(1 << 30)).over(along) > SLACK)
    share = F.size(F.array_distinct(F.flatten(F.collect_list("found")))) / F.col("pairs")
    stretches = (diagonals.withColumn("begins", F.coalesce(begins, F.lit(True)).cast("int"))
                 .withColumn("stretch", F.sum("begins").over(along))
                 .groupBy(*of, "stretch").agg(share.alias("share"), F.min("start").alias("start"), F.max("end").alias("end"))
                 .where(F.col("notice").isNull() | F.col("is_phrase") | (
                     (F.col("share") > COVERED) & (F.col("end") - F.col("start") <= STRETCH * (F.col("pairs") + GRAM - 1)))))
    base = F.when(F.col("is_phrase"), F.col("start").cast("long"))
    match = F.when(F.col("notice").isNotNull(), F.struct("label", "start", "end", "share"))
    return (stretches.groupBy("row", "doc_id", "n_words").agg(
        F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"),
        _labels(F.when(F.col("is_phrase"), F.col("label"))).alias("base_labels"), _labels(F.col("label")).alias("labels"),
        F.array_sort(F.collect_list(match)).alias("notices"), F.coalesce(F.max("share"), F.lit(0.0)).alias("score"))
        .drop("row"))

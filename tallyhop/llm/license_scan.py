"""License notices in documents, found by diagonal voting.

Every run of three words of every document is joined to the runs of the known
notices. A match votes for its diagonal: the place in the document where the
notice would start. Full votes on one diagonal are a phrase word for word. Votes
on neighbouring diagonals are merged, and the words at the strongest of them are
compared with the notice: a few may be put in, left out or changed, but not those
that name the license or its version. Only built-in expressions are used, and
each text is read once.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RUN_WORDS = 3
# Diagonals at most so far apart are one place.
DIAGONAL_GAP = 4
# A notice may differ by one word, and by one more for each so many words.
WORDS_PER_EDIT = 12

# Phrases that are counted word for word, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Usual notices and telling sentences of license texts, with the labels that a text gets for holding one.
NOTICES = {
    "is released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "apache license version 2 0 january 2004": "apache-2",
    "licensed under the gnu general public license version 2": "gpl-2",
    "licensed under the gnu general public license version 3": "gpl-3",
    "under the terms of the gnu general public license as published by the free software foundation either version 2 "
    "of the license": "gpl-2",
    "under the terms of the gnu general public license as published by the free software foundation either version 3 "
    "of the license": "gpl-3",
    "gnu general public license version 2 june 1991": "gpl-2",
    "gnu general public license version 3 29 june 2007": "gpl-3",
    "licensed under the gnu lesser general public license version 2 1": "lgpl-2.1",
    "licensed under the gnu lesser general public license version 3": "lgpl-3",
    "under the terms of the gnu lesser general public license as published by the free software foundation either "
    "version 2 1 of the license": "lgpl-2.1",
    "under the terms of the gnu lesser general public license as published by the free software foundation either "
    "version 3 of the license": "lgpl-3",
    "gnu lesser general public license version 2 1 february 1999": "lgpl-2.1",
    "gnu lesser general public license version 3 29 june 2007": "lgpl-3",
    "licensed under the gnu affero general public license version 3": "agpl-3",
    "under the terms of the gnu affero general public license as published by the free software foundation either "
    "version 3 of the license": "agpl-3",
    "gnu affero general public license version 3 19 november 2007": "agpl-3",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "mozilla public license version 2 0 1 definitions": "mpl-2",
    "made available under the terms of the eclipse public license 2 0": "epl-2",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license": "boost",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
}
# Words that tell one license or version from another.
NAMING_WORDS = ("mit apache gnu general lesser library affero mozilla eclipse cc by sa nc nd attribution sharealike "
                "noncommercial noderivatives noderivs 1 2 3 4").split()

# A word is a run of ASCII letters and digits and of all characters beyond ASCII.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _notice_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per run of every phrase and notice; their number is fixed by the lists."""
    rows = []
    for exact, texts in ((True, phrases), (False, notices)):
        for text, label in texts.items():
            words = re.split(_BETWEEN_WORDS, text)
            runs = len(words) - RUN_WORDS + 1
            if runs < 1:
                raise ValueError(f"a notice needs at least {RUN_WORDS} words: {text!r}")
            rows += [(text, label, exact, runs, at, words[at : at + RUN_WORDS]) for at in range(runs)]
    listed = spark.createDataFrame(
        rows, "notice string, label string, exact boolean, runs int, notice_at int, run array<string>")
    return listed.withColumn("run_hash", F.xxhash64(*(F.col("run")[k] for k in range(RUN_WORDS))))


def _edits() -> Column:
    """How many words of the notice may differ."""
    return F.greatest(F.lit(1), F.floor((F.col("runs") + RUN_WORDS - 1) / WORDS_PER_EDIT)).cast("int")


def _found_share(span: Column) -> Column:
    """The share of a notice's words that stand in ``span``; null if the two name different licenses."""
    notice, naming = F.split("notice", " "), F.array(*map(F.lit, NAMING_WORDS))
    named, expected = (F.array_sort(F.array_intersect(naming, words)) for words in (span, notice))
    missing = F.size(F.array_except(notice, span))
    return F.when((named == expected) & (missing <= _edits()), 1 - missing / F.size(F.array_distinct(notice)))


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """The license notices of every document.

    A-Z is lower-cased first; a null text counts as empty. Returns doc_id,
    n_words, n_base (places of the phrases), first_word and last_word (the
    smallest and largest start of these places, in words from 0, else null),
    base_labels (of the phrases), labels (also of the notices; both distinct,
    sorted, comma-joined, empty if none) and score (the best covered notice's
    share, 0 to 1). Every row gives one row, repeated or not; other columns
    are ignored.
    """
    lowered = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    split = docs.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id",
        F.array_remove(F.split(lowered, _BETWEEN_WORDS), "").alias("words"),
    )
    following = [F.get("words", F.col("at") + k) for k in range(RUN_WORDS)]
    placed = split.select("*", F.posexplode_outer("words").alias("at", "word")).withColumn(
        "run_hash", F.xxhash64("word", *following[1:]))
    runs = F.broadcast(_notice_runs(docs.sparkSession, phrases, notices))
    # Each document keeps its first word's row, so those without a notice stay.
    start = F.col("at") - F.col("notice_at")
    voted = placed.join(runs, "run_hash", "left").where("run is not null or coalesce(at, 0) = 0").select(
        "row_id", "doc_id", F.size("words").cast("long").alias("n_words"), "notice", "label", "exact", "runs",
        start.cast("long").alias("diagonal"),
        F.coalesce(F.array(*following) == F.col("run"), F.lit(False)).alias("verified"),
        # The words where the notice would stand, with as many on both sides as may differ.
        F.when(~F.col("exact"), F.slice("words", F.greatest(start - _edits(), F.lit(0)) + 1, F.col("runs") + RUN_WORDS - 1 + 2 * _edits()))
        .alias("around"),
    )

    place = ["row_id", "doc_id", "n_words", "notice", "label", "exact", "runs"]
    diagonals = voted.groupBy(*place, "diagonal").agg(F.count_if("verified").alias("votes"), F.first("around").alias("around"))
    in_order = Window.partitionBy("row_id", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > DIAGONAL_GAP, F.lit(True))
    merged = (
        diagonals.withColumn("apart", F.col("exact") | apart)
        .withColumn("place", F.sum(F.col("apart").cast("int")).over(in_order))
        .groupBy(*place, "place").agg(
            F.sum("votes").alias("votes"), F.min("diagonal").alias("start"),
            F.max_by(F.struct("diagonal", "around"), F.struct("votes", -F.col("diagonal"))).alias("best"))
    )
    # Beside the notice another license can be named, so the words without those on both sides count too.
    within = F.slice("best.around", F.least(_edits(), F.greatest(F.col("best.diagonal"), F.lit(0))).cast("int") + 1, F.col("runs") + RUN_WORDS - 1)
    share = F.greatest(_found_share(within), _found_share(F.col("best.around")))
    merged = merged.withColumn("coverage", F.coalesce(
        F.when(F.col("exact"), F.least(F.col("votes") / F.col("runs"), F.lit(1.0))).otherwise(share), F.lit(0.0)))
    is_base = F.col("exact") & (F.col("votes") == F.col("runs"))
    is_found = is_base | (~F.col("exact") & (F.col("coverage") > 0))

    def listed(condition):
        return F.array_join(F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ",")

    return merged.groupBy("row_id", "doc_id", "n_words").agg(
        F.count_if(is_base).alias("n_base"),
        F.min(F.when(is_base, F.col("start"))).alias("first_word"),
        F.max(F.when(is_base, F.col("start"))).alias("last_word"),
        listed(is_base).alias("base_labels"), listed(is_found).alias("labels"),
        F.coalesce(F.max("coverage"), F.lit(0.0)).alias("score"),
    ).drop("row_id")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices of all documents."""
    return scan(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""License notices found by diagonal voting.

Every run of ``k`` words of a text meets the places where the same run stands in a
template. A copy of the template makes its runs agree on one offset between text
and template, a diagonal; an inserted or missing word moves the rest to a
neighbouring one. Votes are counted by diagonal, neighbours are merged, and a span
counts if enough of the template's runs stand in it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursecast.llm.common import ascii_lower

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# phrases that name a license by themselves, word for word
PHRASES = {"cc-by": ("cc by",), "gpl": ("general public license",), "reserved": ("all rights reserved",)}

# opening or customary sentences of public licenses
NOTICES = {
    "apache-2.0": ("Licensed under the Apache License, Version 2.0",),
    "bsd": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that",),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "gpl-3.0": ("licensed under the GNU General Public License, version 3",),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
    ),
    "mpl-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
}


def _shifted(words: Column, k: int) -> Column:
    """Each word with the ``k - 1`` after it, as fields ``0``, ``1`` and so on; NULL beyond the end."""
    return F.arrays_zip(*(F.slice(words, i + 1, F.greatest(F.size(words) - i, F.lit(0))).alias(str(i)) for i in range(k)))


def template_runs(spark: SparkSession, templates: dict[str, tuple[str, ...]], exact: bool, k: int) -> DataFrame:
    """The word runs of each template: ``template``, ``label``, ``exact``, ``runs`` in all, ``place`` and the words."""
    rows = []
    for label, texts in templates.items():
        for number, text in enumerate(texts):
            words = re.findall(WORD, text.lower())
            if len(words) < k:
                raise ValueError(f"template of {label!r} has fewer than {k} words")
            if len(words) - k >= 63:
                raise ValueError(f"template of {label!r} is longer than {62 + k} words; give its first sentences")
            runs = [words[i : i + k] for i in range(len(words) - k + 1)]
            rows += [(f"{label}/{number}/{exact}", label, exact, len(runs), i, run) for i, run in enumerate(runs)]
    schema = "template string, label string, exact boolean, runs int, place int, words array<string>"
    found = spark.createDataFrame(rows, schema)
    return found.select("template", "label", "exact", "runs", "place", *(F.col("words")[i].alias(f"t{i}") for i in range(k)))


def license_spans(
    docs: DataFrame, phrases: dict | None = None, notices: dict | None = None,
    k: int = 2, slack: int = 3, least_share: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """(``doc_id``, ``n_words``, ``spans``) of every document.

    ``spans`` is an array of ``label``, ``exact``, ``first`` and ``last`` word and
    ``share``, the part of the template's runs found. Phrases count word for word
    only; notices with up to ``slack`` words inserted or left out at a place and at
    least ``least_share`` of their runs. Every row gives one row, also for NULL and
    empty texts and repeated ids.
    """
    spark = docs.sparkSession
    runs = template_runs(spark, PHRASES if phrases is None else phrases, True, k)
    runs = runs.union(template_runs(spark, NOTICES if notices is None else notices, False, k))
    run_hash = lambda names: F.xxhash64(*map(F.col, names))
    ours, theirs = [f"w{i}" for i in range(k)], [f"t{i}" for i in range(k)]
    runs = runs.withColumn("_hash", run_hash(theirs))

    words = F.regexp_extract_all(ascii_lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(WORD), F.lit(0))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), words.alias("words"))
    grams = texts.select("row", "doc_id", F.posexplode_outer(_shifted(F.col("words"), k)).alias("at", "run"))
    grams = grams.select("row", "doc_id", "at", *(F.col("run")[str(i)].alias(name) for i, name in enumerate(ours)))
    # whole runs only: a hash with a NULL word would skip it
    grams = grams.withColumn("_run", F.when(F.col(ours[-1]).isNotNull(), run_hash(ours)))
    same = F.col("_run") == F.col("_hash")
    for a, b in zip(ours, theirs):
        same &= F.col(a) == F.col(b)
    place = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place"))
    votes = (
        grams.join(F.broadcast(runs), same, "left")  # a few hundred runs, bounded by the templates
        .groupBy("row", "doc_id", "template", "label", "exact", "runs", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.bit_or(place).alias("places"))
    )
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order), F.lit(0)) > F.when(F.col("exact"), 0).otherwise(slack)
    merged = (
        votes.withColumn("_apart", F.coalesce(apart, F.lit(False)).cast("long"))
        .withColumn("span", F.sum("_apart").over(order))
        .groupBy("row", "doc_id", "template", "label", "exact", "runs", "span")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.bit_or("places").alias("places"))
    )
    share = F.bit_count("places") / F.col("runs")
    length = F.col("last") - F.col("first") + 1
    good = F.when(F.col("exact"), share == 1).otherwise((share >= least_share) & (length <= F.col("runs") / least_share + slack))
    span = F.struct("label", "exact", "first", (F.col("last") + k - 1).alias("last"), share.alias("share"))
    return (
        merged.groupBy("row", "doc_id")
        .agg(F.coalesce(F.max("last") + 1, F.lit(0)).cast("long").alias("n_words"), F.sort_array(F.collect_list(F.when(good, span))).alias("spans"))
        .select("doc_id", "n_words", "spans")
    )

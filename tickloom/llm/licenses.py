"""Licence notices in texts, by the Dice coefficient of word pairs with known notices.

A notice may be a line, a whole text, or stand anywhere in it, wrapped over lines or not.
Texts meet the notices on some word pairs of each, so many that no match can do without all
of them. Where one occurs, the words around it are compared with the notice.
"""

from __future__ import annotations

import json
import re
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.benchmark_leaks import BETWEEN_WORDS, LOWER, UPPER, words_of
from tickloom.llm.license_texts import OPENINGS, TEXTS

# Notices by SPDX identifier, as projects write them in a line of their own.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    *TEXTS,
    *OPENINGS,
)
SIMILARITY = 0.8


def _neighbours(words: str | Column) -> Column:
    """Each word with the next one; null for the last."""
    words = F.col(words) if isinstance(words, str) else words
    return F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))


def _known(notices: tuple[tuple[str, str], ...], similarity: float) -> tuple[list[tuple[str, list[str], int]], set[str]]:
    """Licence, pairs in order and number of words of each notice, and the pairs to look for.

    A match shares at least similarity / (2 - similarity) of a notice's distinct pairs, so it
    has one of any set that leaves out fewer. Pairs of long words are taken, as they are rare.
    """
    known, rare = [], set()
    for name, text in notices:
        words = [w for w in re.split(BETWEEN_WORDS, text.translate(str.maketrans(UPPER, LOWER))) if w]
        pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
        if pairs:
            known.append((name, pairs, len(words)))
            distinct = sorted(set(pairs), key=lambda x: (-len(x), x))
            rare.update(distinct[:len(distinct) - ceil(len(distinct) * similarity / (2 - similarity) - 1e-9) + 1])
    return known, rare


def find_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, similarity: float = SIMILARITY,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, license, similarity, line``: the licences that a text carries, each at its best match.

    Every line, the text as a whole (line 0), and stretches of a notice's length that may run
    across lines (the line they begin in) are compared with the notices. Letter case and
    punctuation do not count. Twice the distinct shared word pairs over the distinct pairs of
    both sides must reach ``similarity``. Where notices of several licences fit the same
    words, the most similar one counts.

    Texts that are null, empty or without licences give no row. Null and repeated ids are
    passed on, repeated ones with their joint findings. Other columns are ignored.
    """
    known, rare = _known(notices, similarity)
    if not known:
        known = [("", [""], 2)]
    places: dict[str, list[dict]] = {pair: [] for pair in rare}
    for k, (name, pairs, n_words) in enumerate(known, start=1):
        for at, pair in enumerate(pairs):
            if pair in places:
                places[pair].append({"k": k, "license": name, "at": at, "n_words": n_words})
    places_json = json.dumps([{"pair": pair, "notices": found} for pair, found in places.items()])
    looked_for = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(places_json), (
        "array<struct<pair: string, notices: array<struct<k: int, license: string, at: int, n_words: int>>>>"))))
    wanted = F.array(*(F.split(F.lit("\n".join(sorted(set(pairs)))), "\n") for _, pairs, _ in known))
    longest = max(n_words for *_, n_words in known)
    most = int(longest * (2 - similarity) / similarity) + 1

    any_rare = F.split(F.lit("\n".join(sorted(rare))), "\n")
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.transform(F.split(f"`{text_column}`", "\n"), words_of).alias("lines"))
    texts = texts.withColumn("words", F.flatten("lines")).where(F.arrays_overlap(_neighbours("words"), any_rare))
    # Stretches of a long text overlap by the longest notice, so that each notice lies in one.
    part = lambda line, first, words: F.struct(line.cast("int").alias("line"), first.cast("int").alias("first"), words.alias("words"))
    whole = F.transform("lines", lambda words, i: part(i + 1, F.lit(None), words))
    whole = F.filter(F.concat(F.array(part(F.lit(0), F.lit(None), F.col("words"))), whole), lambda x: F.size(x["words"]).between(2, most))
    stretches = F.transform(F.sequence(F.lit(0), F.size("words"), F.lit(2 * longest)),
                            lambda i: part(F.lit(None), i, F.slice("words", i + 1, 3 * longest)))
    parts = texts.select("id", F.transform("lines", F.size).alias("sizes"), F.explode_outer(F.concat(whole, stretches)).alias("part"))
    hits = (parts.select("id", "sizes", "part.*").where(F.arrays_overlap(_neighbours("words"), any_rare))
            .select("*", F.posexplode(_neighbours("words")).alias("pos", "pair"))
            .join(F.broadcast(looked_for), "pair"))  # a few hundred pairs

    def compare(notice: Column) -> Column:
        start = F.greatest(F.col("pos") - notice["at"], F.lit(0))
        words = F.when(F.col("first").isNull(), F.col("words")).otherwise(F.slice("words", start + 1, notice["n_words"]))
        pairs, own = F.array_distinct(F.array_compact(_neighbours(words))), F.element_at(wanted, notice["k"])
        return F.struct((2 * F.size(F.array_intersect(pairs, own)) / (F.size(pairs) + F.size(own))).alias("similarity"),
                        notice["license"].alias("license"), (F.col("first") + start).alias("start"))

    fits = hits.select("id", "sizes", "line", F.transform("notices", compare).alias("fits"))
    fits = fits.withColumn("top", F.array_max("fits")["similarity"]).where(F.col("top") >= similarity)
    fits = fits.select("id", "sizes", "line", F.explode(F.filter("fits", lambda x: x["similarity"] == F.col("top"))).alias("fit"))
    begins = F.aggregate("sizes", F.struct(F.col("fit.start").alias("left"), F.lit(0).alias("line")), lambda at, size: F.when(
        at["left"] < 0, at).otherwise(F.struct((at["left"] - size).alias("left"), (at["line"] + 1).alias("line"))))["line"]
    found = fits.select("id", "fit.license", "fit.similarity", F.coalesce("line", begins).alias("line"))
    best = F.max(F.struct("similarity", (-F.col("line")).alias("line")))
    return found.groupBy("id", "license").agg(best.alias("best")).select(
        "id", "license", "best.similarity", (-F.col("best.line")).alias("line"))


def licensed_documents(spark, data_dir: str) -> DataFrame:
    """The licences that documents carry and where."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")

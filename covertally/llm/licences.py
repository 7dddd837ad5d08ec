"""Find licence notices in documents and tell which licence they name.

Paragraphs that use a word of licensing, or share a word pair with a notice, are
scored by a logistic regression on their words and word pairs. It is trained on short notices of each family, and
on sentences that only talk about licences; those form the unknown class. A
prediction counts as confirmed if the paragraph also shares enough word runs with
a notice of its family.

Text around a notice weakens its score, so long paragraphs are also scored in
overlapping windows of several sizes, and the best result counts: a confirmed one
before others, then the most probable.

Scoring is a join with the small table of weights and a sum per window. Only
shared word pairs confirm a prediction, so a paragraph without one and without a
word of licensing is left out. Null and empty texts have no paragraphs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"
CUE = r"(?i)licen[cs]|copyright|permission|warranty|redistribut|public domain"
#: Words in a window; each begins half a window after the one before it.
WINDOWS = (12, 24, 48)
#: Typical notices by licence family.
NOTICES = {
    "MIT": ("Released under the MIT License.", "Licensed under the MIT license.", "This project is MIT licensed.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "Apache License 2.0",
                   "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except "
                   "in compliance with the License."),
    "GPL": ("This work is licensed under the GNU General Public License, version 3.", "Licensed under the GPL v3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License", "GNU General Public License version 2 license"),
    "BSD": ("Licensed under the BSD license.", "Released under the 3-clause BSD License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    "MPL": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "Licensed under the Mozilla Public License 2.0"),
    "CC-BY-NC": ("Licensed under CC BY-NC 4.0.", "Creative Commons Attribution-NonCommercial 4.0 license"),
    "CC-BY-SA": ("Licensed under CC BY-SA 4.0.", "Creative Commons Attribution-ShareAlike 4.0 license"),
    "CC-BY": ("Licensed under CC BY 4.0.", "Creative Commons Attribution 4.0 International license"),
    "Reserved": ("Copyright. All rights reserved.", "All rights reserved; no license is granted."),
    UNKNOWN: ("The driver renewed her license at the office.", "He asked for permission to leave the room.",
              "The warranty of the machine ends in May.", "Copyright law differs between countries.",
              "A license to fish is needed here.", "License", "Permission denied", "Their license plate was stolen.",
              "This work was under the old license for a version of the software."),
}


def _grams(text: str) -> set[str]:
    cut = "".join(c if c.isascii() and c.isalnum() else " " for c in text.lower()).split()
    return {*cut, *(f"{a} {b}" for a, b in zip(cut, cut[1:], strict=False))}


def train(notices: dict[str, tuple[str, ...]], penalty: float = 1e-5, steps: int = 4000) -> dict[str, list[float]]:
    """Weights of each word and word pair for every family, in order; the key "" holds the constants."""
    rows = [(i, _grams(t)) for i, texts in enumerate(notices.values()) for t in texts]
    grams = ["", *sorted(set().union(*(g for _, g in rows)))]
    place = {g: i for i, g in enumerate(grams)}
    x = np.zeros((len(rows), len(grams)))
    for row, (_, found) in enumerate(rows):
        x[row, [0, *(place[g] for g in found)]] = 1 / np.sqrt(len(found) + 1)
    x[:, 0] = 1
    y = np.eye(len(notices))[[i for i, _ in rows]]
    weights = np.zeros((len(grams), len(notices)))
    for _ in range(steps):
        p = np.exp(x @ weights)
        p /= p.sum(axis=1, keepdims=True)
        weights -= 4.0 * (x.T @ (p - y) / len(rows) + penalty * weights)
    return {g: w.tolist() for g, w in zip(grams, weights, strict=True)}


def _speaks_of_licensing(text: Column, notices: dict[str, tuple[str, ...]]) -> Column:
    """Whether a text has a word of licensing or a word pair of any notice."""
    followers: dict[str, set[str]] = {}
    for gram in set().union(*(_grams(t) for texts in notices.values() for t in texts)):
        first, blank, second = gram.partition(" ")
        if blank:
            followers.setdefault(first, set()).add(second)
    pairs = "|".join(f"{first}[^a-z0-9]+(?:{'|'.join(sorted(after))})" for first, after in sorted(followers.items()))
    cue = text.rlike(CUE)
    return cue | F.lower(text).rlike(f"(?<![a-z0-9])(?:{pairs})(?![a-z0-9])") if pairs else cue


def _windows(words: Column, sizes: Sequence[int]) -> Column:
    """All words, and if they are more than a window holds, every window of that size."""
    def cut(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - size // 2, F.lit(size // 2))
        return F.when(F.size(words) > size, F.transform(starts, lambda at: F.slice(words, at, size))).otherwise(
            F.array().cast("array<array<string>>"))

    return F.concat(F.array(words), *map(cut, sizes))


def _grams_of(words: Column) -> Column:
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat_ws(" ", a, F.coalesce(b, F.lit(""))))
    return F.array_distinct(F.concat(words, pairs))


def find_licences(docs: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES, limit: float = 0.5,
                  overlap: float = 0.5) -> DataFrame:
    """One row per paragraph that speaks of licensing.

    Columns: doc_id, paragraph (its number from 0), family, probability and
    confirmed. The family is unknown below the probability `limit`.
    """
    spark, families = docs.sparkSession, list(notices)
    weights = train(notices)
    # Each notice's word pairs stand beside the weights, to compare paragraphs with the notices themselves.
    own = [(i, {g for g in _grams(t) if " " in g}) for i, texts in enumerate(notices.values()) for t in texts]
    own = [(i, pairs) for i, pairs in own if pairs]
    columns = [*(f"w{i}" for i in range(len(families))), *(f"n{k}" for k in range(len(own)))]
    model = F.broadcast(spark.createDataFrame(
        [(g, *ws, *(float(g in pairs) for _, pairs in own)) for g, ws in weights.items() if g],
        ", ".join(["gram string", *(f"{c} double" for c in columns)])))
    sizes = [*WINDOWS]
    while sizes[-1] < 2 * max(len(t.split()) for texts in notices.values() for t in texts):
        sizes.append(2 * sizes[-1])
    marked = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.posexplode(
        F.split("text", "\n")).alias("paragraph", "body")).where(_speaks_of_licensing(F.col("body"), notices))
    words = F.array_remove(F.split(F.lower("body"), "[^a-z0-9]+"), "")
    windows = marked.select("doc_id", "row", "paragraph", words.alias("words")).select(
        "doc_id", "row", "paragraph", F.posexplode(_windows(F.col("words"), sizes)).alias("window", "words"))
    windows = windows.where((F.col("window") == 0) | _speaks_of_licensing(F.array_join("words", " "), notices))
    key = ["doc_id", "row", "paragraph", "window"]
    grams = windows.select(*key, _grams_of(F.col("words")).alias("grams"))
    grams = grams.select(*key, F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    sums = grams.join(model, "gram", "left").groupBy(*key, "n").agg(*[
        F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in columns])
    logits = [F.col(f"w{i}") / F.sqrt(F.col("n") + 1) + weights[""][i] for i in range(len(families))]
    total = sum((F.exp(x) for x in logits[1:]), F.exp(logits[0]))
    shared = [F.greatest(F.lit(0.0), F.lit(0.0), *(F.col(f"n{k}") / len(pairs) for k, (f, pairs) in enumerate(own) if f == i))
              for i in range(len(families))]
    best = F.greatest(*[F.struct((F.exp(x) / total).alias("p"), F.lit(i).alias("family"), shared[i].alias("shared"))
                        for i, x in enumerate(logits)])
    names = F.array(*[F.lit(f) for f in families])
    sure = (F.col("p") >= limit) & (F.get(names, F.col("family")) != UNKNOWN)
    judged = sums.select(*key, best.alias("best")).select(*key, "best.*").select(
        *key, F.when(sure, F.get(names, F.col("family"))).otherwise(UNKNOWN).alias("family"),
        F.col("p").alias("probability"), (sure & (F.col("shared") >= overlap)).alias("confirmed"))
    result = F.max(F.struct("confirmed", "probability", "family")).alias("best")
    return judged.groupBy("doc_id", "row", "paragraph").agg(result).select(
        "doc_id", "paragraph", "best.family", "best.probability", "best.confirmed")

"""Scan documents for license notices, with Spark's own functions only.

Texts become shingles of five words. Overlapping windows of shingles are reduced
to one MinHash value per band and looked up among those of the notices. A
document's windows begin at every second shingle and a notice's at every one, so
a verbatim copy is always retrieved; of an edited copy, each window of
similarity J is found with a probability of 1 - (1 - J)**4. What is retrieved
counts only if the text near the hit contains enough of the notice's shingles.

A notice of fewer than five words is one shingle of its own length. It is looked
up wherever its first word stands.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: Shingles in a window, and the distance between a document's windows.
WINDOW = 2
#: One random value per band. The order of ``shingle XOR value`` is the band's permutation.
BANDS = (0x1B873593CC9E2D51, -0x61C8864680B583EB, 0x2545F4914F6CDD1D, -0x3B4D2A1B5C6F7E19)
CONTAINMENT = 0.8

#: Notices as commonly used, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "This project is licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "either version 3 of the License, or (at your option) any later version"),
    ("GPL-2.0", "either version 2 of the License, or (at your option) any later version"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ("MIT", "MIT License"),
    ("MIT", "Licensed under MIT"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Apache License 2.0"),
    ("GPL-3.0", "GNU GPL version 3"),
    ("GPL-2.0", "GNU GPL version 2"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("BSD", "BSD 2-Clause License"),
    ("BSD", "BSD 3-Clause License"),
]


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    """Runs of letters and digits, lower-cased."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingle(words: Column, at: Column, size: Column | int) -> Column:
    return F.xxhash64(F.slice(words, at, size))


def _shingles(words: Column, size: Column | int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``size`` words."""
    last = F.size(words) - size + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), lambda i: _shingle(words, i, size))).otherwise(F.array().cast("array<bigint>"))


def _band(window: Column, band: int) -> Column:
    return F.array_min(F.transform(window, lambda x: x.bitwiseXOR(F.lit(band))))


def _notice_bands(notices: DataFrame) -> DataFrame:
    """``window, band, key, notice`` for every window of every notice."""
    # in a shorter copy, no window might begin where the copy does
    size = F.when(F.size("shingles") > WINDOW, WINDOW).otherwise(1)
    windows = notices.withColumn("window", size).select(
        "notice", "window", "shingles", F.explode(F.sequence(F.lit(1), F.size("shingles") - F.col("window") + 1)).alias("at")
    )
    window = F.slice("shingles", F.col("at"), F.col("window"))
    keys = F.array(*(F.struct(F.lit(n).alias("band"), _band(window, b).alias("key")) for n, b in enumerate(BANDS)))
    return windows.select("notice", "window", F.inline(keys)).distinct()


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``doc_id, license, first_word, containment`` for every license that a document names.

    ``containment`` is the largest share of a notice's shingles found together,
    at least 0.8, and ``first_word`` where the first such place begins. A
    document may name several licenses or, like a null or empty text, none. A
    notice of fewer than five words counts only if it is there word for word.
    Repeated rows of a ``doc_id`` count as one.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(notices)], "notice int, license string, text string")
    known = known.select("notice", "license", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    known = known.withColumn("shingles", _shingles(F.col("words"), F.least(F.size("words"), F.lit(SHINGLE_WORDS))))
    short: dict[int, list[tuple[str, int]]] = {}
    for row in known.where(F.size("words") < SHINGLE_WORDS).collect():
        short.setdefault(len(row.words), []).append((row.words[0], row.shingles[0]))
    known = known.drop("words")
    bands = _notice_bands(known)
    keys: dict[tuple[int, int], list[int]] = {}
    for row in bands.collect():  # a few hundred values, set by the notices alone
        keys.setdefault((row.window, row.band), []).append(row.key)
    reach = max(len(text.split()) for _, text in notices) + WINDOW

    def in_window(values: list[Column], window: int) -> Column:
        bands = [n for n in range(len(BANDS)) if (window, n) in keys]
        mins = [F.least(*(v.bitwiseXOR(F.lit(BANDS[n])) for v in values)) if window > 1 else values[0].bitwiseXOR(F.lit(BANDS[n])) for n in bands]
        return reduce(Column.__or__, (m.isin(keys[window, n]) for m, n in zip(mins, bands)), F.lit(False))

    def hits(s: Column) -> Column:
        """Where a window agrees with a notice in some band, with the shingles around."""
        # a single shingle agrees in all bands or in none
        alone = F.transform(s, lambda x, i: F.when(x.bitwiseXOR(F.lit(BANDS[0])).isin(keys.get((1, 0), [])), i + 1))
        firsts, seconds = F.filter(s, lambda x, i: i % WINDOW == 0), F.filter(s, lambda x, i: i % WINDOW == 1)
        agree = F.zip_with(firsts, seconds, lambda x, y: in_window([x, y], WINDOW))
        windows = F.transform(agree, lambda found, i: F.when(found, i * WINDOW + 1))
        first = lambda i: F.greatest(F.lit(1), i - reach)
        place = lambda i: F.struct(i.alias("at"), first(i).alias("first"), F.slice(s, first(i), 2 * reach).alias("around"))
        return F.transform(F.array_distinct(F.array_compact(F.concat(alone, windows))), place)

    def short_hits(words: Column, size: int) -> Column:
        """Where a notice of ``size`` words stands, in the form of :func:`hits`."""
        firsts, whole = map(set, zip(*short[size]))

        def place(word: Column, i: Column) -> Column:
            shingle = _shingle(words, i + 1, size)
            found = F.struct((i + 1).alias("at"), (i + 1).alias("first"), F.array(shingle).alias("around"))
            return F.when(word.isin(firsts) & shingle.isin(whole), found)

        return F.array_compact(F.transform(words, place))

    all_hits = _once(_words(F.col("text")), lambda w: F.concat(_once(_shingles(w), hits), *(short_hits(w, size) for size in short)))
    found = docs.select("doc_id", F.explode(all_hits).alias("hit")).select("doc_id", "hit.*")
    own = F.array(
        *(
            F.struct(F.lit(w).alias("window"), F.lit(n).alias("band"), _band(F.slice("around", F.col("at") - F.col("first") + 1, w), b).alias("key"))
            for w in (1, WINDOW)
            for n, b in enumerate(BANDS)
        )
    )
    retrieved = found.select("doc_id", "first", "around", F.inline(own)).join(F.broadcast(bands), ["window", "band", "key"])
    checked = retrieved.select("doc_id", "first", "around", "notice").join(F.broadcast(known), "notice")
    shared = F.array_intersect("around", "shingles")
    place = F.col("first") + F.array_position("around", shared[0]).cast("int") - 2
    share = F.size(shared) / F.size(F.array_distinct("shingles"))
    return (
        checked.select("doc_id", "license", place.alias("first_word"), share.alias("containment"))
        .where(F.col("containment") >= CONTAINMENT)
        .groupBy("doc_id", "license")
        .agg(F.min("first_word").alias("first_word"), F.max("containment").alias("containment"))
    )


def run_license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document names."""
    return license_notices(spark.read.parquet(f"{tables_dir}/documents.parquet"))

"""Licences of the files of a source tree.

Stretches of a file are compared with known licence notices by the cosine of
sparse TF-IDF vectors. A file without a notice of its own has the licence of
the licence file in its nearest ancestor directory.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiplake.session import checkpoint_root

_GNU = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
        "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version")

#: Notices by SPDX identifier: short ones, the headers that licences recommend, and the titles or openings of their texts.
NOTICES = [
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("AGPL-3.0", _GNU.format("program", "Affero ", "3")),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", _GNU.format("program", "", "2")),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", _GNU.format("program", "", "3")),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.0", _GNU.format("library", "Library ", "2")),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-2.1", _GNU.format("library", "Lesser ", "2.1")),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", _GNU.format("library", "Lesser ", "3")),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
NOTICES += [(licence, f"SPDX-License-Identifier: {licence}") for licence in sorted({licence for licence, _ in NOTICES})]
#: Licences whose text is that of another one and a further clause.
EXTENDED = {"BSD-2-Clause": "BSD-3-Clause"}
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"

_BETWEEN_WORDS = r"[^\p{L}\p{N}]+"


def _words(text) -> F.Column:
    return F.filter(F.split(F.lower(text), _BETWEEN_WORDS), lambda w: w != "")


def _idf(total: int, files):
    return (total + 1) / (files + 1)


def notice_weights(notices: list[tuple[str, str]], total: int, seen: dict[str, int], least: float) -> tuple[list[tuple], list[tuple]]:
    """From the number of files and of those with each word: the notices as
    ``(notice, licence, length, vector, named)`` with unit vectors, and the
    words that lead to them as ``(word, notice, at)``.

    ``named`` are the notice's words that the licence's identifier has too; a
    copy needs them all. A stretch without any leading word of a notice lacks
    one of these, or so much else that its cosine stays below ``least``."""
    vectors, leads = [], []
    for i, (licence, text) in enumerate(notices):
        words = re.findall(r"[^\W_]+", text.lower())
        weights = {w: n * (log(_idf(total, seen.get(w, 0))) + 0.1) for w, n in Counter(words).items()}
        norm = sqrt(sum(x * x for x in weights.values()))
        named = sorted(set(re.findall(r"[^\W_]+", licence.lower().removesuffix(".0"))) & set(words))
        telling, left = [], 1.0
        for w, x in sorted(weights.items(), key=lambda p: (-p[1], p[0])):
            if sqrt(max(0.0, left)) < least:
                break
            telling.append(w)
            left -= (x / norm) ** 2
        rarest = sorted(named, key=lambda w: (seen.get(w, 0), w))[:1]
        if rarest and seen.get(rarest[0], 0) <= sum(seen.get(w, 0) for w in telling):
            telling = rarest
        vectors.append((i, licence, len(words), [(w, x / norm) for w, x in weights.items()], named))
        leads += [(w, i, at) for at, w in enumerate(words) if w in telling]
    return vectors, leads


def _stretches(files: DataFrame, vectors: list[tuple], leads: list[tuple], least: float) -> DataFrame:
    """``(path, notice, words)``: what lies around a leading word where the
    notice would be, once as long as the notice and once half as long again on
    both sides, from the first to the last word that the notice has. Those
    that lack too much of the notice to reach ``least`` are left out."""
    spark, reach = files.sparkSession, 2 * max(v[2] for v in vectors) + 2
    known = F.broadcast(spark.createDataFrame(vectors, "notice int, licence string, length int, vector array<struct<word string, part double>>, named array<string>")
                        .join(spark.createDataFrame(leads, "lead string, notice int, at int"), "notice"))
    leading = F.array(*map(F.lit, sorted({w for w, *_ in leads})))
    places = F.filter(F.transform("words", lambda w, i: F.when(F.array_contains(leading, w), i)), lambda i: i.isNotNull())

    def around(i):
        first = F.greatest(i - reach, F.lit(0))
        return F.struct(F.get("words", i).alias("lead"), (i - first).alias("place"), F.slice("words", first + 1, i - first + reach + 1).alias("near"))
    near = (files.where("path is not null").select("path", _words(F.col("text")).alias("words")).where(F.arrays_overlap("words", leading))
            .select("path", F.explode(F.transform(places, around)).alias("x")).select("path", "x.*"))
    first = F.col("place") - F.col("at") - F.col("slack")
    cut = F.slice("near", F.greatest(first, F.lit(0)) + 1, F.col("length") + 2 * F.col("slack") + F.least(first, F.lit(0)))
    kept = F.filter("vector", lambda v: F.array_contains("words", v["word"]))
    share = F.aggregate(kept, F.lit(0.0), lambda total, v: total + v["part"] * v["part"])
    own = F.filter(F.transform("words", lambda w, i: F.when(F.array_contains(F.col("vector")["word"], w), i)), lambda i: i.isNotNull())
    return (near.join(known, "lead").withColumn("slack", F.explode(F.array(F.lit(0), F.floor(F.col("length") / 2).cast("int") + 1)))
            .withColumn("words", cut).where((share >= least * least - 1e-9) & (F.size(F.array_except("named", "words")) == 0))
            .withColumn("own", own)
            .select("path", "notice", F.slice("words", F.array_min("own") + 1, F.array_max("own") - F.array_min("own") + 1).alias("words")).distinct())


def file_notices(files: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = 0.75) -> DataFrame:
    """``(path, licence, score)`` for each path with a stretch of words that is
    at least ``least`` similar to a notice; the best one counts, ties go to the
    first licence by name. A licence that another one extends gives way to it
    where both are found. Word frequencies cover all words of all files."""
    spark = files.sparkSession
    checkpoint_root(spark)
    total = files.count()
    frequency = (files.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
                 .groupBy("word").agg(F.count(F.lit(1)).alias("files")).checkpoint())
    vocabulary = sorted({w for _, text in notices for w in re.findall(r"[^\W_]+", text.lower())})
    seen = {r["word"]: r["files"] for r in frequency.where(F.col("word").isin(vocabulary)).collect()}
    vectors, leads = notice_weights(notices, total, seen, least)
    common = F.broadcast(spark.createDataFrame([(w, seen.get(w, 0)) for w in vocabulary], "word string, files long"))
    parts = F.broadcast(spark.createDataFrame([(i, w, x) for i, _, _, vector, _ in vectors for w, x in vector], "notice int, word string, part double"))
    names = F.broadcast(spark.createDataFrame([v[:2] for v in vectors], "notice int, licence string"))

    words = (_stretches(files, vectors, leads, least).select("path", "notice", F.xxhash64("words").alias("stretch"), F.explode("words").alias("word"))
             .groupBy("path", "notice", "stretch", "word").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    others = words.join(common, "word", "left_anti").join(frequency, "word")
    weight = F.col("n") * (F.log(_idf(total, F.col("files"))) + 0.1)
    score = F.round(F.sum(F.col("weight") * F.coalesce("part", F.lit(0.0))) / F.sqrt(F.sum(F.col("weight") ** 2)), 9)
    found = (words.join(common, "word").unionByName(others).withColumn("weight", weight).join(parts, ["notice", "word"], "left")
             .groupBy("path", "notice", "stretch").agg(score.alias("score")).where(F.col("score") >= least).join(names, "notice"))
    best = found.groupBy("path").agg(
        F.min_by(F.struct("licence", "score"), F.struct(-F.col("score"), "licence")).alias("best"),
        *(F.max(F.when(F.col("licence") == longer, F.struct("licence", "score"))).alias(longer) for longer in EXTENDED.values()))
    for shorter, longer in EXTENDED.items():
        best = best.withColumn("best", F.when((F.col("best.licence") == shorter) & F.col(longer).isNotNull(), F.col(longer)).otherwise(F.col("best")))
    return best.select("path", "best.licence", "best.score")


def licences(files: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = 0.75) -> DataFrame:
    """Per row of ``files (path, text)``: its licence, the notice's ``score``,
    and ``found_in``, the path of the file that says so.

    Files that no notice covers have nulls there, and so do rows without a
    path. A null text has no notice. Rows that share a path share the best
    notice among them. In a directory with several licence files the one with
    the best score counts, then the first by name."""
    own = file_notices(files, notices, least)
    folder, name = F.regexp_extract("path", r"^(.*)/[^/]*$", 1), F.regexp_extract("path", r"([^/]*)$", 1)
    declared = (own.where(name.rlike(LICENCE_FILE)).groupBy(folder.alias("above"))
                .agg(F.min_by(F.struct("licence", "score", F.col("path").alias("found_in")), F.struct(-F.col("score"), "path")).alias("given")))
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    inherited = (files.where("path is not null").select(folder.alias("folder")).distinct()
                 .select("folder", F.posexplode(F.array_distinct(above)).alias("depth", "above")).join(declared, "above")
                 .groupBy("folder").agg(F.max_by("given", "depth").alias("given")))
    found = own.select("path", F.struct("licence", "score", F.col("path").alias("found_in")).alias("own"))
    best = F.coalesce("own", "given")
    return (files.select("path", folder.alias("folder")).join(found, "path", "left").join(inherited, "folder", "left")
            .select("path", best["licence"].alias("licence"), best["score"].alias("score"), best["found_in"].alias("found_in")))

"""License notices in documents, found by MinHash over text windows and checked by containment.

Windows of a notice's size start at each eighth of it.  A window that overlaps a copy has a
Jaccard similarity of at least one half, and enough one-row MinHash bands make them collide
almost surely.  Built from SQL functions only.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Short notices, file headers and telling passages of the full texts of common licenses.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 header": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "Apache-2.0 text": '"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document',
    "MIT": "Released under the MIT License",
    "MIT grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-2.0 header": "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    "GPL-2.0 text": "By contrast, the GNU General Public License is intended to guarantee your freedom to share and change free software",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-3.0 header": "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    "GPL-3.0 text": "The GNU General Public License is a free, copyleft license for software and other kinds of works",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1",
    "LGPL-2.1 header": "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License",
    "LGPL-2.1 text": "By contrast, the GNU General Public Licenses are intended to guarantee your freedom to share and change free software",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "LGPL-3.0 header": "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License",
    "LGPL-3.0 text": "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License",
    "AGPL-3.0 header": "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}
SHINGLE_WORDS = 5


def with_shingles(texts: DataFrame) -> DataFrame:
    """Replaces ``text`` by ``runs``: hashes of its runs of five words, in order; shorter texts are
    one run."""
    words = F.array_remove(F.split(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " "), " "), "")
    run = lambda w, i: F.xxhash64(*[F.get("words", i + k) for k in range(SHINGLE_WORDS)])
    runs = F.slice(F.transform("words", run), 1, F.greatest(F.size("words") - SHINGLE_WORDS + 1, F.lit(1)))
    return texts.withColumn("words", words).withColumn("runs", runs).drop("text", "words")


def signature(runs, n_bands):
    """The smallest of the runs' hashes under each band's hash function."""
    return F.transform(F.sequence(F.lit(1), n_bands), lambda k: F.array_min(F.transform(runs, lambda h: F.xxhash64(h, k))))


def bands(similarity: float, missed: float = 1e-4) -> int:
    """One-row bands for which a window of this similarity is missed with that probability."""
    return max(1, math.ceil(math.log(missed) / math.log(1 - similarity))) if similarity < 1 else 1


def telling_words(text: str, least: float) -> set[str]:
    """Words without which a text can't hold the share ``least`` of the notice's shingles."""
    words = re.findall(r"[^\W_]+", text.lower())
    runs = [set(words[i:i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))]
    found, open_runs = set(), list(runs)
    while len(runs) - len(open_runs) <= (1 - least) * len(runs):
        often = Counter(w for r in open_runs for w in r)
        word = max(often, key=lambda w: (w.startswith("licen"), len(w) > 6, often[w], w))
        found.add(word)
        open_runs = [r for r in open_runs if word not in r]
    return found


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: dict[str, str] | None = None,
                    least: float = 0.8) -> DataFrame:
    """One row per document and notice found in it: ``doc_id``, ``license``, ``containment`` (share
    of the notice's shingles in the best window) and ``first_word`` of that window.  Of notices that
    resemble each other, such as two versions of a license, a place gives only the most alike.

    Case, punctuation and line breaks don't count.  Null and empty texts match nothing; rows that
    repeat an id give rows each."""
    notices = NOTICES if notices is None else notices
    spark: SparkSession = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    result = "doc_id", "license", "containment", "first_word"
    notices = {n: t for n, t in notices.items() if re.search(r"[^\W_]", t)}
    if not notices:
        return rows.select("doc_id", F.lit("").alias("license"), F.lit(0.0).alias("containment"), F.lit(0).alias("first_word")).filter("false")
    names, texts = [F.array(*map(F.lit, x)) for x in (notices, notices.values())]
    known = with_shingles(spark.range(1).select(F.explode(F.map_from_arrays(names, texts)).alias("license", "text"))).collect()

    def settings(name: str, own: list[int]):
        size, step = len(own), max(1, len(own) // 8)
        overlap = least - (step - 1) / 2 / size
        n_bands = bands(1.0 if size < 1 / (1 - least) else overlap / (2 - overlap))
        runs = F.array(*[F.lit(h) for h in own])
        return F.struct(F.lit(name).alias("license"), F.lit(size).alias("size"), F.lit(step).alias("step"), runs.alias("runs"),
                        signature(runs, F.lit(n_bands)).alias("signature"))

    def best_window(n):
        starts = F.sequence(F.lit(0), F.greatest(F.size("runs") - 1, F.lit(0)), n["step"])
        collides = lambda s: F.exists(F.zip_with(signature(F.slice("runs", s + 1, n["size"]), F.size(n["signature"])), n["signature"],
                                                 lambda a, b: a == b), lambda same: same)
        # a copy may begin up to a step away from the window
        near = lambda s: F.slice("runs", F.greatest(s - n["step"], F.lit(0)) + 1, n["size"] + 2 * n["step"])
        share = lambda s: F.size(F.array_intersect(near(s), n["runs"])) / F.size(F.array_distinct(n["runs"]))
        found = F.transform(F.filter(starts, collides), lambda s: F.struct(share(s).alias("containment"), (-s).alias("back"), n["license"].alias("license"), n["size"].alias("size")))
        # no window collides where no shingle is shared
        return F.when(F.arrays_overlap("runs", n["runs"]), F.array_max(found))

    telling = sorted(set().union(*[telling_words(t, least) for t in notices.values()]))
    has_word = reduce(lambda a, b: a | b, [F.contains(F.lower("text"), F.lit(w)) for w in telling])
    found = (with_shingles(rows.filter(has_word))
             .select("doc_id", F.transform(F.array(*[settings(*n) for n in known]), best_window).alias("all"))
             .select("doc_id", F.filter("all", lambda m: m["containment"] >= least).alias("all")))
    same_place = lambda m, o: F.abs(m["back"] - o["back"]) < F.least(m["size"], o["size"])
    better = lambda m: F.exists("all", lambda o: (o["containment"] > m["containment"]) & same_place(m, o))
    found = found.select("doc_id", F.explode(F.filter("all", lambda m: ~better(m))).alias("m"))
    return found.select("doc_id", "m.license", "m.containment", (-F.col("m.back")).alias("first_word")).select(*result)

"""Find license notices in documents by MinHash bands over text windows, in built-in functions only."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

WIDTH = 3  # words in a shingle: some notices have only four or five words
CONTAINED = 0.75  # share of a notice's shingles that a match must contain
MISSED = 0.001  # chance that no band finds a window that contains a notice

GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
    "Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
# Licenses by SPDX identifier, with the name that a short notice gives.
NAMES = {
    "Apache-1.1": "Apache Software License, Version 1.1",
    "Apache-2.0": "Apache License, Version 2.0",
    "MIT": "MIT License",
    "ISC": "ISC License",
    "Zlib": "zlib License",
    "BSL-1.0": "Boost Software License, Version 1.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "MPL-1.1": "Mozilla Public License, version 1.1",
    "MPL-2.0": "Mozilla Public License, version 2.0",
    "EPL-1.0": "Eclipse Public License, version 1.0",
    "EPL-2.0": "Eclipse Public License, version 2.0",
    "CDDL-1.0": "Common Development and Distribution License, version 1.0",
    "EUPL-1.2": "European Union Public Licence, version 1.2",
    "Artistic-2.0": "Artistic License 2.0",
    "OFL-1.1": "SIL Open Font License, Version 1.1",
    "GFDL-1.3": "GNU Free Documentation License, Version 1.3",
    "ODbL-1.0": "Open Database License, version 1.0",
}
# Further wording of common notices.
WORDING = {
    "Apache-2.0": (
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
        "for any damages arising from the use of this software.",
    ),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "GPL-2.0": (GNU_HEADER.format("General Public License", "2"),),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        GNU_HEADER.format("General Public License", "3"),
    ),
    "LGPL-2.1": (GNU_HEADER.format("Lesser General Public License", "2.1"),),
    "LGPL-3.0": (GNU_HEADER.format("Lesser General Public License", "3"),),
    "AGPL-3.0": (GNU_HEADER.format("Affero General Public License", "3"),),
    "MPL-1.1": ("The contents of this file are subject to the Mozilla Public License Version 1.1",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ),
    "EPL-1.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.", "SPDX-License-Identifier: Unlicense"),
    "CC0-1.0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "Licensed under CC0 1.0 Universal.", "SPDX-License-Identifier: CC0-1.0",
    ),
    "all-rights-reserved": ("All rights reserved.",),
}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _notices() -> dict[str, tuple[str, ...]]:
    found = {name: (f"Licensed under the {title}.", f"SPDX-License-Identifier: {name}") for name, title in NAMES.items()}
    for name, texts in WORDING.items():
        found[name] = (*found.get(name, ()), *texts)
    for code, title in CREATIVE_COMMONS.items():
        for version, scope in CREATIVE_VERSIONS.items():
            found[f"CC-{code}-{version}"] = (
                f"Licensed under CC {code} {version}.",
                f"This work is licensed under a Creative Commons {title} {version} {scope} License.",
                f"SPDX-License-Identifier: CC-{code}-{version}",
            )
    return found


NOTICES = _notices()


def bands_for(similarity: float, missed: float = MISSED) -> int:
    """Number of one-row bands that misses a pair of the given Jaccard similarity with at most this chance."""
    return math.ceil(math.log(missed) / math.log(1 - similarity))


def permutation(k: int) -> Callable[[Column], Column]:
    """The k-th of the hash functions whose minima make up a signature."""
    return lambda x: F.xxhash64(x, F.lit(k))


def notice_table(spark: SparkSession, notices: Mapping[str, tuple[str, ...]] = NOTICES) -> DataFrame:
    """The notices as ``license``, ``notice`` (its number), ``shingles`` and ``reach``, the power of two that holds them."""
    rows = [(name, n, text) for n, (name, text) in enumerate((k, t) for k, texts in notices.items() for t in texts)]
    table = spark.createDataFrame(rows, "license string, notice int, text string")
    return table.withColumn("shingles", shingles(F.col("text"))).select(
        "license", "notice", "shingles", F.expr("cast(greatest(1, pow(2, ceil(log2(size(shingles))))) as int)").alias("reach")
    )


def differences(table: list[Row]) -> list[list[list[int]]]:
    """For each notice, what it has beyond every notice of another license that holds half of its shingles."""
    sets = [set(row["shingles"]) for row in table]
    return [
        [sorted(own - other) for b, other in zip(table, sets, strict=True)
         if a["license"] != b["license"] and 2 * len(own & other) >= len(own) and own - other]
        for a, own in zip(table, sets, strict=True)
    ]


def shingles(text: Column) -> Column:
    """Hashes of all whole runs of three words, in order; case and punctuation don't count."""
    words = F.split(F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")

    def runs(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - WIDTH)
        hashes = F.transform(starts, lambda i: F.xxhash64(*[w[i + k] for k in range(WIDTH)]))
        return F.when(F.size(w) >= WIDTH, hashes).otherwise(F.array().cast("array<long>"))

    # As a lambda's variable the words are split once, not once for each run.
    return F.transform(F.array(words), runs)[0]


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, tuple[str, ...]] = NOTICES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Report which license notices each document contains.

    A text is cut into windows that overlap by half. Window lengths follow the notices' lengths, so one window holds
    a notice wherever it stands, and their similarity has a floor that sets the number of MinHash bands. Windows
    that share a band with a notice are candidates, and a notice counts when the window contains three quarters of
    its shingles. It must also contain three quarters of what tells the notice from that of each related license, so
    versions and variants don't stand in for each other. Texts and windows without a single shingle of any notice are passed over first, which loses nothing.

    Returns a row per document and license found: ``doc_id``, ``license``, ``containment`` (of the best match) and
    ``word``, the 0-based place of the first matching window. Null or short texts and empty tables give no rows;
    repeated rows are reported once.
    """
    table = notice_table(docs.sparkSession, notices).collect()
    known = F.array(*[F.lit(x) for x in sorted({x for row in table for x in row["shingles"]})])
    reaches = sorted({row["reach"] for row in table})
    # A notice fills over half of its reach; its window spans twice the reach.
    bands = bands_for(CONTAINED * 0.5 / 2.0)

    def banded(df: DataFrame, *columns: str) -> DataFrame:
        lows = [F.array_min(F.transform("shingles", permutation(k))) for k in range(bands)]
        return df.select(*columns, "reach", "shingles", F.posexplode(F.array(*lows)).alias("band", "low"))

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).filter("text is not null")
    related = F.filter(F.array(shingles(F.col("text"))), lambda all_: F.arrays_overlap(all_, known))
    marked = texts.select("doc_id", F.explode(related).alias("all"))
    windows = (
        marked.select("doc_id", "all", F.explode(F.array(*map(F.lit, reaches))).alias("reach"))
        .select("doc_id", "all", "reach", F.explode(F.expr("sequence(0, size(all) - 1, reach)")).alias("word"))
        .select("doc_id", "reach", "word", F.slice("all", F.col("word") + 1, 2 * F.col("reach")).alias("shingles"))
        .filter(F.arrays_overlap("shingles", known))
    )
    told = docs.sparkSession.createDataFrame(
        [(*row, apart) for row, apart in zip(table, differences(table), strict=True)],
        "license string, notice int, shingles array<long>, reach int, apart array<array<long>>",
    )
    templates = banded(told, "license", "notice", "apart").withColumnRenamed("shingles", "wanted")
    # Broadcast: the notices are a mapping in the caller's memory, so they don't grow with the corpus, and no window moves.
    templates = F.broadcast(templates)
    contained = F.size(F.array_intersect("wanted", "shingles")) / F.size(F.array_distinct("wanted"))
    distinct = F.forall("apart", lambda d: F.size(F.array_intersect(d, "shingles")) >= CONTAINED * F.size(d))
    return (
        banded(windows, "doc_id", "word").join(templates, ["reach", "band", "low"])
        .withColumn("containment", contained).filter((F.col("containment") >= CONTAINED) & distinct)
        .groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.min("word").alias("word"))
    )

"""Licence notices in documents, found with DataFrame functions alone.

Notices are matched as sets of three-word shingles.  A text is read in windows
of a power of two words that overlap by half; a notice is looked for in windows
at least twice its length, so wherever it stands, one window holds all of it.
Min-hashes of a window and a notice that agree in any band make the notice a
candidate, and the share of its shingles that the window holds decides.

A window that holds a notice is like it by ``SIMILARITY`` or more.  With one
min-hash in a band, the two miss each other with a probability of
``(1 - SIMILARITY) ** BANDS``, about 1 in 100,000.  Of each notice the rarest
shingles are chosen, one more than it may lack; windows without any of them
cannot match and are left out before hashing.

Full licence texts are found by their title or a passage that only they hold.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolens.sources.tables import read_table

# Licence identifiers with the notices by which texts declare them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
            "fee is hereby granted"),
    ("LGPL", "under the terms of the GNU Lesser General Public License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("all rights reserved", "All rights reserved"),
    ("AGPL-3.0", "terms of the GNU Affero General Public License as published by the Free Software Foundation, "
                 "either version 3 of the License"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    ("GPL-2.0", "terms of the GNU General Public License as published by the Free Software Foundation; "
                "either version 2 of the License"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "terms of the GNU General Public License as published by the Free Software Foundation, "
                "either version 3 of the License"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL", "under the terms of the GNU Library General Public License"),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "MIT License Copyright (c)"),
    ("MIT", "licensed under MIT"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
]
# Names that follow "under the" and the like.
_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License version 3", "GNU Affero General Public License v3", "GNU AGPLv3", "AGPLv3", "AGPL-3.0"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"],
    "BSD": ["BSD License", "BSD 2-Clause", "BSD 3-Clause", "2-Clause BSD", "3-Clause BSD", "New BSD License", "Simplified BSD License"],
    "CC0-1.0": ["CC0 1.0"],
    "GPL-2.0": ["GNU General Public License version 2", "GNU General Public License v2", "GNU GPLv2", "GPLv2", "GPL v2", "GPL version 2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License version 3", "GNU General Public License v3", "GNU GPLv3", "GPLv3", "GPL v3", "GPL version 3", "GPL-3.0"],
    "ISC": ["ISC License"],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPL"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "MPL 2.0"],
    "Unlicense": ["Unlicense"],
}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
NOTICES += [(license, f"{form} {name}") for license, names in _NAMES.items() for name in names
            for form in ("under the", "licensed under", "released under", "terms of the")]
NOTICES += [(license, f"SPDX-License-Identifier: {license}") for license in _NAMES]
for _kind, _name in _CREATIVE_COMMONS.items():
    NOTICES.append((f"CC-{_kind}", f"Creative Commons {_name} License"))
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NOTICES += [(f"CC-{_kind}-{_version}", notice) for notice in (
            f"under CC {_kind} {_version}", f"Creative Commons {_name} {_version}",
            f"creativecommons.org/licenses/{_kind.lower()}/{_version}", f"SPDX-License-Identifier: CC-{_kind}-{_version}")]
BANDS = 64
SIMILARITY = 1 / 6
CONTAINED = 0.9


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _shingles(words: Column) -> Column:
    """The distinct runs of three words."""
    places = F.when(F.size(words) > 2, F.sequence(F.lit(1), F.size(words) - 2)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(places, lambda i: F.array_join(F.slice(words, i, F.lit(3)), " ")))


def _bands(shingles: Column) -> Column:
    """The smallest hash under each of ``BANDS`` seeds."""
    hashes = F.transform(shingles, lambda s: F.xxhash64(s))
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)),
                       lambda seed: F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, seed))))


def _once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``rows`` with a column that is computed once per row.

    The optimizer copies a plain expression to every place that uses the column,
    even into a function that runs for each word; it does not copy a generator."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """Notices with their shingles and the size of the windows in which they are looked for."""
    rows = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(text).alias("notice")) for name, text in notices))
    words = spark.range(1).select(F.inline(rows)).withColumn("words", _words("notice")).where(F.size("words") > 2)
    size = F.pow(F.lit(2), F.ceil(F.log2(2 * F.size("words")))).cast("int")
    return words.select("license", "notice", _shingles(F.col("words")).alias("wanted"), size.alias("window"))


def _telling(notices: list[list[str]], contained: float) -> list[list[str]]:
    """The words of shingles of which every text that holds ``contained`` of a notice has one."""
    held = Counter(shingle for wanted in notices for shingle in wanted)
    found = set()
    for wanted in notices:
        lacking = int(len(wanted) * (1 - contained) + 1e-9)
        found.update(sorted(wanted, key=lambda s: (held[s], -len(s), s))[:lacking + 1])
    return [shingle.split(" ") for shingle in sorted(found)]


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, id_col: str = "doc_id",
                    text_col: str = "text", contained: float = CONTAINED) -> DataFrame:
    """One row per document and licence whose notice it holds: the share of the notice's shingles
    found (``contained``) and the first word of the window that holds most, or the earliest such.

    ASCII case, punctuation and line breaks make no difference.  NULL and short
    texts match nothing.  Rows that share an id are reported together, NULL ids
    too.  Notices are a parameter of bounded size, held by every task; those of
    fewer than three words are not looked for."""
    table = notice_table(docs.sparkSession, notices)
    known = _telling([r[0] for r in table.select("wanted").collect()], contained)
    sizes = [r[0] for r in table.select("window").distinct().collect()]

    texts = _once(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "words", _words(F.col("text")))
    texts = texts.where(F.size("words") > 2)
    # Most words are ruled out by the first test, before any shingle is put together.
    first, second = (sorted({words[k] for words in known}) for k in (0, 1))
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 3), lambda i: (
        F.get("words", i).isin(first) & F.get("words", i + 1).isin(second)
        & F.array_join(F.slice("words", i + 1, F.lit(3)), " ").isin([" ".join(words) for words in known])))
    marked = _once(texts, "places", places).where(F.size("places") > 0)

    def windows_at(i: Column, size: Column) -> Column:
        half = (size / 2).cast("int")
        start = F.floor(i / half).cast("int") * half
        return F.array(start, F.greatest(start - half, F.lit(0)))

    windows = marked.select("id", "words", "places", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")).alias("window"))
    starts = F.array_distinct(F.flatten(F.transform("places", lambda i: windows_at(i, F.col("window")))))
    windows = windows.select("id", "words", "window", F.explode(starts).alias("start"))
    windows = _once(windows, "part", F.slice("words", F.col("start") + 1, F.col("window")))
    windows = _once(windows.select("id", "window", "start", "part"), "shingles", _shingles(F.col("part")))
    windows = _once(windows.select("id", "window", "start", "shingles"), "bands", _bands(F.col("shingles")))

    retrieved = F.broadcast(table.withColumn("notice_bands", _bands(F.col("wanted"))))
    # Each band has a seed of its own, so equal hashes are of the same band.
    found = windows.join(retrieved, "window").where(F.arrays_overlap("bands", "notice_bands"))
    share = F.size(F.array_intersect("wanted", "shingles")) / F.size("wanted")
    best = F.min(F.struct((-F.col("share")).alias("share"), "start")).alias("best")
    return (found.withColumn("share", share).where(F.col("share") >= contained).groupBy("id", "license").agg(best)
            .select(F.col("id").alias(id_col), "license", (-F.col("best.share")).alias("contained"), F.col("best.start").alias("first_word")))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences that each document declares by a known notice."""
    return license_notices(read_table(spark, source_dir, "documents"))

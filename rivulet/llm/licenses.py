"""Find the licence of each file: by its notices, else from the nearest directory above.

The whole text of every file that speaks of a licence is compared with templates as
TF-IDF vectors, in overlapping windows as long as the template.  Line ends and comment
marks do not count, so a notice may wrap over lines or stand inside a long one.  Word
weights come from all such files of the corpus; words of no template weigh 1.  A window
must hold the words that name the licence.  An SPDX line names the file's licence
itself; else it is the best template with a cosine of ``LEAST`` or more.  Files without one
inherit from the nearest directory above them that holds a licence file; the
paths of all directories above a file are joined with those of licence files.  A
licence file like none of the templates is ``unknown``, and so is what lies below it:
its terms hold there, whatever a directory further up says.

Defined results for odd rows: a null or empty text has no notice; a null path
has no directory and inherits nothing; equal paths share what their directory
gives; ties between templates go to the first name; an empty table gives an
empty result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.tables import stored

_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} Public License as published by "
    "the Free Software Foundation, either version {1} of the License, or (at your option) any later version. This program is distributed in "
    "the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
    "PARTICULAR PURPOSE. See the GNU {0} Public License for more details."
)
#: SPDX name, words that a notice must hold, and wording of usual notices and of the first lines of licence texts
TEMPLATES = [
    ("Apache-2.0", "apache", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "apache", "you may not use this file except in compliance with the Apache License"),
    (
        "Apache-2.0", "apache",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("Apache-2.0", "apache", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MIT", "mit", "Released under the MIT License"),
    ("MIT", "charge", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    (
        "MIT", "charge",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so",
    ),
    ("GPL-3.0", "general public 3", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "general public 3", _GNU.format("General", 3)),
    ("GPL-3.0", "general public 3", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "general public 2", "This program is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "general public 2", _GNU.format("General", 2)),
    ("GPL-2.0", "general public 2", "GNU General Public License Version 2, June 1991"),
    ("LGPL-3.0", "lesser public 3", "licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "lesser public 3", _GNU.format("Lesser General", 3)),
    ("LGPL-3.0", "lesser public 3", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("MPL-2.0", "mozilla", "subject to the terms of the Mozilla Public License, version 2.0"),
    ("MPL-2.0", "mozilla", "Mozilla Public License Version 2.0"),
    ("BSD-3-Clause", "redistribution", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-NC-4.0", "cc nc", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "cc by", "Licensed under CC BY 4.0"),
    ("CC0-1.0", "cc0", "dedicated to the public domain under CC0 1.0"),
]
SPDX = r"SPDX-License-Identifier:[ \t(]*([\w.+-]+(?:[ \t]+(?:OR|AND|WITH)[ \t]+[\w.+-]+)*)"
NOTICE = r"(?i)licen[cs]|permission is hereby|redistribution and use|public domain"
LICENSE_FILE = r"(?i)^(un)?(licen[cs]e|copying)([.-].*)?$"
#: often only a list of authors, so it counts if it has a known notice
NOTICE_FILE = r"(?i)^notice([.-].*)?$"
UNKNOWN = "unknown"
LEAST = 0.6
#: words that are compared at a time
BLOCK = 4096


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?=\s|$)"), "")


class NoticeTable:
    """Templates as weighted word vectors."""

    def __init__(self, idf: dict[str, float], rare: float) -> None:
        self.place = {word: i for i, word in enumerate(template_words())}
        self.idf = np.array([idf.get(word, rare) for word in self.place])
        self.templates = []
        for name, telling, wording in TEMPLATES:
            words = _split(wording)
            vector = np.bincount([self.place[w] for w in words], minlength=len(self.place)) * self.idf
            self.templates.append((name, [self.place[w] for w in telling.split()], len(words), vector / np.linalg.norm(vector)))
        self.longest = max(length for _, _, length, _ in self.templates)

    def best(self, words: list[str]) -> tuple[float, str | None]:
        """Highest cosine of any window and the licence it stands for; the first template of equals."""
        score, license_ = 0.0, None
        others = len(self.place)
        places = np.array([self.place.get(w, others) for w in words], np.int64)
        for first in range(0, max(1, len(words) - self.longest), BLOCK):
            block = places[first : first + BLOCK + self.longest]
            until = np.zeros((len(block) + 1, others + 1), np.int32)
            until[np.arange(1, len(block) + 1), block] = 1
            np.cumsum(until, axis=0, out=until)
            for name, telling, length, vector in self.templates:
                length = min(length, len(block))
                starts = np.arange(len(block) - length + 1)
                starts = starts[(until[starts + length][:, telling] > until[starts][:, telling]).all(1)]
                if len(starts):
                    counts = until[starts + length] - until[starts]
                    weighed = counts[:, :others] * self.idf
                    found = round(float((weighed @ vector / np.sqrt((weighed * weighed).sum(1) + counts[:, others])).max()), 9)
                    if found > score:
                        score, license_ = found, name
        return score, license_


def _split(text: str) -> list[str]:
    return re.findall(r"(?:[^\W_]|\.(?!\s|$))+", text.lower())


def template_words() -> list[str]:
    return sorted({word for _, _, wording in TEMPLATES for word in _split(wording)})


def license_notices(files: DataFrame, key: str) -> DataFrame:
    """(key, license, score) of files with an SPDX line or a notice like one of the templates."""
    spdx = F.regexp_replace(F.regexp_extract("text", SPDX, 1), r"(?:-only|-or-later|\+)(?=\s|$)", "")
    noted = files.filter(F.regexp_like("text", F.lit(NOTICE))).select(key, spdx.alias("spdx"), _words(F.col("text")).alias("words"))
    noted = stored(noted, "licence-texts")
    total = noted.count() + 1.0
    known = F.array_intersect("words", F.array(*map(F.lit, template_words())))
    # one row for each word of the templates at most
    idf = {r["word"]: math.log(total / r["count"]) + 1 for r in noted.select(F.explode(known).alias("word")).groupBy("word").count().collect()}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = NoticeTable(idf, math.log(total) + 1)
        for batch in batches:
            found = [(1.0, s.as_py()) if s.as_py() else table.best(w.as_py()) for s, w in zip(batch.column("spdx"), batch.column("words"), strict=True)]
            columns = [pa.array([n for _, n in found], pa.string()), pa.array([s for s, _ in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column(key), *columns], [key, "license", "score"])

    scores = noted.mapInArrow(compare, f"{key} {files.schema[key].dataType.simpleString()}, license string, score double")
    best = F.max(F.struct("score", "license")).alias("best")
    return scores.filter(F.col("score") >= LEAST).groupBy(key).agg(best).select(key, "best.license", "best.score")


def with_licenses(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, ``path``, ``license``, ``score`` and ``inherited_from`` of each file (key, path, text)."""
    parts = F.split("path", "/")
    written = F.coalesce(F.length(F.trim("text")) > 0, F.lit(False))
    places = files.select(key, "path", written.alias("written"), F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))).alias("folders"), F.element_at(parts, -1).alias("name"))
    terms = F.regexp_like("name", F.lit(LICENSE_FILE)) & F.col("written")
    own = places.join(license_notices(files, key), key, "left").withColumn("license", F.coalesce("license", F.when(terms, F.lit(UNKNOWN))))
    own = stored(own.drop("written"), "file-licenses")
    folder = F.array_join("folders", "/")
    gives = F.regexp_like("name", F.lit(LICENSE_FILE)) | F.regexp_like("name", F.lit(NOTICE_FILE))
    known = F.min(F.when(F.col("license") != UNKNOWN, F.col("license")))
    given = own.filter(gives & F.col("license").isNotNull()).groupBy(folder.alias("folder")).agg(F.coalesce(known, F.lit(UNKNOWN)).alias("given"))
    # each folder once, so that a large one costs no more than a small one
    folders = own.filter("license is null and path is not null").select(folder.alias("own_folder"), "folders").distinct()
    above = folders.select("own_folder", F.explode(F.sequence(F.lit(0), F.size("folders"))).alias("depth"), "folders")
    above = above.select("own_folder", "depth", F.array_join(F.slice("folders", F.lit(1), F.col("depth")), "/").alias("folder"))
    nearest = above.join(given, "folder").groupBy("own_folder").agg(F.max(F.struct("depth", "folder", "given")).alias("nearest"))
    found = own.withColumn("own_folder", F.when(F.col("license").isNull(), folder)).join(nearest, "own_folder", "left")
    return found.select(
        key, "path", F.coalesce("license", "nearest.given").alias("license"), "score", F.col("nearest.folder").alias("inherited_from")
    )

"""The licence of every file: what its own text says, or else what its directories say.

Whole files and their comments are compared with the standard licence texts
and source headers by TF-IDF cosine, and lines that mention a licence with
short notices. A file without a match takes the licence of the nearest
directory above it that has a licence file. All steps are joins and
expressions of Spark.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.tables import stored

#: Notices by which common licences are named.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted; BSD 3-Clause License",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License, CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0",
}

_FREE = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} "
         "License as published by the Free Software Foundation; either version {1} of the License, or (at your option) any "
         "later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
         "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} License for more "
         "details. You should have received a copy of the GNU {0} License along with this program; if not, ")
_GNU = {"GPL-2.0": ("General Public", "2"), "GPL-3.0": ("General Public", "3"), "AGPL-3.0": ("Affero General Public", "3"),
        "LGPL-2.1": ("Lesser General Public", "2.1"), "LGPL-3.0": ("Lesser General Public", "3")}
_ENDS = ("see <https://www.gnu.org/licenses/>.",
         "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.")
#: Headers by which source files name their licence.
HEADERS = [(name, _FREE.format(*terms) + end) for name, terms in _GNU.items() for end in _ENDS] + [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
     "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
     "required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" "
     "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
     "governing permissions and limitations under the License."),
    ("Apache-2.0", "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the "
     "NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF licenses this "
     "file to You under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
     "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
     "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
     "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
     "governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
     "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MIT", "MIT License"), ("MIT", "The MIT License (MIT)"), ("Apache-2.0", "Apache License Version 2.0"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2"), ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"),
]

_WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
_MENTION = r"(?i)licen[cs]e|copyright|redistribution|\bcc[ -]by\b"
#: Block comments, and runs of lines that begin as comments do.
_COMMENT = (r"(?s:/\*.*?\*/)|(?s:<!--.*?-->)|(?s:\"{3}.*?\"{3})|(?s:'{3}.*?'{3})|"
            r"(?m:(?:^[ \t]*+(?:#|//|--|[*;%!]|dnl\b|(?i:rem)\b)[^\r\n]*+(?:\r?\n|\r|\z))++)")
#: Lines that name the holder of a copyright, which differ from file to file.
_HOLDER = r"(?im)^.*(?:copyright(?: \(c\)| ©)? [0-9<\[y]|copyright \(c\)|\(c\) [0-9]|all rights reserved).*$"
#: What a comment says before its first line about a licence.
_BEFORE = r"(?ims)\A.*?(?=^[^\r\n]*(?:licen[cs]e|redistribut|free software|permission))"
_SPDX = r"SPDX-License-Identifier:[ \t]*(\(?[A-Za-z0-9.+-]+(?:[ ()]+[A-Za-z0-9.+-]+)*\)?)"


def standard_texts() -> list[tuple[str, str]]:
    """Names and texts of common licences, and of their source headers."""
    files = sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))
    return [(f.stem, re.sub(_HOLDER, "", f.read_text("utf-8"))) for f in files] + HEADERS


def _alike(units: DataFrame, templates: Iterable[tuple[str, str]], least: float, damped: bool) -> DataFrame:
    """``path``, ``licence`` and ``similarity`` of units (``path``, ``unit``, ``text``) that are like a template.

    ``damped`` lets a term's weight grow with the logarithm of its count, as long texts repeat common words.
    """
    counts = [(name, Counter(re.findall(_WORD, text.lower()))) for name, text in templates]
    held = Counter(term for _, terms in counts for term in terms)
    idf = {term: math.log(1 + len(counts) / n) for term, n in held.items()}
    rows = []
    for k, (name, terms) in enumerate(counts):
        own = {t: (1 + math.log(n) if damped else n) * idf[t] for t, n in terms.items()}
        norm = math.sqrt(sum(w * w for w in own.values()))
        rows += [(k, name, t, w / norm) for t, w in own.items()]
    spark = units.sparkSession
    table = spark.createDataFrame(rows, "template int, licence string, term string, weight double")
    known = spark.createDataFrame(list(idf.items()), "term string, idf double")
    terms = units.select("path", "unit", F.explode(
        F.regexp_extract_all(F.lower("text"), F.lit(f"({_WORD})"))).alias("term"))
    counted = terms.groupBy("path", "unit", "term").agg(F.count("*").alias("n"))
    weighted = counted.join(F.broadcast(known), "term", "left").withColumn(
        "own", (1 + F.log("n") if damped else F.col("n")) * F.coalesce("idf", F.lit(math.log(1 + len(counts))))).drop("idf")
    norms = weighted.groupBy("path", "unit").agg(F.sqrt(F.sum(F.col("own") ** 2)).alias("norm"))
    products = weighted.join(F.broadcast(table), "term").groupBy("path", "unit", "template", "licence").agg(
        F.sum(F.col("own") * F.col("weight")).alias("product"))
    similarity = F.round(F.col("product") / F.col("norm"), 9)  # equal texts tie, in whatever order their terms were added
    return products.join(norms, ["path", "unit"]).withColumn("similarity", similarity).where(
        F.col("similarity") >= least).select("path", "licence", "similarity")


def stated_licences(files: DataFrame, templates: Mapping[str, str] = TEMPLATES, least: float = 0.7) -> DataFrame:
    """``path``, ``licence`` and ``similarity`` of files that state a licence.

    An SPDX identifier counts first, as it stands there. Next comes the whole
    file or a comment that is like a standard text, then a line that is like
    one of ``templates``. Of several, the most similar counts, then the first
    by name.
    """
    files = stored(files.where(F.col("text").rlike(_MENTION)).select("path", "text"), "mentions")  # few of all files

    def units(texts):
        return files.select("path", F.explode(F.array_distinct(texts)).alias("text")).where(
            F.col("text").rlike(_MENTION)).withColumn("unit", F.xxhash64("text")).dropDuplicates(["path", "unit"])

    comments = F.transform(F.regexp_extract_all("text", F.lit(_COMMENT), F.lit(0)),
                           lambda c: F.regexp_replace(F.regexp_replace(c, _HOLDER, ""), _BEFORE, ""))
    whole = F.array(F.regexp_replace("text", _HOLDER, ""))
    named = files.select("path", F.regexp_extract("text", _SPDX, 1).alias("licence"), F.lit(1.0).alias("similarity"))
    found = named.where("licence <> ''").withColumn("rank", F.lit(2)).unionByName(
        _alike(units(F.concat(whole, comments)), standard_texts(), least, damped=True).withColumn("rank", F.lit(1))).unionByName(
        _alike(units(F.split("text", r"\R")), templates.items(), least, damped=False).withColumn("rank", F.lit(0)))
    best = F.max(F.struct("rank", "similarity", F.expr("transform(split(licence, ''), c -> -ascii(c))").alias("order"), "licence"))
    return found.groupBy("path").agg(best.alias("best")).select("path", "best.licence", "best.similarity")


def file_licences(files: DataFrame, templates: Mapping[str, str] = TEMPLATES, least: float = 0.7,
                  licence_file: str = r"(?i)^(licen[cs]e|copying)") -> DataFrame:
    """``files`` with ``licence``, ``similarity``, ``origin`` and ``from_directory`` added.

    ``files`` has ``path`` (parts joined by ``/``) and ``text``. ``origin`` is
    ``own`` if the file states a licence; ``inherited`` if only a licence file
    in its directory or one above does, the nearest counting (of several in
    one directory, the most similar); else null, as are the others. A null
    path or text states and inherits nothing. Columns of ``files`` that have
    one of the new names are replaced.
    """
    new = ["licence", "similarity", "origin", "from_directory"]
    files = files.drop(*new)
    directory = F.regexp_replace("path", r"/?[^/]*$", "")
    stated = stored(stated_licences(files, templates, least), "stated")
    here = stated.where(F.element_at(F.split("path", "/"), -1).rlike(licence_file)).groupBy(
        directory.alias("_above")).agg(F.max(F.struct("similarity", "licence")).alias("_given"))
    parts = F.split("_directory", "/")
    above = files.where("path is not null").select(directory.alias("_directory")).distinct().withColumn(
        "_above", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)),
                                        lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))))
    nearest = above.join(here, "_above").groupBy("_directory").agg(
        F.max_by(F.struct("_above", "_given"), F.length("_above")).alias("_nearest"))
    own = stated.select(F.col("path").alias("_path"), F.struct("similarity", "licence").alias("_own"))
    joined = files.withColumn("_directory", directory).join(own, F.col("path") == F.col("_path"), "left").join(
        nearest, "_directory", "left")
    found = F.coalesce("_own", "_nearest._given")
    inherits = F.col("_own").isNull() & F.col("_nearest").isNotNull()
    return joined.select(
        *files.columns, found["licence"].alias("licence"), found["similarity"].alias("similarity"),
        F.when(F.col("_own").isNotNull(), "own").when(inherits, "inherited").alias("origin"),
        F.when(inherits, F.col("_nearest._above")).alias("from_directory"))

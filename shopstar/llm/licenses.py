"""Licences of files, from their own notices or the nearest licence file above them.

A file's SPDX tags name its licence.  Otherwise its header blocks, the sentences in
them and, for a licence file, its whole text are compared with notices and full
licence texts by the cosine of TF-IDF vectors over words and pairs of words.  A file
without a notice inherits the licence of the closest directory that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.shipping import ship_with_udfs
from shopstar.llm.frames import documents, staged

ship_with_udfs(__name__)

PROPRIETARY = "LicenseRef-Proprietary"
_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by "
    "the Free Software Foundation, either version {1} of the License, or (at your option) any later version. "
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. "
    "You should have received a copy of the GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>"
)
_GNU_NAMES = [
    ("GPL-2.0", "General Public License", "GPL", "2"),
    ("GPL-3.0", "General Public License", "GPL", "3"),
    ("LGPL-2.1", "Lesser General Public License", "LGPL", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "LGPL", "3"),
    ("AGPL-3.0", "Affero General Public License", "AGPL", "3"),
]
_SHORT_NAMES = [
    ("Apache-2.0", "Apache 2.0"), ("BSD-2-Clause", "BSD 2-Clause"), ("BSD-3-Clause", "BSD 3-Clause"), ("BSD-3-Clause", "BSD"),
    ("ISC", "ISC"), ("MIT", "MIT"), ("MPL-2.0", "MPL 2.0"),
]
#: SPDX identifiers and the usual wording of each licence's notices.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License",
    ),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("CC-BY-4.0", "Licensed under Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("ISC", "Licensed under the ISC License"),
    ("MIT", "Released under the MIT License"),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/",
    ),
    *((f"{spdx}-only", f"This work is licensed under the GNU {name}, version {v}") for spdx, name, _, v in _GNU_NAMES),
    *((f"{spdx}-only", f"Licensed under the {short} version {v}") for spdx, _, short, v in _GNU_NAMES),
    *((f"{spdx}-or-later", _GNU.format(name, v)) for spdx, name, _, v in _GNU_NAMES),
    *((spdx, f"License: {name}") for spdx, name in _SHORT_NAMES),
    *((spdx, f"This software is distributed under the terms of the {name} license") for spdx, name in _SHORT_NAMES),
    (PROPRIETARY, "All rights reserved"),
]
#: Full licence texts, one file per SPDX identifier.
TEXTS = Path(__file__).with_name("license_texts")
#: Words of which every part of a notice has at least one.
NOTICE = r"(?i)licen[sc]e|permission|reserved|redistribut|warrant(y|ies)|\bA?L?GPL"
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice)(\..*)?$"
LEAST_SIMILARITY = 0.6

_NOTICE, _LICENCE_FILE = re.compile(NOTICE), re.compile(LICENCE_FILE)
_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([\w.+:-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+:-]+)*|\([^)\r\n]*\))")
_MARGIN = re.compile(r"(?m)^[ \t]*(?:/\*+|\*+/?|//+|#+|--+|;+|%+|<!--|\"\"\"|\.\.)?[ \t]*")
_SENTENCE = re.compile(r"(?<=[.;!?])\s+(?=[^\W\d_a-z])")
_VERSION = re.compile(r"(?:\bversion|v)[\s.]*(?=\d)")


def terms(text: str) -> Counter:
    """Words, numbers and neighbouring pairs; ``v3``, ``version 3`` and ``3.0`` are one."""
    text = re.sub(r"(?<=\d)\.0\b", "", _VERSION.sub(" ", text.lower().replace("licence", "license")))
    words = re.findall(r"[^\W\d_]+|\d+", text)
    return Counter(words) + Counter(zip(words, words[1:]))


class Matcher:
    """Compares passages with templates, given as licence names and texts."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        vectors = [terms(text) for _, text in templates]
        having = defaultdict(set)
        for name, vector in zip(self.names, vectors):
            for term in vector:
                having[term].add(name)
        every = len(set(self.names)) + 1
        # Rare among the licences means telling; a word that none has says little about which one it is.
        self.rarity = {term: math.log(every / len(names)) for term, names in having.items()}
        self.unseen = math.log(every) / 4
        self.holders: dict = defaultdict(list)
        for i, vector in enumerate(vectors):
            norm = self._norm(vector)
            for term, n in vector.items():
                self.holders[term].append((i, n * self.rarity[term] / norm))

    def _norm(self, vector: Counter) -> float:
        return math.sqrt(sum((n * self.rarity.get(term, self.unseen)) ** 2 for term, n in vector.items()))

    def closest(self, passage: str) -> tuple[float, str]:
        """The highest cosine and its licence."""
        vector = terms(passage)
        dots = [0.0] * len(self.names)
        for term, n in vector.items():
            for i, weight in self.holders.get(term, ()):
                dots[i] += n * self.rarity[term] * weight
        best = max(range(len(dots)), key=lambda i: (dots[i], self.names[i]))
        return dots[best] / (self._norm(vector) or 1.0), self.names[best]

    def license_of(self, path: str | None, text: str) -> tuple[float, str] | None:
        """Similarity and licence of the file's own notice.

        Several SPDX tags hold together.  The whole of a licence file counts before its
        parts, which may name other licences, and a reservation of rights only where no
        licence is granted.
        """
        if tags := sorted(set(_TAG.findall(text))):
            return 1.0, " AND ".join(f"({t})" if " OR " in t and len(tags) > 1 and t[0] != "(" else t for t in tags)
        if _LICENCE_FILE.search((path or "").rpartition("/")[2]):
            whole = self.closest(text)
            if whole[0] >= LEAST_SIMILARITY:
                return whole
        found = [m for p in set(passages(text)) if (m := self.closest(p))[0] >= LEAST_SIMILARITY]
        return max(found, key=lambda m: (m[1] != PROPRIETARY, m), default=None)


def passages(text: str) -> Iterator[str]:
    """Lines, sentences and blocks with a notice's words, and all those blocks as one."""
    blocks = [b for b in re.split(r"(?:\r?\n|\r)[ \t]*(?:\r?\n|\r)\s*", text) if _NOTICE.search(b)]
    for block in blocks:
        plain = _MARGIN.sub("", block)
        yield plain
        yield from filter(_NOTICE.search, re.split(r"[\r\n]+", plain))
        yield from filter(_NOTICE.search, _SENTENCE.split(plain))
    if len(blocks) > 1:
        yield "\n".join(blocks)


def known_templates() -> list[tuple[str, str]]:
    """Notices and full texts."""
    return TEMPLATES + [(f.stem, f.read_text("utf-8")) for f in sorted(TEXTS.glob("*.txt"))]


def own_licenses(files: DataFrame) -> DataFrame:
    """``path, own`` of the ``path, text`` rows with a notice; ``own`` has ``similarity, license``."""
    templates = known_templates()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(templates)
        for batch in batches:
            found = [matcher.license_of(p.as_py(), t.as_py()) for p, t in zip(batch["path"], batch["text"])]
            rows = [f and {"similarity": f[0], "license": f[1]} for f in found]
            kind = pa.struct([("similarity", pa.float64()), ("license", pa.string())])
            yield pa.RecordBatch.from_pydict({"path": batch["path"], "own": pa.array(rows, kind)})

    noticed = files.where(F.col("text").rlike(NOTICE)).select("path", "text")
    return noticed.mapInArrow(run, "path string, own struct<similarity:double,license:string>").where("own is not null")


def file_licenses(files: DataFrame) -> DataFrame:
    """One row per file of ``path, text``: ``path, license, similarity, source, inherited_from``.

    ``source`` is ``notice``, ``directory`` or, where no licence is found, ``none`` with
    null details.  Of several notices the closest to its template counts, and one
    that grants a licence before one that reserves all rights.  Null texts
    have no notice and null paths inherit nothing.  Paths are separated by ``/`` and
    distinct; other columns are ignored.
    """
    files = files.select("path", "text")
    named = staged(files.select("path").join(own_licenses(files), "path", "left"), "file-notices")
    parts = F.split("path", "/")
    directory = F.regexp_replace("path", "/?[^/]*$", "")
    licensed = (
        named.where(F.col("own").isNotNull() & F.element_at(parts, -1).rlike(LICENCE_FILE))
        .groupBy(directory.alias("directory"))
        .agg(F.max("own").alias("inherited"))
    )
    bare = named.where(F.col("own").isNull())
    steps = F.split("below", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    above = (
        bare.select(directory.alias("below")).where("below is not null").distinct()  # each directory once
        .select("below", F.explode(F.array_distinct(ancestors)).alias("directory"))
    )
    nearest = above.join(licensed, "directory").groupBy("below").agg(
        F.max(F.struct(F.length("directory").alias("depth"), "directory", "inherited")).alias("near")
    )
    return (
        named.withColumn("below", directory)
        .join(nearest, "below", "left")
        .select(
            "path",
            F.coalesce("own.license", "near.inherited.license").alias("license"),
            F.coalesce("own.similarity", "near.inherited.similarity").alias("similarity"),
            F.when(F.col("own").isNotNull(), "notice").when(F.col("near").isNotNull(), "directory").otherwise("none").alias("source"),
            F.when(F.col("own").isNull(), F.col("near.directory")).alias("inherited_from"),
        )
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence of every document: ``doc_id, license, similarity, source``.

    Each document is a file in the directory of its source.  The table has no licence
    files of its own, so a licence here comes from the document's own text.
    """
    docs = documents(spark, base_dir)
    files = docs.select(F.concat_ws("/", "source", "doc_id").alias("path"), "text")
    doc_id = F.element_at(F.split("path", "/"), -1).cast(docs.schema["doc_id"].dataType).alias("doc_id")
    return file_licenses(files).select(doc_id, "license", "similarity", "source")

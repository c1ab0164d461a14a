"""Licences of the files of a tree: from each file's own notices, else from the nearest directory above.

Texts are compared with templates by the cosine of sparse TF-IDF vectors.  A file's own licence is, in
this order: the text that a licence file starts with; SPDX tags; the first whole licence text; the closest notice, which is a line, a
sentence or a paragraph that speaks of a licence; a reservation of all rights.  Lines of a paragraph are
joined and comment marks left out, so that headers of source files read like plain text.  A file without
a notice of its own inherits the licence of the licence file (``LICENSE``, ``COPYING`` and the like) in
its own directory or in the nearest one above, found by joins on directory paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib.resources import files as package_files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GNU = (
    "This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} License"
    "{only} as published by the Free Software Foundation{later}."
)


def _gnu_notices(work: str, kind: str, version: str, name: str) -> dict[str, list[str]]:
    """The standard headers of a GNU licence, for one version and for later ones too."""
    later = f"; either version {version} of the License, or (at your option) any later version"
    return {
        f"{name}-only": [
            _GNU.format(work=work, kind=kind, only=f" version {version}", later=""),
            _GNU.format(work=work, kind=kind, only="", later=f"; version {version} of the License"),
            f"This {work} is licensed under the GNU {kind} License, version {version}.",
            f"This work is licensed under the GNU {kind} License, version {version}.",
        ],
        f"{name}-or-later": [_GNU.format(work=work, kind=kind, only="", later=later)],
    }


RESERVED = "LicenseRef-All-Rights-Reserved"
#: Notices and standard headers of common licences, by SPDX identifier.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction.",
        "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance"
        " with the License.",
        "The ASF licenses this file to You under the Apache License, Version 2.0 (the \"License\"); you may not use this"
        " file except in compliance with the License.",
    ],
    **_gnu_notices("program", "General Public", "1", "GPL-1.0"),
    **_gnu_notices("program", "General Public", "2", "GPL-2.0"),
    **_gnu_notices("program", "General Public", "3", "GPL-3.0"),
    **_gnu_notices("library", "Library General Public", "2", "LGPL-2.0"),
    **_gnu_notices("library", "Lesser General Public", "2.1", "LGPL-2.1"),
    **_gnu_notices("library", "Lesser General Public", "3", "LGPL-3.0"),
    **_gnu_notices("program", "Affero General Public", "3", "AGPL-3.0"),
    "MPL-1.1": [
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use"
        " this file except in compliance with the License.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights to this work."],
    RESERVED: ["All rights reserved."],
}
#: A text takes the closest template's licence from this cosine on.
SIMILAR_FROM = 0.7

_MENTION = r"(?i)licen[cs]|rights|permission|redistribution|public domain"
_NOTICE = re.compile(r"(?i)licen[cs]e|rights|permission (is hereby|to use)|redistribution and use")
_OPENING = re.compile(
    r"(?i)permission is hereby granted|permission to use, copy|redistribution and use in source|software is provided 'as-is'"
    r"|free and unencumbered software"
)
_LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense|notice)([-_.][a-z0-9+-]+(\.[0-9]+)*)?(\.(txt|md|rst|html))?$"
_SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*\w[\w.+-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*\w[\w.+-]*\)*)*)")
_COMMENT_MARKS = re.compile(r"^\s*(?:/?\*+|//+|#+|;+|--+|%+|<!--|\"\"\"|\.\.(?= ))?\s*|\s*(?:\*+/|-->)?\s*$")
_COPYRIGHT = re.compile(r"(?i)^(copyright|\(c\)|©).*$", re.M)
_TOKEN = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")


def license_texts() -> dict[str, list[str]]:
    """The full texts of common licences, by SPDX identifier."""
    folder = package_files("pacelake.llm") / "license_texts"
    texts = {f.name.removesuffix(".txt"): [f.read_text("utf-8")] for f in folder.iterdir() if f.name.endswith(".txt")}
    # The Affero licence has the wording of the general one but for its name and one section.
    affero = re.sub(r"(?i)GNU General Public", "GNU Affero General Public", texts["GPL-3.0-only"][0])
    return texts | {"AGPL-3.0-only": [affero]}


def _words(text: str) -> list[str]:
    return _TOKEN.findall(text.lower())


class TemplateIndex:
    """TF-IDF vectors of the templates; words that no template has count as the rarest."""

    def __init__(self, templates: dict[str, list[str]]):
        texts = [(name, _words(_COPYRIGHT.sub("", text))) for name, own in sorted(templates.items()) for text in own]
        seen = Counter(term for _, words in texts for term in set(words))
        self.rarest = math.log(1 + len(texts))
        self.idf = {term: math.log((1 + len(texts)) / n) for term, n in seen.items()}
        self.names, self.sizes = [name for name, _ in texts], [len(words) for _, words in texts]
        self.weights = defaultdict(list)
        for i, (_, words) in enumerate(texts):
            for term, weight in self._vector(words).items():
                self.weights[term].append((i, weight))

    def _vector(self, words: list[str]) -> dict[str, float]:
        weights = {t: (1 + math.log(n)) * self.idf.get(t, self.rarest) for t, n in Counter(words).items()}
        length = math.sqrt(sum(w * w for w in weights.values())) or 1.0
        return {t: w / length for t, w in weights.items()}

    def _cosines(self, words: list[str]) -> list[float]:
        out = [0.0] * len(self.names)
        for term, own in self._vector(words).items():
            for i, weight in self.weights.get(term, ()):
                out[i] += own * weight
        return out

    def closest(self, text: str) -> tuple[float, str]:
        """Highest cosine to a template, and its licence."""
        return max(zip(self._cosines(_words(text)), self.names))

    def closest_start(self, text: str) -> tuple[float, str]:
        """The same for the start of a text, which is cut to each template's length before they are compared."""
        words = _words(text)
        cosines = {size: self._cosines(words[:size]) for size in {min(size, len(words)) for size in self.sizes}}
        return max((cosines[min(size, len(words))][i], name) for i, (size, name) in enumerate(zip(self.sizes, self.names)))


def _notices(lines: list[str], paragraphs: list[str]) -> Iterator[str]:
    """Lines, paragraphs and sentences that speak of a licence or of rights, each once."""
    sentences = (s for p in paragraphs if _NOTICE.search(p) for s in re.split(r"(?<=[.!?])\s+(?=[A-Z])", p))
    return filter(_NOTICE.search, dict.fromkeys([*lines, *paragraphs, *sentences]))


def stated_license(text: str, whole: bool, notices: TemplateIndex, texts: TemplateIndex) -> tuple[float, str | None]:
    """The licence that a text states, and how similar it is to that licence's template; ``whole`` for licence files."""
    lines = [_COMMENT_MARKS.sub("", line) for line in text.splitlines()]
    paragraphs = [" ".join(p.split("\n")) for p in re.split(r"\n{2,}", "\n".join(lines))]

    def text_from(i: int, place: int) -> tuple[float, str]:
        return texts.closest_start("\n".join(_COPYRIGHT.sub("", p) for p in [paragraphs[i][place:], *paragraphs[i + 1 :]]))

    # A licence file can hold the licences of bundled parts after its own.
    if whole and (found := text_from(0, 0))[0] >= SIMILAR_FROM:
        return found
    tags = list(dict.fromkeys(_SPDX.findall(text)))
    if tags:
        return 1.0, tags[0] if len(tags) == 1 else " AND ".join(f"({t})" if " OR " in t and t[0] != "(" else t for t in tags)
    for i, paragraph in enumerate(paragraphs):
        opening = _OPENING.search(paragraph)
        if opening and (found := text_from(i, opening.start()))[0] >= SIMILAR_FROM:
            return found
    found = [notices.closest(notice) for notice in _notices(lines, paragraphs)]
    likely = [(name != RESERVED, score, name) for score, name in found if score >= SIMILAR_FROM]
    return max(likely)[1:] if likely else (0.0, None)


def own_licenses(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """The licence that each file's own text states: id, path, license, similarity; only files that state one."""
    notices, texts = TemplateIndex(templates), TemplateIndex(license_texts())

    @F.arrow_udf("struct<similarity: double, license: string>")
    def stated(values: pa.Array, whole: pa.Array) -> pa.Array:
        found = [stated_license(text, bool(w), notices, texts) for text, w in zip(values.to_pylist(), whole.to_pylist())]
        out = [{"similarity": score, "license": name} for score, name in found]
        return pa.array(out, pa.struct([("similarity", pa.float64()), ("license", pa.string())]))

    whole = F.coalesce(F.col("path").rlike(_LICENSE_FILE), F.lit(False))
    found = files.where(F.col("text").rlike(_MENTION)).select("id", "path", stated("text", whole).alias("found"))
    return found.select("id", "path", "found.license", "found.similarity").where(F.col("license").isNotNull())


def file_licenses(files: DataFrame, id_col: str = "id", path_col: str = "path", text_col: str = "text") -> DataFrame:
    """(id, path, license, similarity, license_path) of every file; ``license_path`` is where it is stated.

    A file's own notice comes before an inherited licence.  Of several licence files in one directory
    the most similar to its template counts, then the first by path.  Files with neither have a null
    licence, and so have files with a null path unless their text states one.  Ids must be unique.
    """
    files = files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    own = own_licenses(files)
    directory = F.regexp_replace("path", r"/?[^/]*$", "")
    best = F.max_by(F.struct("license", "similarity", "path"), F.struct("similarity", F.xxhash64("path")))
    stated = own.where(F.col("path").rlike(_LICENSE_FILE)).groupBy(directory.alias("above")).agg(best.alias("given"))

    # One row per directory and directory above it: as many rows as directories are deep.
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    directories = files.select(directory.alias("directory")).where(F.col("directory").isNotNull()).distinct()
    nearest = (
        directories.select("directory", F.explode(F.array_distinct(above)).alias("above"))
        .join(stated, "above")
        .groupBy("directory")
        .agg(F.max_by("given", F.length("above")).alias("given"))
    )
    own = own.select("id", F.struct("license", "similarity", "path").alias("own"))
    rows = files.select("id", "path", directory.alias("directory")).join(own, "id", "left").join(nearest, "directory", "left")
    found = F.coalesce("own", "given")
    return rows.select("id", "path", found["license"].alias("license"), found["similarity"].alias("similarity"), found["path"].alias("license_path"))

"""Find the licence of every file: its own notice, or the one its directory inherits.

Notices are found by the TF-IDF cosine of each sentence, of runs of adjacent
sentences, and of whole licence files, to licence templates.  Licences that differ in
a word or a number are told apart by it: a text must hold the words that name the
template's licence.  A file without a notice of its own has the licence of the nearest
directory above it that holds a licence file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import Lookup
from tidemark.llm.tables import prepare, stored
from tidemark.llm.text import Texts, chunks

#: Usual notices of common licences, by SPDX identifier.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Licensed under MIT",
        "MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ),
    # What the BSD licences have in common doesn't tell which one it is.
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "BSD-2-Clause": ("SPDX-License-Identifier: BSD-2-Clause",),
    "BSD-3-Clause": (
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "SPDX-License-Identifier: ISC",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    # Notices of the GNU licences differ in a word or two, so each needs its own to be told from the others.
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
        "SPDX-License-Identifier: GPL-2.0-or-later",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3",
        "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1",
        "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ),
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3",
        "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "SPDX-License-Identifier: EPL-2.0",
    ),
    "CC0-1.0": ("Licensed under CC0 1.0", "This work is marked with CC0 1.0 Universal", "SPDX-License-Identifier: CC0-1.0"),
} | {
    f"CC-BY{short}-4.0": (
        f"Licensed under CC BY{short} 4.0",
        f"This work is licensed under a Creative Commons Attribution{long} 4.0 International License",
        f"SPDX-License-Identifier: CC-BY{short}-4.0",
    )
    for short, long in {
        "": "", "-SA": "-ShareAlike", "-ND": "-NoDerivatives", "-NC": "-NonCommercial",
        "-NC-SA": "-NonCommercial-ShareAlike", "-NC-ND": "-NonCommercial-NoDerivatives",
    }.items()
}
#: Words that name a licence; like those with a digit, a text must hold them if the template does.
NAMING = re.compile(r"[0-9]|^(apache|mit|isc|bsd-style|gnu|lesser|affero|mozilla|eclipse|neither|by(-.*)?|attribution(-.*)?)$")
MIN_COSINE = 0.75

#: Names of files that state the licence of their directory.
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([.-][^/]*)?$"


class Notices:
    """The templates as TF-IDF vectors over their words."""

    def __init__(self, templates: Mapping[str, tuple[str, ...]]):
        self.names = [name for name, notices in templates.items() for _ in notices]
        owner, hashes = _words(Texts.of(pa.array([x for notices in templates.values() for x in notices], pa.string()), lower=True))
        self.hashes, self.term = np.unique(hashes, return_inverse=True)
        self.owner = owner
        self.longest = int(np.bincount(owner).max())
        words = [word.rstrip(".,;:)").lower() for notices in templates.values() for notice in notices for word in notice.split()]
        naming = np.array([bool(NAMING.search(word)) for word in words])
        self.needed = np.zeros((len(self.names), len(self.hashes)), bool)
        self.needed[owner[naming], self.term[naming]] = True
        self.lookup = Lookup(-1)
        self.lookup.add(self.hashes, np.arange(len(self.hashes), dtype=np.int32))

    def weigh(self, frequencies: np.ndarray, texts: int) -> None:
        """Weigh words by how few of all ``texts`` hold them; the last weight is that of other words."""
        self.idf = np.log((1 + texts) / (1 + np.append(frequencies, 0))) + 1
        self.matrix = np.zeros((len(self.names), len(self.hashes)))
        np.add.at(self.matrix, (self.owner, self.term), self.idf[self.term])
        self.matrix /= np.sqrt((self.matrix**2).sum(axis=1, keepdims=True))

    def best(self, terms: np.ndarray) -> tuple[float, str]:
        """The highest cosine of a bag of words to a template, and the template's licence; -1 is another word."""
        counts = np.bincount(terms + 1, minlength=len(self.hashes) + 1)
        own = counts[1:] * self.idf[:-1]
        cosines = self.matrix @ own / np.sqrt(own @ own + counts[0] * self.idf[-1] ** 2)
        cosines[(self.needed & (counts[1:] == 0)).any(axis=1)] = 0
        at = int(cosines.argmax())
        return float(cosines[at]), self.names[at]


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each word, without punctuation at its end."""
    starts, ends = texts.words
    for _ in range(2):
        ends = ends - ((ends - starts > 1) & np.isin(texts.data[ends - 1], np.frombuffer(b".,;:)", np.uint8)))
    return np.repeat(np.arange(len(texts)), np.diff(texts.word_offsets)), texts.hashes(starts, ends)


def _is_mark(texts: Texts) -> np.ndarray:
    """Whether each word is punctuation only, as the marks are that begin the lines of a comment."""
    data = texts.data
    spoken = np.concatenate(([0], np.cumsum((data - np.uint8(48) < 10) | (data - np.uint8(97) < 26) | (data >= 128))))
    starts, ends = texts.words
    return spoken[ends] == spoken[starts]


def _sentences(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each line, and of each part of one that a full stop or an upright bar ends."""
    starts, ends, _ = texts.lines
    first, last = texts.words
    final = texts.data[last - 1]
    stops = last[(final == ord(".")) | (final == ord("|")) & (last - first == 1)]
    starts, ends = (np.sort(np.concatenate((x, stops))) for x in (starts, ends))
    return starts, ends, np.searchsorted(texts.offsets, starts, "right") - 1


def _runs(first: np.ndarray, last: np.ndarray, row: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and text of each part with words, and of each run of such parts of a text with up to ``most`` words."""
    held = last > first
    first, last, row = first[held], last[held], row[held]
    found, start = [(first, last, row)], np.arange(len(first))
    for more in range(1, most):
        start = start[start + more < len(first)]
        start = start[(row[start + more] == row[start]) & (last[start + more] - first[start] <= most)]
        if not len(start):
            break
        found.append((first[start], last[start + more], row[start]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def own_licenses(files: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES, least: float = MIN_COSINE) -> DataFrame:
    """The notices of ``files`` (path, text): (path, license, cosine) for each file with one.

    Every sentence is compared, runs of adjacent ones with up to twice the words of
    the longest template, and the whole text of licence files.  So a notice is
    found however its lines are wrapped, and between other sentences, also in a comment: words of punctuation
    only don't count.  The best match counts if its cosine is at least ``least``.
    How rare a word is comes from all files.
    """
    notices = Notices(templates)
    shared = files.sparkSession.sparkContext.broadcast(notices)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts = np.zeros(len(shared.value.hashes), np.int64), 0
        for batch in chunks(batches, "text"):
            owner, hashes = _words(Texts.of(batch.column("text"), lower=True))
            terms = shared.value.lookup.get(hashes).astype(np.int64)
            both = np.unique(owner[terms >= 0] << 32 | terms[terms >= 0])
            held += np.bincount(both & 0xFFFFFFFF, minlength=len(held))
            texts += batch.num_rows
        yield pa.RecordBatch.from_pydict({"term": np.arange(-1, len(held)), "texts": np.concatenate(([texts], held))})

    found = files.select("text").mapInArrow(counted, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("texts")).toArrow()
    frequencies = np.zeros(len(notices.hashes) + 1, np.int64)
    frequencies[found["term"].to_numpy() + 1] = found["texts"].to_numpy()
    notices.weigh(frequencies[1:], int(frequencies[0]))
    weighed = files.sparkSession.sparkContext.broadcast(notices)

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = weighed.value
        for batch in chunks(batches, "text"):
            texts = Texts.of(batch.column("text"), lower=True)
            spoken = ~_is_mark(texts)
            terms = notices.lookup.get(_words(texts)[1][spoken]).astype(np.int64)
            places = texts.words[0][spoken]
            starts, ends, row = _sentences(texts)
            whole = np.flatnonzero(batch.column("whole").to_numpy(zero_copy_only=False))
            first, last, row = _runs(np.searchsorted(places, starts), np.searchsorted(places, ends), row, 2 * notices.longest)
            first = np.concatenate((first, np.searchsorted(places, texts.offsets[whole])))
            last = np.concatenate((last, np.searchsorted(places, texts.offsets[whole + 1])))
            row = np.concatenate((row, whole))
            weight = np.concatenate(([0], np.cumsum(np.where(terms < 0, 0, notices.idf[terms] ** 2))))
            other = np.concatenate(([0], np.cumsum(terms < 0))) * notices.idf[-1] ** 2
            known, unknown = weight[last] - weight[first], other[last] - other[first]
            best: dict[int, tuple[float, str]] = {}
            for i in np.flatnonzero(known >= least**2 * (known + unknown)).tolist():
                if last[i] > first[i]:
                    best[row[i]] = max(best.get(row[i], (0.0, "")), notices.best(terms[first[i] : last[i]]))
            kept = sorted(i for i, (cosine, _) in best.items() if cosine >= least)
            yield pa.RecordBatch.from_arrays(
                [batch.column("path").take(pa.array(kept, pa.int64())), pa.array([best[i][1] for i in kept], pa.string()), pa.array([best[i][0] for i in kept], pa.float64())],
                ["path", "license", "cosine"],
            )

    rows = files.select("path", "text", _is_license_file(F.col("path")).alias("whole"))
    return rows.mapInArrow(matched, "path string, license string, cosine double")


def _is_license_file(path: Column) -> Column:
    return F.coalesce(F.regexp_like(F.element_at(F.split(path, "/"), -1), F.lit(LICENSE_FILE)), F.lit(False))


def _directory(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def scan_licenses(files: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES, least: float = MIN_COSINE) -> DataFrame:
    """The licence of each of ``files`` (path, text), and where it is stated.

    Returns path, license, cosine and stated_in: the file itself, or the licence
    file of the nearest directory above it.  All but path are null for a file
    with neither.  Of several licence files in a directory the one with the
    highest cosine counts, then the first by path.  Null texts have no notice, and a null path has no
    directory.  Repeated rows stay.

    Directories inherit, not files: each different directory looks for the
    nearest one above it once, however many files it holds.
    """
    prepare(files.sparkSession)
    own = stored(own_licenses(files, templates, least), "licenses").groupBy("path").agg(F.max(F.struct("cosine", "license")).alias("own"))
    own = stored(own, "licenses")
    stated = (
        own.where(_is_license_file(F.col("path"))).withColumn("above", _directory(F.col("path")))
        .groupBy("above").agg(F.min(F.struct((-F.col("own.cosine")).alias("far"), "path", "own")).alias("by"))
    )
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (
        files.select(_directory(F.col("path")).alias("directory")).distinct().where("directory is not null")
        .select("directory", F.explode(F.array_distinct(above)).alias("above")).join(stated, "above")
        .groupBy("directory").agg(F.max_by("by", F.length("above")).alias("by"))
    )
    return (
        files.select("path", _directory(F.col("path")).alias("directory")).join(own, "path", "left").join(inherited, "directory", "left")
        .select(
            "path",
            F.coalesce("own.license", "by.own.license").alias("license"),
            F.coalesce("own.cosine", "by.own.cosine").alias("cosine"),
            F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("by.path")).alias("stated_in"),
        )
    )

"""Find the licence of every file of a source tree.

Licence files and the notices inside other files are compared with known texts by the cosine of their
sparse TF-IDF vectors. A file without a notice of its own takes the licence of the nearest directory above
it that has a licence file.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footreach.llm.words import slices, word_table
from footreach.session import cut_lineage

#: Notices by which the public licences ask to be named, and the first words of their texts.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "MIT License"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("LGPL-2.1", "This library is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    *((f"CC-{clauses}-4.0", f"Licensed under CC {clauses} 4.0.") for clauses in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)

#: Words that tell related licences apart. A line with one that a template lacks, or without one that it has, names another licence.
CLAUSES = """lesser library affero by by-sa by-nc by-nd by-nc-sa by-nc-nd
attribution attribution-sharealike attribution-noncommercial attribution-noderivatives
attribution-noncommercial-sharealike attribution-noncommercial-noderivatives""".split()

#: Versions, which must agree where a template names one.
VERSIONS = ["1", "1.1", "1.2", "2", "2.1", "2.5", "3", "4"]

#: Bytes of text compared at once; more text repeats more of its words.
SLICE = 4 << 20

#: Lines that may be notices, as ``Templates.likely`` gives them.
LINES = "array<struct<licence:string,dot:double,known:double,others:array<struct<word:string,n:bigint>>>>"
_OTHERS = pa.list_(pa.struct([("word", pa.string()), ("n", pa.int64())]))
ARROW_LINES = pa.list_(pa.struct([("licence", pa.string()), ("dot", pa.float64()), ("known", pa.float64()), ("others", _OTHERS)]))

#: Names of files that license their whole directory.
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"


VERSION = re.compile(r"^v?(\d+(?:\.[1-9]\d*)?)(?:\.0)*$")


def terms(word: str) -> str:
    """A word as it is compared: lower case, without punctuation around it; ``v2.0`` is the version ``2``."""
    word = word.lower().strip(".,;:!?()[]{}\"'*#/<>-")
    return VERSION.sub(r"\1", word) if word[-1:].isdigit() else word


class Templates:
    """Template vectors over their own terms; other words only add to the length of a line."""

    def __init__(self, frequency: dict[str, int], documents: int, templates=TEMPLATES):
        split = [list(map(terms, text.split())) for _, text in templates]
        self.names = [name for name, _ in templates]
        self.terms = {t: i for i, t in enumerate(sorted({t for s in split for t in s if t} | set(CLAUSES) | set(VERSIONS)))}
        self.rarity = np.array([np.log((documents + 1) / (frequency.get(t, 0) + 1)) + 1 for t in self.terms])
        self.vectors = np.zeros((len(templates), len(self.terms)))
        for row, found in zip(self.vectors, split):
            for t in filter(None, found):
                row[self.terms[t]] += 1
        self.clauses, self.versions = ([self.terms[t] for t in words] for words in (CLAUSES, VERSIONS))
        self.deciding = self.vectors > 0
        self.vectors *= self.rarity
        self.vectors /= np.linalg.norm(self.vectors, axis=1, keepdims=True)

    def _agree(self, counts: np.ndarray) -> np.ndarray:
        """Whether each line has just the clauses of each template, and its version if it names one."""
        wrong = np.zeros((len(counts), len(self.names)))
        for columns in (self.clauses, self.versions):
            line, template = (counts[:, columns] > 0).astype(float), self.deciding[:, columns].astype(float)
            differ = line @ (1 - template.T) + (1 - line) @ template.T
            wrong += differ if columns is self.clauses else differ * template.any(axis=1)
        return wrong == 0

    def likely(self, texts: pa.Array, least: float) -> list[list[dict]]:
        """For each text the lines that may have a cosine of at least ``least``, whatever their other words weigh.

        A line has its closest template's ``licence``, the product ``dot`` with it, its squared length
        ``known`` over the templates' terms, and its ``others``: the other words and how often they occur.
        """
        split = pc.split_pattern(texts, "\n")
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        offsets, codes, distinct = word_table(split.flatten())
        names = [terms(w) for w in distinct.to_pylist()]
        known = np.array([self.terms.get(n, -1) if n else -2 for n in names] + [-2])[codes]
        line = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        hits = np.bincount(line[known >= 0], minlength=len(offsets) - 1)
        likely = np.flatnonzero(hits > 0)
        place = np.full(len(offsets) - 1, -1)
        place[likely] = np.arange(len(likely))
        text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for start in range(0, len(likely), 4096):
            mine = likely[start : start + 4096]
            inside = (place[line] >= start) & (place[line] < start + len(mine))
            row, term = place[line[inside]] - start, known[inside]
            counts = np.zeros((len(mine), len(self.terms)))
            np.add.at(counts, (row[term >= 0], term[term >= 0]), 1)
            agree = self._agree(counts)
            counts *= self.rarity
            dots, length = (counts @ self.vectors.T) * agree, (counts**2).sum(axis=1)
            top = dots.argmax(axis=1)
            dot = dots[np.arange(len(mine)), top]
            # No word weighs less than 1.
            most = dot / np.sqrt(length + np.bincount(row[term == -1], minlength=len(mine)))
            for i in np.flatnonzero(most >= least - 1e-9).tolist():
                span = slice(offsets[mine[i]], offsets[mine[i] + 1])
                others = Counter(names[c] for c in codes[span][known[span] == -1].tolist())
                words = [{"word": w, "n": n} for w, n in sorted(others.items())]
                found[text_of[mine[i]]].append({"licence": self.names[top[i]], "dot": float(dot[i]), "known": float(length[i]), "others": words})
        return found


def word_files(files: DataFrame) -> DataFrame:
    """In how many ``files`` each ``word`` occurs; the empty word stands for all files."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(0), SLICE):
                offsets, codes, distinct = word_table(texts.fill_null(""))
                names = pa.array([terms(w) for w in distinct.to_pylist()], pa.string()).dictionary_encode()
                name = names.indices.to_numpy(zero_copy_only=False).astype(np.int64)[codes]
                size = max(1, len(names.dictionary))
                once = np.unique(np.repeat(np.arange(len(texts)), np.diff(offsets)) * size + name) % size
                real = pc.not_equal(names.dictionary, "")
                n = pa.array(np.bincount(once, minlength=len(names.dictionary)).astype(np.int64))
                yield pa.RecordBatch.from_arrays([names.dictionary.filter(real), n.filter(real)], names=["word", "files"])
                yield pa.RecordBatch.from_arrays([pa.array([""]), pa.array([len(texts)])], names=["word", "files"])

    return files.select("text").mapInArrow(count, "word string, files bigint").groupBy("word").agg(F.sum("files").alias("files"))


def own_licences(files: DataFrame, least: float, templates=TEMPLATES) -> DataFrame:
    """``files`` without ``text``, with the ``licence`` that a line of their own names and its ``cosine``."""
    frequency = cut_lineage(word_files(files))
    wanted = sorted({"", *CLAUSES, *VERSIONS, *(t for _, text in templates for t in map(terms, text.split()))})
    counts = {r["word"]: r["files"] for r in frequency.where(F.col("word").isin(wanted)).collect()}
    documents = counts.pop("", 0)

    @F.arrow_udf(LINES)
    def likely(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Templates(counts, documents, templates)
        for texts in batches:
            parts = [pa.array(known.likely(part.fill_null(""), least), ARROW_LINES) for part in slices(texts, SLICE)]
            yield pa.concat_arrays(parts) if parts else pa.array([], ARROW_LINES)

    rest = [c for c in files.columns if c != "text"]
    read = cut_lineage(files.select(*rest, F.monotonically_increasing_id().alias("_row"), likely("text").alias("_lines")))
    lines = read.select("_row", F.posexplode("_lines").alias("at", "line")).select("_row", "at", "line.*")
    # Equal lines are weighed once.
    words = lines.select("others").distinct().select("others", F.explode("others").alias("o")).select("others", "o.*")
    weight = F.col("n") * (F.log((F.lit(documents) + 1) / (F.col("files") + 1)) + 1)
    lengths = words.join(frequency, "word").groupBy("others").agg(F.sum(weight * weight).alias("length"))
    cosine = F.col("dot") / F.sqrt(F.col("known") + F.coalesce("length", F.lit(0.0)))
    scored = lines.join(lengths, "others", "left").withColumn("cosine", cosine).where(F.col("cosine") >= least)
    best = scored.groupBy("_row").agg(F.max(F.struct("cosine", (-F.col("at")).alias("at"), "licence")).alias("best"))
    return read.select(*rest, "_row").join(best, "_row", "left").select(*rest, "best.licence", "best.cosine")


def find_licences(files: DataFrame, least: float = 0.7, templates=TEMPLATES) -> DataFrame:
    """``path``, ``licence``, ``cosine``, ``licensed_by`` and ``inherited`` for every row of ``files`` (``path``, ``text``).

    A file with a line whose cosine to a template is at least ``least`` has that licence. Others inherit
    from the nearest directory above them with a licence file; of several there, the highest cosine
    counts, then the first path. Files without either have nulls. A null path inherits nothing; null text
    names no licence. A line whose clauses or version fit no template names none.
    """
    folder = F.when(F.contains("path", F.lit("/")), F.regexp_extract("path", r"(?s)^(.*)/[^/]*$", 1)).otherwise(F.when(F.col("path").isNotNull(), ""))
    own = cut_lineage(own_licences(files.select("path", folder.alias("folder"), "text"), least, templates))

    licensed = own.where(F.col("path").rlike(LICENCE_FILE) & F.col("licence").isNotNull())
    top = licensed.groupBy("folder").agg(F.max("cosine").alias("cosine"))
    first = licensed.join(top, ["folder", "cosine"]).groupBy("folder").agg(F.min_by("licence", "path").alias("licence"), F.min("path").alias("by"))
    # Every distinct directory looks at itself and all directories above it; files then join their own one.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    folders = own.where("folder is not null").select("folder").distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
    found = folders.join(first.withColumnRenamed("folder", "above"), "above")
    nearest = found.groupBy("folder").agg(F.max_by(F.struct("licence", "by"), F.length("above")).alias("near"))
    joined = own.join(cut_lineage(nearest), "folder", "left")
    inherited = F.col("licence").isNull() & F.col("near").isNotNull()
    return joined.select(
        "path",
        F.coalesce("licence", "near.licence").alias("licence"),
        "cosine",
        F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("near.by")).alias("licensed_by"),
        inherited.alias("inherited"),
    )

"""Licence notices in documents, found by fingerprints and confirmed by alignment.

Three-word grams of each template are winnowed: of every two neighbouring grams the one with
the smaller hash is kept in an index. A document whose grams meet the index is aligned with
the template around the place they suggest, word by word within a narrow band, so that
missing, added and changed words are tolerated. Reported are the share of the template that
was matched and the words of the document it spans.

Case and punctuation around words are ignored in the alignment. Edge cases: null, empty and
very short texts match nothing; overlapping hits of one template are reported once.
"""

from __future__ import annotations

from bisect import bisect
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quillstat.llm.licence_texts import HEADERS, NOTICES, TEXTS
from quillstat.llm.stored import table
from quillstat.llm.words import grams, slices, words_of

#: Licence texts, headers, short notices and opening sentences by which texts state their licence.
TEMPLATES = (
    *TEXTS, *HEADERS, *NOTICES,
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of "
            "this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
)
GRAM = 3
BAND = 4
COVERAGE = 0.85

_EDGES = b".,;:!?()[]\"'"


def _plain(words: list[bytes]) -> list[bytes]:
    return [w.lower().strip(_EDGES) for w in words]


def winnowed(hashes: np.ndarray) -> np.ndarray:
    """Positions of the smaller of every two neighbouring grams."""
    if len(hashes) < 2:
        return np.arange(len(hashes))
    at = np.arange(len(hashes) - 1)
    return np.unique(np.where(hashes[1:] < hashes[:-1], at + 1, at))


def aligned(template: list[bytes], words: list[bytes], start: int, band: int = BAND) -> tuple[int, int, int]:
    """Most template words matched in order near ``words[start:]``: count, first, end."""
    best = {start + d: (0, -1, -1) for d in range(-band, band + 1)}  # by next word of the text
    for i, wanted in enumerate(template):
        row: dict[int, tuple[int, int, int]] = {}
        for at in range(start + i - band, start + i + band + 2):
            options = [o for o in (best.get(at), row.get(at - 1)) if o]
            before = best.get(at - 1)
            if before and 0 <= at - 1 < len(words) and words[at - 1] == wanted:
                options.append((before[0] + 1, at - 1 if before[1] < 0 else before[1], at))
            if options:
                row[at] = max(options, key=lambda o: (o[0], o[1] - o[2]))
        best = row
    return max(best.values(), key=lambda o: (o[0], o[1] - o[2]))


def licence_notices(docs: DataFrame, templates=TEMPLATES, coverage: float = COVERAGE) -> DataFrame:
    """Notices found: document, licence, share of the template matched, span and its text."""

    def scan(batches):
        words = words_of(pa.array([t for _, t in templates]))
        hashes = words.hashes(lower=True)
        wanted, index = [_plain(t.encode().split()) for _, t in templates], []
        for t, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            own = grams(hashes[a:b], GRAM)
            index += [(int(own[at]), t, int(at)) for at in winnowed(own)]
        index.sort()
        keys = np.array([k for k, _, _ in index], np.uint64)
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"))
            found = grams(words.hashes(lower=True), GRAM)
            low = np.searchsorted(keys, found)
            hits = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == found)
            rows, done = [], set()
            text = np.searchsorted(words.bounds, hits, "right") - 1
            ids, raw = batch.column("doc_id").to_pylist(), words.data.tobytes()
            for doc, own in groupby(zip(text.tolist(), hits.tolist()), key=lambda h: h[0]):
                plain = _plain(raw[words.offsets[doc]:words.offsets[doc + 1]].split())
                first, met = int(words.bounds[doc]), []
                for _, hit in own:
                    k = int(low[hit])
                    while k < len(keys) and keys[k] == found[hit]:
                        met.append((index[k][1], hit - first - index[k][2]))
                        k += 1
                many = Counter(t for t, _ in met)
                for t, start in dict.fromkeys(met):
                    size = len(wanted[t])
                    if many[t] < size // 20:  # a text matched well enough shares more grams
                        continue
                    # comment marks and line numbers add words in proportion to the text
                    count, a, b = aligned(wanted[t], plain, start, BAND + size // 12)
                    if count >= coverage * size and (doc, t, a) not in done:
                        done.add((doc, t, a))
                        span = raw[words.starts[first + a]:words.ends[first + b - 1]].decode()
                        rows.append((ids[doc], templates[t][0], count / size, a, b, span, count))
            if rows:
                best: list[tuple] = []  # of templates matched at one place, the one with most words matched
                taken: dict[int, list[tuple[int, int]]] = defaultdict(list)  # spans in order, apart
                for r in sorted(rows, key=lambda r: (r[0], -r[6], -r[2], r[4] - r[3])):
                    spans, span = taken[r[0]], (r[3], r[4])
                    k = bisect(spans, span)
                    if (not k or spans[k - 1][1] <= r[3]) and (k == len(spans) or r[4] <= spans[k][0]):
                        spans.insert(k, span)
                        best.append(r)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in list(zip(*best))[:6]],
                    ["doc_id", "licence", "coverage", "first_word", "end_word", "notice"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, licence string, coverage double, first_word long, end_word long, notice string")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return licence_notices(table(spark, folder, "documents"))

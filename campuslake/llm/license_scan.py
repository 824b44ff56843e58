"""Licence notices in documents, found by a trained classifier and confirmed by template.

Every paragraph (line) of every text is scored by a logistic regression over
hashed word pairs and single words, one class for each licence family and one
for text that is no notice.  It is trained on the notices below, varied at
random, and on a bounded sample of the corpus's own paragraphs.  Held-out
paragraphs set the least probability of a notice.  A family stands only if
the paragraph has enough of its wording and names no other licence; a notice
that has some wording of any family is ``unknown``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.llm.text import find_words, hash_runs, mix, text_blocks

# Usual notices of each licence family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "SPDX-License-Identifier: MIT",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ],
    "mpl": [
        "Licensed under the Mozilla Public License, Version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "isc": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
        "SPDX-License-Identifier: ISC",
    ],
    "cc0": [
        "Licensed under CC0 1.0.",
        "This work is dedicated to the public domain under the Creative Commons Zero 1.0 Universal License.",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "all-rights-reserved": ["All rights reserved.", "Copyright. All rights reserved. No part of this publication may be reproduced without permission."],
}
FAMILIES = ["none", *NOTICES]

# Words that tell licences apart, with what they stand for.
MARKS = {
    "apache": "apache", "mit": "mit", "bsd": "bsd", "isc": "isc", "mozilla": "mpl", "mpl": "mpl", "eclipse": "epl", "epl": "epl",
    "gnu": "gnu", "gpl": "gnu", "lgpl": "gnu lesser", "lesser": "lesser", "agpl": "gnu affero", "affero": "affero",
    "cc": "cc", "commons": "cc", "cc0": "cc zero", "zero": "zero", "sa": "sa", "sharealike": "sa", "nc": "nc", "noncommercial": "nc",
    "nd": "nd", "noderivatives": "nd", "noderivs": "nd",
}
# Marks that are ordinary words unless the licence they qualify is named too.
QUALIFIERS = {"lesser": "gnu", "affero": "gnu", "zero": "cc", "sa": "cc", "nc": "cc", "nd": "cc"}

SAMPLE_DOCUMENTS = 300
FEATURE_BITS = 18
CONFIRM_SHARE = 0.6
RESEMBLE_SHARE = 0.3
HELD_OUT_ERRORS = 0.001

_bytes = np.arange(256)
_WORD = ((_bytes >= 48) & (_bytes <= 57)) | ((_bytes >= 65) & (_bytes <= 90)) | ((_bytes >= 97) & (_bytes <= 122)) | (_bytes >= 128)


def paragraphs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks as ``(first row, paragraphs before each row and in all, words before each paragraph and in all, word hashes)``."""
    for first, edges, block in text_blocks(column):
        breaks = np.union1d(edges, np.flatnonzero(block == 10) + 1)
        begins, ends = find_words(block, breaks, _WORD[block]) if len(block) else (edges[:0], edges[:0])
        # Empty texts share their edge with the next one; each still has its own row entry.
        yield first, np.searchsorted(breaks, edges), np.searchsorted(begins, breaks), hash_runs(block, begins, ends)


def _features(words: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of single words and of word pairs; a paragraph's first word pairs with its start."""
    before = np.concatenate([[np.uint64(0)], words[:-1]]) if len(words) else words
    before[edges[:-1][edges[:-1] < len(words)]] = 0
    shift = np.uint64(64 - FEATURE_BITS)
    return (mix(words + np.uint64(1)) >> shift).astype(np.int64), (mix(before * np.uint64(0x9E3779B97F4A7C15) + words) >> shift).astype(np.int64)


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of the rows of ``values`` between neighbouring edges."""
    total = np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[edges[1:]] - total[edges[:-1]]


class NoticeClassifier:
    """Softmax regression over hashed words and word pairs, with an unknown class."""

    def __init__(self) -> None:
        self.weights = np.zeros((1 << FEATURE_BITS, len(FAMILIES)), dtype=np.float32)
        self.bias = np.zeros(len(FAMILIES))
        self.least = 0.5

    def probabilities(self, words: np.ndarray, edges: np.ndarray) -> np.ndarray:
        one, two = _features(words, edges)
        size = np.sqrt(np.maximum(np.diff(edges), 1))[:, None]
        scores = _sums(self.weights[one] + self.weights[two], edges) / size + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, rounds: int = 80, rate: float = 4.0, decay: float = 1e-4) -> NoticeClassifier:
        """Gradient descent on the log loss, every class weighing the same."""
        words, edges = np.concatenate(texts), np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        one, two = _features(words, edges)
        used, at = np.unique(np.concatenate([one, two]), return_inverse=True)
        owner = np.tile(np.repeat(np.arange(len(texts)), np.diff(edges)), 2)
        value = (1 / np.sqrt(np.maximum(np.diff(edges), 1)))[owner]
        want = np.eye(len(FAMILIES))[labels]
        weight = (1 / np.maximum(np.bincount(labels, minlength=len(FAMILIES)), 1))[labels][:, None] / len(FAMILIES)
        own = np.zeros((len(used), len(FAMILIES)))
        for _ in range(rounds):
            scores = np.stack([np.bincount(owner, own[at, k] * value, len(texts)) for k in range(len(FAMILIES))], axis=1) + self.bias
            scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            error = (scores / scores.sum(axis=1, keepdims=True) - want) * weight
            slope = np.stack([np.bincount(at, error[owner, k] * value, len(used)) for k in range(len(FAMILIES))], axis=1)
            own -= rate * len(FAMILIES) * (slope + decay * own)
            self.bias -= rate * error.sum(axis=0)
        self.weights[used] = own
        return self


def _hashed(lines: list[str]) -> list[np.ndarray]:
    out = []
    for _, rows, edges, words in paragraphs(pa.array(lines, pa.string())):
        out += [words[edges[a] : edges[b]] for a, b in zip(rows[:-1], rows[1:])]
    return out


_WORDING = {family: [np.unique(notice) for notice in _hashed(notices)] for family, notices in NOTICES.items()}


def wording_share(words: np.ndarray, family: str) -> float:
    """The largest share of one of the family's notices that the paragraph's words cover."""
    return max(float(np.isin(notice, words).mean()) for notice in _WORDING[family])


_MARK_HASHES = {int(words[0]): set(marks.split()) for words, marks in zip(_hashed(list(MARKS)), MARKS.values())}
_MARK_WORDS = np.array(list(_MARK_HASHES), dtype=np.uint64)


def licence_marks(words: np.ndarray) -> set[str]:
    """What the words that tell licences apart stand for."""
    found = set().union(*(_MARK_HASHES[int(w)] for w in words[np.isin(words, _MARK_WORDS)]))
    return {mark for mark in found if QUALIFIERS.get(mark, mark) in found}


_NOTICE_MARKS = {family: [licence_marks(notice) for notice in notices] for family, notices in _WORDING.items()}


def confirmed_families(words: np.ndarray) -> list[str]:
    """Families with a notice whose wording and marks the paragraph has, where it has no mark of another licence."""
    marks = licence_marks(words)
    return [
        family
        for family, notices in _WORDING.items()
        if marks <= set().union(*_NOTICE_MARKS[family])
        and any(own <= marks and np.isin(notice, words).mean() >= CONFIRM_SHARE for notice, own in zip(notices, _NOTICE_MARKS[family]))
    ]


def train_classifier(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS, seed: int = 5) -> NoticeClassifier:
    """Fit the classifier on varied notices and the paragraphs of at most ``sample`` documents of ``docs``.

    Sampled paragraphs that resemble a notice are left out, so that the class
    ``none`` learns ordinary text.  A fifth of the paragraphs is held out to
    set the least probability of a prediction.
    """
    rng = np.random.default_rng(seed)
    # The ids are drawn first, so that sorting moves no texts.
    drawn = docs.where("text is not null and doc_id is not null").select("doc_id").orderBy(F.xxhash64(F.lit(seed), "doc_id")).limit(sample)
    texts = [r.text for r in docs.where(F.col("doc_id").isin([r.doc_id for r in drawn.collect()])).select("text").limit(sample).collect() if r.text]
    plain = [w for w in _hashed([line for text in texts for line in text.split("\n")]) if len(w)]
    plain = [w for w in plain if max(wording_share(w, family) for family in NOTICES) < CONFIRM_SHARE] or [np.array([1], np.uint64)]
    filler = np.concatenate(plain)
    examples, labels = [], []
    for label, family in enumerate(NOTICES, start=1):
        for notice in _hashed(NOTICES[family]):
            for _ in range(60):
                kept = notice[rng.random(len(notice)) > 0.1]
                around = rng.choice(filler, rng.integers(0, 6))
                examples.append(np.concatenate([around[:2], kept, around[2:]]))
                labels.append(label)
    rng.shuffle(plain)
    held = len(plain) // 5
    model = NoticeClassifier().fit(examples + plain[held:], np.array(labels + [0] * (len(plain) - held)))
    if held:
        edges = np.concatenate([[0], np.cumsum([len(w) for w in plain[:held]])])
        wrong = 1 - model.probabilities(np.concatenate(plain[:held]), edges)[:, 0]
        model.least = float(max(model.least, np.quantile(wrong, 1 - HELD_OUT_ERRORS)))
    return model


def _scan(model: NoticeClassifier):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("doc_id"), []
            for first, before, edges, words in paragraphs(batch.column("text")):
                if not len(words):
                    continue
                chance = model.probabilities(words, edges)
                for p in np.flatnonzero((1 - chance[:, 0] >= model.least) & (np.diff(edges) > 0)).tolist():
                    row = int(np.searchsorted(before, p, side="right")) - 1
                    paragraph, likely = words[edges[p] : edges[p + 1]], dict(zip(FAMILIES, chance[p].tolist()))
                    family = max(confirmed_families(paragraph), key=likely.get, default="unknown")
                    probability = likely.get(family, 1 - likely["none"])
                    share = max(wording_share(paragraph, f) for f in ([family] if family in NOTICES else NOTICES))
                    if share < RESEMBLE_SHARE:
                        continue
                    rows.append((ids[first + row].as_py(), p - int(before[row]), family, probability, share))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "paragraph", "family", "probability", "wording_share"])

    return scan


def license_notices(docs: DataFrame, model: NoticeClassifier | None = None) -> DataFrame:
    """Paragraphs of ``docs`` that look like a licence notice.

    Returns ``doc_id, paragraph, family, probability, wording_share``;
    paragraphs are numbered from 0 and end at ``\\n``.  ``family`` is
    ``unknown`` where a paragraph is a notice but no family is sure; its
    ``probability`` is then that of any notice, and ``wording_share`` that of
    the nearest family.
    Null and empty texts have no paragraphs.  Rows may repeat or lack an id.
    Other columns are not read.  An empty table gives an empty result.
    """
    model = model or train_classifier(docs)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scan(model), "doc_id long, paragraph int, family string, probability double, wording_share double"
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents."""
    return license_notices(spark.read.parquet(f"{root}/documents.parquet"))

"""Find licence statements: a trained paragraph classifier, confirmed by templates.

Every line of a text is a paragraph. A logistic regression on hashed runs of
one to three words gives each the odds of every licence family and of ordinary
text. It is fitted on notices of each family, whole and with parts missing, and
on a bounded sample of the corpus. A family is only reported if its probability
passes a bound calibrated on paragraphs kept aside and the paragraph shares
enough words with a template; licence-like paragraphs that fail are ``unknown``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.words import ALNUM_LOWER, Words, shingles, split_words
from pitchside.llm.workers import prepare_workers
from pitchside.sources.tables import read_table

# Opening sentences of licence notices, by family.
TEMPLATES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    "bsd": (
        "Licensed under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    "mit": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "reserved": (
        "All rights reserved.",
        "No part of this publication may be reproduced or transmitted in any form without the prior written "
        "permission of the publisher.",
    ),
}
FAMILIES = (*sorted(TEMPLATES), "none")
UNKNOWN = "unknown"
DEFAULT_SAMPLE_ROWS = 1500
_BITS = 15
_VARIANTS = 60
_PRECISION = 0.99
_SHARED = 0.6


def _features(names: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of one to three words within a paragraph, and the paragraph of each."""
    slots, owners = [], []
    for size in (1, 2, 3):
        runs = shingles(names, size)
        inside = group[:len(runs)] == group[size - 1:]
        slots.append((runs[inside] >> np.uint64(64 - _BITS)).astype(np.int64))
        owners.append(group[:len(runs)][inside])
    return np.concatenate(slots), np.concatenate(owners)


def _odds(weights: np.ndarray, slots: np.ndarray, owners: np.ndarray, count: int) -> np.ndarray:
    """Probabilities of the families for each paragraph; a feature counts by its share of the paragraph."""
    size = np.maximum(np.bincount(owners, minlength=count), 1)
    score = np.stack([np.bincount(owners, w[slots], count) / np.sqrt(size) for w in weights], axis=1)
    score = np.exp(score - score.max(axis=1, keepdims=True))
    return score / score.sum(axis=1, keepdims=True)


def _paragraphs(words: Words) -> np.ndarray:
    """The number of each word's paragraph; a line break and the next text start a new one."""
    breaks = np.flatnonzero(words.data == 10)
    text = np.repeat(np.arange(len(words)), np.diff(words.first))
    return np.searchsorted(breaks, words.begin) + text


def _pairs(names: np.ndarray) -> set[int]:
    return set(shingles(names, min(2, len(names))).tolist()) if len(names) else set()


def _template_pairs() -> dict[str, list[set[int]]]:
    return {
        family: [_pairs(next(split_words(pa.array([text]), ALNUM_LOWER)).names) for text in texts]
        for family, texts in TEMPLATES.items()
    }


def _likeness(pairs: set[int], templates: list[set[int]]) -> float:
    """The largest share of the paragraph, or of a template that it holds whole, that both have in common."""
    return max((len(pairs & t) / max(1, min(len(pairs), len(t))) for t in templates), default=0.0)


def fit_classifier(docs: DataFrame, sample_rows: int = DEFAULT_SAMPLE_ROWS) -> tuple[np.ndarray, float]:
    """Weights and the calibrated bound, fitted on about ``sample_rows`` texts chosen by a hash."""
    texts = docs.where("text is not null").select("text")
    total = max(1, texts.count())
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(min(1.0, sample_rows / total) * (1 << 30))
    sample = sorted(r["text"] for r in texts.where(draw).distinct().collect())
    rng, templates = np.random.default_rng(3), _template_pairs()
    names, labels = [], []
    for words in split_words(pa.array(sample, pa.string()), ALNUM_LOWER):
        group = _paragraphs(words)
        for part in np.split(words.names, np.flatnonzero(np.diff(group)) + 1):
            if len(part) and max(_likeness(_pairs(part), t) for t in templates.values()) < _SHARED / 2:
                names.append(part)
                labels.append(len(FAMILIES) - 1)
    for number, family in enumerate(FAMILIES[:-1]):
        for text in TEMPLATES[family]:
            whole = next(split_words(pa.array([text]), ALNUM_LOWER)).names
            for k in range(_VARIANTS):
                part = whole[rng.random(len(whole)) > (k % 4) * 0.05] if k else whole
                extra = names[rng.integers(len(names))][:k % 5] if names and labels[0] == len(FAMILIES) - 1 else part[:0]
                names.append(np.concatenate([part, extra]))
                labels.append(number)
    labels = np.array(labels)
    aside = rng.random(len(labels)) < 0.2
    slots, owners = _features(np.concatenate(names), np.repeat(np.arange(len(names)), [len(x) for x in names]))
    weights = _fit(slots, owners, labels, ~aside)
    odds = _odds(weights, slots, owners, len(labels))[aside]
    best, right = odds[:, :-1].max(axis=1), odds[:, :-1].argmax(axis=1) == labels[aside]
    order = np.argsort(-best, kind="stable")
    exact = np.cumsum(right[order]) / np.arange(1, len(order) + 1) >= _PRECISION
    return weights, float(max(0.5, best[order][exact][-1])) if exact.any() else 0.5


def _fit(slots: np.ndarray, owners: np.ndarray, labels: np.ndarray, used: np.ndarray, rounds: int = 80) -> np.ndarray:
    """Multinomial logistic regression by gradient steps scaled for each feature."""
    weights, squares = (np.zeros((len(FAMILIES), 1 << _BITS)) for _ in range(2))
    target = np.eye(len(FAMILIES))[labels]
    share = 1 / np.bincount(labels[used], minlength=len(FAMILIES)).clip(1)[labels] * used  # families weigh the same
    size = np.sqrt(np.maximum(np.bincount(owners, minlength=len(labels)), 1))
    for _ in range(rounds):
        error = (_odds(weights, slots, owners, len(labels)) - target) * (share / size)[:, None]
        step = np.stack([np.bincount(slots, e[owners], 1 << _BITS) for e in error.T]) + 1e-6 * weights
        squares += step**2
        weights -= 0.5 * step / (np.sqrt(squares) + 1e-8)
    return weights


def scan_licenses(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``doc_id`` and ``licenses`` of every row of ``docs(doc_id, text)``.

    ``licenses`` lists the licence-like paragraphs in order: their number in the
    text, counted from 0, the ``family`` (or ``unknown``) and its ``probability``.
    Texts that are null or have no such paragraph have an empty list.
    """
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (weights, bound), templates = shared.value, _template_pairs()
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for words in split_words(batch.column(1), ALNUM_LOWER):
                if not len(words.names):
                    continue
                group = _paragraphs(words)
                at = np.flatnonzero(np.diff(group, prepend=-1))
                dense = np.repeat(np.arange(len(at)), np.diff(np.append(at, len(group))))
                odds = _odds(weights, *_features(words.names, dense), len(at))
                for k in np.flatnonzero(odds[:, -1] < 0.5):
                    stop = at[k + 1] if k + 1 < len(at) else len(group)
                    text = int(np.searchsorted(words.first, at[k], "right")) - 1
                    family, pairs = int(odds[k, :-1].argmax()), _pairs(words.names[at[k]:stop])
                    likeness = {name: _likeness(pairs, t) for name, t in templates.items()}
                    sure = odds[k, family] >= bound and likeness[FAMILIES[family]] >= _SHARED
                    if not sure and max(likeness.values()) < _SHARED / 2:
                        continue  # nothing but stray words in common with any licence
                    found[words.row + text].append({
                        "paragraph": int(group[at[k]] - _first_paragraph(words, text)),
                        "family": FAMILIES[family] if sure else UNKNOWN, "probability": float(odds[k, family])})
            kind = pa.struct([("paragraph", pa.int64()), ("family", pa.string()), ("probability", pa.float64())])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(kind))], ["doc_id", "licenses"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, licenses array<struct<paragraph: long, family: string, probability: double>>")


def _first_paragraph(words: Words, text: int) -> int:
    """The number of the text's first paragraph among those of its slice."""
    return int(np.count_nonzero(words.data[:words.offsets[text]] == 10)) + text


def license_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in every stored document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    families = F.array_join(F.array_sort(F.array_distinct("licenses.family")), ",")
    return scan_licenses(docs, fit_classifier(docs)).select(
        "doc_id", families.alias("families"), F.size("licenses").cast("long").alias("n_paragraphs"), "licenses")

import random
import re

import numpy as np
import pyarrow as pa

from pitchside.llm.components import connected_components
from pitchside.llm.repeats import marked, repeated_keys
from pitchside.llm.words import ALNUM_LOWER, SPACED, split_words
from tests.llm.texts import invented


def test_words_follow_their_rules():
    texts = [row[1] for row in invented()] + ["A-b_c 12.é\x00z q", "a\x0bb\x0cc"]
    for rule, pattern, lower in ((SPACED, r"[^\x20\x09-\x0D]+", False), (ALNUM_LOWER, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", True)):
        found = []
        for words in split_words(pa.array(texts), rule):
            for k in range(len(words)):
                found.append([words.text(i, i + 1).decode() for i in range(words.first[k], words.first[k + 1])])
        change = (lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)) if lower else (lambda t: t)
        wanted = [re.findall(pattern, change(t or "")) for t in texts]
        assert [[change(w) for w in text] for text in found] == wanted


def test_components_match_union_find(spark):
    rng = random.Random(1)
    links = [(k, k + 1) for k in range(50)] + [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(200)]
    links += [(7, 7), (None, 3), (3, None), (2, 1), (2, 1)]
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["id"]: r["component_id"] for r in found} == {k: find(k) for k in parent}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_keys_are_never_missed(spark):
    rows = [(k % 700 if k < 1000 else k,) for k in range(5000)]
    spread = lambda batch: [(batch.column(0).to_numpy().astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)]
    maps = repeated_keys(spark.createDataFrame(rows, "k long").repartition(5), spread).value
    keys = (np.arange(5000, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    assert marked(maps[0], keys[:300]).all()
    assert marked(maps[0], keys[700:]).mean() < 0.01

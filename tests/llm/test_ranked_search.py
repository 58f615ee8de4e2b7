"""Ranked search against scoring every document."""

import math
import re

import numpy as np
import pytest

from pitchside.llm import ranked_search
from pitchside.llm.ranked_search import rank_documents, similar_blocks
from tests.llm.texts import SCHEMA, invented

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def scored_one_by_one(docs, items, top):
    found = [(doc_id, terms_of(text)) for doc_id, text in docs]
    found = [(doc_id, terms) for doc_id, terms in found if terms]
    total, words = len(found), sum(len(terms) for _, terms in found)
    holders = {}
    for _, terms in found:
        for term in set(terms):
            holders[term] = holders.get(term, 0) + 1
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms_of(text))
    out = set()
    for item, wanted in asked.items():
        scores = []
        for doc_id, terms in found:
            m = 50 + 50 * len(terms) * total // words
            score = 0
            for term in wanted & set(terms):
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * holders[term] + 1)))
                often = terms.count(term)
                score += weight * (10**9 * often // (1000 * often + 20 * m))
            if score:
                scores.append((-score, doc_id is None, doc_id))
        out |= {(item, k + 1, doc_id, -score) for k, (score, _, doc_id) in enumerate(sorted(scores)[:top])}
    return out


@pytest.mark.parametrize("top,cells,group_terms", [(5, 1 << 24, 1 << 20), (50, 2000, 40)])
def test_same_ranking_as_scoring_everything(spark, monkeypatch, top, cells, group_terms):
    monkeypatch.setattr(ranked_search, "_CELLS", cells)
    rows = [(k, text) for k, text, *_ in invented(count=150)]
    items = [(f"i{k}", " ".join((text or "").split()[:12])) for k, text in rows[::17]]
    items += [("i0", "one Two"), (None, "ONE three"), (None, "two"), ("none", None), ("marks", "?! --")]
    rows += [rows[3], rows[3], (None, "one two three")]  # repeated rows tie with each other
    docs = spark.createDataFrame([(*r, "x", "y", 0) for r in rows], SCHEMA.replace("size", "score").replace("source", "rank"))
    found = rank_documents(docs, spark.createDataFrame(items, "item_id string, text string"), top, group_terms)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) and set(found) == scored_one_by_one(rows, items, top)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in rank_documents(docs, items).collect()] == [(1, 1, 1)]


def test_similar_rows_share_a_block():
    rows = np.tile(np.eye(4), (10, 1)) + 0.01
    order, starts = similar_blocks(rows, size=10)
    kinds = [set((order[a:b] % 4).tolist()) for a, b in zip(starts, [*starts[1:], len(rows)])]
    assert sorted(order.tolist()) == list(range(40)) and all(len(kind) <= 3 for kind in kinds)

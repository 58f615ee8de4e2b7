"""Passages, shingle sets, lines and vectors against plain loops over the same rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchside.llm import line_dedup, passages, repeats, shingle_join
from pitchside.llm.line_dedup import drop_repeated_lines, within_edits
from pitchside.llm.passages import remove_repeats
from pitchside.llm.shingle_join import _common, near_duplicates
from tests.llm.texts import SCHEMA, invented


@pytest.fixture(scope="module")
def docs(spark):
    rows = invented()
    return rows, spark.createDataFrame(rows + [(None, "no id at all", None, None, None)], SCHEMA).repartition(6)


@pytest.mark.parametrize("tree_words", [700_000, 300])
def test_passages(docs, monkeypatch, tree_words):
    monkeypatch.setattr(passages, "_TREE_WORDS", tree_words)
    rows, table = docs
    words = {r[0]: re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows}
    first: dict[tuple, int] = {}
    for doc in sorted(words):
        for k in range(len(words[doc]) - 49):
            first.setdefault(tuple(words[doc][k:k + 50]), doc)
    found = {r["doc_id"]: r for r in remove_repeats(table).collect()}
    assert found[None]["kept_text"] == "no id at all" and found[None]["n_removed"] == 0
    removed = 0
    for doc, some in words.items():
        gone = {i for k in range(len(some) - 49) if first[tuple(some[k:k + 50])] < doc for i in range(k, k + 50)}
        assert found[doc]["kept_text"] == " ".join(w for k, w in enumerate(some) if k not in gone)
        assert (found[doc]["n_words"], found[doc]["n_removed"]) == (len(some), len(gone))
        removed += len(gone)
    assert removed > 1000


def test_common_line_in_different_texts(spark, monkeypatch):
    monkeypatch.setattr(passages, "_TREE_WORDS", 2000)
    rng = random.Random(8)
    other = lambda: " ".join(str(rng.randrange(10**6)) for _ in range(60))
    texts = [f"{other()}\na line of ten words that all of them have\n{other()}" for _ in range(200)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("version", F.xxhash64("text"))
    groups = passages._suffixes(table, 50).where("passage is not null").groupBy("anchor").count()
    assert groups.agg(F.max("count")).first()[0] * 92 <= 2000


def _linked(ids, similar):
    part = {k: k for k in ids}
    for a in ids:
        for b in ids:
            if a < b and part[a] != part[b] and similar(a, b):
                low, high = sorted((part[a], part[b]))
                part = {k: low if v == high else v for k, v in part.items()}
    return part


@pytest.mark.parametrize("frequent,block", [(2, 1024), (64, 1024), (64, 1)])
def test_near_duplicates(docs, frequent, block, monkeypatch):
    monkeypatch.setattr(shingle_join, "_BLOCK", block)  # with small blocks, families are compared in pairs
    rows, table = docs
    sets = {}
    for doc, text, *_ in rows:
        some = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(some[k:k + 5]) for k in range(max(1, len(some) - 4))} if some else set()
    part = _linked(sets, lambda a, b: len(sets[a] & sets[b]) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(table, frequent=frequent).collect()}
    assert found.pop(None)[1] is None
    assert found == {k: (len(sets[k]), part[k]) for k in sets}
    assert len(set(part.values())) < len(part) - 20


def test_common_passage_in_different_texts(spark, monkeypatch):
    """Texts that only have a passage in common meet in the index, but aren't moved to be compared."""
    compared = []
    similar = shingle_join._similar
    monkeypatch.setattr(shingle_join, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    monkeypatch.setattr(shingle_join, "_measured", lambda entries, families: families.selectExpr("*", "2L as blocks", "true as sparse"))
    rng = random.Random(3)
    passage = " ".join(f"shared{k}" for k in range(150))
    texts = [f"{passage} " + " ".join(str(rng.randrange(10**6)) for _ in range(150)) for _ in range(60)]
    texts += [text + " end" for text in texts[:5]]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {k: k % 60 for k in range(65)}
    assert sum(compared) <= 10


def test_texts_are_not_shuffled_to_every_block(spark):
    """A family of many blocks is stored once; comparing its blocks moves no text."""
    rng = random.Random(8)
    base = [f"w{k}" for k in range(100)]
    texts = [" ".join(base[:60 + k % 2 * 40] + [str(rng.randrange(10**6)) for _ in range(3)]) for k in range(60)]
    nodes = spark.createDataFrame([(k, k % 3 // 2, 7, t) for k, t in enumerate(texts)], "node long, family long, blocks long, text string")
    links = shingle_join._links_across(nodes, 5, 75)
    assert "Exchange" not in links._jdf.queryExecution().executedPlan().toString()
    parts = {r["id"]: r["component_id"] for r in shingle_join.connected_components(links).collect()}
    assert parts == {k: min(j for j in range(60) if (j % 2, j % 3 // 2) == (k % 2, k % 3 // 2)) for k in range(60)}


def test_bitmap_grows_with_text(spark, monkeypatch):
    texts = spark.createDataFrame([("word " * 1000,)] * 50, "text string")
    monkeypatch.setattr(repeats, "DEFAULT_BITS", 12)
    assert repeats.bits_for_text(texts) == 16 and repeats.bits_for_text(texts.limit(0)) == 12
    keys = np.random.default_rng(1).integers(0, 2**64, 20_000, dtype=np.uint64)
    rows = spark.range(0, 3, 1, 3)
    once, often = repeats.repeated_keys(
        rows, lambda batch: iter([np.unique(np.append(keys[k::3], keys[:50])) for k in batch.column(0).to_pylist()]), (2, 3), 16).value
    assert (len(once) * 8, len(often) * 8) == (2**16, 2**12)
    assert repeats.marked(once, keys[:50]).all() and repeats.marked(often, keys[:50]).all()
    assert repeats.marked(once, keys).mean() < 0.4


def test_common_shingles():
    rng = np.random.default_rng(0)
    make = lambda n: [np.unique(np.append(rng.integers(0, 2000, 60), rng.integers(0, 9, 20)).astype(np.uint64)) for _ in range(n)]
    one, two = make(40), make(30)
    assert (_common(one, two) == [[len(np.intersect1d(a, b)) for b in two] for a in one]).all()


def _distance(one: str, two: str) -> int:
    row = list(range(len(two) + 1))
    for k, a in enumerate(one, 1):
        last, row[0] = row[0], k
        for j, b in enumerate(two, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def test_edit_distance():
    rng = random.Random(2)
    for _ in range(3000):
        one, two = ("".join(rng.choices("ab", k=rng.randrange(9))) for _ in "12")
        edits = rng.randrange(4)
        assert within_edits(one, two, edits) == (_distance(one, two) <= edits)


@pytest.mark.parametrize("block_lines", [1024, 3])
def test_lines(docs, monkeypatch, block_lines):
    monkeypatch.setattr(line_dedup, "_BLOCK_LINES", block_lines)
    rows, table = docs
    found = {r["doc_id"]: r for r in drop_repeated_lines(table).collect()}
    seen: list[str] = []
    short: set[str] = set()
    removed = 0
    for doc, text, *_ in rows:
        kept = []
        for line in [] if text is None else text.split("\n"):
            bare = line.strip()
            again = any(within_edits(bare, x, 2) for x in seen) if len(bare) >= 25 else bare in short
            if len(bare) >= 25:
                seen.append(bare)
            elif bare:
                short.add(bare)
            if not again:
                kept.append(line)
            removed += again
        assert found[doc]["text"] == (None if text is None else "\n".join(kept))
        assert found[doc]["size"] == "kept"
    assert removed > 20 and found[None]["text"] == "no id at all"


def test_short_lines(spark):
    texts = ["Menu\nfirst", " Menu \n\nMenus\nsecond\n\n}", "third\n}\nthird", "Menu"]
    found = drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in found} == {
        0: ("Menu\nfirst", 2, 0), 1: ("\nMenus\nsecond\n\n}", 6, 1), 2: ("third", 3, 2), 3: ("", 1, 1)}


@pytest.mark.parametrize("operator", [remove_repeats, near_duplicates, drop_repeated_lines])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0

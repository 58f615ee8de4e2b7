"""Token counts against the tokenizer itself, and the store of counts."""

import os

import pytest
import tokenizers

from pitchside.llm import token_counts
from pitchside.llm.token_counts import Lengths, count_tokens
from tests.llm.texts import SCHEMA, invented


@pytest.fixture
def encoded(monkeypatch):
    """Counts how many texts each call has to encode."""
    calls = []
    original = token_counts._encoded
    monkeypatch.setattr(token_counts, "_encoded", lambda texts, *rest: (calls.append(texts.count()), original(texts, *rest))[1])
    return calls


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_and_store(spark, tmp_path, encoded, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = tokenizers.Tokenizer.from_file(path)
    rows = invented()
    rows += [(900, "a <|endoftext|>b", None, "x", 0), (901, "x" * 3000, None, "x", 0), rows[0], (None, "one", None, "x", 0)]
    table = spark.createDataFrame(rows, SCHEMA.replace("size", "content").replace("source", "n_tokens"))
    texts = {r[1] or "" for r in rows}
    for _ in range(2):
        found = count_tokens(table, path, str(tmp_path), limit=50).collect()
        expected = [len(tokenizer.encode(r[1] or "", add_special_tokens=False)) for r in rows]
        assert sorted(map(str, (tuple(r) for r in found))) == sorted(
            str((r[0], len((r[1] or "").encode()), n, n > 50)) for r, n in zip(rows, expected))
    assert encoded == [len(texts)]  # the second run found every count
    more = spark.createDataFrame([(1, "new"), (2, "new"), (3, rows[0][1])], "doc_id long, text string")
    assert count_tokens(more, path, str(tmp_path)).count() == 3 and encoded == [len(texts), 1]


def test_empty_table(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(empty, path, str(tmp_path)).collect() == []


def test_pieces_of_texts_count_as_the_whole(monkeypatch):
    monkeypatch.setattr(token_counts, "_SOME", 40)
    monkeypatch.setattr(token_counts, "_REMEMBERED", 30)
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["  a  b\n\n c   d'll  \t e　  f <|endoftext|> g<|endoftext|>\n h\x1c i\x85 j", "é à ü  ß\n \n", " ", "", "it's  12 3.4 !!  " * 9]
    texts += [r[1] for r in invented() if r[1]]
    assert Lengths(tokenizer).of(texts) == [len(tokenizer.encode(t, add_special_tokens=False)) for t in texts]

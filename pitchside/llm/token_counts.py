"""Token counts of whole texts, from a store of counts that earlier runs fill.

A count is stored under two digests: one of the content, one of the tokenizer's
file and library version. Texts are joined to the store by digest; only texts
that it lacks are encoded, each once however many copies there are, and their
counts are added to it. Stored rows follow from their digest alone, so a write
that is repeated, or stopped halfway, can't make the store wrong.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.workers import prepare_workers
from pitchside.plans.joins import small_side
from pitchside.session import fresh_path, materialize, path_exists
from pitchside.sources.tables import read_table

DEFAULT_LIMIT = 1024
_STORED = "content binary, n_tokens long"
_SOME = 1 << 18
_REMEMBERED = 500_000
# A text may be cut before a space or line end that follows a character which surely isn't white space.
_CUT = re.compile(r"(?<=[!-~\u00A1-\u167F])(?=[ \n])")
_LOADED: dict[str, tokenizers.Tokenizer] = {}


def tokenizer_version(definition: bytes) -> str:
    """Digest of a tokenizer file and of the library that reads it."""
    return hashlib.sha256(definition + tokenizers.__version__.encode()).hexdigest()


def count_tokens(docs: DataFrame, tokenizer_file: str, store: str, limit: int = DEFAULT_LIMIT,
                 normalise: Callable[[Column], Column] | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row of ``docs(doc_id, text)``.

    Tokens are those of the ``tokenizers`` file, without begin or end tokens,
    truncation or padding. A null text counts as empty: 0 bytes, 0 tokens.
    ``over_limit`` tells whether a text has more than ``limit`` tokens. ``store``
    is the folder of stored counts; it is made if it doesn't exist. Repeated rows
    and ids are counted row by row, and other columns are ignored.
    ``normalise`` may map texts with equal counts to one form, so that they
    share an entry; it must not change what the tokenizer makes of them.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    definition = Path(tokenizer_file).read_bytes()
    version = tokenizer_version(definition)
    counts = f"{store.rstrip('/')}/{version}"

    text = F.coalesce(F.col("text"), F.lit(""))
    content = F.unhex(F.sha2(normalise(text) if normalise else text, 256))
    keyed = materialize(
        docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), content.alias("content")), "digests")
    missing = keyed.select("content").distinct()
    if path_exists(spark, counts):
        missing = missing.join(_stored(spark, counts), "content", "left_anti")
    missing = materialize(missing, "misses")
    if not missing.isEmpty():
        # Copies are dropped before texts are moved, so a text stored very often costs one row a task.
        texts = docs.select(content.alias("content"), text.alias("text")).dropDuplicates(["content"])
        texts = texts.join(small_side(missing, stage=False), "content", "left_semi")
        _encoded(texts, definition, version).write.mode("append").parquet(counts)
    out = keyed.join(small_side(_stored(spark, counts)), "content") if path_exists(spark, counts) else (
        keyed.withColumn("n_tokens", F.lit(None).cast("long")))
    return out.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def _stored(spark: SparkSession, path: str) -> DataFrame:
    """Stored counts, once each: two runs may have added the same text."""
    return spark.read.schema(_STORED).parquet(path).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def _encoded(texts: DataFrame, definition: bytes, version: str) -> DataFrame:
    """Counts of ``texts(content, text)``. The tokenizer's file, a few megabytes, goes to the workers."""
    shared = texts.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = Lengths(load_tokenizer(shared.value, version))
        for batch in batches:
            found = lengths.of(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(found, pa.int64())], ["content", "n_tokens"])

    return texts.select("content", "text").mapInArrow(encode, _STORED)


def load_tokenizer(definition: bytes, version: str) -> tokenizers.Tokenizer:
    """The tokenizer of this file, read once a worker; it encodes on the task's own core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if version not in _LOADED:
        tokenizer = tokenizers.Tokenizer.from_buffer(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _LOADED[version] = tokenizer
    return _LOADED[version]


class Lengths:
    """Counts tokens of texts. If the tokenizer splits before white space anyway, and looks at
    nothing before it, texts are counted piece by piece, and pieces seen before aren't encoded again.
    """

    def __init__(self, tokenizer: tokenizers.Tokenizer) -> None:
        own = tokenizer.pre_tokenizer
        self.tokenizer = tokenizer
        self.apart = tokenizer.normalizer is None and isinstance(own, tokenizers.pre_tokenizers.ByteLevel) and (
            own.use_regex and not own.add_prefix_space)
        self.known: dict[str, int] = {}

    def of(self, texts: list[str]) -> list[int]:
        out = []
        for text in texts:
            count = 0
            for pieces in _cut(text) if self.apart else [[text]]:
                new = [piece for piece in dict.fromkeys(pieces) if piece not in self.known]
                if len(self.known) + len(new) > _REMEMBERED:
                    self.known, new = {}, list(dict.fromkeys(pieces))
                encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
                self.known.update(zip(new, map(len, encoded)))
                count += sum(map(self.known.__getitem__, pieces))
            if not self.apart:
                self.known = {}
            out.append(count)
        return out


def _cut(text: str) -> Iterator[list[str]]:
    """Pieces of a text, those of some hundred thousand characters at a time."""
    start = 0
    while start < len(text):
        stop = _CUT.search(text, start + _SOME) if len(text) - start > _SOME else None
        end = stop.start() if stop else len(text)
        yield _CUT.split(text[start:end])
        start = end


def token_counts_job(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Token counts of all stored documents. Give a ``store`` to use and extend; without one, every text is encoded."""
    return count_tokens(read_table(spark, folder, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                        store or fresh_path(spark, "token-counts"))

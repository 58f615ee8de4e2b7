"""A positional inverted index of training text, searched for benchmark phrases.

The index is a table of segments, each with some documents and, for every word
in them, the sorted places where it stands. A phrase is found segment by
segment: the places of its rarest word, moved back by that word's offset, are
intersected with those of the next rarest, until all words agree. A document
lies in one segment, so no search needs a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.words import ALNUM_LOWER, split_words
from pitchside.llm.workers import prepare_workers
from pitchside.session import materialize
from pitchside.sources.tables import read_table

DEFAULT_WINDOW = 10
# Phrases searched for in one pass over the index; more take more passes.
DEFAULT_BLOCK_ITEMS = 20_000
_MATCHES = ("segment long, place long, doc_id long, n_words long, "
            "ranges array<struct<begin: long, end: long>>, item_ids array<long>")
_SEGMENT = "doc_ids array<long>, first binary, terms binary, at binary, places binary"


def build_index(docs: DataFrame) -> DataFrame:
    """Segments of ``docs(doc_id, text)``, stored in the shared folder.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. Null and empty texts are kept as documents without words.
    """
    prepare_workers(docs.sparkSession)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1), ALNUM_LOWER):
                count = len(words)
                gaps = np.repeat(np.arange(count), np.diff(words.first))
                order = np.argsort(words.names, kind="stable")
                names = words.names[order]
                at = np.flatnonzero(np.concatenate([names[:1] == names[:1], names[1:] != names[:-1]]))
                parts = {
                    "first": words.first.astype(np.int32),
                    "terms": names[at], "at": np.append(at, len(names)).astype(np.int32),
                    # One free place after each document keeps phrases from running on into the next.
                    "places": (np.arange(len(names)) + gaps)[order].astype(np.int32),
                }
                ids = batch.column(0).slice(words.row, count).to_pylist()
                yield pa.RecordBatch.from_pydict(
                    {"doc_ids": pa.array([ids], pa.list_(pa.int64()))}
                    | {k: pa.array([v.tobytes()], pa.binary()) for k, v in parts.items()})

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(segments, _SEGMENT)
    return materialize(found.withColumn("segment", F.monotonically_increasing_id()), "index")


@dataclass
class Segment:
    doc_ids: list[int | None]
    first: np.ndarray
    terms: np.ndarray
    at: np.ndarray
    places: np.ndarray

    @classmethod
    def read(cls, row: dict) -> Segment:
        kinds = {"first": np.int32, "terms": np.uint64, "at": np.int32, "places": np.int32}
        return cls(row["doc_ids"], **{k: np.frombuffer(row[k], kind) for k, kind in kinds.items()})

    def numbers(self, names: np.ndarray) -> np.ndarray:
        """The number of each word in this segment, or -1."""
        if not len(self.terms):
            return np.full(names.shape, -1)
        at = np.minimum(np.searchsorted(self.terms, names), len(self.terms) - 1)
        return np.where(self.terms[at] == names, at, -1)

    def of(self, number: int) -> np.ndarray:
        return self.places[self.at[number]:self.at[number + 1]]

    def phrase(self, numbers: np.ndarray) -> np.ndarray:
        """Places where the words stand in this order, one after the other."""
        rarest = np.argsort(self.at[numbers + 1] - self.at[numbers], kind="stable")
        found = self.of(numbers[rarest[0]]) - rarest[0]
        for k in rarest[1:]:
            if not len(found):
                break
            places = self.of(numbers[k])
            at = np.minimum(np.searchsorted(places, found + k), len(places) - 1)
            found = found[places[at] == found + k]
        return found

    def near(self, numbers: np.ndarray, span: int) -> np.ndarray:
        """Numbers of documents where all these words stand within ``span`` words, in any order."""
        numbers = np.unique(numbers)
        numbers = numbers[np.argsort(self.at[numbers + 1] - self.at[numbers], kind="stable")]
        rare = self.of(numbers[0])
        for number in numbers[1:]:  # each word must be close to a place of the rarest
            places = self.of(number)
            rare = rare[np.searchsorted(places, rare + span) > np.searchsorted(places, rare - span + 1)]
        ends = self.first[1:] + np.arange(len(self.doc_ids))
        docs = np.searchsorted(ends, rare, "right")
        hit = set()
        for place, doc in zip(rare.tolist(), docs.tolist()):
            if doc in hit:
                continue
            low, high = max(place - span + 1, int(self.first[doc]) + doc), min(place + span, int(ends[doc]))
            marks = sorted((int(p), n) for n in numbers for p in self._within(n, low, high))
            last: dict[int, int] = {}
            for p, n in marks:
                last[n] = p
                if len(last) == len(numbers) and p - min(last.values()) < span:
                    hit.add(doc)
                    break
        return np.array(sorted(hit), np.int64)

    def _within(self, number: int, low: int, high: int) -> np.ndarray:
        places = self.of(number)
        return places[np.searchsorted(places, low):np.searchsorted(places, high)]


def _phrases(items: pd.DataFrame, window: int) -> tuple[np.ndarray, np.ndarray, list[list[int]]]:
    """Different windows of the items: their words, lengths, and the items that hold them."""
    found: dict[tuple[int, ...], set[int]] = {}
    for words in split_words(pa.array(items["text"], pa.string()), ALNUM_LOWER):
        for k in range(len(words)):
            names = words.names[words.first[k]:words.first[k + 1]].tolist()
            item = int(items["item_id"].iloc[words.row + k])
            for s in range(max(1, len(names) - window + 1) if names else 0):
                found.setdefault(tuple(names[s:s + window]), set()).add(item)
    table = np.zeros((len(found), window), np.uint64)
    for k, names in enumerate(found):
        table[k, :len(names)] = names
    return table, np.array([len(names) for names in found], np.int64), [sorted(x) for x in found.values()]


def _item_blocks(items: DataFrame, block_items: int) -> Iterator[pd.DataFrame]:
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    blocks = max(1, -(-items.count() // block_items))
    for k in range(blocks):
        yield items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).toPandas()


def phrase_matches(index: DataFrame, items: DataFrame, window: int = DEFAULT_WINDOW,
                   block_items: int = DEFAULT_BLOCK_ITEMS) -> DataFrame:
    """Where ``items(item_id, text)`` occur word by word in the indexed documents.

    A phrase is any ``window`` consecutive words of an item, or the whole item
    if it is shorter. One row a document, also for those without a match:
    ``doc_id``, ``n_words``, ``ranges`` (first and last word of each match,
    the last not included) and ``item_ids``. Items without an id or words
    match nothing; repeated items count once.
    """
    prepare_workers(index.sparkSession)
    passes = []
    for block in _item_blocks(items, block_items):
        shared = index.sparkSession.sparkContext.broadcast(_phrases(block, window))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            phrases, lengths, owners = shared.value
            unused = np.arange(phrases.shape[1]) >= lengths[:, None]
            for batch in batches:
                for row in batch.to_pylist():
                    segment = Segment.read(row)
                    count = len(segment.doc_ids)
                    ranges, hit = [[] for _ in range(count)], [set() for _ in range(count)]
                    numbers = segment.numbers(phrases)
                    starts = segment.first[:-1] + np.arange(count)
                    for k in np.flatnonzero(((numbers >= 0) | unused).all(axis=1)):
                        places = segment.phrase(numbers[k, :lengths[k]])
                        docs = np.searchsorted(starts, places, "right") - 1
                        for place, doc in zip(places.tolist(), docs.tolist()):
                            begin = place - int(starts[doc])
                            ranges[doc].append({"begin": begin, "end": begin + int(lengths[k])})
                            hit[doc].update(owners[k])
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(count, row["segment"])), pa.array(np.arange(count)),
                        pa.array(segment.doc_ids, pa.int64()), pa.array(np.diff(segment.first).astype(np.int64)),
                        pa.array(ranges, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
                        pa.array([sorted(x) for x in hit], pa.list_(pa.int64())),
                    ], ["segment", "place", "doc_id", "n_words", "ranges", "item_ids"])

        passes.append(index.mapInArrow(search, _MATCHES))
    found = reduce(DataFrame.union, passes)
    if len(passes) > 1:
        found = found.groupBy("segment", "place").agg(
            F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
            F.flatten(F.collect_list("ranges")).alias("ranges"), F.flatten(F.collect_list("item_ids")).alias("item_ids"))
    return found.drop("segment", "place")


def near_matches(index: DataFrame, items: DataFrame, span: int = 2 * DEFAULT_WINDOW, window: int = DEFAULT_WINDOW,
                 block_items: int = DEFAULT_BLOCK_ITEMS) -> DataFrame:
    """``doc_id, item_id`` where all words of an item's window stand within ``span`` words.

    The words may come in any order and with others between them, so this also
    finds reworded passages. Each pair is returned once.
    """
    prepare_workers(index.sparkSession)
    passes = []
    for block in _item_blocks(items, block_items):
        shared = index.sparkSession.sparkContext.broadcast(_phrases(block, window))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            phrases, lengths, owners = shared.value
            unused = np.arange(phrases.shape[1]) >= lengths[:, None]
            for batch in batches:
                for row in batch.to_pylist():
                    segment = Segment.read(row)
                    numbers = segment.numbers(phrases)
                    pairs = {
                        (segment.doc_ids[doc], item)
                        for k in np.flatnonzero(((numbers >= 0) | unused).all(axis=1))
                        for doc in segment.near(numbers[k, :lengths[k]], span) for item in owners[k]
                    }
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array([d for d, _ in pairs], pa.int64()),
                        "item_id": pa.array([i for _, i in pairs], pa.int64())})

        passes.append(index.mapInArrow(search, "doc_id long, item_id long"))
    return reduce(DataFrame.union, passes).distinct()


def contamination(matches: DataFrame) -> DataFrame:
    """Per document: words, words inside any match, and the items that matched."""
    step = lambda seen, r: F.struct(  # ranges come in order, so only what lies beyond the last end is new
        (seen["n"] + F.greatest(F.lit(0), r["end"] - F.greatest(r["begin"], seen["upto"]))).alias("n"),
        F.greatest(seen["upto"], r["end"]).alias("upto"))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    hit = F.aggregate(F.array_sort("ranges"), start, step)["n"]
    ids = F.array_join(F.array_sort(F.transform("item_ids", lambda x: x.cast("string"))), ",")
    return matches.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.size("ranges") > 0).alias("contaminated"))


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every stored document."""
    index = build_index(read_table(spark, folder, "documents"))
    return contamination(phrase_matches(index, read_table(spark, folder, "benchmark")))

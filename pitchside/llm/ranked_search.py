"""Best documents for each of many queries, by words they share, with exact scores.

Documents are first reduced to the words that any query asks for, and written
as term vectors. Workers then index some thousand documents at a time. The
posting list of a term is split into blocks of similar documents, and each
block keeps, for every term, the largest value that a document in it has. What
a query makes of these values is more than any document of the block can
score, so a block is skipped only if that is less than the query's last place
so far. All other blocks are scored in full: the result is the same as that of
scoring every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.words import ALNUM_LOWER, split_words
from pitchside.llm.workers import prepare_workers
from pitchside.session import materialize
from pitchside.sources.tables import read_table

DEFAULT_TOP = 50
# Items are looked up in groups with about so many terms, all of which reach the workers at once.
DEFAULT_GROUP_TERMS = 1 << 20
# Of a group, so many items and different terms are searched together ...
_ITEMS = 256
_TERMS = 1 << 13
# ... in as many documents as fill a table of this size.
_CELLS = 1 << 24
_BLOCK = 16
_NO_ID = np.iinfo(np.int64).max


def rank_documents(docs: DataFrame, items: DataFrame, top: int = DEFAULT_TOP,
                   group_terms: int = DEFAULT_GROUP_TERMS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` best of ``docs(doc_id, text)`` for each of ``items(item_id, text)``.

    Terms are runs of letters and digits (characters beyond ASCII all count as
    letters), with A to Z lower-cased. A document's score adds up, over the
    different terms of an item, the term's weight, which is greater for rarer
    terms, times how often the document has it for its length. Only scores
    above 0 are listed; equal scores are ranked by ``doc_id``, null last.

    Null and empty texts have no terms. Items with equal ids, null included,
    are one item with the terms of all. Rows that repeat a document are ranked
    one by one. Other columns are ignored; empty tables give no rows.
    """
    prepare_workers(docs.sparkSession)
    terms = materialize(_item_terms(items), "item_terms")
    groups = max(1, -(-terms.count() // group_terms))
    ranked = [_rank_group(docs, terms.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == k), top)
              for k in range(groups)]
    out = ranked[0]
    for more in ranked[1:]:
        out = out.union(more)
    return out


def _rank_group(docs: DataFrame, terms: DataFrame, top: int) -> DataFrame:
    spark = docs.sparkSession
    items = terms.groupBy("item_id").agg(F.collect_set("term").alias("terms")).collect()
    names = np.unique(np.array([t for item in items for t in item["terms"]], np.int64).view(np.uint64))
    vectors = materialize(_term_vectors(docs, names), "vectors")
    total = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holders = np.zeros(len(names), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row["term"]] = row["count"]
    blocks = spark.sparkContext.broadcast(_item_blocks(items, names, _weights(holders, total[0])))
    scored = _scored(vectors, blocks, len(items), total[0], total[1] or 1, top)
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ranked = scored.withColumn("rank", place).where(F.col("rank") <= top)
    ids = spark.createDataFrame([(k, item["item_id"]) for k, item in enumerate(items)],
                                f"item long, item_id {dict(terms.dtypes)['item_id']}")
    return ranked.join(F.broadcast(ids), "item").select(
        "item_id", "rank", F.nullif("doc_id", F.lit(int(_NO_ID))).alias("doc_id"), "score")


def _item_terms(items: DataFrame) -> DataFrame:
    """Different terms of each item, by the 64-bit names of words."""
    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column("text"), ALNUM_LOWER):
                owner = np.repeat(np.arange(len(words)) + words.row, np.diff(words.first))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item_id").take(pa.array(owner)), pa.array(words.names.view(np.int64))], ["item_id", "term"])

    return items.select("item_id", "text").mapInArrow(
        names, f"item_id {dict(items.dtypes)['item_id']}, term long").distinct()


def _term_vectors(docs: DataFrame, names: np.ndarray) -> DataFrame:
    """Number of terms of each document, and how often it has those of ``names``, by their numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = shared.value
        for batch in batches:
            for words in split_words(batch.column("text"), ALNUM_LOWER):
                owner = np.repeat(np.arange(len(words)), np.diff(words.first))
                number = np.searchsorted(names, words.names)
                asked = number < len(names)
                asked[asked] = names[number[asked]] == words.names[asked]
                pairs, counts = np.unique(owner[asked] * (len(names) + 1) + number[asked], return_counts=True)
                offsets = np.searchsorted(pairs, np.arange(len(words) + 1) * (len(names) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(words.row, len(words)), pa.array(np.diff(words.first)),
                    pa.ListArray.from_arrays(offsets, pa.array((pairs % (len(names) + 1)).astype(np.int32))),
                    pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32)))], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n long, terms array<int>, counts array<int>")


def _weights(holders: np.ndarray, documents: int) -> np.ndarray:
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * h + 1))) for h in holders.tolist()], np.int64)


@dataclass
class ItemBlock:
    """Items searched together: their numbers, all their terms, and each term's weight for each item (0: not asked)."""

    items: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def _item_blocks(items: list[Row], names: np.ndarray, weights: np.ndarray) -> list[ItemBlock]:
    numbers = [np.searchsorted(names, np.array(item["terms"], np.int64).view(np.uint64)) for item in items]
    out, some, size = [], [], 0
    for k, asked in enumerate(numbers):
        some.append(k)
        size += len(asked)
        if k + 1 == len(numbers) or len(some) == _ITEMS or size + len(numbers[k + 1]) > _TERMS:
            terms = np.unique(np.concatenate([numbers[i] for i in some]))
            table = np.zeros((len(terms), len(some)), np.int64)
            for column, i in enumerate(some):
                table[np.searchsorted(terms, numbers[i]), column] = weights[numbers[i]]
            out.append(ItemBlock(np.array(some), terms, table))
            some, size = [], 0
    return out


class Ranking:
    """The best documents of some items so far."""

    def __init__(self, items: int, top: int) -> None:
        self.scores = np.zeros((items, top), np.int64)
        self.doc_ids = np.full((items, top), _NO_ID)
        self.seen = np.zeros((items, 0), bool)
        """Which of the documents now being searched were listed; they don't come in again."""

    def start(self, documents: int) -> None:
        self.seen = np.zeros((len(self.scores), documents), bool)

    def last(self, items: np.ndarray) -> np.ndarray:
        """What a document must score at least to be listed."""
        return np.maximum(self.scores[items, -1], 1)

    def add(self, item: int, rows: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        new = (scores >= max(self.scores[item, -1], 1)) & ~self.seen[item, rows]
        if new.any():
            scores = np.concatenate([self.scores[item], scores[new]])
            doc_ids = np.concatenate([self.doc_ids[item], doc_ids[new]])
            self.seen[item, rows[new]] = True
            best = np.lexsort((doc_ids, -scores))[:self.scores.shape[1]]
            self.scores[item], self.doc_ids[item] = scores[best], doc_ids[best]


def similar_blocks(values: np.ndarray, size: int = _BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows that puts similar ones together, and where each block of them starts.

    Each row joins the one of some evenly drawn rows that it has the highest cosine with.
    """
    count = -(-len(values) // size)
    if count == 1:
        return np.arange(len(values)), np.zeros(1, np.int64)
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    block = (unit @ unit[np.linspace(0, len(values) - 1, count).astype(int)].T).argmax(axis=1)
    order = np.argsort(block, kind="stable")
    return order, np.flatnonzero(np.diff(block[order], prepend=-1))


def search(values: np.ndarray, doc_ids: np.ndarray, block: ItemBlock, ranking: Ranking) -> None:
    """Rank documents for the items of a block. ``values`` has a row for each document, a column for each term."""
    weights = block.weights.astype(np.float64)  # sums of whole numbers below 2^53 stay exact
    holders = np.count_nonzero(values, axis=0)
    order = np.argsort(holders, kind="stable")
    order = order[holders[order] > 0]
    # Documents are found by their rarest asked term, so only later ones can add to their score.
    reach = np.cumsum((values.max(axis=0)[:, None] * weights)[order][::-1], axis=0)[::-1]
    for term, most in zip(order.tolist(), reach):
        asked = np.flatnonzero((weights[term] > 0) & (most >= ranking.last(block.items)))
        if not len(asked):
            continue
        rows = np.flatnonzero(values[:, term])
        columns = np.flatnonzero(weights[:, asked].any(axis=1))
        postings = values[np.ix_(rows, columns)].astype(np.float64)
        own = weights[np.ix_(columns, asked)]
        order_, starts = similar_blocks(postings)
        summaries = np.maximum.reduceat(postings[order_], starts, axis=0)
        open_ = summaries @ own >= ranking.last(block.items[asked])
        sizes = np.diff(starts, append=len(rows))
        used = np.repeat(open_.any(axis=1), sizes)
        if not used.any():
            continue
        scores = (postings[order_[used]] @ own).astype(np.int64)
        scores[~np.repeat(open_, sizes, axis=0)[used]] = 0
        found = rows[order_[used]]
        for k in np.flatnonzero((scores >= ranking.last(block.items[asked])).any(axis=0)):
            ranking.add(block.items[asked[k]], found, scores[:, k], doc_ids[found])


def _scored(vectors: DataFrame, shared, items: int, documents: int, words: int, top: int) -> DataFrame:
    """The best documents of every task for each item."""
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = shared.value
        ranking = Ranking(items, top)
        count = max(_BLOCK, _CELLS // max([len(b.terms) for b in blocks], default=1))
        for batch in batches:
            for start in range(0, batch.num_rows, count):
                some = batch.slice(start, count)
                doc_ids = some.column("doc_id").fill_null(_NO_ID).to_numpy()
                lists = some.column("terms")
                row = np.repeat(np.arange(len(some)), np.diff(lists.offsets.to_numpy()))
                term = lists.flatten().to_numpy()
                often = some.column("counts").flatten().to_numpy().astype(np.int64)
                length = 50 + 50 * some.column("n").to_numpy() * documents // words
                value = 1_000_000_000 * often // (1000 * often + 20 * length[row])
                ranking.start(len(some))
                for block in blocks:
                    at = np.minimum(np.searchsorted(block.terms, term), len(block.terms) - 1)
                    own = block.terms[at] == term
                    values = np.zeros((len(some), len(block.terms)), np.int32)
                    values[row[own], at[own]] = value[own]
                    search(values, doc_ids, block, ranking)
        item, place = np.nonzero(ranking.scores)
        yield pa.RecordBatch.from_pydict({
            "item": item, "doc_id": ranking.doc_ids[item, place], "score": ranking.scores[item, place]})

    return vectors.where(F.size("terms") > 0).mapInArrow(rank, "item long, doc_id long, score long")


def ranked_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents for each benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

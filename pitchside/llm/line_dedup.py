"""Remove lines that repeat an earlier line, exactly or nearly, by a segment-partition edit join.

A line within ``edits`` changes of another shares at least one of ``edits + 1``
segments with it, shifted by no more than the changes allow. So every line is
indexed under its segments and looks up the substrings at which a segment of a
slightly shorter line could lie. Lines that meet are verified by an edit
distance that keeps only the diagonals within reach, as bits of an integer.
A few changes turn a short line into quite another one, so short lines are
indexed whole and only meet their exact repeats.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.repeats import marked, repeated_keys
from pitchside.llm.workers import prepare_workers
from pitchside.session import materialize
from pitchside.sources.tables import read_table

DEFAULT_EDITS = 2
DEFAULT_MIN_CHARS = 25
_PIECE_ROWS = 500
_BLOCK_LINES = 1024
_BLOCK_CHARS = 1 << 21
_LINES = ("doc_id long, version long, lines array<long>, "
          "open array<struct<line: long, text: string, index: array<long>, probe: array<long>>>")


def _segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and length of the segments of a line; the last ones take what doesn't divide."""
    parts = edits + 1
    short, longer = length // parts, length % parts
    sizes = [short + (k >= parts - longer) for k in range(parts)]
    return [(sum(sizes[:k]), size) for k, size in enumerate(sizes)]


def _places(length: int, edits: int) -> tuple[list, list]:
    """Where a line of this length is indexed, and where it looks shorter lines up."""
    index = [(length * 64 + k, begin, begin + size) for k, (begin, size) in enumerate(_segments(length, edits))]
    probe = []
    for other in range(max(edits + 1, length - edits), length + 1):
        longer = length - other
        for k, (begin, size) in enumerate(_segments(other, edits)):
            # k segments lie before this one and edits - k after it: the changes there bound the shift.
            low = max(0, begin - k, begin + longer - (edits - k))
            high = min(length - size, begin + k, begin + longer + (edits - k))
            probe += [(other * 64 + k, at, at + size) for at in range(low, high + 1)]
    return index, probe


class _Keys:
    """Index and lookup keys of lines; the places are worked out once a length."""

    def __init__(self, edits: int, min_chars: int):
        self.edits, self.min_chars, self.known = edits, min_chars, {}

    def __call__(self, line: str) -> tuple[list[int], list[int]]:
        places = self.known.get(len(line))
        if places is None:
            whole = [(0, 0, len(line))], []
            places = self.known[len(line)] = _places(len(line), self.edits) if len(line) >= self.min_chars else whole
        name = xxhash.xxh3_64_intdigest
        return tuple([name(line[a:b].encode("utf-8", "replace"), seed) for seed, a, b in some] for some in places)


def within_edits(one: str, two: str, edits: int) -> bool:
    """Whether ``one`` becomes ``two`` by at most ``edits`` inserted, deleted or replaced characters.

    Bit ``t`` of a state stands for the diagonal ``t - edits``: so far, as many
    more characters of ``one`` than of ``two`` are used up.
    """
    if abs(len(one) - len(two)) > edits:
        return False
    same = _shared_start(one, two)
    one, two = one[same:], two[same:]
    where: dict[str, int] = {}
    for k, char in enumerate(one[:edits]):
        where[char] = where.get(char, 0) | (1 << (k + edits))
    band = (1 << (2 * edits + 1)) - 1
    states = [((1 << (d + 1)) - 1) << edits for d in range(edits + 1)]
    for k, char in enumerate(two):
        for ahead in one[k + edits:k + edits + 1]:
            where[ahead] = where.get(ahead, 0) | (1 << (k + 2 * edits))
        same = (where.get(char, 0) >> k) & band
        before, fewer = 0, 0
        for d in range(edits + 1):
            old = states[d]
            states[d] = ((old & same) | before | (before >> 1) | (fewer << 1)) & band
            before, fewer = old, states[d]
        if not states[edits]:
            return False
    return bool(states[edits] >> (len(one) - len(two) + edits) & 1)


def _shared_start(one: str, two: str) -> int:
    """How many characters two lines have in common before they first differ."""
    low, high = 0, min(len(one), len(two))
    while low < high:
        middle = (low + high + 1) // 2
        if one[low:middle] == two[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def drop_repeated_lines(docs: DataFrame, edits: int = DEFAULT_EDITS, min_chars: int = DEFAULT_MIN_CHARS) -> DataFrame:
    """``docs`` with ``text`` less its repeated lines, and ``n_lines`` and ``n_removed``.

    A line is removed if an earlier one, by ``doc_id`` and then by place, is
    within ``edits`` changes of it, white space at the ends aside. Lines shorter
    than ``min_chars`` are only removed if an earlier one is the same, and blank
    lines stay. Null texts stay null, with no lines; rows without
    an id are kept as they are. Other columns are passed on, but for
    ``n_lines`` and ``n_removed``, which are replaced.
    """
    prepare_workers(docs.sparkSession)
    min_chars = max(min_chars, edits + 1)
    versioned = docs.drop("n_lines", "n_removed").withColumn("_version", F.xxhash64("text"))
    source = versioned.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text", "_version")
    name = xxhash.xxh3_64_intdigest

    def lines_of(text: str | None) -> list[str]:
        return [] if text is None else [x.strip() for x in text.split("\n")]

    def keys_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        keys = _Keys(edits, min_chars)
        for start in range(0, batch.num_rows, _PIECE_ROWS):
            texts = batch.column(1).slice(start, _PIECE_ROWS).to_pylist()
            times = Counter(x for text in texts for x in lines_of(text) if x)
            yield np.array([k for x, n in times.items() for k in [*{*chain(*keys(x))}] * min(n, 2)], np.uint64)

    shared = repeated_keys(source, keys_of)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, seen = _Keys(edits, min_chars), set()
        for batch in batches:
            for start in range(0, batch.num_rows, _PIECE_ROWS):
                yield piece(batch.slice(start, _PIECE_ROWS), keys, seen)

    def piece(batch: pa.RecordBatch, keys: _Keys, seen: set[int]) -> pa.RecordBatch:
        lines, opened = [], []
        for text in batch.column(1).to_pylist():
            ids, rows = [], []
            for x in lines_of(text):
                line = _signed(name(x.encode("utf-8", "replace"))) if x else None
                if x and line not in seen:
                    index, probe = (np.array(k, np.uint64) for k in keys(x))
                    index, probe = index[marked(shared.value[0], index)], probe[marked(shared.value[0], probe)]
                    if not len(index) and not len(probe):
                        line = None  # no other line shares a key with it, so it has no repeats either
                    else:
                        seen.add(line)
                        if len(x) >= min_chars:
                            rows.append({"line": line, "text": x, "index": index.astype(np.int64), "probe": probe.astype(np.int64)})
                ids.append(line)
            lines.append(ids)
            opened.append(rows)
        kind = pa.struct([("line", pa.int64()), ("text", pa.string()),
                          ("index", pa.list_(pa.int64())), ("probe", pa.list_(pa.int64()))])
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(lines, pa.list_(pa.int64())), pa.array(opened, pa.list_(kind))],
            ["doc_id", "version", "lines", "open"])

    described = materialize(source.mapInArrow(describe, _LINES), "lines")
    opened = described.select(F.explode("open").alias("x")).select("x.*")
    spots = (
        described.select("doc_id", "version", F.posexplode("lines").alias("place", "line")).where("line is not null")
        .withColumn("at", F.struct("doc_id", "place"))
    )
    firsts = materialize(spots.groupBy("line").agg(F.min("at").alias("first"), F.count("*").alias("times")), "firsts")
    near = materialize(_near_earlier(opened, firsts, edits), "near").distinct().withColumn("near", F.lit(True))
    repeated = (
        firsts.join(near, "line", "left").where("near or times > 1")
        .select(F.col("line").alias("of"), "first", F.coalesce("near", F.lit(False)).alias("near"))
    )
    gone = (
        spots.join(repeated, F.col("line") == F.col("of")).where("near or at > first")
        .groupBy(F.col("doc_id").alias("_of"), F.col("version").alias("_as")).agg(F.collect_set("place").alias("_gone"))
    )

    @F.pandas_udf("string")
    def without(texts: pd.Series, places: pd.Series) -> pd.Series:
        kept = []
        for text, some in zip(texts, places):
            gone = set() if some is None else set(some)  # rows that lose nothing come without their text
            kept.append("\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone) if gone else None)
        return pd.Series(kept)

    joined = versioned.join(gone, (F.col("doc_id") == F.col("_of")) & (F.col("_version") == F.col("_as")), "left")
    count = F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1, F.lit(0))
    return (
        joined.withColumn("n_lines", count.cast("long"))
        .withColumn("n_removed", F.coalesce(F.array_size("_gone"), F.lit(0)).cast("long"))
        .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(
            without(F.when(F.col("_gone").isNotNull(), F.col("text")), F.col("_gone"))))
        .drop("_version", "_of", "_as", "_gone")
    )


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _near_earlier(lines: DataFrame, firsts: DataFrame, edits: int) -> DataFrame:
    """Every ``line`` within ``edits`` changes of one that first comes earlier, perhaps more than once.

    The lines that meet under a key are compared in one place, without writing
    out their pairs, and a line is done with once an earlier one is found. A key
    with many lines is split into blocks, and every two blocks meet in a cell.
    """
    entries = (
        lines.select("line", F.length("text").alias("size"), "index", F.explode(F.array_distinct("probe")).alias("key"))
        .select("key", "line", "size", F.array_contains("index", F.col("key")).alias("indexed"))
    )
    # A line looks itself up too, so the looked-up keys include those it is indexed under.
    keys = (
        entries.groupBy("key").agg(
            F.min("line").alias("low"), F.max("line").alias("high"), F.bool_or("indexed").alias("indexed"),
            F.greatest(F.ceil(F.count("*") / _BLOCK_LINES), F.ceil(F.sum("size") / _BLOCK_CHARS)).alias("blocks"))
        .where("indexed and low <> high").select("key", "blocks")
    )
    met = entries.join(keys, "key").select("key", "line", "indexed", "blocks").distinct()
    texts = lines.select("line", "text").dropDuplicates(["line"]).join(firsts, "line")
    block = F.pmod("line", "blocks")
    cells = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda other: F.struct(F.least("block", other).alias("x"), F.greatest("block", other).alias("y")))
    groups = (
        met.join(texts, "line").withColumn("block", block).withColumn("cell", F.explode(cells))
        .groupBy("key", "cell").agg(F.collect_list(F.struct(
            F.col("first.doc_id").alias("doc_id"), F.col("first.place").alias("place"),
            "line", "text", "indexed", "block")).alias("lines"))
        .select((F.col("cell.x") != F.col("cell.y")).alias("apart"), "lines")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for k in range(batch.num_rows):
                rows = [tuple(row.values()) for row in batch.column(1)[k].as_py()]
                found.update(_preceded(rows, batch.column(0)[k].as_py(), edits))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["line"])

    return groups.mapInArrow(compare, "line long")


def _preceded(rows: list[tuple], apart: bool, edits: int) -> Iterator[int]:
    """Lines of one cell that an earlier one is near to; if ``apart``, only of another block."""
    rows.sort(key=lambda row: row[:2])
    for k, (doc_id, place, line, text, indexed, block) in enumerate(rows):
        for j in range(k):
            doc, at, _, other, listed, beside = rows[j]
            if ((indexed or listed) and not (apart and block == beside) and (doc, at) < (doc_id, place)
                    and within_edits(text, other, edits)):
                yield line
                break


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every stored document without lines that repeat earlier ones, exactly or nearly."""
    kept = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

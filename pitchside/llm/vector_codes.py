"""Short codes for vectors: each part of a vector is named by the nearest entry of a codebook.

Codebooks are fitted by rounds of assignment and averaging over all vectors, in
whole numbers, so every run gives the same codes. To find the nearest entry, a
part is first placed in a coarse grid cell. For each cell met, a worker
remembers the entries that could be nearest to some point of it: an entry is
left out if another one is nearer everywhere in the cell, even from its
farthest corner. Only the remembered entries are then compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.workers import prepare_workers
from pitchside.plans.joins import small_side
from pitchside.session import materialize
from pitchside.sources.tables import read_table

DEFAULT_PARTS = 8
DEFAULT_ENTRIES = 16
DEFAULT_ROUNDS = 6
DEFAULT_SCALE = 4096
# Whole-number components are held within this bound, so that sums of squares fit 64 bits.
LARGEST = 1 << 27
_CELL_BITS = 8
_CELLS = 50_000
_BLOCK = 8192


@dataclass
class NearestEntry:
    """Nearest entries of one codebook, with the candidates of every grid cell met so far."""

    entries: np.ndarray
    cell_bits: int = _CELL_BITS
    names: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    cells: np.ndarray | None = None
    open: np.ndarray | None = None

    def of(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry of each point (of equal ones the first) and its squared distance."""
        cells = points >> self.cell_bits
        names = _cell_names(cells)
        if self.cells is None or len(self.names) > _CELLS:
            self.names, self.cells, self.open = names[:0], cells[:0], np.zeros((0, len(self.entries)), bool)
        different, first = np.unique(names, return_index=True)
        self._remember(different, cells[first])
        at = np.searchsorted(self.names, names)
        # Two cells may share a name: points of the one not remembered are compared with all entries.
        candidates = self.open[at] | (self.cells[at] != cells).any(axis=1)[:, None]
        row, entry = np.nonzero(candidates)
        distance = ((points[row] - self.entries[entry]) ** 2).sum(axis=1)
        least = np.minimum.reduceat(distance, np.searchsorted(row, np.arange(len(points))))
        hit = np.flatnonzero(distance == least[row])
        return entry[hit[np.searchsorted(row[hit], np.arange(len(points)))]], least

    def _remember(self, names: np.ndarray, cells: np.ndarray) -> None:
        new = ~np.isin(names, self.names)
        names, cells = names[new], cells[new]
        low = (cells << self.cell_bits)[:, None]
        high = low + ((1 << self.cell_bits) - 1)
        below, above = low - self.entries, self.entries - high
        nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        farthest = (np.maximum(np.abs(self.entries - low), np.abs(above)) ** 2).sum(axis=2)
        names = np.concatenate([self.names, names])
        order = np.argsort(names, kind="stable")
        self.names = names[order]
        self.cells = np.concatenate([self.cells, cells])[order]
        self.open = np.concatenate([self.open, nearest <= farthest.min(axis=1, keepdims=True)])[order]


def _cell_names(cells: np.ndarray) -> np.ndarray:
    names = np.zeros(len(cells), np.uint64)
    for column in cells.T:
        names = (names ^ (names >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + column.astype(np.uint64)
    return names


def whole_numbers(rows: DataFrame, scale: int = DEFAULT_SCALE) -> DataFrame:
    """``vec_id, label, point`` of ``rows(vec_id, embedding, label)``: components times ``scale``, rounded down.

    Rows whose vector is null or holds a null or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    held = F.transform("embedding", lambda x: F.greatest(F.least(
        F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    return rows.where(F.col("embedding").isNotNull() & finite).select("vec_id", "label", held.alias("point"))


def _points(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Whole vectors of a batch, a block at a time; shorter ones are followed by zeros."""
    for start in range(0, len(column), _BLOCK):
        some = column.slice(start, _BLOCK)
        sizes = np.diff(some.offsets.to_numpy())
        out = np.zeros((len(some), width), np.int64)
        out[np.arange(width) < sizes[:, None]] = some.flatten().to_numpy()
        yield out


def fit_codebooks(points: DataFrame, parts: int = DEFAULT_PARTS, entries: int = DEFAULT_ENTRIES,
                  rounds: int = DEFAULT_ROUNDS) -> np.ndarray:
    """Codebooks of ``points(vec_id, point)``, by part, entry and position within the part.

    They start as the vectors with the smallest ids (null last, equal ids by
    content; there are fewer entries if there are fewer vectors). Each round
    replaces every entry by the mean, rounded down, of the parts it is nearest
    to; entries that are nearest to none stay. Only these means reach the driver.
    """
    prepare_workers(points.sparkSession)
    size = points.agg(F.max(F.size("point"))).first()[0] or 0
    width = max(1, -(-size // parts)) * parts
    first = points.orderBy(F.col("vec_id").asc_nulls_last(), "point").select("point").take(entries)
    books = np.zeros((len(first), width), np.int64)
    for k, row in enumerate(first):
        books[k, :len(row["point"])] = row["point"]
    books = np.ascontiguousarray(books.reshape(len(first), parts, width // parts).swapaxes(0, 1))
    for _ in range(rounds if len(first) else 0):
        for row in _totals(points, books).collect():
            books[row["part"], row["entry"], row["place"]] = row["total"] // row["n"]
    return books


def _totals(points: DataFrame, books: np.ndarray) -> DataFrame:
    """Sum and number of the parts nearest to each entry, by component: one row each and task before the sum."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntry(book) for book in books]
        totals, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for some in _points(batch.column("point"), books.shape[0] * books.shape[2]):
                for k, part in enumerate(np.split(some, len(books), axis=1)):
                    entry = nearest[k].of(part)[0]
                    np.add.at(totals[k], entry, part)
                    counts[k] += np.bincount(entry, minlength=books.shape[1])[:, None]
        part, entry, place = np.nonzero(counts)
        used = counts > 0
        yield pa.RecordBatch.from_pydict({
            "part": part, "entry": entry, "place": place, "total": totals[used], "n": counts[used]})

    found = points.select("point").mapInArrow(add, "part long, entry long, place long, total long, n long")
    return found.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def encode_vectors(points: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error``: entry numbers in part order, two hex digits each, and squared distance."""
    prepare_workers(points.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntry(book) for book in books]
        for batch in batches:
            codes, errors = [], []
            for some in _points(batch.column("point"), books.shape[0] * books.shape[2]):
                found = [n.of(part) for n, part in zip(nearest, np.split(some, len(books), axis=1))]
                codes += [code.tobytes().hex() for code in np.stack([f[0] for f in found], axis=1).astype(np.uint8)]
                errors.append(sum(f[1] for f in found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()),
                 pa.array(np.concatenate([np.zeros(0, np.int64), *errors]))], ["vec_id", "label", "code", "error"])

    types = dict(points.dtypes)
    return points.mapInArrow(encode, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long")


def compress_vectors(rows: DataFrame, parts: int = DEFAULT_PARTS, entries: int = DEFAULT_ENTRIES,
                     rounds: int = DEFAULT_ROUNDS, scale: int = DEFAULT_SCALE) -> DataFrame:
    """Codes of all ``rows(vec_id, embedding, label)``, with the errors they make.

    Returns ``vec_id, code, error, label_error`` (errors summed over equal
    labels, nulls together) and ``codebooks_sha256``, a digest of all entries.
    Vectors that are null or hold null or non-finite components give no row.
    Vectors are as long as the longest one: shorter ones, and lengths that the
    parts don't divide, are continued by zeros. Components beyond 2^27 / ``scale``
    count as that bound. Repeated rows and ids are rows of their own; other
    columns are ignored; an empty table gives no rows.
    """
    if entries > 256:
        raise ValueError("a code has two hex digits for each part, enough for 256 entries")
    points = materialize(whole_numbers(rows, scale), "points")
    books = fit_codebooks(points, parts, entries, rounds)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    codes = materialize(encode_vectors(points, books), "codes")
    labels = small_side(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def vector_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all stored embeddings."""
    return compress_vectors(read_table(spark, folder, "embeddings"))

"""Which 64-bit keys occur in more than one row of a table, as a bitmap of fixed size.

Every task counts its keys, sends them on in blocks of a key range, and each
range is summed on its own. The result is a bitmap with one bit for each of
``2 ** bits`` slots, small enough to be broadcast. Keys that share a slot can
make a unique key look repeated, never the reverse: callers use it to skip keys
that certainly stand alone. With more keys than slots few look unique, so
``bits_for_text`` gives larger tables larger bitmaps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BITS = 27
# A bitmap of 256 MB; every worker holds one.
_MOST_BITS = 31
# With a key for every word, at least this many bytes of text go with a key.
_WORD_BYTES = 6
_FLUSH_KEYS = 400_000


def bits_for_text(texts: DataFrame, column: str = "text") -> int:
    """Bits of a bitmap that has about a slot for each word of ``column``."""
    size = texts.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return min(_MOST_BITS, max(DEFAULT_BITS, (size // _WORD_BYTES).bit_length()))


def repeated_keys(df: DataFrame, keys: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
                  least: tuple[int, ...] = (2,), bits: int = DEFAULT_BITS) -> Broadcast:
    """Broadcast one bitmap for each count in ``least``: slots with a key of so many rows.

    ``keys`` yields arrays of keys from a record batch, each key once a row. Only
    the first bitmap has ``2 ** bits`` slots if that is more than the default: keys
    of a higher count are few, so the others don't fill up.
    """
    sizes = [bits] + [min(bits, DEFAULT_BITS)] * (len(least) - 1)
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = max(8, (4 * partitions - 1).bit_length())
    if range_bits > min(sizes) - 3:
        raise ValueError(f"a bitmap of 2^{bits} bits can't be split into 2^{range_bits} ranges")

    def blocks(found: list[np.ndarray]) -> pa.RecordBatch:
        short = np.concatenate(found) >> np.uint64(32 - range_bits)
        short, counts = np.unique(short, return_counts=True)
        ranges = (short >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(ranges, prepend=-1))
        stops = [*cuts[1:], len(short)]
        low, counts = short.astype(np.uint32), np.minimum(counts, 2**31).astype(np.uint32)
        return pa.RecordBatch.from_pydict({
            "part": pa.array(ranges[cuts]),
            "low": pa.array([low[a:b].tobytes() for a, b in zip(cuts, stops)], pa.binary()),
            "counts": pa.array([counts[a:b].tobytes() for a, b in zip(cuts, stops)], pa.binary()),
        })

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for some in keys(batch):
                if len(some):
                    found.append(some)
                    size += len(some)
                if size >= _FLUSH_KEYS:
                    yield blocks(found)
                    found, size = [], 0
        if size:
            yield blocks(found)

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        low = np.frombuffer(b"".join(rows["low"]), np.uint32)
        counts = np.frombuffer(b"".join(rows["counts"]), np.uint32)
        order = np.argsort(low, kind="stable")
        low = low[order]
        at = np.flatnonzero(np.diff(low.astype(np.int64), prepend=-1))
        sums = np.add.reduceat(counts[order].astype(np.int64), at)
        slots = (low[at] >> np.uint32(32 - (bits - range_bits))).astype(np.int64)
        out = {"part": [int(rows["part"].iloc[0])]}
        for k, bound in enumerate(least):
            hit = np.zeros(1 << (sizes[k] - range_bits), bool)
            hit[slots[sums >= bound] >> (bits - sizes[k])] = True
            out[f"bits{k}"] = [np.packbits(hit, bitorder="little").tobytes()]
        return pd.DataFrame(out)

    names = [f"bits{k}" for k in range(len(least))]
    rows = (
        df.mapInArrow(count, "part long, low binary, counts binary")
        .groupBy("part").applyInPandas(total, "part long, " + ", ".join(f"{n} binary" for n in names))
    )
    maps = [np.zeros(1 << (some - 3), np.uint8) for some in sizes]
    for row in rows.collect():
        for k, one in enumerate(maps):
            width = len(one) >> range_bits
            one[row["part"] * width:(row["part"] + 1) * width] = np.frombuffer(row[f"bits{k}"], np.uint8)
    return df.sparkSession.sparkContext.broadcast(maps)


def marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's slot is set."""
    bits = (len(bitmap) * 8).bit_length() - 1
    slots = keys >> np.uint64(64 - bits)
    return (bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & np.uint8(1) != 0

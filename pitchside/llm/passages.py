"""Remove passages that repeat an earlier document, by prefix-partitioned suffix trees.

A passage of ``window`` words always holds an anchor: the run of a few words
with the smallest hash in it. Suffixes are taken at the anchors only and
partitioned by the words they begin with, so equal passages meet in one group.
Anchors that occur in a single document are skipped. Those with more suffixes
than a task can hold are extended, by the words before and after them, to whole
passages, which are compared by their hash. A task packs groups until they fill
its memory, and builds their tree level by level: suffixes get equal
names at depth 2, 4, 8, ... exactly if they run through the same node. Nodes
``window`` words deep with several documents below them are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.repeats import marked, repeated_keys
from pitchside.llm.words import SPACED, Words, shingles, split_words
from pitchside.llm.workers import prepare_workers
from pitchside.sources.tables import read_table

DEFAULT_WINDOW = 50
_ANCHOR = 8
_TREE_WORDS = 700_000
_PIECE_ROWS = 500
_SEEN_WINDOWS = 500_000
_SUFFIXES = "anchor long, doc_id long, version long, start int, windows int, passage string"
_REPEATS = "doc_id long, version long, start int, windows int"


def _anchored_runs(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: its key, the text, first window and their number."""
    anchor = min(_ANCHOR, window)
    keys = shingles(words.names, anchor)
    ends = np.repeat(words.first[1:], np.diff(words.first))
    starts = np.flatnonzero(np.arange(len(words.names)) + window <= ends)
    if not len(starts):
        return (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 3
    least, width, span = np.arange(len(keys)), 1, window - anchor + 1
    while width < span:  # the smallest of 2, 4, 8, ... keys in a row, the first one if several are equal
        step = min(width, span - width)
        one, two = least[:len(least) - step], least[step:]
        least = np.where(keys[two] < keys[one], two, one)
        width += step
    at = least[starts]
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (ends[starts[1:]] != ends[starts[:-1]])]))
    begins = starts[new]
    return keys[at[new]], np.searchsorted(words.first, begins, "right") - 1, begins, np.diff(np.append(new, len(starts)))


def _anchor_keys(batch: pa.RecordBatch, window: int) -> Iterator[np.ndarray]:
    for words in split_words(batch.column(1), SPACED):
        keys, texts, _, _ = _anchored_runs(words, window)
        order = np.lexsort((keys, texts))
        keys, texts = keys[order], texts[order]
        new = np.concatenate([keys[:1] == keys[:1], (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1])])
        # Further suffixes of a text are counted apart, so that they don't make up a second document.
        yield np.where(new, keys, ~keys)


def repeated_windows(docs: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Runs of windows that also start in a document with a smaller id.

    ``docs`` has ``doc_id``, ``version`` (a hash of the text) and ``text``. One
    row a run: ``start`` is the first window's first word, ``windows`` their number.
    """
    found = _suffixes(docs.where("doc_id is not null").select("doc_id", "text", "version"), window)
    # Settled rows need no group; their start spreads them.
    group = F.when(F.col("passage").isNull(), F.xxhash64("doc_id", "start")).otherwise(F.col("anchor"))
    grouped = found.withColumn("anchor", group).repartition("anchor").sortWithinPartitions("anchor", "doc_id")
    return grouped.mapInArrow(lambda batches: _repeats(batches, window), _REPEATS)


def _suffixes(docs: DataFrame, window: int) -> DataFrame:
    """Suffixes at anchors that several documents have, under the key of their group.

    A null ``passage`` is settled: a smaller id has it too. One that starts with
    a space is the rest of a hash: its group is a single window.
    """
    # The longest suffix has all windows around its anchor.
    most = max(2, _TREE_WORDS // (2 * window - min(_ANCHOR, window)))
    shared = repeated_keys(docs, lambda batch: _anchor_keys(batch, window), least=(2, most))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, int] = {}
        seen_windows: dict[int, int] = {}
        for batch in batches:
            ids, versions = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for words in split_words(batch.column(1), SPACED):
                keys, texts, begins, counts = _anchored_runs(words, window)
                keep = marked(shared.value[0], keys)
                keys, texts, begins, counts = keys[keep], texts[keep], begins[keep], counts[keep]
                owner = ids[words.row + texts]
                large = marked(shared.value[1], keys) | marked(shared.value[1], ~keys)
                rows = []
                for k, (key, doc, begin, count) in enumerate(zip(
                        keys.astype(np.int64).tolist(), owner.tolist(), begins.tolist(), counts.tolist())):
                    passage = words.text(begin, begin + count + window - 1)
                    # A smaller id in this task has the same words: that settles it, without a shuffle.
                    if seen.setdefault(xxhash.xxh3_128_digest(passage), doc) < doc:
                        rows.append((k, key, 0, count, None))
                    elif large[k]:
                        rows += [(k, *row) for row in _single_windows(passage, doc, window, seen_windows)]
                    else:
                        rows.append((k, key, 0, count, passage))
                of, anchors, shifts, sizes, passages = zip(*rows) if rows else [()] * 5
                of = np.array(of, np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchors, pa.int64()), pa.array(owner[of]), pa.array(versions[words.row + texts[of]]),
                    pa.array((begins - words.first[texts])[of] + np.array(shifts, np.int64)).cast(pa.int32()),
                    pa.array(sizes, pa.int32()), pa.array(passages, pa.binary()).cast(pa.string()),
                ], ["anchor", "doc_id", "version", "start", "windows", "passage"])

    return docs.mapInArrow(suffixes, _SUFFIXES)


def _single_windows(passage: bytes, doc: int, window: int, seen: dict[int, int]) -> list[tuple]:
    """Key, place, number and rest of the hash of each window; settled ones in a row are put together."""
    if len(seen) >= _SEEN_WINDOWS:
        seen.clear()  # what isn't settled here is settled in its group
    rows: list[tuple] = []
    words = passage.split()
    for k in range(len(words) - window + 1):
        name = xxhash.xxh3_128_intdigest(b" ".join(words[k:k + window]))
        if seen.get(name, doc) < doc:
            if rows and rows[-1][3] is None:
                rows[-1] = (0, rows[-1][1], rows[-1][2] + 1, None)
            else:
                rows.append((0, k, 1, None))
        else:
            seen[name] = doc
            rows.append(((name >> 64) - (1 << 63), k, 1, b" %x" % (name & ((1 << 64) - 1))))
    return rows


def _repeats(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Read groups in order, and build a tree whenever the groups so far fill the memory."""
    held: list[tuple] = []
    settled: list[tuple] = []
    seen: dict[str, int] = {}
    size, last = 0, None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            anchor, doc, version, start, windows, passage = row
            if anchor != last:
                last = anchor
                seen.clear()
                if size >= _TREE_WORDS:
                    yield _tree(held, window)
                    held, size = [], 0
            if passage is None or seen.setdefault(passage, doc) < doc:
                settled.append((doc, version, start, windows))
                continue
            if passage.startswith(" "):
                continue  # the smallest id with this window
            held.append((doc, version, start, windows, passage))
            size += windows + window - 1
        if settled:
            yield _rows(settled)
            settled = []
    if held:
        yield _tree(held, window)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
    columns = zip(*rows) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["doc_id", "version", "start", "windows"])


def _tree(held: list[tuple], window: int) -> pa.RecordBatch:
    """Windows of these suffixes that lie below a node shared with a smaller id."""
    docs, versions, starts, windows, passages = zip(*held)
    names = np.concatenate([w.names for w in split_words(pa.array(passages, pa.string()), SPACED)])
    counts = np.array(windows, np.int64)
    first = np.cumsum(counts + window - 1) - (counts + window - 1)
    node, depth = np.unique(names, return_inverse=True)[1].astype(np.int64), 1
    while depth < window:
        step = min(depth, window - depth)
        node = np.unique(node[:-step] * (len(names) + 1) + node[step:], return_inverse=True)[1]
        depth += step
    of = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    leaf = node[first[of] + place]
    owner = np.array(docs, np.int64)[of]
    smallest = np.full(int(node.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, leaf, owner)
    hit = np.flatnonzero(smallest[leaf] < owner)
    cut = np.flatnonzero(np.concatenate([hit[:1] == hit[:1], (np.diff(hit) != 1) | (np.diff(of[hit]) != 0)]))
    stops = np.append(cut[1:], len(hit))
    return _rows([(docs[k], versions[k], starts[k] + p, n) for k, p, n in
                  zip(of[hit[cut]].tolist(), place[hit[cut]].tolist(), (stops - cut).tolist())])


def remove_repeats(docs: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` of every row of ``docs(doc_id, text)``.

    A word is removed if it lies in ``window`` consecutive words that also
    start in a document with a smaller id; all are judged on the texts as given.
    Words are runs of characters other than ASCII white space, and the kept
    ones are joined by a space. A null text has no words; rows without an id
    are kept whole. Rows that repeat an id are judged each by its own text.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("version"))
    runs = (
        repeated_windows(docs, window).groupBy(F.col("doc_id").alias("of"), F.col("version").alias("as"))
        .agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PIECE_ROWS):
                yield _without_runs(batch.slice(start, _PIECE_ROWS), window)

    joined = docs.join(runs, (F.col("doc_id") == F.col("of")) & (F.col("version") == F.col("as")), "left")
    return joined.select("doc_id", "text", "runs").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_text string")


def _without_runs(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    kept, counts, gone = [], [], []
    for text, runs in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
        words = (text or b"").split()
        counts.append(len(words))
        if runs:
            cover = np.zeros(len(words), bool)
            for run in runs:
                cover[run["start"]:run["start"] + run["windows"] + window - 1] = True
            words = [words[k] for k in np.flatnonzero(~cover)]
        gone.append(counts[-1] - len(words))
        kept.append(b" ".join(words))
    return pa.RecordBatch.from_arrays(
        [batch.column(0), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()),
         pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every stored document without the passages of earlier ones."""
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

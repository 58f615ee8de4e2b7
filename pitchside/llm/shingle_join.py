"""Join documents whose sets of word n-grams have a high Jaccard similarity.

Two sets can only be similar enough if they share something in their prefixes:
the first few shingles in an order that puts rare ones first. Shingles found
in one document only can't be shared, so most documents send nothing. Shingles
of many documents are weak evidence; these are indexed as pairs, and the prefix
is extended by what the pairs need. Candidates are then verified on their texts.

Large groups of copies are not expanded into pairs. Documents with equal sets
are one node, and nodes that meet in the index, directly or through others,
form a family. A family is compared in blocks of a bounded size, whose common
shingles are counted together, and only links that join components leave a
task. Where a large family has few pairs that really meet, just those are compared,
and only if their sketches don't already tell them apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.components import connected_components
from pitchside.llm.repeats import bits_for_text, marked, repeated_keys
from pitchside.llm.words import SPACED_LOWER, mix, shingles, split_words
from pitchside.llm.workers import prepare_workers
from pitchside.plans.joins import small_side
from pitchside.session import materialize
from pitchside.sources.tables import read_table

DEFAULT_SHINGLE = 5
DEFAULT_PERCENT = 75
# Shingles of at least so many documents are indexed in pairs.
DEFAULT_FREQUENT = 64
# Nodes of a family that are compared with each other in one task.
_BLOCK = 1024
# Blocks of long texts have fewer nodes: about so many shingles, or 16 MB.
_BLOCK_SHINGLES = 2_000_000
_COUNTED = 2_000_000
_SKETCH_BITS = 1024
_SIGNED = "doc_id long, n_shingles long, node long, text string, entries array<long>, sketch array<long>"


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted different shingles of each text; a shorter text is one shingle."""
    for words in split_words(column, SPACED_LOWER):
        names = shingles(words.names, size)
        for k in range(len(words)):
            start, stop = int(words.first[k]), int(words.first[k + 1])
            if stop - start >= size:
                yield np.unique(names[start:stop - size + 1])
            elif stop > start:
                yield shingles(words.names[start:stop], stop - start)
            else:
                yield np.zeros(0, np.uint64)


def index_entries(found: np.ndarray, repeated: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Index entries of a set: two sets similar enough have at least one in common.

    At most ``len(found) * (100 - percent) // 100`` shingles of a set are missing
    from a similar one. Its prefix is long enough that so many losses can't
    destroy every entry: a single shingle is an entry, and ``n`` frequent ones
    of a bucket, entered in pairs, survive ``n - 2`` losses. The number of
    buckets follows the size of the set; where a similar set may use another
    number, entries for that are made too. Sets of one shingle enter it alone.
    """
    losses = len(found) * (100 - percent) // 100
    many = marked(frequent, found) if len(found) > 1 else np.zeros(len(found), bool)
    single, rest = found[~many], found[many]
    if len(single) > losses:
        single = single[np.argsort(marked(repeated, single), kind="stable")][:losses + 1]
        return single[marked(repeated, single)]
    entries = [single[marked(repeated, single)]]
    sizes = {len(found) * percent // 100, len(found), -(-len(found) * 100 // percent)}
    for level in {max(1, s).bit_length() for s in sizes}:
        bucket = (rest >> np.uint64(7)) % np.uint64(max(1, (1 << level) // 16))
        # Each shingle but the first of its bucket makes the prefix survive one more loss.
        _, first = np.unique(bucket, return_index=True)
        gain = np.ones(len(rest), np.int64)
        gain[first] = 0
        stop = int(np.searchsorted(np.cumsum(gain), losses + 1 - len(single))) + 1
        prefix, bucket = rest[:stop], bucket[:stop]
        order = np.argsort(bucket, kind="stable")
        prefix, bucket = prefix[order], bucket[order]
        for step in range(1, len(prefix)):
            same = bucket[step:] == bucket[:-step]
            if not same.any():
                break
            low, high = prefix[:-step][same], prefix[step:][same]
            entries.append(mix(np.minimum(low, high) * np.uint64(3) + mix(np.maximum(low, high)) + np.uint64(level)))
    return np.unique(np.concatenate(entries))


def sketch(found: np.ndarray) -> np.ndarray:
    """Whether each of 1024 slots holds an odd number of the set's shingles, as bits of 16 numbers.

    A shingle that only one of two sets has changes one bit, so the sketches
    differ in at most as many bits as the sets differ in shingles.
    """
    odd = np.bincount((found % np.uint64(_SKETCH_BITS)).astype(np.int64), minlength=_SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def near_duplicates(docs: DataFrame, size: int = DEFAULT_SHINGLE, percent: int = DEFAULT_PERCENT,
                    frequent: int = DEFAULT_FREQUENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs(doc_id, text)``.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case. Documents are linked if their sets share ``percent`` of their union;
    ``component_id`` is the smallest id reachable by links. Texts that are null
    or have no word are linked with nothing, nor are rows without an id.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    shared = repeated_keys(docs, lambda batch: shingle_sets(batch.column(1), size), least=(2, frequent),
                           bits=bits_for_text(docs))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, often = shared.value
        for batch in batches:
            counts, nodes, entries, sketches = [], [], [], []
            for found in shingle_sets(batch.column(1), size):
                counts.append(len(found))
                nodes.append(int((mix(found).sum(dtype=np.uint64) + np.uint64(len(found))).astype(np.int64)) if len(found) else None)
                entries.append(index_entries(found, repeated, often, percent).astype(np.int64))
                sketches.append(sketch(found) if len(entries[-1]) else None)
            kept = pa.array([len(e) > 0 for e in entries])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()),
                pa.compute.if_else(kept, batch.column(1), None), pa.array(entries, pa.list_(pa.int64())),
                pa.array(sketches, pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "node", "text", "entries", "sketch"])

    signed = materialize(docs.mapInArrow(sign, _SIGNED), "signed")
    known = signed.where("text is not null and doc_id is not null")
    entries = materialize(_crowded(known.select("node", "n_shingles", F.explode("entries").alias("entry")).distinct()), "entries")
    families = connected_components(entries.select(F.col("node").alias("a"), F.col("lowest").alias("b")))
    families = _measured(entries, families.select(F.col("id").alias("node"), F.col("component_id").alias("family")))

    def texts(some: DataFrame) -> DataFrame:
        # Only texts that will be compared are moved. Node names take 8 bytes, so many can be sent to every task.
        compared = small_side(some.select("node"), max_rows=2_000_000, stage=False)
        return known.select("node", "text").join(compared, "node", "left_semi").dropDuplicates(["node"])

    whole, cut = families.where("not sparse and blocks = 1"), families.where("not sparse and blocks > 1")
    sparse = families.where("sparse").select("node")
    sketches = small_side(
        known.select("node", "n_shingles", "sketch").join(sparse, "node", "left_semi").dropDuplicates(["node"]))
    links = _links_within(whole.join(texts(whole), "node"), size, percent).union(
        _links_across(cut.join(texts(cut), "node"), size, percent)).union(
        _pair_links(entries.join(sparse, "node"), texts(sparse), sketches, size, percent))
    parts = connected_components(links)
    members = signed.select("doc_id", "n_shingles", "node")
    # Every component of nodes gets its smallest document id.
    owners = members.groupBy("node").agg(F.min("doc_id").alias("low"))
    nodes = owners.join(parts, owners["node"] == parts["id"], "left").withColumn("part", F.coalesce("component_id", "node"))
    lowest = nodes.where("node is not null").groupBy("part").agg(F.min("low").alias("lowest"))
    nodes = nodes.join(lowest, "part").select(F.col("node").alias("of"), "lowest")
    return members.join(nodes, members["node"] == nodes["of"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("lowest", "doc_id")).alias("component_id"))


def _crowded(entries: DataFrame) -> DataFrame:
    """Entries with several nodes, and the lowest of them.

    A shared passage gives many entries with the very same nodes, which all say
    the same. Only one of these is kept; equal groups are told by two hashes.
    """
    alike = [F.bit_xor(F.xxhash64("node", F.lit(seed))).alias(f"hash_{seed}") for seed in (1, 2)]
    groups = entries.groupBy("entry").agg(
        F.min("node").alias("lowest"), F.max("node").alias("highest"), F.count("*").alias("n"), *alike)
    kept = (
        groups.where("lowest <> highest").groupBy("lowest", "n", "hash_1", "hash_2")
        .agg(F.min("entry").alias("entry")).select("entry", "lowest")
    )
    return entries.join(kept, "entry")


def _measured(entries: DataFrame, families: DataFrame) -> DataFrame:
    """Add to each node of a family the number of its ``blocks``, and whether the family is ``sparse``.

    A family is sparse if it needs several blocks and has fewer meetings in the
    index than pairs of nodes.
    """
    meetings = (
        entries.groupBy("entry").agg(F.count("*").alias("n"), F.min("node").alias("node"))
        .join(families, "node").groupBy("family").agg(F.sum(F.col("n") * F.col("n")).alias("meetings"))
    )
    shingles = entries.groupBy("node").agg(F.max("n_shingles").alias("shingles"))
    sizes = families.join(shingles, "node").groupBy("family").agg(
        F.count("*").alias("n"), F.sum("shingles").alias("shingles")).join(meetings, "family")
    blocks = F.ceil(F.greatest(F.col("n") / _BLOCK, F.col("shingles") / _BLOCK_SHINGLES))
    sizes = sizes.select("family", blocks.alias("blocks"), ((blocks > 1) & (F.col("meetings") < F.col("n") * F.col("n"))).alias("sparse"))
    return materialize(families.join(sizes, "family"), "families")


def _links_within(nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` that join what is similar in each family of ``nodes(node, family, text)``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, names, sets in _grouped(batches, size):
            yield _joined([(node, True, True, found) for node, found in zip(names, sets)], percent)

    rows = nodes.select("family", "node", "text")
    return rows.repartition("family").sortWithinPartitions("family").mapInArrow(compare, "a long, b long")


def _links_across(nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` that join what is similar in each pair of blocks of a family of ``nodes(node, family, blocks, text)``.

    Every block is stored once, as sets of shingles. Tasks read the blocks they
    compare from there, so a text isn't shuffled once for each block of its family.
    """
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    rows = nodes.select(F.struct("family", block.alias("block")).alias("key"), "node", "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, names, sets in _grouped(batches, size):
            yield pa.RecordBatch.from_pydict({
                "family": pa.array([key["family"]], pa.int64()), "block": pa.array([key["block"]], pa.int64()),
                "nodes": pa.array([np.array(names, np.int64).tobytes()], pa.binary()),
                "sizes": pa.array([np.array([len(x) for x in sets], np.int64).tobytes()], pa.binary()),
                "sets": pa.array([np.concatenate(sets).tobytes()], pa.binary()),
            })

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                same = row["block_a"].as_py() == row["block_b"].as_py()
                held = [(node, True, same, found) for node, found in _unpacked(row, "a")]
                if not same:
                    held += [(node, False, True, found) for node, found in _unpacked(row, "b")]
                yield _joined(held, percent)

    # With a fixed number of partitions, blocks stay in many files, which many tasks can read.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = materialize(rows.repartition(tasks, "key").sortWithinPartitions("key").mapInArrow(
        pack, "family long, block long, nodes binary, sizes binary, sets binary"), "blocks")
    one, two = (packed.select([F.col(c).alias(f"{c}_{side}") for c in packed.columns]) for side in "ab")
    # Each pair is compared once; which block comes first alternates, so that all tasks have some.
    once = F.expr("if((block_a + block_b) % 2 = 0, block_a <= block_b, block_a > block_b)")
    pairs = one.hint("shuffle_replicate_nl").join(two, (F.col("family_a") == F.col("family_b")) & once)
    return pairs.mapInArrow(compare, "a long, b long")


def _grouped(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[int | dict, list[int], list[np.ndarray]]]:
    """The key, nodes and shingle sets of each run of rows ``key, node, text`` with the same key."""
    last, nodes, sets = None, [], []
    for batch in batches:
        for key, node, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), shingle_sets(batch.column(2), size)):
            if key != last and nodes:
                yield last, nodes, sets
                nodes, sets = [], []
            last = key
            nodes.append(node)
            sets.append(found)
    if nodes:
        yield last, nodes, sets


def _unpacked(row: dict[str, pa.Scalar], side: str) -> Iterator[tuple[int, np.ndarray]]:
    """Nodes and shingle sets of a stored block."""
    nodes, sizes = (np.frombuffer(row[f"{name}_{side}"].as_buffer(), np.int64) for name in ("nodes", "sizes"))
    sets = np.frombuffer(row[f"sets_{side}"].as_buffer(), np.uint64)
    return zip(nodes.tolist(), np.split(sets, np.cumsum(sizes)[:-1]))


def _joined(held: list[tuple], percent: int) -> pa.RecordBatch:
    """A link from each node to the first one of its component, among the nodes of two blocks."""
    nodes, first, second, sets = (list(x) for x in zip(*held))
    one, two = np.flatnonzero(first), np.flatnonzero(second)
    sizes = np.array([len(x) for x in sets])
    common = _common([sets[k] for k in one], [sets[k] for k in two])
    similar = 100 * common >= percent * (sizes[one][:, None] + sizes[two][None, :] - common)
    label = np.arange(len(nodes))
    while True:  # every node takes the lowest label next to it, and then that one's own label
        new = label.copy()
        lowest = np.where(similar, label[two][None, :], len(nodes)).min(axis=1, initial=len(nodes))
        new[one] = np.minimum(new[one], lowest)
        lowest = np.where(similar, new[one][:, None], len(nodes)).min(axis=0, initial=len(nodes))
        new[two] = np.minimum(new[two], lowest)
        new = new[new]
        if (new == label).all():
            break
        label = new
    ids = np.array(nodes, np.int64)
    tied = np.flatnonzero(label != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[label[tied]])], ["a", "b"])


def _common(one: list[np.ndarray], two: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``one`` has in common with each of ``two``.

    Where a shingle is rare, its few pairs of sets are counted one by one; frequent
    ones are counted together, as a product of incidence matrices.
    """
    names, place = np.unique(np.concatenate([*one, *two]), return_inverse=True)
    count, split = len(names), sum(len(x) for x in one)
    sides = []
    for sets, found in ((one, place[:split]), (two, place[split:])):
        order = np.argsort(found, kind="stable")
        sides.append((found[order], np.repeat(np.arange(len(sets)), [len(x) for x in sets])[order],
                      np.bincount(found, minlength=count)))
    (left, rows, n_left), (right, columns, n_right) = sides
    total = np.zeros(len(one) * len(two), np.int64)
    begins = np.cumsum(n_right) - n_right
    dense = n_left * n_right > max(64, len(total) // 200)
    rare = np.flatnonzero(~dense[left] & (n_right[left] > 0))
    partners = n_right[left[rare]]
    upto = np.cumsum(partners)
    for start in range(0, int(upto[-1]) if len(upto) else 0, _COUNTED):
        a, b = np.searchsorted(upto, (start, start + _COUNTED), "right")
        some, times = rare[a:b], partners[a:b]
        turn = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
        partner = columns[np.repeat(begins[left[some]], times) + turn]
        np.add.at(total, np.repeat(rows[some] * len(two), times) + partner, 1)
    total = total.reshape(len(one), len(two))
    number, often = np.cumsum(dense) - 1, int(dense.sum())
    for start in range(0, often, 2048):
        has, also = np.zeros((len(one), 2048), np.float32), np.zeros((len(two), 2048), np.float32)
        for matrix, found, owners in ((has, left, rows), (also, right, columns)):
            now = dense[found] & (number[found] >= start) & (number[found] < start + 2048)
            matrix[owners[now], number[found[now]] - start] = 1
        total += (has @ also.T).astype(np.int64)
    return total


def _pair_links(entries: DataFrame, texts: DataFrame, sketches: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` that join the similar nodes among those that share an entry.

    Every node is first compared with the lowest one of each of its entries,
    which joins most groups of near copies. Only nodes that are still apart
    are then compared in pairs.
    """
    lowest = entries.where("lowest < node").select(F.col("lowest").alias("a"), F.col("node").alias("b")).distinct()
    near = lowest.join(_side(sketches, "a"), "a").join(_side(sketches, "b"), "b").where(_possible(percent)).select("a", "b")
    first = materialize(_similar(near, texts, size, percent), "links")
    parts = connected_components(first).select(F.col("id").alias("node"), F.col("component_id").alias("part"))
    apart = entries.select("entry", "node").join(parts, "node", "left").join(sketches, "node").withColumn(
        "part", F.coalesce("part", "node"))
    # Documents with a passage in common meet under many entries: most pairs must go before they leave the join.
    pairs = (
        _side(apart, "a", "entry").join(_side(apart, "b", "entry"), "entry")
        .where("a < b and part_a <> part_b").where(_possible(percent)).select("a", "b").distinct()
    )
    return first.union(_similar(pairs.join(lowest, ["a", "b"], "left_anti"), texts, size, percent))


def _side(nodes: DataFrame, side: str, *keys: str) -> DataFrame:
    """The columns of ``nodes`` named for one side of a pair, but for the ``keys``."""
    return nodes.select(*keys, F.col("node").alias(side), *[
        F.col(c).alias(f"{c}_{side}") for c in nodes.columns if c not in ("node", *keys)])


def _possible(percent: int) -> Column:
    """Whether two sets may be similar, by their sizes and sketches.

    Sets of ``n`` shingles together, of which ``d`` are in one set only, have
    ``(n - d) / 2`` in common and ``(n + d) / 2`` in their union.
    """
    differ = sum((F.bit_count(F.col("sketch_a")[k].bitwiseXOR(F.col("sketch_b")[k])) for k in range(_SKETCH_BITS // 64)), F.lit(0))
    return F.expr(f"100 * least(n_shingles_a, n_shingles_b) >= {percent} * greatest(n_shingles_a, n_shingles_b)") & (
        (100 + percent) * differ <= (100 - percent) * (F.col("n_shingles_a") + F.col("n_shingles_b")))


def _similar(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the ``pairs(a, b)`` whose sets are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(shingle_sets(batch.column(2), size), shingle_sets(batch.column(3), size))
            common = [(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)) for x, y in both]
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(
                pa.array([100 * n >= percent * (total - n) for n, total in common], pa.bool_()))

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents over all stored documents."""
    return near_duplicates(read_table(spark, folder, "documents"))

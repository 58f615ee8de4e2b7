"""Vector codes against plain loops over all entries."""

import hashlib
import math
import random

import numpy as np

from pitchside.llm.vector_codes import NearestEntry, compress_vectors


def coded_one_by_one(rows, parts, entries, rounds):
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = -(-max(len(v) for _, v, _ in kept) // parts)
    kept = [(i, v + [0] * (width * parts - len(v)), label) for i, v, label in kept]
    kept.sort(key=lambda r: (r[0] is None, r[0], r[1]))
    cut = [[v[p * width:(p + 1) * width] for _, v, _ in kept] for p in range(parts)]
    books = [column[:entries] for column in cut]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for part in cut[p]:
                groups.setdefault(nearest(part, books[p])[1], []).append(part)
            books[p] = [[sum(x) // len(x) for x in zip(*groups[k])] if k in groups else entry for k, entry in enumerate(books[p])]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = [[nearest(cut[p][k], books[p]) for p in range(parts)] for k in range(len(kept))]
    errors = [sum(d for d, _ in f) for f in found]
    by_label = {}
    for (_, _, label), error in zip(kept, errors):
        by_label[label] = by_label.get(label, 0) + error
    return sorted(str((i, "".join(f"{k:02x}" for _, k in f), e, by_label[label], digest))
                  for (i, _, label), f, e in zip(kept, found, errors))


def test_same_codes_as_comparing_everything(spark):
    rng = random.Random(3)
    centres = [[rng.uniform(-1, 1) for _ in range(12)] for _ in range(5)]
    rows = [(k, [c + rng.gauss(0, 0.1) for c in rng.choice(centres)], rng.choice([1, 2, None])) for k in range(300)]
    rows += rows[:3] + [(-5, rows[0][1], 1), (None, rows[1][1], None), (900, [], 2), (901, [0.5] * 5, 2), (902, None, 1),
                        (903, [float("nan")] * 12, 1), (904, [None] * 12, 1), (905, [float("-inf")] * 12, 1)]
    table = spark.createDataFrame([(*r, "x", -1) for r in rows],
                                  "vec_id long, embedding array<double>, label int, code string, error long")
    for parts, entries in ((4, 6), (8, 16)):
        found = compress_vectors(table.repartition(5), parts, entries).collect()
        assert sorted(str(tuple(r)) for r in found) == coded_one_by_one(rows, parts, entries, 6)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 8, 1), (2, [1e300] * 8, 1)], "vec_id long, embedding array<double>, label int")
    assert [r["code"] for r in compress_vectors(table).orderBy("vec_id").collect()] == ["00" * 8, "01" * 8]
    assert compress_vectors(table.limit(0)).count() == 0


def test_left_out_entries_are_never_nearest():
    rng = np.random.default_rng(1)
    points, entries = rng.integers(-3000, 3000, (4000, 5)), rng.integers(-3000, 3000, (20, 5))
    distance = ((points[:, None] - entries) ** 2).sum(axis=2)
    for bits in (4, 8, 11):
        nearest = NearestEntry(entries, bits)
        for some in np.array_split(np.arange(len(points)), 3):
            entry, least = nearest.of(points[some])
            assert (entry == distance[some].argmin(axis=1)).all() and (least == distance[some].min(axis=1)).all()
        assert bits == 11 or nearest.open.mean() < 0.9

"""Vector codes against plain k-means on Python integers.  All vectors are made up."""

import math
import random
from hashlib import sha256

import numpy as np
import pytest

from newsflow.llm import jobs
from newsflow.llm.vector_codes import choose_pivots, compress_vectors, nearest_entries, pivot_distances, squared


def plain(rows, parts, entries, rounds):
    """Codes and errors by id, and all codebook components, by the definition."""
    kept = {i: [math.floor(256 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min((far(part, e), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in cut.values():
                members[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(column) // len(m) for column in zip(*m)] if m else e for m, e in zip(members, book)]
    codes = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return ({i: ("".join(f"{k:02x}" for _, k in c), sum(d for d, _ in c)) for i, c in codes.items()},
            [x for book in books for e in book for x in e])


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    centres = [[rng.gauss(0, 0.2) for _ in range(32)] for _ in range(5)]
    found = [(i, [x + rng.gauss(0, 0.05) for x in centres[i * i % 5]]) for i in range(300)]
    found += [(300 + i, found[7][1]) for i in range(150)] + [(500, [0.0] * 32), (501, [-1e-9] * 32)]
    found += [(-3, None), (-2, [1.0] * 31 + [None]), (-1, [1.0] * 31 + [math.nan]), (600, [math.inf] + [1.0] * 31)]
    return found


def test_codes_as_in_plain_k_means(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    coded, books = compress_vectors(vectors)
    codes, components = plain(rows, 16, 64, 2)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == codes
    assert books.ravel().tolist() == components


def test_job_adds_the_errors_of_equal_labels(spark, rows, work_dir):
    label = lambda i: None if i % 3 == 0 else i % 3
    (spark.createDataFrame([(i, v, label(i)) for i, v in rows], "vec_id long, embedding array<float>, label int")
     .write.parquet(f"{work_dir}/embeddings.parquet"))
    stored = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    codes, components = plain(stored, 16, 64, 2)
    totals = {k: sum(e for i, (_, e) in codes.items() if label(i) == k) for k in (None, 1, 2)}
    digest = sha256(",".join(map(str, components)).encode()).hexdigest()
    assert {tuple(r) for r in jobs.vector_codes(spark, work_dir).collect()} == {
        (i, code, error, totals[label(i)], digest) for i, (code, error) in codes.items()}


def test_pivots_spare_most_distances():
    rng = np.random.default_rng(1)
    parts, entries = rng.integers(-60, 60, (5000, 4)), rng.integers(-60, 60, (64, 4))
    entries[40] = entries[3]
    pivots = choose_pivots(entries)
    index, far, computed = nearest_entries(parts, pivot_distances(parts, pivots), entries, pivots)
    every = squared(parts[:, None], entries)
    assert (index == every.argmin(1)).all() and (far == every.min(1)).all()
    assert computed < 0.2 * every.size


def test_few_uneven_huge_and_missing_vectors(spark):
    schema = "vec_id long, embedding array<double>, code int, own string, parts string"
    rows = [(1, [1e300, -1e300], 1, "x", "y"), (1, [0.5], 2, None, None), (None, [0.5, 0.0, 0.0], 3, None, None), (2, [], 4, None, None)]
    coded, books = compress_vectors(spark.createDataFrame(rows, schema), parts=2, rounds=0)
    assert books.shape == (2, 4, 2)
    assert [(r.own, r.parts, r.error) for r in coded.orderBy("own").collect()] == [(None, None, 0)] * 3 + [("x", "y", 0)]
    for nothing in (rows[:0], [(1, None, 1, "x", "y")]):
        coded, books = compress_vectors(spark.createDataFrame(nothing, schema))
        assert coded.count() == 0 and books.size == 0

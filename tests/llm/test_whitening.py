import math
import random

import numpy as np
import pytest

from tickloom.llm.whitening import cross_products, whitened_embeddings, whitened_vectors

FIELDS = "vec_id long, embedding array<double>, id string, x int, component int"


def expected(vectors):
    """Sums, eigenvalues' shares and whitened values (up to sign) of integer vectors."""
    fit = [list(v) for v in dict.fromkeys(map(tuple, vectors))]
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array([[n * a - s for a, s in zip(v, sums)] for v in fit], dtype=np.float64) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    deviations = [sum((n * a - s) ** 2 for a, s in zip(v, sums)) for v in vectors]
    projected = (np.array(vectors, dtype=np.float64) - np.array([s / n for s in sums])) @ axes
    return n, deviations, projected / np.sqrt(np.maximum(values, 1e-300)), values / values.sum()


def check(rows, ids, vectors, components=4):
    n, deviations, whitened, explained = expected(vectors)
    assert len(rows) == len(ids) * components
    got = {}
    for r in rows:
        got.setdefault(r[0], {})[r.component] = r
    for i, k in enumerate(ids):
        for c in range(1, components + 1):
            r = got[k][c]
            assert (r.n, r.deviation) == (n, deviations[i])
            assert abs(r.whitened) == pytest.approx(abs(whitened[i, c - 1]), abs=1e-6)
            assert r.explained == pytest.approx(explained[c - 1], rel=1e-9) and r.identity_error < 1e-6
    for c in range(components):
        same = np.sign([got[k][c + 1].whitened * whitened[i, c] for i, k in enumerate(ids)])
        assert abs(same.sum()) >= len(ids) - 2  # one sign for all rows


def test_bit_planes_give_exact_products():
    rng = random.Random(2)
    for rows, size in ((1, 3), (63, 200), (64, 1), (500, 10 ** 6), (70, 2 ** 62)):
        x = [[rng.randint(-size, size) for _ in range(5)] for _ in range(rows)]
        sums, products = cross_products(np.array(x, np.int64))
        assert sums.tolist() == [sum(c) for c in zip(*x)]
        assert products.tolist() == [[sum(r[i] * r[j] for r in x) for j in range(5)] for i in range(5)]


def test_odd_vectors_and_copies(spark):
    rng = random.Random(5)
    good = {k: [rng.gauss(0, 1 + d) for d in range(6)] for k in range(300)}
    good |= {k: good[k % 7] for k in range(300, 420)} | {420: [-0.0, 0.0, 1e-9, -1e-9, 0.00390625, 90.5]}
    odd = {500: None, 501: [], 502: [1.0, None, 1, 1, 1, 1], 503: [math.nan] * 6, 504: [math.inf, 0, 0, 0, 0, 0], 505: [1.0, 2.0]}
    rows = [(k, None if v is None else [None if c is None else float(c) for c in v], "a", 1, 2) for k, v in (good | odd).items()]
    found = whitened_embeddings(spark.createDataFrame(rows, FIELDS).repartition(5)).collect()
    check(found, list(good), [[math.floor(256 * c) for c in v] for v in good.values()])


def test_vectors_that_do_not_vary(spark):
    flat = spark.createDataFrame([(k, [1.0, float(k % 2)], None, None, None) for k in range(6)], FIELDS)
    rows = whitened_embeddings(flat).collect()
    assert len(rows) == 12 and {r.n for r in rows} == {2}
    assert {(r.component, r.whitened and abs(r.whitened), r.explained) for r in rows} == {(1, 1.0, 1.0), (2, None, 0.0)}
    same = whitened_embeddings(flat.where("vec_id = 1")).collect()
    assert [(r.whitened, r.deviation, r.identity_error) for r in same] == [(None, 0, None)] * 2
    assert whitened_embeddings(flat.limit(0)).count() == 0


def test_entries_of_any_size(spark):
    rows = [(1, [1e300, 1.0], None, None, None), (2, [-1e300, 2.0], None, None, None), (3, [0.0, 3.0], None, None, None)]
    found = whitened_embeddings(spark.createDataFrame(rows, FIELDS)).collect()
    assert len(found) == 6 and {r.deviation for r in found if r.id != 3} == {None}


def test_stored_embeddings(spark, sf0001):
    stored = {r.vec_id: r.embedding for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()}
    stored = {k: v for k, v in stored.items() if v and all(c is not None and math.isfinite(c) for c in v)}
    check(whitened_vectors(spark, sf0001).collect(), list(stored), [[math.floor(256 * c) for c in v] for v in stored.values()])

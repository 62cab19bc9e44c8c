"""Vector links against all pairs."""

from __future__ import annotations

import math

import numpy as np

from wifilens.llm.vector_links import linked_vectors

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    root = np.arange(len(vectors))
    while True:
        new = np.array([root[row].min() for row in near])
        if (new == root).all():
            return near.sum(axis=1) - 1, root
        root = new


def test_equals_all_pairs(spark):
    rng = np.random.default_rng(11)
    centres = rng.standard_normal((60, 24))
    parts = [c + rng.standard_normal((n, 24)) * s for c, n, s in
             zip(centres, rng.choice([1, 5, 40, 120], 60), rng.choice([0.0, 0.05, 0.2, 0.3], 60))]
    vectors = np.concatenate([*parts, rng.standard_normal((3000, 24))])
    cosines = np.sort(np.abs(brute_force(vectors)[0]))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    got = sorted((r.row_id, r.n_links, r.component_id) for r in linked_vectors(spark.createDataFrame(rows, SCHEMA)).collect())
    links, roots = brute_force(vectors)
    assert cosines[-1] > 100
    missed = 1 - sum(g[1] for g in got) / links.sum()
    assert 0 <= missed < 0.0005
    assert np.mean([g[2] == r for g, r in zip(got, roots)]) > 0.999


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, None, 1), (4, [0.0, 0.0], 1), (5, [1.0, None], 1),
            (6, [math.nan, 1.0], 1), (7, [math.inf, 1.0], 1), (8, [], 1), (9, [1.0, 0.0, 0.0], 1), (None, [1e-200, 0.0], 1),
            (10, [-1.0, 0.0], None)]
    got = sorted(((r.row_id or 0), r.n_links, r.component_id, r.kept) for r in
                 linked_vectors(spark.createDataFrame(rows, SCHEMA)).collect())
    alone = [(i, 0, i, True) for i in (3, 4, 5, 6, 7, 8, 9, 10)]
    assert got == [(0, 3, 1, False), (1, 3, 1, True), (2, 3, 1, False), (2, 3, 1, False), *alone]


def test_no_rows(spark):
    assert linked_vectors(spark.createDataFrame([], SCHEMA)).count() == 0

"""Clusters against plain k-means over all distances."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from wifilens.llm import vector_cells as V

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_kmeans(rows, clusters, rounds):
    """The same rounds with Python integers, and nothing skipped."""
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    start = sorted(whole, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in start[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in whole:
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, members in groups.items():
            centroids[k] = [sum(part) // len(members) for part in zip(*members)]
    return sorted((i, nearest(v)[1], nearest(v)[0], tuple(centroids[nearest(v)[1]])) for i, v in whole)


def test_equals_plain_kmeans(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((5, 7))
    rows = [(i, (centres[i % 5] + rng.standard_normal(7) * 0.6).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(150)] + [(rows[3][0], rows[3][1])]
    found = V.cluster_vectors(spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA), clusters=6, rounds=4, size=7).collect()
    expected = plain_kmeans(rows, 6, 4)
    assert sorted((r["row_id"], r["cluster"], r["distance"], tuple(r["centroid"])) for r in found) == expected
    assert {r["inertia"] for r in found} == {sum(e[2] for e in expected)}
    for r in found:
        assert r["cluster_inertia"] == sum(e[2] for e in expected if e[1] == r["cluster"])


def test_intervals_hold_the_distances():
    rng = np.random.default_rng(8)
    rows = rng.integers(-500, 500, (900, 6))
    centroids = rng.integers(-300, 300, (3, 6))
    inner = np.quantile(rows, np.arange(1, 64) / 64, axis=0, method="higher").T.astype(np.int64)
    bounds = np.column_stack([rows.min(axis=0), inner, rows.max(axis=0) + 1])
    cells = np.stack([np.searchsorted(bounds[d, 1:-1], rows[:, d], "right") for d in range(6)], axis=1).astype(np.uint8)
    known = V.nearest_by_cells(cells, V.distance_tables(bounds, centroids))
    exact, _ = V.nearest_exactly(rows, centroids)
    assert (known[known >= 0] == exact[known >= 0]).all()
    assert 0 < (known < 0).sum() < len(rows) / 4        # most rows are settled without their vectors


def test_odd_vectors_are_left_out(spark):
    rows = [(1, [0.5, 0.25], ""), (2, None, ""), (3, [], ""), (4, [1.0], ""), (5, [1.0, None], ""), (6, [math.nan, 1.0], ""),
            (7, [math.inf, 1.0], ""), (8, [1e300, 1.0], ""), (None, [0.0, 0.0], ""), (1, [0.5, 0.25], "")]
    found = V.cluster_vectors(spark.createDataFrame(rows, SCHEMA), size=2).collect()
    assert sorted((r["row_id"] or 0, r["distance"]) for r in found) == [(0, 0), (1, 0), (1, 0)]
    none = V.cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert none.collect() == [] and none.columns == ["row_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]

"""Exact k-means over vectors that are compared by few-bit cells first.

Every dimension is cut into 64 cells.  Lookup tables turn a vector's cells into an interval for its distance to each centroid.  Where one interval ends before all others begin, the nearest centroid is
known; only where intervals overlap is the full vector looked at.  Centroids move by what changed: a vector that stays
with its centroid adds nothing to a round, so its full form isn't needed there either.

Cells and vectors lie side by side in one stored table.  Spark reads columns whole, so fetching some vectors by a join
would read them all as well, and shuffle them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifilens.llm.common import store, table

CLUSTERS = 8
ROUNDS = 10
SIZE = 64
SCALE = 1024
SEED = 3
EDGE_SAMPLE = 4096      # vectors from which the cells' edges are taken; any edges give the same clusters
_CELLS = 64             # 6 bits a dimension
_BATCH = 4096


def largest_part(size: int) -> int:
    """Integers up to this keep every squared distance within 64 bits."""
    return int((2 ** 62 / size) ** 0.5) // 2


def _as_integers(size: int, scale: int) -> Callable:
    def as_integers(batches):
        for batch in batches:
            right = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column(1)), size), False))
            parts = right.column(1).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
            with np.errstate(invalid="ignore", over="ignore"):
                parts = np.floor(parts * scale)
                kept = (np.abs(parts) <= largest_part(size)).all(axis=1)
            rows = parts[kept].astype("<i4")
            yield pa.RecordBatch.from_arrays(
                [right.column(0).filter(pa.array(kept)), pa.array([r.tobytes() for r in rows], pa.binary())], ["row_id", "vector"])
    return as_integers


def _matrix(column: pa.Array, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width)


def _extremes(size: int) -> Callable:
    """The smallest and largest part of each dimension in a task."""
    def extremes(batches):
        low = high = None
        for batch in batches:
            if len(batch):
                rows = _matrix(batch.column(0), "<i4", size)
                low = rows.min(axis=0) if low is None else np.minimum(low, rows.min(axis=0))
                high = rows.max(axis=0) if high is None else np.maximum(high, rows.max(axis=0))
        if low is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(low.astype(np.int64)),
                                              pa.array(high.astype(np.int64))], ["dim", "low", "high"])
    return extremes


def _cell_bounds(vectors: DataFrame, size: int) -> np.ndarray:
    """Where the cells of each dimension begin, and where the last one ends (exclusive); cells hold about equally many vectors."""
    ends = (vectors.select("vector").mapInArrow(_extremes(size), "dim int, low long, high long")
            .groupBy("dim").agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("dim").collect())
    sample = vectors.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(EDGE_SAMPLE).collect()
    rows = np.frombuffer(b"".join(r["vector"] for r in sample), "<i4").reshape(-1, size)
    inner = np.quantile(rows, np.arange(1, _CELLS) / _CELLS, axis=0, method="higher").T.astype(np.int64)
    return np.column_stack([[r["low"] for r in ends], inner, [r["high"] + 1 for r in ends]])


def _place_in_cells(bounds: np.ndarray) -> Callable:
    size = len(bounds)

    def place(batches):
        for batch in batches:
            rows = _matrix(batch.column(1), "<i4", size)
            cells = np.zeros((len(rows), size), np.uint8)
            for dim in range(size):
                cells[:, dim] = np.searchsorted(bounds[dim, 1:-1], rows[:, dim], "right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([r.tobytes() for r in cells], pa.binary())],
                                             ["row_id", "vector", "cells"])
    return place


def distance_tables(bounds: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each dimension and cell, the least and then the most that it adds to the distance from each centroid.

    Distances are counted less the vector's own squared length, which is the same for all centroids.
    """
    first, last = bounds[:, :-1, None], np.maximum(bounds[:, 1:, None] - 1, bounds[:, :-1, None])
    points = centroids.T[:, None, :]
    at_first, at_last = points * (points - 2 * first), points * (points - 2 * last)
    return np.concatenate([np.minimum(at_first, at_last), np.maximum(at_first, at_last)], axis=2)


def nearest_by_cells(cells: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """The nearest centroid of each row, or -1 where distance intervals overlap."""
    spans = np.zeros((len(cells), tables.shape[2]), np.int64)
    for dim, by_cell in enumerate(tables):
        spans += by_cell[cells[:, dim]]
    low, high = np.split(spans, 2, axis=1)
    best, every = high.argmin(axis=1), np.arange(len(cells))
    most = high[every, best]
    low[every, best] = np.iinfo(np.int64).max
    return np.where(low.min(axis=1) > most, best, -1)


def nearest_exactly(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row, the smaller number at a tie, and its squared distance."""
    distances = np.stack([((rows - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(rows)), best]


def _shift(old: np.ndarray | None, new: np.ndarray, bounds: np.ndarray) -> Callable:
    """What a task's vectors add to the count (dim -1) and the sums of each cluster as the centroids go from ``old`` to ``new``."""
    size, clusters = new.shape[1], len(new)

    def shift(batches):
        tables = [distance_tables(bounds, c) for c in (old, new)] if old is not None else []
        total = np.zeros((clusters, size + 1), np.int64)
        for batch in batches:
            cells = _matrix(batch.column(0), np.uint8, size)
            for at in range(0, len(cells), _BATCH):
                some = cells[at:at + _BATCH]
                wanted = np.arange(len(some))
                if tables:
                    before, after = (nearest_by_cells(some, t) for t in tables)
                    wanted = np.flatnonzero((before != after) | (before < 0))
                rows = _matrix(batch.column(1).take(pa.array(at + wanted)), "<i4", size).astype(np.int64)
                rows = np.column_stack([np.ones(len(rows), np.int64), rows])
                for centroids, sign in ((new, 1), (old, -1)):
                    if centroids is not None:
                        cluster, _ = nearest_exactly(rows[:, 1:], centroids)
                        for k in range(clusters):
                            total[k] += sign * rows[cluster == k].sum(axis=0)
        cluster, dim = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cluster.astype(np.int32)), pa.array(dim.astype(np.int32) - 1),
                                          pa.array(total[cluster, dim])], ["cluster", "dim", "added"])
    return shift


def _assign(centroids: np.ndarray) -> Callable:
    def assign(batches):
        for batch in batches:
            found = []
            for at in range(0, len(batch), _BATCH):
                rows = _matrix(batch.column(1).slice(at, _BATCH), "<i4", centroids.shape[1]).astype(np.int64)
                found.append(nearest_exactly(rows, centroids))
            if found:
                cluster, distance = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 ["row_id", "cluster", "distance"])
    return assign


def _moved(vectors: DataFrame, bounds: np.ndarray, centroids: np.ndarray, rounds: int) -> np.ndarray:
    """The centroids after the given number of rounds."""
    total = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    old = None
    for _ in range(rounds):
        added = (vectors.select("cells", "vector").mapInArrow(_shift(old, centroids, bounds), "cluster int, dim int, added long")
                 .groupBy("cluster", "dim").agg(F.sum("added").alias("added")).collect())
        for row in added:
            total[row["cluster"], row["dim"] + 1] += row["added"]
        old, centroids = centroids, centroids.copy()
        for k, (count, *sums) in enumerate(total):
            if count:
                centroids[k] = [s // count for s in sums]
        if (old == centroids).all():
            break                   # further rounds would change nothing
    return centroids


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, size: int = SIZE, scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """One row per usable vector: ``row_id``, ``cluster``, ``distance``, the summed distance of its cluster and of all, its centroid.

    Components become the integers ``floor(scale * x)``, so that the same rows give the same clusters however Spark deals
    them.  The first centroids are the vectors whose ids have the smallest SHA-256 behind the seed.  Left out are vectors
    that are null, have another length, or hold a part that is null, not finite or beyond ``largest_part`` once scaled.
    Repeated rows each count; a missing id hashes as an empty text; fewer vectors than clusters give that many clusters.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    whole = store(vectors.select(F.col(id_col).alias("row_id"), F.col(vector_col).alias("vector"))
                  .mapInArrow(_as_integers(size, scale), f"row_id {kind}, vector binary"), "integer-vectors")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("row_id").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(digest, "vector").limit(clusters).collect()
    if not first:
        return whole.selectExpr("row_id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia",
                                "array(0L) as centroid")
    bounds = _cell_bounds(whole, size)
    celled = store(whole.mapInArrow(_place_in_cells(bounds), f"row_id {kind}, vector binary, cells binary"), "celled-vectors")
    start = np.array([np.frombuffer(r["vector"], "<i4") for r in first], np.int64)
    centroids = _moved(celled, bounds, start, rounds)
    assigned = store(celled.select("row_id", "vector").mapInArrow(_assign(centroids), f"row_id {kind}, cluster int, distance long"),
                     "clustered-vectors")
    sums = {r["cluster"]: r["s"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    told = vectors.sparkSession.createDataFrame(
        [(k, s, sum(sums.values()), centroids[k].tolist()) for k, s in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (assigned.join(F.broadcast(told), "cluster")
            .select("row_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"))


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding, with a digest of its centroid."""
    return cluster_vectors(table(spark, sf_dir, "embeddings")).select(
        F.col("row_id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))

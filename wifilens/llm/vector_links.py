"""Near-duplicate vectors by collision-counting projections.

Many random lines are laid through the space, and the vectors are sorted along each, within
cells that a few sign bits give.  Two vectors collide on a line if they lie in one cell and
within a window around each other.  Pairs that collide often enough are compared exactly.
How many lines there are follows from the number of vectors and the recall wanted at the lowest cosine that links.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifilens.llm.common import store, table
from wifilens.llm.graph import block_pairs, components

SIMILAR = 0.9
RECALL = 0.9999
COLLISIONS = 2          # lines on which a pair must meet
_CELL = 256             # vectors that a cell holds on average
_BLOCK = 2048
_PAIRS = 1 << 16        # pairs counted at once
_SCREEN = 1e-4          # far above the rounding of single precision


def line_plan(vectors: int, similar: float = SIMILAR, recall: float = RECALL) -> tuple[int, int, float]:
    """Number of lines, sign bits of a cell and half the width of a window."""
    bits = max(0, math.ceil(math.log2(max(1, vectors) / _CELL)))
    window = 2 * math.sqrt(2 - 2 * similar)             # twice the deviation of a pair's distance along a line
    meet = 0.954 * (1 - math.acos(similar) / math.pi) ** bits
    lines = COLLISIONS
    while sum(math.comb(lines, k) * meet ** k * (1 - meet) ** (lines - k) for k in range(COLLISIONS)) > 1 - recall:
        lines += 1
    return lines, bits, window


@lru_cache(maxsize=4)
def _directions(size: int, lines: int, bits: int) -> np.ndarray:
    """For each line its direction and then the normals of its cell's sign bits."""
    return np.random.default_rng(size).standard_normal((lines * (bits + 1), size)).astype(np.float32)


def _places(unit: np.ndarray, lines: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Cell and place of each unit vector on each line."""
    values = (unit.astype(np.float32) @ _directions(unit.shape[1], lines, bits).T).reshape(len(unit), lines, bits + 1)
    return (values[:, :, 1:] > 0) @ (1 << np.arange(bits, dtype=np.int64)), values[:, :, 0]


def _unit(vectors: list[bytes]) -> np.ndarray:
    rows = np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)       # squares of tiny or huge parts stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _lay_out(lines: int, bits: int) -> Callable:
    def lay_out(batches):
        for batch in batches:
            vectors = batch.column(2).to_pylist()
            sizes = np.array([len(v) for v in vectors], np.int64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                for at in range(0, len(rows), 1024):
                    some = rows[at:at + 1024]
                    cells, _ = _places(_unit([vectors[i] for i in some]), lines, bits)
                    keys = (cells * lines + np.arange(lines)) * 4096 + size // 8 % 4096
                    picked = batch.take(pa.array(np.repeat(some, lines)))
                    yield pa.RecordBatch.from_arrays([*picked.columns, pa.array(keys.ravel()), pa.array(
                        np.tile(np.arange(lines, dtype=np.int32), len(some)))], ["node", "copies", "vector", "cell", "line"])
    return lay_out


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each row reaches over the links."""
    root = np.arange(count)
    while len(a):
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            break
    return root


def _meet(lines: int, bits: int, window: float, similar: float) -> Callable:
    """Links of one cell or pair of blocks: each row's number of linked vectors and one neighbour in its component."""
    def among(nodes, copies, vectors, left, right, line):
        unit = _unit(vectors)
        single = unit.astype(np.float32)
        cells, places = _places(unit, lines, bits)
        linked = [np.zeros((2, 0), np.int64)]
        step = max(1, _PAIRS // max(1, len(right)))
        for at in range(0, len(left), step):
            some = left[at:at + step]
            near = np.abs(places[some, line][:, None] - places[right, line]) <= window
            i, j = np.nonzero(near & (single[some] @ single[right].T >= similar - _SCREEN))
            i, j = some[i], right[j]
            if left is right:
                i, j = i[i < j], j[i < j]
            hits = (cells[i] == cells[j]) & (np.abs(places[i] - places[j]) <= window)
            # A pair counts where it first collides, so that no other cell counts it again.
            good = (hits.sum(axis=1) >= COLLISIONS) & (hits.argmax(axis=1) == line)
            i, j = i[good], j[good]
            linked.append(np.stack([i, j])[:, (unit[i] * unit[j]).sum(axis=1) >= similar])
        i, j = np.concatenate(linked, axis=1)
        links = np.bincount(i, copies[j], len(nodes)) + np.bincount(j, copies[i], len(nodes))
        told = np.flatnonzero(links)
        return nodes[told], nodes[_roots(len(nodes), i, j)[told]], links[told].astype(np.int64)

    def meet(group: pa.Table) -> pa.Table:
        nodes, copies, block = (group.column(c).to_numpy() for c in ("node", "copies", "block"))
        vectors = group.column("vector").to_pylist()
        line, first, second = (group.column(c)[0].as_py() for c in ("line", "left", "right"))
        sizes = np.array([len(v) for v in vectors])
        out = []
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            left = np.flatnonzero(block[rows] == first)
            right = left if first == second else np.flatnonzero(block[rows] == second)
            out.append(among(nodes[rows], copies[rows], [vectors[i] for i in rows], left, right, line))
        a, b, links = (np.concatenate(x) for x in zip(*out))
        return pa.table({"a": a, "b": b, "links": links})
    return meet


def _pack(batches):
    """Vectors as bytes in double precision; null where a vector can't be compared."""
    for batch in batches:
        packed = []
        for value in batch.column(1):
            parts = value.as_py()
            row = np.array(parts, np.float64) if parts and None not in parts else np.zeros(0)
            packed.append((row + 0.0).tobytes() if row.any() and np.isfinite(row).all() else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["row_id", "vector"])


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", similar: float = SIMILAR,
                   recall: float = RECALL) -> DataFrame:
    """One row per input row: ``row_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their cosine in double precision is at least ``similar``; a pair just at the limit
    is found with a chance of ``recall``, a closer one more surely.  Equal vectors are one node with a number of copies.  Vectors that
    are null, zero or hold a null or non-finite part link with nothing, as do vectors of different lengths.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = store(vectors.select(F.col(id_col).alias("row_id"), F.col(vector_col).alias("vector"))
                 .mapInArrow(_pack, f"row_id {kind}, vector binary").withColumn("node", F.xxhash64("vector")), "vectors")
    nodes = store(rows.where("vector is not null").groupBy("node", "vector")
                  .agg(F.count("*").alias("copies"), F.min("row_id").alias("first_id"))
                  .select("node", "copies", "vector", "first_id"), "vector-classes")
    lines, bits, window = line_plan(nodes.count(), similar, recall)
    laid = nodes.select("node", "copies", "vector").mapInArrow(
        _lay_out(lines, bits), "node long, copies long, vector binary, cell long, line int")
    found = store(block_pairs(laid, "cell", "node", _BLOCK).groupBy("cell", "left", "right")
                  .applyInArrow(_meet(lines, bits, window, similar), "a long, b long, links long"), "vector-links")
    totals = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = nodes.join(components(found.where("a <> b")), "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = (named.join(names, "root").join(totals, "node", "left")
               .select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    out = rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.col("node"))).join(classes, "node", "left")
    component = F.coalesce("component_id", "row_id")
    return out.select("row_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                      F.col("row_id").eqNullSafe(component).alias("kept"))


def embedding_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding and how many others it is linked with."""
    return linked_vectors(table(spark, sf_dir, "embeddings")).withColumnRenamed("row_id", "vec_id")

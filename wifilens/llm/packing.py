"""Packs documents into training sequences by best fit under conflicts.

A sequence holds at most ``PER_SOURCE`` documents of one source and never two of one duplicate
cluster.  Pieces are placed from the longest to the shortest.  Bins are kept by the room they have
left; the search starts at the least room that fits and goes on to the next until a bin
without a conflict is found, so each piece gets the tightest bin that it may enter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wifilens.llm.common import store, table
from wifilens.llm.near_duplicates import near_duplicates

CAPACITY = 4096         # tokens of a sequence
PER_SOURCE = 4
_GROUP = 20_000         # pieces packed together; enough for near-full bins


def token_estimate(text: Column) -> Column:
    """Tokens of a text, at four bytes each."""
    return F.ceil(F.octet_length(text) / 4)


def pack(sizes: list[int], sources: list[int], clusters: list[int], capacity: int, per_source: int) -> list[int]:
    """The bin of each piece; sources and clusters are numbered from 0."""
    slots = (1 << per_source) - 1
    by_room: dict[int, list[list[int]]] = {}            # bins, as number, source bitmap and cluster bitmap
    rooms = 0                                           # bit r is set if a bin has room r
    placed, bins = [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, shift, cluster = sizes[i], sources[i] * per_source, 1 << clusters[i]
        room, found = size, None
        while found is None and (ahead := rooms >> room):
            room += (ahead & -ahead).bit_length() - 1
            found = next((b for b in by_room[room] if not b[2] & cluster and (b[1] >> shift) & slots != slots), None)
            room += found is None
        if found is None:
            found, room = [bins, 0, 0], capacity
            bins += 1
        else:
            by_room[room].remove(found)
            if not by_room[room]:
                rooms ^= 1 << room
        taken = (found[1] >> shift) & slots
        found[1] |= (~taken & (taken + 1)) << shift     # the source's lowest free bit
        found[2] |= cluster
        placed[i] = found[0]
        left = room - size
        if left:
            by_room.setdefault(left, []).append(found)
            rooms |= 1 << left
    return placed


def _numbered(column: pa.ChunkedArray) -> list[int]:
    return column.combine_chunks().dictionary_encode(null_encoding="encode").indices.to_pylist()


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   cluster: Column | None = None, tokens: Column | None = None, capacity: int = CAPACITY, per_source: int = PER_SOURCE) -> DataFrame:
    """One row per piece: ``bin_id``, ``row_id``, ``piece``, ``start`` and ``tokens``.

    A document longer than a sequence is cut into full pieces and a rest.  Its duplicate cluster is that of
    equal texts unless ``cluster`` says otherwise, and its size is estimated from the text unless ``tokens`` gives it.  Null
    sources are one source; a null or empty text takes no room and has no piece.  Rows that repeat an id are packed each.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    groups = F.coalesce(cluster.cast("string"), F.lit("")) if cluster is not None else text
    items = docs.select(F.col(id_col).alias("row_id"), F.col(source_col).cast("string").alias("source"),
                        F.xxhash64(groups).alias("cluster"),
                        (tokens if tokens is not None else token_estimate(text)).alias("total")).where("total > 0")
    pieces = store(items.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("total") - 1) / capacity))))
                   .withColumn("start", F.col("piece") * capacity)
                   .withColumn("tokens", F.least(F.lit(capacity), F.col("total") - F.col("start"))).drop("total"), "pieces")
    count = max(1, -(-pieces.count() // _GROUP))
    kind = docs.schema[id_col].dataType.simpleString()

    def pack_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("row_id", "ascending"), ("piece", "ascending"), ("cluster", "ascending")])
        bins = pack(rows.column("tokens").to_pylist(), _numbered(rows.column("source")), _numbered(rows.column("cluster")),
                    capacity, per_source)
        first = rows.column("part")[0].as_py() << 32 if len(rows) else 0
        return pa.table({"bin_id": np.array(bins, np.int64) + first,
                         **{c: rows.column(c) for c in ("row_id", "piece", "start", "tokens")}})

    return (pieces.withColumn("part", F.pmod(F.xxhash64("row_id", "piece", "cluster"), F.lit(count)))
            .groupBy("part").applyInArrow(pack_group, f"bin_id long, row_id {kind}, piece long, start long, tokens long"))


def pack_near_copies_apart(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """As ``pack_documents``, but near-duplicates of each other are one cluster, as are equal texts without words."""
    text = F.coalesce("text", F.lit(""))
    # Rows without an id and rows that share one are told apart by their texts.
    keyed = docs.withColumn("key", F.xxhash64("doc_id", F.xxhash64(text)))
    groups = (near_duplicates(keyed, "key").where("n_shingles > 0")
              .select(F.col("row_id").alias("key"), "component_id").dropDuplicates(["key"]))
    sizes = keyed.select("key", "doc_id", "source", token_estimate(text).alias("total"), F.xxhash64(text).alias("digest"))
    return pack_documents(sizes.join(groups, "key", "left"), cluster=F.coalesce("component_id", "digest"),
                          tokens=F.col("total"), capacity=capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequence of every piece of every document."""
    return pack_near_copies_apart(table(spark, sf_dir, "documents")).withColumnRenamed("row_id", "doc_id")

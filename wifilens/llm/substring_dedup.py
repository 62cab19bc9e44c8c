"""Removes every stretch of 100 bytes that also starts earlier in the corpus.

Windows of 100 bytes are compared through a sample of positions.  As with a difference
cover, two equal windows always hold a sampled position at the same distance from
their starts; here the text itself chooses the positions, one in thirty instead of one in eight.
Windows with one sampled position form a run, and runs are sorted bucket by bucket:

1. All windows of a run repeat if its bytes, as a whole, stand earlier.
2. The first run of each content may still share some windows with other contents around the
   same sampled bytes.  Only those runs' windows are sorted one by one.

Before rows are dealt to buckets, each batch keeps the first row of a content and settles the others, so
a passage that a third of all documents share arrives once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifilens.llm.common import store, table, utf8_view
from wifilens.llm.repeats import LENGTH, runs, stretch_windows

_LAST_ID = (1 << 63) - 1        # stands for a null id
_TAG_BITS = 25                  # tell rows apart that repeat an id
_PACKED = "bucket int, settled boolean, anchors binary, keys binary, ids binary, places binary"
_FOUND = "doc long, place long, repeats boolean"


def _place(tags: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Tag, first window and number of windows (64 at most) in one number."""
    return (tags << 38) | (starts << 6) | (counts - 1)


def _deal(buckets: int, keys: np.ndarray, anchors: np.ndarray, rows: np.ndarray, ids: np.ndarray,
          places: np.ndarray) -> pa.RecordBatch:
    """Packs a batch's contents by bucket; what stands earlier in the batch is settled and needs no comparison."""
    order = np.lexsort((places, rows, ids, keys))
    keys, anchors, rows, ids, places = (x[order] for x in (keys, anchors, rows, ids, places))
    same = np.concatenate(([False], keys[1:] == keys[:-1]))
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(keys))))
    again = np.concatenate(([False], rows[1:] == rows[:-1]))
    settled = same & (again | (ids > ids[first]))
    bucket = (anchors % np.uint64(buckets)).astype(np.int64) * 2 + settled
    order = np.lexsort((ids, bucket))
    bucket = bucket[order]
    cuts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))) if len(bucket) else np.zeros(0, np.int64)
    narrow = (anchors >> np.uint64(32)).astype(np.uint32)
    columns = [x[order] for x in (narrow, keys, ids, places)]
    out: list[list] = [[], [], [], [], [], []]
    for a, b in zip(cuts, [*cuts[1:], len(bucket)]):
        done = bool(bucket[a] & 1)
        parts = [b"" if done and i < 2 else x[a:b].tobytes() for i, x in enumerate(columns)]
        for column, value in zip(out, [int(bucket[a]) >> 1, done, *parts]):
            column.append(value)
    kinds = [pa.int32(), pa.bool_(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(out, kinds)],
                                      [c.split()[0] for c in _PACKED.split(", ")])


def _first_of(group: pa.Table) -> pa.Table:
    """Of one bucket's rows, those that repeat an earlier one and those whose windows need a closer look."""
    settled = group.column("settled").to_pylist()
    unpack = lambda name, kind, done: np.frombuffer(b"".join(
        v for v, s in zip(group.column(name).to_pylist(), settled) if s is done), kind)
    anchors, keys = unpack("anchors", np.uint32, False), unpack("keys", np.uint64, False)
    ids, places = unpack("ids", np.int64, False), unpack("places", np.int64, False)
    order = np.lexsort((ids, keys, anchors))
    anchors, keys, ids, places = (x[order] for x in (anchors, keys, ids, places))
    new_anchor = np.concatenate(([True], anchors[1:] != anchors[:-1]))[:len(anchors)]
    new_key = new_anchor | np.concatenate(([True], keys[1:] != keys[:-1]))[:len(anchors)]
    repeats = ids > ids[np.maximum.accumulate(np.where(new_key, np.arange(len(ids)), 0))]
    contents = np.bincount(np.cumsum(new_anchor)[new_key] - 1) if len(ids) else np.zeros(0, np.int64)
    mixed = contents[np.cumsum(new_anchor) - 1] > 1 if len(ids) else np.zeros(0, bool)
    told = repeats | mixed
    done_ids, done_places = unpack("ids", np.int64, True), unpack("places", np.int64, True)
    return pa.table({"doc": np.concatenate((ids[told], done_ids)), "place": np.concatenate((places[told], done_places)),
                     "repeats": np.concatenate((repeats[told], np.ones(len(done_ids), bool)))})


def _keys_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return batch.column(0).to_numpy(), batch.column(1).to_numpy()


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column in a row, and the row of each."""
    sizes = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(), np.repeat(np.arange(len(column)), sizes)


def _starts_and_counts(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (places >> 6) & 0xFFFFFFFF, (places & 63) + 1


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removes the covered bytes; columns: id, text, places."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        raw, bounds = utf8_view(batch.column(1))
        places, rows = _lists(batch.column(2))
        starts, counts = _starts_and_counts(places)
        at = np.searchsorted(rows, np.arange(len(batch) + 1))
        spans, kept = [], []
        for i in range(len(batch)):
            data = raw[bounds[i]:bounds[i + 1]]
            a, b = at[i], at[i + 1]
            if a == b:
                spans.append([])
                kept.append(data.tobytes())
                continue
            depth = (np.bincount(starts[a:b], minlength=len(data) + 1)
                     - np.bincount(starts[a:b] + counts[a:b] + LENGTH - 1, minlength=len(data) + 1))
            gone = np.cumsum(depth)[:len(data)] > 0
            edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False]))))
            spans.append([{"start": int(s), "end": int(e)} for s, e in zip(edges[::2], edges[1::2])])
            kept.append(data[~gone].tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(bounds)), pa.array(spans, span),
                                          pa.array(kept, pa.binary())], ["row_id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``row_id``, ``n_bytes``, the ``removed`` byte spans and the ``kept`` bytes.

    A byte goes if a window of 100 bytes around it also starts in a document with a smaller id, or earlier in the
    same one.  A null text is empty; texts under 100 bytes stay whole.  Rows without an id come after all
    others, and rows that share an id aren't compared with each other.  Ids are integers.
    """
    spark = docs.sparkSession
    buckets = 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID)).alias("doc"),
                        F.shiftrightunsigned(F.xxhash64(text), 64 - _TAG_BITS).alias("tag"), text.alias("text"))

    def deal_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = _keys_of(batch)
            found = list(runs(batch.column(2)))
            if found:
                rows, starts, counts, anchors, keys = (np.concatenate(x) for x in zip(*found))
                yield _deal(buckets, keys, anchors, rows, ids[rows], _place(tags[rows], starts, counts))

    def deal_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = _keys_of(batch)
            places, rows = _lists(batch.column(3))
            found = list(stretch_windows(batch.column(2), rows, *_starts_and_counts(places)))
            if found:
                rows, starts, keys = (np.concatenate(x) for x in zip(*found))
                yield _deal(buckets, keys, keys, rows, ids[rows], _place(tags[rows], starts, np.ones_like(starts)))

    by_row = lambda found: (found.groupBy("doc", F.shiftright("place", 38).alias("tag"))
                            .agg(F.collect_list("place").alias("places")))
    told = store(texts.mapInArrow(deal_runs, _PACKED).groupBy("bucket").applyInArrow(_first_of, _FOUND), "runs")
    closer = texts.join(by_row(told.where("not repeats")), ["doc", "tag"]).select("doc", "tag", "text", "places")
    windows = closer.mapInArrow(deal_windows, _PACKED).groupBy("bucket").applyInArrow(_first_of, _FOUND)
    covered = by_row(told.unionByName(windows).where("repeats"))
    cleaned = (texts.join(covered, ["doc", "tag"], "left").select("doc", "text", "places")
               .mapInArrow(_clean, "row_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"))
    return cleaned.withColumn("row_id", F.nullif("row_id", F.lit(_LAST_ID)))


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(table(spark, sf_dir, "documents")).select(
        F.col("row_id").alias("doc_id"), "n_bytes", length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

"""Finds documents that hold benchmark items, reworded ones included.

Documents are read as passages of words that the benchmark knows.  A randomised singular value
decomposition of their TF-IDF matrix, summed up over all passages, gives a space in which words that occur
together lie close; what an item has outside that space is kept as a random projection.  Passages with a high
cosine to an item are candidates.  The longest common subsequence of words then decides, and for
reworded items the answer, their last sentence, must be there as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifilens.llm.common import row_groups, store, table, utf8_view
from wifilens.llm.shingles import NO_WORD, word_hashes

ITEMS = 1000            # items searched for at once; more are taken in further turns
RANK = 96               # dimensions of the latent space, and again of the projection
PASSAGE, STEP = 64, 32  # known words of a passage, and from one to the next
LATENT, WHOLE = 0.8, 0.4        # cosines from which a passage is a candidate; less for a piece that others outweigh
COPIED, REWORDED, ANSWER = 0.9, 0.7, 0.6        # shares of words in common order
_WORDS_AT_ONCE = 1 << 15


@dataclass
class Queries:
    """Pieces of benchmark items as word numbers; 0 is no word."""

    words: np.ndarray               # sorted hashes of all their words
    pieces: list[tuple[object, np.ndarray, np.ndarray, int]]     # item id, the piece's words, the answer's, words from the piece to the item's end


def read_items(rows: list[tuple[object, str | None]]) -> Queries:
    texts = [text or "" for _, text in rows]
    raw, bounds = utf8_view(pa.array(texts, pa.string()))
    hashes, at = word_hashes(raw, bounds, NO_WORD)
    words = np.unique(hashes)
    pieces = []
    for (item, _), text, a, b in zip(rows, texts, at[:-1], at[1:]):
        numbers = np.searchsorted(words, hashes[a:b]) + 1
        last = text.rstrip().rstrip(".!?").rfind(". ") + 1
        raw, bounds = utf8_view(pa.array([text[last:]], pa.string()))
        tail = len(word_hashes(raw, bounds, NO_WORD)[0])
        answer = numbers[-max(1, min(tail, len(numbers) // 3)):]
        count = -(-len(numbers) // PASSAGE)
        for piece in np.array_split(np.arange(len(numbers)), count) if count else []:
            pieces.append((item, numbers[piece], answer, len(numbers) - int(piece[-1])))
    return Queries(words, pieces)


def _known_words(words: np.ndarray):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, bounds = utf8_view(batch.column(1))
            out = []
            for first, last in row_groups(bounds, 1 << 20):
                hashes, at = word_hashes(raw, bounds[first:last + 1], NO_WORD)
                place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                known = words[place] == hashes
                before = np.concatenate(([0], np.cumsum(known)))
                numbers = (place[known] + 1).astype(np.int32)
                out += [numbers[before[a]:before[b]].tobytes() for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], ["row_id", "words"])
    return read


def _numbers(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word numbers of some rows in one array, and the row of each."""
    raw, bounds = utf8_view(column)
    for first, last in row_groups(bounds, 4 * _WORDS_AT_ONCE):
        sizes = np.diff(bounds[first:last + 1]) // 4
        yield (np.frombuffer(raw[bounds[first]:bounds[last]].tobytes(), np.int32),
               np.repeat(np.arange(first, last), sizes))


def _document_counts(size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for numbers, rows in _numbers(batch.column(0)):
                total += np.bincount(np.unique(rows * size + numbers) % size, minlength=size)
        told = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(told), pa.array(total[told])], ["word", "n"])
    return count


def _passage_starts(rows: np.ndarray) -> np.ndarray:
    """Passages side by side: where each begins; none crosses a document."""
    first = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
    inside = np.arange(len(rows)) - np.repeat(first, np.diff([*first, len(rows)]))
    return np.flatnonzero(inside % PASSAGE == 0)


def _sums(table: np.ndarray, picked: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``np.add.reduceat(table[picked], starts, axis=0)``, but fast for wide rows: all groups take their next row at once."""
    sizes = np.diff([*starts, len(picked)])
    parts = -(-sizes // PASSAGE)
    if parts.max() > 1:         # long groups are summed up in parts first
        first = np.cumsum(parts) - parts
        cuts = np.repeat(starts, parts) + PASSAGE * (np.arange(parts.sum()) - np.repeat(first, parts))
        return _sums(_sums(table, picked, cuts), np.arange(len(cuts)), first)
    order = np.argsort(-sizes, kind="stable")
    begins, longer = starts[order], np.searchsorted(-sizes[order], -np.arange(1, sizes.max()))
    sums = table[picked[begins]]
    for i, n in enumerate(longer, 1):
        sums[:n] += table[picked[begins[:n] + i]]
    out = np.empty_like(sums)
    out[order] = sums
    return out


def _spread(weights: np.ndarray, basis: np.ndarray):
    """Each task's share of (transposed matrix x matrix x basis), the matrix being all passages' TF-IDF."""
    weighted = (weights[:, None] * basis).astype(np.float32)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(basis.shape, np.float32)
        for batch in batches:
            for numbers, rows in _numbers(batch.column(0)):
                if not len(numbers):
                    continue
                passage = np.repeat(np.arange(len(s := _passage_starts(rows))), np.diff([*s, len(rows)]))
                starts = np.flatnonzero(np.concatenate(([True], passage[1:] != passage[:-1])))
                length = np.sqrt(np.add.reduceat(weights[numbers] ** 2, starts))
                sums = _sums(weighted, numbers, starts) / length[:, None] ** 2
                order = np.argsort(numbers, kind="stable")
                local = np.cumsum(np.concatenate(([False], passage[1:] != passage[:-1])))[order]
                cuts = np.flatnonzero(np.concatenate(([True], np.diff(numbers[order]) != 0)))
                total[numbers[order][cuts]] += _sums(sums.astype(np.float32), local, cuts)
        total *= weights[:, None].astype(np.float32)
        for at in range(0, len(total), 256):
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([total[at:at + 256].tobytes()], pa.binary())],
                                             ["at", "part"])
    return spread


def _add(group: pa.Table) -> pa.Table:
    parts = [np.frombuffer(p, np.float32) for p in group.column("part").to_pylist()]
    return pa.table({"at": group.column("at")[:1], "part": pa.array([np.sum(parts, axis=0, dtype=np.float64)
                                                                    .astype(np.float32).tobytes()], pa.binary())})


def _product(words: DataFrame, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The tasks' shares are added in two steps, so that no task adds up all of them."""
    shares = words.select("words").mapInArrow(_spread(weights, basis), "at long, part binary")
    some = shares.withColumn("share", F.spark_partition_id() % 64).groupBy("at", "share").applyInArrow(_add, "at long, part binary")
    out = np.zeros(basis.shape)
    for row in some.groupBy("at").applyInArrow(_add, "at long, part binary").collect():     # the words of ITEMS items at most
        out[row.at:row.at + 256] = np.frombuffer(row.part, np.float32).reshape(-1, basis.shape[1])
    return out


def latent_space(words: DataFrame, weights: np.ndarray, rank: int = RANK) -> np.ndarray:
    """Directions of the largest singular values, then random ones for what lies outside them."""
    rng = np.random.default_rng(5)
    rank = min(rank, len(weights))
    basis, _ = np.linalg.qr(_product(words, weights, rng.standard_normal((len(weights), rank))))
    product = _product(words, weights, basis)
    values, turn = np.linalg.eigh((basis.T @ product + product.T @ basis) / 2)
    top = basis @ turn[:, np.argsort(-values)]
    rest = rng.standard_normal((len(weights), RANK)) / np.sqrt(RANK)
    return np.concatenate([top, rest - top @ (top.T @ rest)], axis=1).astype(np.float32)


def common_order(piece: np.ndarray, words: np.ndarray) -> float:
    """Share of the piece's words that stand among ``words`` in the same order: the longest common subsequence."""
    places: dict[int, int] = {}
    for i, word in enumerate(piece.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(piece)) - 1
    row = full
    for word in words.tolist():
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    return (len(piece) - row.bit_count()) / len(piece)


def closest(piece: np.ndarray, words: np.ndarray) -> float:
    """The best share in common order within a stretch of twice the piece's length."""
    if (best := common_order(piece, words)) < REWORDED or len(words) <= 2 * len(piece):
        return best
    step = max(1, len(piece) // 2)
    return max(common_order(piece, words[at:at + 2 * len(piece)]) for at in range(0, len(words) - len(piece), step))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _search(queries: Queries, weights: np.ndarray, counts: np.ndarray, space: np.ndarray, kind: pa.DataType):
    weighted = (weights[:, None] * space).astype(np.float32)
    rank = space.shape[1] - RANK
    vectors = np.stack([weighted[piece].sum(axis=0) for _, piece, _, _ in queries.pieces])
    whole, latent = _unit(vectors).T, _unit(vectors[:, :rank]).T
    # The cosine of a short piece with a passage that holds it, among other words of usual weight, is low.
    own = np.array([(weights[piece] ** 2).sum() for _, piece, _, _ in queries.pieces])
    others = PASSAGE * (counts * weights ** 2).sum() / max(1.0, counts.sum())
    limits = np.minimum(WHOLE, 0.6 * np.sqrt(own / np.maximum(own + others, 1e-12))).astype(np.float32)
    lengths = np.array([len(piece) for _, piece, _, _ in queries.pieces])
    padded = np.zeros((len(lengths), PASSAGE), np.int64)        # 0 is no word and never present
    padded[np.arange(PASSAGE) < lengths[:, None]] = np.concatenate([piece for _, piece, _, _ in queries.pieces])
    rows_at_once = max(64, min(4096, (1 << 24) // len(weights)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[int, int], tuple[float, float, bool]] = {}
            for numbers, rows in _numbers(batch.column(1)):
                if not len(numbers):
                    continue
                first = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
                sizes = np.diff([*first, len(rows)])
                begins, ends = np.repeat(first, sizes), np.repeat(first + sizes, sizes)
                # A passage is a block of STEP words and the next one of its document.
                starts = np.flatnonzero((np.arange(len(rows)) - begins) % STEP == 0)
                blocks = np.zeros((len(starts) + 1, space.shape[1]), np.float32)
                blocks[:-1] = _sums(weighted, numbers, starts)
                passages = blocks[:-1] + np.where((starts + STEP < ends[starts])[:, None], blocks[1:], 0)
                stops = np.minimum(starts + PASSAGE, ends[starts])
                lows, highs = np.maximum(begins[starts], starts - STEP), np.minimum(ends[starts], stops + STEP)
                for at in range(0, len(passages), rows_at_once):
                    some = passages[at:at + rows_at_once]
                    cosines = _unit(some) @ whole
                    near = np.nonzero((cosines >= limits) | (_unit(some[:, :rank]) @ latent >= LATENT))
                    # Words that are missing altogether can't stand in order; this spares most comparisons.
                    low, sizes = lows[at:at + rows_at_once], (highs - lows)[at:at + rows_at_once]
                    row = np.repeat(np.arange(len(some)), sizes)
                    present = np.zeros((len(some), len(weights)), bool)
                    present[row, numbers[np.arange(len(row)) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)]] = True
                    shares = [present[i[:, None], padded[j]].sum(axis=1) / lengths[j] for i, j in zip(
                        *(np.array_split(side, 1 + len(side) // _WORDS_AT_ONCE) for side in near))]
                    likely = np.concatenate(shares) >= REWORDED
                    for i, j in zip(near[0][likely], near[1][likely]):
                        start, stop = starts[at + i], stops[at + i]
                        _, piece, answer, ahead = queries.pieces[j]
                        around = numbers[lows[at + i]:highs[at + i]]
                        share = closest(piece, around)
                        if share < REWORDED:
                            continue
                        rest = numbers[lows[at + i]:min(ends[start], stop + STEP + ahead)]
                        answered = closest(answer, rest) >= ANSWER
                        if share >= COPIED or answered:
                            key = (int(rows[start]), int(j))
                            found[key] = max(found.get(key, (0.0, 0.0, False)), (share, float(cosines[i, j]), answered))
            picked = batch.column(0).take(pa.array([row for row, _ in found], pa.int64()))
            shares, cosines, answered = zip(*found.values()) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [picked, pa.array([queries.pieces[j][0] for _, j in found], kind), pa.array(shares, pa.float64()),
                 pa.array(cosines, pa.float64()), pa.array(answered, pa.bool_())],
                ["row_id", "item_id", "share", "cosine", "answered"])
    return search


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item it holds: ``row_id``, ``item_id``, ``share``, ``cosine`` and ``answered``.

    Null texts and items without a word match nothing.  Repeated documents are told once for each id.  Items are searched for
    in turns of ``ITEMS``, so that what the driver and the tasks hold of them is bounded.
    """
    kinds = docs.schema[id_col].dataType.simpleString(), items.schema[item_col].dataType.simpleString()
    schema = f"row_id {kinds[0]}, item_id {kinds[1]}, share double, cosine double, answered boolean"
    texts = docs.select(F.col(id_col).alias("row_id"), F.col(text_col).alias("text"))
    found = docs.sparkSession.createDataFrame([], schema)
    item_rows = items.select(item_col, item_text_col).where(F.col(item_text_col).isNotNull()).toLocalIterator()
    while rows := [tuple(row) for _, row in zip(range(ITEMS), item_rows)]:
        queries = read_items(rows)
        if not queries.pieces:
            continue
        size = len(queries.words) + 1
        words = store(texts.mapInArrow(_known_words(queries.words), f"row_id {kinds[0]}, words binary"), "known-words")
        counts = np.zeros(size)
        documents = words.count()
        for row in words.select("words").mapInArrow(_document_counts(size), "word long, n long").groupBy("word").agg(
                F.sum("n").alias("n")).collect():       # the words of ITEMS items at most
            counts[row.word] = row.n
        # Every word has weight, however common: an item copied into much of the corpus makes its own words common.
        weights = np.log((documents + 1) / (counts + 1)) + 1
        weights[0] = 0.0
        kind = pa.array([rows[0][0]]).type
        search = _search(queries, weights, counts, latent_space(words, weights), kind)
        found = found.unionByName(words.mapInArrow(search, schema))
    best = F.max(F.struct("share", "cosine", "answered")).alias("best")
    return found.groupBy("row_id", "item_id").agg(best).select("row_id", "item_id", "best.*")


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return (find_leaks(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
            .withColumnRenamed("row_id", "doc_id"))

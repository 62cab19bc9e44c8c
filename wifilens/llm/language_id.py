"""Language of a text by hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A three-letter group is the product of
its letters' vectors, each permuted by its place, and a text is the sum of its groups'
vectors.  A language's prototype is the sum over its training texts; a text speaks
the language whose prototype has the highest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wifilens.llm.common import table

DIMENSIONS = 1024
LETTERS = 4093          # rows of the table of letter vectors; 0 stands for what parts words
PER_LANGUAGE = 1500     # training texts of one language at most, chosen by a hash of their id
UNKNOWN = "und"
_PAIRS = 1024           # letter pairs worked on at once
_PIECE = 1 << 20        # characters worked on at once


def _letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters' vectors as they stand in the first, second and third place of a group."""
    rng = np.random.default_rng(20240201)
    plain = (rng.integers(0, 2, (LETTERS + 1, DIMENSIONS), np.int8) * 2 - 1).astype(np.int8)
    order = rng.permutation(DIMENSIONS)
    once = plain[:, order]
    return once[:, order], once, plain


class Profiler:
    """Turns texts into vectors; made once per task."""

    def __init__(self) -> None:
        self.first, self.second, self.third = _letter_vectors()
        self.slot = np.zeros(0x110000, np.int64)
        letters = np.fromiter((c for c in range(0x110000) if chr(c).isalpha()), np.int64)
        self.slot[letters] = letters % LETTERS + 1

    def groups(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the text's three-letter groups and how often each occurs; none if it has no letter."""
        codes, counts = [], []
        for at in range(0, len(text), _PIECE):
            points = np.frombuffer(text[max(0, at - 2):at + _PIECE].lower().encode("utf-32-le", "replace"), np.uint32)
            slots = self.slot[points]
            if not slots.any():
                continue
            slots = np.concatenate(([0], slots, [0]))
            slots = slots[np.concatenate(([True], (slots[1:] != 0) | (slots[:-1] != 0)))]
            got = np.unique((slots[:-2] << 24) | (slots[1:-1] << 12) | slots[2:], return_counts=True)
            codes.append(got[0])
            counts.append(got[1])
        if len(codes) < 2:
            return (codes[0], counts[0]) if codes else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        merged, where = np.unique(np.concatenate(codes), return_inverse=True)
        return merged, np.bincount(where, np.concatenate(counts)).astype(np.int64)

    def vector(self, text: str | None) -> np.ndarray | None:
        codes, counts = self.groups(text or "")
        if not len(codes):
            return None
        # Groups that share their first two letters share those letters' product: their third letters are summed first.
        pairs, starts = np.unique(codes >> 12, return_index=True)
        letters, third = np.unique(codes & 4095, return_inverse=True)
        total = np.zeros(DIMENSIONS, np.float32)
        for at in range(0, len(pairs), _PAIRS):
            some, first = pairs[at:at + _PAIRS], starts[at]
            last = starts[at + _PAIRS] if at + _PAIRS < len(pairs) else len(codes)
            row = np.repeat(np.arange(len(some)), np.diff([*starts[at:at + len(some)], last]))
            table = np.zeros((len(some), len(letters)), np.float32)
            table[row, third[first:last]] = counts[first:last]
            bound = self.first[some >> 12] * self.second[some & 4095]
            total += np.einsum("pd,pd->d", table @ self.third[letters].astype(np.float32), bound.astype(np.float32))
        length = np.linalg.norm(total)
        return total / length if length else None


def _sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    profiler, sums = Profiler(), {}
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            vector = profiler.vector(text.as_py())
            if vector is not None:
                sums[lang.as_py()] = sums.get(lang.as_py(), 0) + vector
    if sums:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()),
             pa.array([v.astype(np.float64).tolist() for v in sums.values()], pa.list_(pa.float64()))],
            ["lang", "profile"])


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    per_language: int = PER_LANGUAGE) -> dict[str, np.ndarray]:
    """Unit prototypes by language from at most ``per_language`` texts of each, chosen by a hash of the id.

    Rows without a language or a letter teach nothing; without any row the result is empty.
    """
    ids = labelled.where(F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(lang_col).alias("_lang"), F.xxhash64(id_col).alias("_order"))
    # First within shares of a language, so that no task ranks all its rows.
    for keys in (["_lang", F.pmod("_order", F.lit(64))], ["_lang"]):
        turn = Window.partitionBy(*keys).orderBy("_order", "_id")
        ids = ids.withColumn("_turn", F.row_number().over(turn)).where(F.col("_turn") <= per_language).drop("_turn")
    chosen = F.broadcast(ids.select("_id").distinct())      # per_language ids for each language at most
    texts = (labelled.join(chosen, F.col(id_col) == F.col("_id"), "left_semi")
             .where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), text_col))
    sums: dict[str, np.ndarray] = {}
    # One short vector for each language and task.
    for row in texts.mapInArrow(_sum_profiles, "lang string, profile array<double>").toLocalIterator():
        sums[row.lang] = sums.get(row.lang, 0) + np.array(row.profile)
    return {lang: (v / np.linalg.norm(v)).astype(np.float32) for lang, v in sorted(sums.items()) if v.any()}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text",
                       outputs: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Adds the language and its score (the cosine, 0 at least) to the rows, as ``outputs`` and in place of columns of these names.

    A text that is null or has no letter gets ``und`` and 0, as does every text if nothing was learned.
    Ties go to the language that comes first in the alphabet.
    """
    names = sorted(prototypes)
    matrix = np.stack([prototypes[n] for n in names]) if names else np.zeros((0, DIMENSIONS), np.float32)
    docs = docs.drop(*outputs)
    schema = T.StructType([*docs.schema.fields, T.StructField(outputs[0], T.StringType()),
                           T.StructField(outputs[1], T.DoubleType())])
    place = docs.columns.index(text_col)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = Profiler()
        for batch in batches:
            langs, scores = [], []
            for value in batch.column(place):
                vector = profiler.vector(value.as_py()) if names else None
                cosines = matrix @ vector if vector is not None else None
                best = int(cosines.argmax()) if cosines is not None else -1
                langs.append(names[best] if best >= 0 else UNKNOWN)
                scores.append(min(1.0, max(0.0, float(cosines[best]))) if best >= 0 else 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()),
                                              pa.array(scores, pa.float64())], [*batch.schema.names, *outputs])

    return docs.mapInArrow(predict, schema)


def is_held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the ids, by checksum, never teaches."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that aren't held out."""
    docs = table(spark, sf_dir, "documents")
    prototypes = learn_languages(docs.where(~is_held_out()))
    found = identify_languages(docs.select("doc_id", "text"), prototypes)
    # Only the text column crosses to the tasks' Python; it isn't kept.
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")

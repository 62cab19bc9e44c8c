"""Text to SentencePiece ids and back, with the bytes of the source that each piece stands for.

The text is normalised here, so that every byte keeps its origin; the model's library then cuts the normalised text into
pieces, with its own normalising switched off.  In most models no piece holds a space mark behind another character, so
texts are cut there, and frequent words are encoded once for many texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifilens.llm.character_map import SPACE, Normaliser, message_fields, settings
from wifilens.llm.common import row_groups, table, utf8_view

MODEL = "piece_bpe_32k.model"
_TOGETHER = 1 << 20         # bytes of text encoded at once
_KNOWN = 1 << 19            # ids of words remembered from one group of texts to the next
_BLOCK = 1 << 16            # ids decoded at once
_BYTE, _SYMBOL = 6, 4       # kinds of pieces
# Normalizer settings (field 3) that leave the text as it is: no leading space, no joined spaces, no marks for spaces.
_AS_IT_IS = bytes([3 << 3 | 2, 6, 3 << 3, 0, 4 << 3, 0, 5 << 3, 0])


def _without_map(model: bytes) -> bytes:
    """The model without its character map; settings at the end of a message replace earlier ones."""
    empty_map = bytes([3 << 3 | 2, 2, 2 << 3 | 2, 0])
    return model + empty_map + _AS_IT_IS


class PieceCoder:
    """Encodes and decodes with one model."""

    def __init__(self, model: bytes):
        self.normaliser = Normaliser(model)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=_without_map(model))
        pieces = [dict(message_fields(v)) for n, v in message_fields(model) if n == 1]
        kinds = np.array([p.get(3, 1) for p in pieces])
        if (kinds == _SYMBOL).any() or settings(model, 2).get(24):
            raise ValueError("models with user-defined symbols or spaces at the end of words are not supported")
        self.is_byte = kinds == _BYTE
        self.lengths = np.where(self.is_byte, 1, [len(p[1]) for p in pieces])
        inner = re.compile(f"[^{SPACE}]{SPACE}")
        self.known: dict[str, list[int]] = {}
        self.held = 0
        self.separable = not any(inner.search(p[1].decode()) for p in pieces)

    def _words(self, data: bytes, bounds: np.ndarray) -> pa.DictionaryArray:
        """The texts cut before each run of space marks, where no piece can reach across."""
        cut = np.zeros(len(data) + 1, bool)
        cut[bounds] = True
        if self.separable:
            raw, mark = np.frombuffer(data, np.uint8), SPACE.encode()
            marks = np.flatnonzero((raw[:-2] == mark[0]) & (raw[1:-1] == mark[1]) & (raw[2:] == mark[2]))
            cut[marks[np.diff(marks, prepend=-len(mark) - 1) != len(mark)]] = True
        cuts = np.flatnonzero(cut).astype(np.int32)
        return pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, for each where its bytes start and end in its text's UTF-8 bytes, and the number of ids of each text.

        A leading space that the model adds has no bytes, and a character that normalises to several pieces belongs to the last.
        """
        normal = [self.normaliser.normalise(text) for text in texts]
        bounds = np.cumsum([0, *(len(data) for data, _ in normal)])
        words = self._words(b"".join(data for data, _ in normal), bounds)
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in distinct if word not in self.known]
        self.known.update(zip(new, self.library.encode(new, num_threads=1)))
        found = [self.known[word] for word in distinct]
        self.held += sum(len(self.known[word]) for word in new)
        if self.held > _KNOWN:
            self.known.clear()
            self.held = 0
        counts = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.int32, counts.sum())
        sizes, firsts = self.lengths[flat], np.cumsum(counts) - counts
        for word in np.unique(np.repeat(np.arange(len(found)), counts)[flat == self.library.unk_id()]):
            sizes[firsts[word]:firsts[word] + counts[word]] = [len(p.encode()) for p in self.library.encode(distinct[word], out_type=str)]
        which = words.indices.to_numpy(zero_copy_only=False)
        each = counts[which]
        at = np.repeat(firsts[which] - np.cumsum(each) + each, each) + np.arange(each.sum())
        ends = np.cumsum(sizes[at])
        tokens = np.diff(np.searchsorted(ends, bounds, "right"))
        # Every text's source has one more entry than bytes, for its end.
        row, source = np.repeat(np.arange(len(texts)), tokens), np.concatenate([s for _, s in normal])
        return flat[at], source[ends - sizes[at] + row], source[ends + row], tokens

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids.  Long ones are decoded block by block; bytes of one character stay together."""
        parts, at = [], 0
        while at < len(ids):
            end = min(at + _BLOCK, len(ids))
            while end < len(ids) and self.is_byte[ids[end]]:
                end += 1
            parts.append(self.library.decode(ids[at:end].tolist()))
            at = end
        text = "".join(parts)
        rules = self.normaliser
        if rules.single_spaces:
            return text.lstrip(" ")
        return text[1:] if rules.leading_space and text.startswith(" ") else text


@lru_cache(maxsize=2)
def coder(model: bytes) -> PieceCoder:
    return PieceCoder(model)


def _encode(model) -> Callable:
    def encode(batches):
        for batch in batches:
            _, bounds = utf8_view(batch.column(1))
            for first, last in row_groups(bounds, _TOGETHER):
                some = batch.slice(first, last - first)
                *parts, tokens = coder(model.value).encode(some.column(1).to_pylist())
                offsets = pa.array(np.cumsum([0, *tokens]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), *(pa.ListArray.from_arrays(offsets, pa.array(p.astype(np.int32))) for p in parts)],
                    ["row_id", "ids", "starts", "ends"])
    return encode


def _decode(model) -> Callable:
    def decode(batches):
        for batch in batches:
            texts = [coder(model.value).decode(ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int32))
                     for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["row_id", "ids", "text"])
    return decode


def _shared_model(spark: SparkSession, path: str | None):
    """The model's bytes (vocabulary files take at most a few MB), read where the job starts."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(texts: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``row_id``, ``ids``, and ``starts`` and ``ends`` of each piece in the text's UTF-8 bytes.

    ``model`` is the path of a SentencePiece model, by default the one in the folder named by ``TOKENIZER_DIR``.
    A missing or empty text has no pieces.  Bytes that aren't UTF-8 are read as U+FFFD.  Texts of any length are
    encoded whole, in memory of some thirty times their size.
    """
    kind = texts.schema[id_col].dataType.simpleString()
    rows = texts.select(F.col(id_col).alias("row_id"), F.make_valid_utf8(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    return rows.mapInArrow(_encode(_shared_model(texts.sparkSession, model)),
                           f"row_id {kind}, ids array<int>, starts array<int>, ends array<int>")


def decode_ids(pieces: DataFrame, model: str | None = None, id_col: str = "row_id", ids_col: str = "ids") -> DataFrame:
    """``row_id``, ``ids`` and the ``text`` they stand for; missing ids give an empty text."""
    kind = pieces.schema[id_col].dataType.simpleString()
    return (pieces.select(F.col(id_col).alias("row_id"), F.col(ids_col).alias("ids"))
            .mapInArrow(_decode(_shared_model(pieces.sparkSession, model)), f"row_id {kind}, ids array<int>, text string"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text they decode to."""
    return decode_ids(encode_texts(table(spark, sf_dir, "documents"))).select(
        F.col("row_id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))

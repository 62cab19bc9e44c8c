"""Secrets in text: certain patterns, and weak candidates that only count beside their complementary parts.

A long random-looking word alone proves little.  Next to an access identifier it
is likely to be that identifier's secret, and an address close by is where the pair
opens a door.  So identifiers, candidate secrets and endpoints are found first, and an
interval join links those of one text that lie within ``SCOPE`` characters.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifilens.llm.common import count_kind, new_names, span_list, store, table

SCOPE = 200
MASK = "[SECRET]"
BASE_KINDS = ["assign", "access", "hex"]
LINKED_KINDS = ["linked_id", "linked_secret", "linked_endpoint"]
SPANS = "array<struct<kind:string,start:long,end:long>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_IDENTIFIER = re.compile(
    r"""(?:client_?id|access_?key(?:_?id)?|account_?id|user_?name)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]{4,})""",
    re.IGNORECASE | re.ASCII)
_ENDPOINT = re.compile(r"\b(?:https?|postgres|mysql|redis|amqp|s3)://[^\s\"'<>]+", re.ASCII)
_WORD = re.compile(r"[A-Za-z0-9+/_-]{20,}")


def _base(text: str) -> list[tuple[str, int, int]]:
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def _parts(text: str, base: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Identifiers, endpoints and, where a text has an identifier, words that may be secrets."""
    named = [("linked_id", *m.span(1)) for m in _IDENTIFIER.finditer(text)] if ":" in text or "=" in text else []
    keys = [("linked_id", start, end) for kind, start, end in base if kind == "access"]
    if not named and not keys:
        return []
    taken = _joined((s, e) for _, s, e in base + named)
    weak = [("linked_secret", *m.span()) for m in _WORD.finditer(text)
            if re.search("[0-9]", m[0]) and re.search("[A-Z]", m[0]) and re.search("[a-z]", m[0])]
    weak = [w for w in weak if not _overlaps(taken, w[1], w[2])]
    return named + keys + weak + [("linked_endpoint", *m.span()) for m in _ENDPOINT.finditer(text)]


def _joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap joined."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def _overlaps(taken: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether any of the joined spans shares a character with this one."""
    at = bisect_left(taken, (end,)) - 1         # the last that starts before the end
    return at >= 0 and taken[at][1] > start


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    as_rows = lambda spans: [{"kind": k, "start": s, "end": e} for k, s, e in spans]
    for batch in batches:
        base, parts = [], []
        for value in batch.column(2):
            text = value.as_py() or ""
            found = _base(text)
            base.append(as_rows(found))
            parts.append(as_rows(_parts(text, found)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(base, kind), pa.array(parts, kind)],
            ["row_id", "digest", "base", "parts"])


def _linked(scanned: DataFrame, scope: int) -> DataFrame:
    """Spans of identifiers and secrets within ``scope`` of each other, and of endpoints near such a secret."""
    parts = (scanned.where(F.size("parts") > 0).select("row_id", "digest", F.explode("parts").alias("p"))
             .select("row_id", "digest", "p.*").distinct())
    cell = lambda column: F.floor(column / scope)

    def near(left: DataFrame, right: DataFrame) -> DataFrame:
        """Pairs at most ``scope`` apart, each once.

        The left side is listed in each cell it covers, the right side in each it can be reached from; the first cell that
        both are in counts.
        """
        r = (right.select(F.col("row_id").alias("r_id"), F.col("digest").alias("r_digest"),
                          F.col("start").alias("r_start"), F.col("end").alias("r_end"), F.col("kind").alias("r_kind"))
             .withColumn("r_first", cell(F.col("r_start") - scope))
             .withColumn("r_cell", F.explode(F.sequence("r_first", cell(F.col("r_end") + scope)))))
        gap = F.greatest(F.col("r_start") - F.col("end"), F.col("start") - F.col("r_end"))
        return (left.withColumn("first", cell(F.col("start")))
                .withColumn("cell", F.explode(F.sequence("first", cell(F.col("end")))))
                .join(r, F.col("row_id").eqNullSafe(F.col("r_id")) & (F.col("digest") == F.col("r_digest"))
                      & (F.col("cell") == F.col("r_cell")) & (F.col("cell") == F.greatest("first", "r_first"))
                      & (gap <= scope)))

    secrets = parts.where("kind = 'linked_secret'")
    pairs = near(secrets, parts.where("kind = 'linked_id'"))
    keys = ["row_id", "digest", "kind", "start", "end"]
    kept = pairs.select(*keys).distinct()
    owners = pairs.select("row_id", "digest", F.col("r_kind").alias("kind"), F.col("r_start").alias("start"),
                          F.col("r_end").alias("end"))
    doors = near(kept, parts.where("kind = 'linked_endpoint'")).select(
        "row_id", "digest", F.col("r_kind").alias("kind"), F.col("r_start").alias("start"),
        F.col("r_end").alias("end"))
    return (kept.unionByName(owners).unionByName(doors).distinct()
            .groupBy("row_id", "digest").agg(F.collect_list(F.struct("kind", "start", "end")).alias("linked")))


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row per input row: ``row_id``, a digest of its text, ``base`` and ``linked`` spans.

    Spans count code points; ends are exclusive.  A null text is empty and has no spans.
    Rows that repeat an id keep a row each; equal texts under one id have equal spans.
    """
    scanned = store(docs.select(F.col(id_col).alias("row_id"),
                                F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("digest"),
                                F.col(text_col).alias("text"))
                    .mapInArrow(_scan, f"row_id {docs.schema[id_col].dataType.simpleString()}, digest long, "
                                       f"base {SPANS}, parts {SPANS}"), "secrets")
    linked = _linked(scanned, scope).withColumnsRenamed({"row_id": "l_id", "digest": "l_digest"})
    return (scanned.join(linked, F.col("row_id").eqNullSafe(F.col("l_id")) & (F.col("digest") == F.col("l_digest")),
                         "left")
            .select("row_id", "digest", "base", F.coalesce("linked", F.array().cast(SPANS)).alias("linked")))


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same rows and columns with each secret replaced by ``MASK``; other texts stay as they are."""
    row, row_key, row_spans = new_names(docs, "_row", "_key", "_spans")
    spans = F.concat("base", F.filter("linked", lambda s: s["kind"] == "linked_secret"))
    found = (secret_spans(docs, id_col, text_col).select("row_id", "digest", spans.alias("spans"))
             .where(F.size("spans") > 0).dropDuplicates(["row_id", "digest"])
             .select(F.struct("row_id", "digest").alias(row_key), F.col("spans").alias(row_spans)))
    key = F.struct(F.col(id_col).alias("row_id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("digest"))
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    text = F.col(text_col)
    # Spans may overlap (a hexadecimal token in an assignment): what lies before ``at`` is already written.
    step = lambda done, s: F.when(s["start"] >= done["at"], F.struct(
        F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")),
                 F.lit(MASK)).alias("text"), s["end"].alias("at"))).otherwise(
        F.struct(done["text"].alias("text"), F.greatest(done["at"], s["end"]).alias("at")))
    ordered = F.array_sort(F.transform(row_spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    end = lambda done: F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    masked = F.when(F.col(row_spans).isNull(), text).otherwise(F.aggregate(ordered, start, step, end))
    return (docs.withColumn(row, key).join(found, F.col(row).eqNullSafe(F.col(row_key)), "left")
            .withColumn(text_col, masked).select(*docs.columns))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the certain ones and the list of all spans."""
    found = secret_spans(table(spark, sf_dir, "documents"))
    return found.select(F.col("row_id").alias("doc_id"),
                        *[count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in BASE_KINDS],
                        F.sha2(span_list(F.col("base"), BASE_KINDS), 256).alias("base_sha256"),
                        span_list(F.concat("base", "linked"), BASE_KINDS + LINKED_KINDS).alias("spans"))

"""From raw documents to packed training sequences.

Each stage gets what the stage before it kept, written as Parquet and read again:

1. documents without a recognisable language go,
2. one document of each near-duplicate group stays,
3. documents that hold a benchmark item go,
4. secrets are masked,
5. the rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifilens.llm.benchmark_leaks import find_leaks
from wifilens.llm.common import new_names, store, table
from wifilens.llm.language_id import UNKNOWN, identify_languages, learn_languages
from wifilens.llm.near_duplicates import near_duplicates
from wifilens.llm.packing import pack_documents
from wifilens.llm.secret_scan import redact_secrets


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose text is null, has no letter or resembles no language that the documents are labelled with."""
    columns = docs.columns
    lang, score = new_names(docs, "lang_pred", "score")
    known = identify_languages(docs, learn_languages(docs), outputs=(lang, score)).where((F.col(lang) != UNKNOWN) & (F.col(score) > 0))
    return known.select(*columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops near-duplicates of a document with a smaller id; rows that share an id and text stay or go together."""
    (gone,) = new_names(docs, "_gone")
    dropped = (near_duplicates(docs).where(~F.col("kept"))
               .select(F.struct("row_id", "digest").alias(gone)).distinct())
    key = F.struct(F.col("doc_id").alias("row_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest"))
    return docs.join(dropped, key == F.col(gone), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    # Rows without an id and rows that share one are told apart by their texts.
    (row,) = new_names(docs, "_row")
    keyed = docs.withColumn(row, F.xxhash64("doc_id", F.xxhash64(F.coalesce("text", F.lit("")))))
    leaks = find_leaks(keyed, table(spark, sf_dir, "benchmark"), id_col=row).select(F.col("row_id").alias(row)).distinct()
    return keyed.join(leaks, row, "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks secrets in the texts."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sequence of every piece of every document."""
    return pack_documents(docs).withColumnRenamed("row_id", "doc_id")


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), "corpus")
    return docs

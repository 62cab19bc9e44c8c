"""Accuracy on held-out texts, and texts without a language."""

from __future__ import annotations

from pyspark.sql import functions as F

from wifilens.llm.language_id import identify_languages, is_held_out, learn_languages


def test_held_out_accuracy(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    prototypes = learn_languages(docs.where(~is_held_out()))
    found = identify_languages(docs.where(is_held_out()), prototypes)
    right = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97


def test_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "no label", None)]
    prototypes = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(prototypes) == ["de", "en"]
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?"), (4, "the dog " * 200_000), (5, "𝒳 中")],
                                "score_id long, text string")
    got = {r.score_id: (r.lang_pred, r.score) for r in identify_languages(odd, prototypes).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0)
    assert got[4][0] == "en" and 0 <= got[5][1] <= 1
    assert {r.lang_pred for r in identify_languages(odd, {}).collect()} == {"und"}


def test_nothing_to_learn_from(spark):
    assert learn_languages(spark.createDataFrame([], "doc_id long, text string, lang string")) == {}

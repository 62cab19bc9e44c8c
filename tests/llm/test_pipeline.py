"""The stages on planted documents and on odd rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(9)
    lexicon = ["".join(rng.choice("etaoinshr") for _ in range(rng.randint(2, 9))) for _ in range(4000)]
    words = lambda n: " ".join(rng.choice(lexicon) for _ in range(n))
    rows = [(i, words(120), "en", f"s{i % 5}", 1) for i in range(300)]
    item = words(30)
    # Made-up credentials and copies, planted for the test.
    rows[10] = (10, words(50) + " " + item + " " + words(50), "en", "s", 1)
    rows[20] = (20, rows[19][1] + " more", "en", "s", 1)
    rows[30] = (30, 'password = "abcdefgh1234" ' + words(60), "en", "s", 1)
    rows += [(400, None, None, None, None), (401, "12 !?", "en", "s", 1), (402, "", "en", "s", 1), (None, words(40), "en", "s", 1)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
        assert docs.columns == columns
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == set(range(300)) - {10, 20} | {None}
    assert kept[30].startswith('[SECRET]" ')
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert {r.doc_id for r in packed.collect()} == set(kept)


def test_input_columns_keep_their_values(spark, tmp_path):
    rng = random.Random(3)
    text = lambda: " ".join("".join(rng.choice("etaoinshr") for _ in range(6)) for _ in range(40))
    # Made-up credentials, planted for the test.
    rows = [(i, text() + (' password = "abcdefgh1234"' if i % 3 else ""), "en", "s", 1) for i in range(30)]
    names = ["score", "lang_pred", "_row", "_key", "_spans", "_gone", "__row"]
    docs = spark.createDataFrame([(*r, *[f"{n}{r[0]}" for n in names]) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    spark.createDataFrame([(1, text())], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    before = {r["doc_id"]: r for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and kept.count() == len(rows)
        for r in kept.collect():
            assert [r[n] for n in names] == [before[r["doc_id"]][n] for n in names]


def test_leaks_without_an_id_go(spark, tmp_path):
    item = " ".join(f"word{i}" for i in range(30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, f"see {item} here"), (None, "clean"), (1, "clean"), (2, item), (3, None)],
                                 "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, kept)) == sorted(map(str, docs.where("text is null or text = 'clean'").collect()))


def test_empty_documents(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0

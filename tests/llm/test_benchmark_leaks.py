"""Leaks: copied and reworded items are found, look-alikes are not."""

from __future__ import annotations

import random

import numpy as np

from wifilens.llm.benchmark_leaks import common_order, find_leaks


def test_common_order_equals_the_table_method():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = rng.integers(1, 6, rng.integers(1, 70)), rng.integers(1, 8, rng.integers(0, 90))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        assert common_order(a, b) == best[-1, -1] / len(a)


def test_planted_items(spark):
    rng = random.Random(4)
    lexicon = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(3000)]
    common = lexicon[:30]
    words = lambda n: [rng.choice(common) if rng.random() < 0.4 else rng.choice(lexicon) for _ in range(n)]
    items = {i: words(rng.choice([12, 30, 60, 150])) for i in range(30)}
    docs, leaks = [], set()
    for doc in range(600):
        text = words(rng.choice([20, 200, 900]))
        if doc % 4 == 0:
            item = rng.randrange(30)
            copy = list(items[item])
            if doc % 8 == 0:        # reworded: every tenth word replaced
                copy[::10] = words(len(copy[::10]))
            at = rng.randrange(len(text))
            text[at:at] = copy
            leaks.add((doc, item))
        docs.append((doc, ", ".join(text).title()))
    got = {(r.row_id, r.item_id) for r in find_leaks(
        spark.createDataFrame([*docs, (None, None), (7000, "")], "doc_id long, text string").repartition(4),
        spark.createDataFrame([*((i, " ".join(w)) for i, w in items.items()), (50, None), (51, "?!")], "item_id long, text string")).collect()}
    assert got == leaks


def test_an_item_in_much_of_the_corpus(spark):
    rng = random.Random(6)
    lexicon = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(2000)]
    words = lambda n: " ".join(rng.choice(lexicon) for _ in range(n))
    item = words(40)
    spread = f"{words(80)} {item} {words(80)}"
    docs = [(i, f"{spread} {words(3)}" if i % 3 == 0 else words(200)) for i in range(300)]
    items = [(1, item), *((i, words(40)) for i in range(2, 20))]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.row_id, r.item_id) for r in found.collect()) == [(i, 1) for i in range(0, 300, 3)]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words here")], "item_id int, text string")
    assert find_leaks(docs, items).count() == 0
    assert find_leaks(docs, items.limit(0)).count() == 0

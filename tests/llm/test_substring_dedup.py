"""Removed bytes against a plain search for every 100-byte string."""

from __future__ import annotations

import random

from wifilens.llm.substring_dedup import remove_repeats


def brute_force(rows):
    seen, out = {}, {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if seen.setdefault(data[i:i + 100], (doc, i)) != (doc, i):
                gone[i:i + 100] = b"\1" * 100
        out[doc] = (len(data), bytes(b for b, g in zip(data, gone) if not g))
    return out


def made_up_rows():
    rng = random.Random(3)
    line = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    passages = [line(n) for n in (60, 99, 100, 101, 150, 400, 3000)]
    rows = []
    for doc in range(150):
        parts = [rng.choice(passages) if rng.random() < 0.5 else line(rng.choice([5, 40, 200])) for _ in range(rng.randrange(6))]
        text = "".join(parts)
        if text and rng.random() < 0.3:
            at = rng.randrange(len(text))
            text = text[:at] + "X" + text[at + 1:]
        rows.append((doc * 3, text))
    long_text = line(70_000)
    return rows + [(1000, long_text), (1001, "shift " + long_text), (1002, "a" * 900), (1003, "ab" * 300), (1004, "b" + "a" * 150),
                   (1005, None), (1006, ""), (1007, "x" * 99), (1008, "y" * 100), (1009, "y" * 100)]


def test_equals_a_plain_search(spark):
    rows = made_up_rows()
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 as tag", "1 as doc").repartition(5)
    got = {r.row_id: (r.n_bytes, bytes(r.kept)) for r in remove_repeats(docs).collect()}
    assert got == brute_force(rows)


def test_repeated_and_missing_ids(spark):
    rng = random.Random(5)
    text = "z" + "".join(rng.choice("abcdef ") for _ in range(300))
    rows = [(5, text), (5, text), (5, "other"), (None, text), (None, "q")]
    out = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.row_id or 0, len(r.kept)) for r in out) == [(0, 0), (0, 1), (5, 5), (5, 301), (5, 301)]


def test_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0

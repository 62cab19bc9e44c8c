"""Near-duplicate groups against all pairs of whole shingle sets."""

from __future__ import annotations

import random
import re

import pytest

from wifilens.llm.near_duplicates import near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {r[0]: (len(sets[i]), rows[find(i)][0]) for i, r in enumerate(rows)}


def made_up_rows():
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows = []
    for family in range(25):
        base = [word() for _ in range(rng.choice([6, 40, 300, 900]))]
        for copy in range(rng.choice([1, 2, 12])):
            text = list(base)
            for _ in range(int(len(text) * rng.choice([0, 0.01, 0.02, 0.05, 0.2]))):
                text[rng.randrange(len(text))] = word()
            rows.append(" ".join(text))
    return rows + ["", " \t\n", None, "two words", "TWO\twords ", "one", "é é é é é é é"]


def test_groups_equal_all_pairs(spark):
    rows = list(enumerate(made_up_rows()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as node", "'x' as digest")
    got = {r.row_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == brute_force(rows)


@pytest.mark.parametrize("rows, groups", [
    ([], []),
    ([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (None, None)], [3, 3, 3, None]),
])
def test_odd_rows(spark, rows, groups):
    out = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.component_id for r in out), key=str) == sorted(groups, key=str)

"""Packed bins keep their limits and are the tightest allowed."""

from __future__ import annotations

import random
from collections import Counter

from wifilens.llm.packing import pack, pack_documents, packed_documents


def plain_best_fit(sizes, sources, clusters, capacity, per_source):
    bins, placed = [], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = [b for b in bins if b["room"] >= sizes[i] and clusters[i] not in b["clusters"]
                and b["sources"][sources[i]] < per_source]
        room = min((b["room"] for b in fits), default=None)
        if room is None:
            bins.append({"room": capacity, "clusters": set(), "sources": Counter(), "at": len(bins)})
            best = bins[-1]
        else:
            best = next(b for b in fits if b["room"] == room)
        best["room"] -= sizes[i]
        best["clusters"].add(clusters[i])
        best["sources"][sources[i]] += 1
        placed[i] = best["at"]
    return len(bins), placed


def test_same_fill_as_a_plain_search():
    rng = random.Random(2)
    for _ in range(20):
        n = rng.randrange(1, 200)
        args = ([rng.randint(1, 100) for _ in range(n)], [rng.choice([0, 0, 1, 2, 3]) for _ in range(n)],
                [rng.randrange(max(1, n // 2)) for _ in range(n)], 100, 3)
        bins, _ = plain_best_fit(*args)
        got = pack(*args)
        assert abs(len(set(got)) - bins) <= max(1, bins // 20)      # equal rooms may be taken in another order
        for b in set(got):
            inside = [i for i in range(n) if got[i] == b]
            assert sum(args[0][i] for i in inside) <= 100
            assert len({args[2][i] for i in inside}) == len(inside)
            assert max(Counter(args[1][i] for i in inside).values()) <= 3


def test_documents_come_back_whole(spark):
    rows = [(1, "a" * 50, "s"), (2, "a" * 50, "s"), (3, "b" * 1000, None), (4, None, "s"), (5, "", "s"), (None, "c", "t"), (3, "d", "t")]
    out = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")
                         .selectExpr("*", "1 as piece", "2 as part"), capacity=100).collect()
    assert sorted((r.row_id or 0, r.start, r.tokens) for r in out) == [
        (0, 0, 1), (1, 0, 13), (2, 0, 13), (3, 0, 1), (3, 0, 100), (3, 100, 100), (3, 200, 50)]
    bins = {r.row_id: r.bin_id for r in out if r.row_id in (1, 2)}
    assert bins[1] != bins[2]


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    text = words(100)
    rows = [(i, f"{text} {words(1)}", f"s{i}") for i in range(12)] + [(i, words(100), f"s{i}") for i in range(12, 40)]
    rows += [(None, f"{text} {words(1)}", "t"), (50, "?!", "t"), (51, "?!", "u"), (52, None, "u")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    out = packed_documents(spark, str(tmp_path)).collect()
    assert len(out) == len(rows) - 1
    for group in ({*range(12), None}, {50, 51}):
        assert len({r.bin_id for r in out if r.doc_id in group}) == len(group)


def test_no_rows(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0

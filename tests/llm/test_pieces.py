"""Pieces, their source bytes and decoded texts against the model's own library."""

from __future__ import annotations

import os
import re

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from wifilens.llm import pieces as P

ODD = ["", " ", "  ", "\n", " a  b ", "a▁b", "▁", "\x00a", "ﬁ ① Ａ\r\n x", "éá̀", "ｶﾞｷﾞ が", "　a　",
       "a​b", "x" * 300, "🙂🙂 naïve", " ﬁ", "½ ㍿", "\t\t", "ﷺ", "Ǻ ẛ̣"]


def models():
    """The plain model, and the same pieces behind a map that folds compatible characters, with and without joined spaces."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], P.MODEL), "rb") as file:
        plain = file.read()
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    # Byte pieces (kind 6) become ordinary ones, and rare characters unknown.
    no_bytes = re.sub(rb"(?s)(<0x..>.{5}\x18)\x06", b"\\g<1>\x01", plain) + bytes([2 << 3 | 2, 3, 35 << 3 & 127 | 128, 2, 0])
    spaces = bytes([3 << 3 | 2, 4, 3 << 3, 1, 4 << 3, 0])
    return {"plain": plain, "folding": plain + rules, "all spaces": plain + rules + spaces, "unknown": no_bytes}


MODELS = models()


def spans_of(library, text):
    found = library.encode_as_offset_mapping(text)
    return found["ids"], [len(text[:end].encode()) for _, end in found["offsets"]]


@pytest.mark.parametrize("kind", MODELS)
def test_equals_the_library(kind):
    library, coder = sentencepiece.SentencePieceProcessor(model_proto=MODELS[kind]), P.PieceCoder(MODELS[kind])

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from(" \nabcdeéﬁ①ｶﾞが́　▁🙂Ａ½") | st.characters(exclude_categories=["Cs"]), max_size=40))
    def check(text):
        ids, starts, ends, tokens = coder.encode([text])
        assert tokens.tolist() == [len(ids)]
        assert ids.tolist() == library.encode(text)
        assert coder.decode(ids) == library.decode(ids.tolist())
        assert (starts[1:] == ends[:-1]).all()
        expected_ids, expected_ends = spans_of(library, text)
        # The library counts characters, so bytes of one character can only be compared where it ends.
        whole = [i for i, end in enumerate(ends) if not coder.is_byte[ids[i]]]
        assert [int(ends[i]) for i in whole] == [expected_ends[i] for i in whole]
    for text in ODD:
        check.hypothesis.inner_test(text)
    check()


def test_long_texts_go_block_by_block(monkeypatch):
    coder = P.PieceCoder(MODELS["plain"])
    text = "  So it ①②③ went 🙂 on\n" * 50
    ids, *_, tokens = coder.encode([text, "", text])
    assert tokens.tolist() == [len(ids) // 2, 0, len(ids) // 2]
    ids = ids[:tokens[0]]
    monkeypatch.setattr(P, "_BLOCK", 7)
    assert coder.decode(ids) == text


def test_rows(spark):
    rows = [(1, "Hello wörld", "x"), (2, None, "x"), (3, "", "x"), (None, "a", "x"), (1, "Hello wörld", "x"), (4, "ab " * 60000, "x")]
    found = P.encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string"))
    by_id = {r["row_id"]: r for r in found.collect()}
    data = rows[0][1].encode()
    assert b"".join(data[a:b] for a, b in zip(by_id[1]["starts"], by_id[1]["ends"])) == data
    assert by_id[2]["ids"] == by_id[3]["ids"] == [] and found.count() == len(rows)
    texts = sorted(((r["row_id"] or 0, r["text"]) for r in P.decode_ids(found).collect()))
    assert texts == sorted((i or 0, t or "") for i, t, _ in rows)

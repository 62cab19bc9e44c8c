"""Repaired conversations against all edit sequences in order of cost."""

from __future__ import annotations

import hashlib
import heapq
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from wifilens.llm.turn_repair import cheapest_edits, repair_conversations, repair_digests

SCHEMA = "conv_id long, turn int, role string, text string, audit string"


def least_audit(turns):
    """Takes partial edit sequences by cost and then by their letters, until one gives roles that alternate."""
    queue = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return audit, cost
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 2, audit + "I", at, roles + role))
        if at < len(turns):
            initial, state = turns[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, roles))
            if state < 2:
                heapq.heappush(queue, (cost + state, audit + "K", at + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(queue, (cost + 2 + state, audit + "R", at + 1, roles + role))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("sua?"), st.sampled_from([0, 0, 0, 1, 2])), max_size=6))
def test_equals_all_sequences(turns):
    assert cheapest_edits(turns) == least_audit(turns)


def test_time_grows_with_the_turns():
    for pattern in ("sua", "u", "a?s", "us"):
        turns = [(c, i % 11 == 0) for i, c in enumerate(pattern * (40000 // len(pattern)))]
        before = time.process_time()
        cheapest_edits(turns)
        assert time.process_time() - before < 8


def test_rows(spark):
    # Turns made up for the test.
    rows = [(1, 0, "user", "Hi there."), (1, 1, "assistant", "Well"), (1, 4, "assistant", "Yes! \n"), (1, 4, "assistant", "Yes! \n"),
            (2, None, "system", "Be kind."), (2, 3, "user", " \t"), (2, 5, "user", "Why?"),
            (None, 1, None, None), (4, 1, "assistant", ""), (6, 2, "assistant", "B."), (6, 2, "assistant", "A.")]
    chats = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    known = spark.createDataFrame([(1,), (5,), (5,)], "conv_id long")
    found = {r["conv_id"]: r for r in repair_conversations(chats, known).collect()}
    by_id = {k: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) for k, r in found.items()}
    assert by_id == {1: (2, 0, 1, 1, 2, 6, "KDKD"), 2: (1, 1, 0, 0, 1, 5, "KDKI"), None: (0, 1, 0, 0, 0, 3, "D"),
                     4: (0, 1, 0, 0, 0, 3, "D"), 5: (0, 0, 0, 0, 0, 0, ""), 6: (0, 0, 0, 0, 1, 2, "RK")}
    assert [tuple(t) for t in found[2]["turns"]] == [("system", "Be kind."), ("user", "Why?"), ("assistant", "")]
    assert [tuple(t) for t in found[6]["turns"]] == [("user", "A."), ("assistant", "B.")]
    digests = {r["conv_id"]: r["repaired_sha256"] for r in repair_digests(chats, known).collect()}
    assert digests[5] == hashlib.sha256(b"").hexdigest()
    assert digests[2] == hashlib.sha256(b"system:Be kind.\nuser:Why?\nassistant:").hexdigest()
    assert repair_conversations(chats.limit(0)).collect() == []

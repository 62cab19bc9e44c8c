"""Repairs conversations with the cheapest edits that make their turns alternate.

A repaired conversation is empty, or a system turn that may be missing and then pairs of a user and an assistant turn.
The edits are found by iterative-deepening A*: a depth-first search that tries edits in alphabetical order under a cost
bound, which rises until a way through exists.  Places that failed under a bound aren't entered again at the same or a
higher cost.  So the first way found is the cheapest, and the alphabetically least of those.
"""

from __future__ import annotations

from array import array
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = [".", "!", "?"]
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1    # costs; a turn that breaks off costs the last one if it stays
_FINE, _BREAKS_OFF, _MUST_GO = range(3)
_NEW, _SYSTEM, _USER, _ASSISTANT = range(4)     # what the repaired conversation ends with so far
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_MAY_FOLLOW = {"su", "ua", "au"}
_TYPE = ("audit string, cost long, blank long, duplicate long, truncated long, illegal long, "
         "turns array<struct<place:int,role:string>>")


def _moves(initial: str, state: str | int, after: int) -> list[tuple[str, int, int]]:
    """Edits of one turn in alphabetical order: letter, cost, and what the conversation then ends with."""
    moves = [("D", DELETE, after)]
    if state != _MUST_GO:
        extra = CUT_OFF * (state == _BREAKS_OFF)
        role = " sua".find(initial)
        if role == _NEXT[after] or (role == _SYSTEM and after == _NEW):
            moves.append(("K", extra, role))
        moves.append(("R", REROLE + extra, _NEXT[after]))
    return moves


# For each kind of turn and each state: the edits of the turn, and these with an insertion in their alphabetical place.
_EDITS = {(initial, state): [_moves(initial, state, after) for after in range(4)] for initial in "sua?" for state in range(3)}
_ALL_EDITS = {kind: [[m[0], ("I", INSERT, _NEXT[after]), *m[1:]] for after, m in enumerate(by_state)]
              for kind, by_state in _EDITS.items()}


def _least_costs(turns: list[tuple[str, int]]) -> array:
    """For each place and state the cheapest way through the turns behind it, if the conversation could end anywhere."""
    costs = array("q", bytes(32 * (len(turns) + 1)))
    for at in range(len(turns) - 1, -1, -1):
        behind = costs[4 * at + 4:4 * at + 8]
        direct = [min(cost + behind[then] for _, cost, then in moves) for moves in _EDITS[turns[at]]]
        for after in range(4):
            costs[4 * at + after] = min(direct[after], INSERT + direct[_NEXT[after]])
    return costs


def cheapest_edits(turns: list[tuple[str, int]]) -> tuple[str, int]:
    """The edits' letters in order and their cost; ``turns`` holds each turn's role initial and state."""
    least = _least_costs(turns)
    bound = least[0]
    while True:
        failed_at = array("q", [bound + 1]) * len(least)
        next_bound = None
        path = [(0, _NEW, 0, iter(_ALL_EDITS[turns[0]][_NEW] if turns else ()))]
        letters = []
        while path:
            at, after, spent, moves = path[-1]
            if at == len(turns) and after in (_NEW, _ASSISTANT):
                return "".join(letters), spent
            for letter, cost, then in moves:
                place, total = at + (letter != "I"), spent + cost
                expected = total + least[4 * place + then]
                if expected > bound:
                    next_bound = min(expected, next_bound or expected)
                elif total < failed_at[4 * place + then]:
                    letters.append(letter)
                    options = _ALL_EDITS[turns[place]][then] if place < len(turns) else [("I", INSERT, _NEXT[then])]
                    path.append((place, then, total, iter(options)))
                    break
            else:
                failed_at[4 * at + after] = min(spent, failed_at[4 * at + after])
                path.pop()
                if path:
                    letters.pop()
        bound = next_bound


def _repaired(edits: str, turns: list[tuple[str, int]]) -> list[dict]:
    """The turns that the edits leave: the place of the source turn, from 1 on, or 0 for a new one, and its role if it changes."""
    left, after, at = [], _NEW, 0
    for edit in edits:
        at += edit != "I"
        if edit == "K":
            after = " sua".index(turns[at - 1][0])
            left.append({"place": at, "role": None})
        elif edit != "D":
            after = _NEXT[after]
            left.append({"place": at if edit == "R" else 0, "role": _NAMES[after]})
    return left


def _repair(turns: list[dict]) -> dict:
    """Faults, edits and remaining turns of one conversation."""
    seen, kinds, counts = set(), [], [0, 0, 0]
    for turn in turns:
        repeated = turn["digest"] in seen
        seen.add(turn["digest"])
        faults = turn["blank"], repeated, turn["breaks_off"]
        if True in faults:
            counts[faults.index(True)] += 1
        state = _MUST_GO if turn["blank"] or repeated else _BREAKS_OFF if turn["breaks_off"] else _FINE
        kinds.append((turn["initial"] if turn["initial"] in {"s", "u", "a"} else "?", state))
    audit, cost = cheapest_edits(kinds)
    illegal = sum(a + b not in _MAY_FOLLOW for (a, _), (b, _) in pairwise(kinds))
    return {"audit": audit, "cost": cost, "blank": counts[0], "duplicate": counts[1], "truncated": counts[2],
            "illegal": illegal, "turns": _repaired(audit, kinds)}


_ARROW_TYPE = pa.struct({"audit": pa.string(), **dict.fromkeys(["cost", "blank", "duplicate", "truncated", "illegal"], pa.int64()),
                         "turns": pa.list_(pa.struct({"place": pa.int32(), "role": pa.string()}))})


def _repair_all(conversations: pa.Array) -> pa.Array:
    return pa.array([_repair(turns.as_py()) for turns in conversations], _ARROW_TYPE)


def repair_conversations(chats: DataFrame, known: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the repaired turns.

    ``gaps`` counts turn numbers missing between the first and the last.  A turn's first fault counts: ``blank`` without
    anything but white space, ``duplicate`` of an earlier turn, ``truncated`` if it doesn't end like a sentence.
    ``illegal`` counts neighbours whose roles may not follow each other.  ``audit`` names the edits: D deletes a turn,
    I inserts an empty one, K keeps it, R gives it the role that fits.  ``turns`` is an array of role and text.

    Turns without a number come first; those that share one are ordered by role and text.  A null role or text is one
    space, and so blank or unfit.  Rows without an id are one conversation.  Ids that only ``known`` holds come out as empty
    conversations.  A conversation is one row of the result, however long; the search for its edits sees no texts and takes
    time and memory in proportion to its turns.
    """
    text = F.coalesce(text_col, F.lit(" "))
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit(" ")).alias("role"), text.alias("text"))
    rows = chats.select(F.col(id_col).alias("conv_id"), turn.alias("turn"))
    if known is not None:
        rows = rows.unionByName(known.select(F.col(id_col).alias("conv_id")).distinct(), allowMissingColumns=True)
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("source"))

    def seen_by_search(t):
        rest = F.rtrim(t["text"], F.lit(WHITE_SPACE))
        return F.struct(F.substring(t["role"], 1, 1).alias("initial"), (rest == "").alias("blank"),
                        (~F.substring(rest, -1, 1).isin(SENTENCE_ENDS)).alias("breaks_off"),
                        F.md5(F.concat_ws(":", F.length(t["role"]), t["role"], t["text"])).alias("digest"))
    numbers = F.array_distinct(F.filter(F.transform("source", lambda t: t["turn"]), lambda n: n.isNotNull()))
    gaps = F.coalesce(F.array_max("numbers") - F.array_min("numbers") + 1 - F.size("numbers"), F.lit(0)).cast("long")
    found = (whole.withColumn("repair", F.arrow_udf(_repair_all, _TYPE)(F.transform("source", seen_by_search)))
             .withColumn("numbers", numbers))
    turns = F.transform("repair.turns", lambda t: F.struct(
        F.coalesce(t["role"], F.get("source", t["place"] - 1)["role"]).alias("role"),
        F.when(t["place"] > 0, F.get("source", t["place"] - 1)["text"]).otherwise("").alias("text")))
    return found.select("conv_id", gaps.alias("gaps"), "repair.blank", "repair.duplicate", "repair.truncated", "repair.illegal",
                        "repair.cost", "repair.audit", turns.alias("turns"))


def repair_digests(chats: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Faults, edits and a digest of the repaired turns of every conversation."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repair_conversations(chats, known).withColumn("turns", F.sha2(F.array_join(lines, "\n"), 256)).withColumnRenamed(
        "turns", "repaired_sha256")

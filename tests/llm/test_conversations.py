"""Conversation repair against a search over all edits of small conversations."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from tessera.llm.conversations import audit_conversations, repair_conversations

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(turns):
    """Cost, audit and repaired lines by uniform-cost search, ties to the smallest audit."""
    seen, heap = set(), [(0, "", 0, "", ())]
    earlier = set()
    faults = []
    for role, text in turns:
        last = text.rstrip(" \t\n\r\v\f")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in earlier else "" if last in ".!?" else "truncated")
        earlier.add((role, text))
    while True:
        cost, audit, i, state, lines = heapq.heappop(heap)
        if i == len(turns) and state in ("", "a"):
            return cost, audit, "\n".join(lines), faults
        if (i, state) in seen:
            continue
        seen.add((i, state))
        for role in ("user", "assistant"):
            if (state, role[0]) in NEXT:
                heapq.heappush(heap, (cost + 3, audit + "I", i, role[0], (*lines, f"{role}:")))
        if i == len(turns):
            continue
        role, text = turns[i]
        heapq.heappush(heap, (cost + 4, audit + "D", i + 1, state, lines))
        if faults[i] in ("blank", "duplicate"):
            continue
        extra = 3 if faults[i] == "truncated" else 0
        if (state, role[:1]) in NEXT:
            heapq.heappush(heap, (cost + extra, audit + "K", i + 1, role[0], (*lines, f"{role}:{text}")))
        for new in ("user", "assistant"):
            if (state, new[0]) in NEXT:
                heapq.heappush(heap, (cost + 3 + extra, audit + "R", i + 1, new[0], (*lines, f"{new}:{text}")))


def made_up_conversations(seed, n, longest):
    """Invented turns with every kind of fault; no real chats."""
    rng = random.Random(seed)
    convs = {}
    for conv in range(n):
        roles = rng.choice([["user", "assistant"], ["system", "user", "assistant", "tool", ""], ["tool", "system"]])
        texts = rng.choice([["a.", "b!", "c?", "d", "e ", " ", ""], [f"line {i}." for i in range(50)] + ["cut"], ["x.", ""]])
        convs[conv] = [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, longest))]
    return convs


@pytest.mark.parametrize("piece_turns", [2, 5, 4096])
def test_matches_search_over_all_edits(spark, piece_turns):
    convs = made_up_conversations(piece_turns, 60, 24)
    rows = [(conv, turn, *t) for conv, turns in convs.items() for turn, t in enumerate(turns)]
    random.Random(1).shuffle(rows)
    found = {r.conv_id: r for r in audit_conversations(spark.createDataFrame(rows, SCHEMA), piece_turns).collect()}
    assert set(found) == set(convs)
    for conv, turns in convs.items():
        cost, audit, text, faults = cheapest(turns)
        r = found[conv]
        assert (r.cost, r.audit) == (cost, audit), turns
        assert r.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert r.gaps == 0


def test_nulls_gaps_and_repaired_rows(spark):
    rows = [(1, None, "user", "Hi."), (1, 4, "assistant", "Yes."), (1, 9, None, None), (None, 1, "user", "Alone?"), (2, None, None, None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: r for r in audit_conversations(turns.selectExpr("*", "1 as pos", "2 as first")).collect()}
    assert [found[1].gaps, found[1].audit, found[1].cost] == [4, "KKD", 4]
    assert [found[None].audit, found[2].audit] == ["KI", "D"]
    assert found[2].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    repaired = repair_conversations(turns).where("conv_id is null").orderBy("pos", "step").collect()
    assert [(r.edit, r.role, r.text, r.turn) for r in repaired] == [("K", "user", "Alone?", 1), ("I", "assistant", "", None)]
    assert audit_conversations(turns.limit(0)).collect() == []

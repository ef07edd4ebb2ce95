"""Conversation repair against a search over all edits. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import itertools

import pytest

from voltaic.llm import conversation_repair
from voltaic.llm.conversation_repair import LETTERS, SharedEnds, plan_repairs, repair_conversations, repaired_digests

AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Least cost and first audit of turns given as initial of the role and fault."""
    waiting, done = [(0, "", 0, "")], set()
    while waiting:
        cost, audit, at, last = heapq.heappop(waiting)
        if at == len(turns) and last in ("", "a"):
            return cost, audit
        if (at, last) in done:
            continue
        done.add((at, last))
        steps = [("I", 2, 0, AFTER.get((last, r))) for r in "ua"]
        if at < len(turns):
            role, fault = turns[at]
            steps.append(("D", 3, 1, last))
            if fault in ("none", "truncated"):
                extra = int(fault == "truncated")
                steps += [("R", 2 + extra, 1, AFTER.get((last, r))) for r in "ua"] + [("K", extra, 1, AFTER.get((last, role)))]
        for edit, price, taken, after in steps:
            if after is not None:
                heapq.heappush(waiting, (cost + price, audit + edit, at + taken, after))
    raise AssertionError


def test_every_short_signature_has_its_cheapest_repair():
    automaton = SharedEnds()
    kinds = [(r, f) for f in ("none", "truncated", "blank") for r in "sua?"]
    signatures = ["".join(s) for n in range(1, 5) for s in itertools.product(LETTERS[:9], repeat=n)]
    for signature in sorted(signatures, key=lambda s: s[::-1]):
        assert automaton.audit(signature) == cheapest([kinds[LETTERS.index(c)] for c in signature])


TURNS = [
    (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 1, "assistant", "Hi!"), (1, 5, "user", "And \n"),
    (2, None, "user", "Who?"), (2, 3, None, None), (2, 4, "assistant", "Me."),
    (3, 7, "assistant", " \t"), (3, 9, "assistant", ""),
    (4, 0, "tool", "Done."), (4, 1, "system", "Be kind."),
]


@pytest.fixture()
def turns(spark):
    return spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, cost string")


def test_long_conversations_are_read_in_slices(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "SLICE_TURNS", 100)
    turns = spark.range(3000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
    plans = plan_repairs(turns)
    assert [(r.gaps, r.cost, r.audit) for r in plans.collect()] == [(0, 0, "K" * 3000)]
    assert repair_conversations(turns, plans).exceptAll(turns).count() == 0

"""Conversation repair against a search over all edits; the turns are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from ledgerline.llm import conversations
from ledgerline.llm.conversations import conversation_digests, parsed, repair_conversations

LEGAL = re.compile(r"(s?(ua)+)?\Z")


def cheapest(codes: str) -> tuple[int, str]:
    """Try every edit of every turn, with up to two turns put in at each place."""
    found = [(0, "", "")]
    for code in [*codes, ""]:
        grown = [(c + 5 * len(i), a + "I" * len(i), r + i) for c, a, r in found for i in ("", "u", "a", "ua", "au")]
        if not code:
            found = grown
            break
        extra = 5 if code.isupper() else 0
        found = [(c + 2, a + "D", r) for c, a, r in grown]
        if code != "d":
            found += [(c + extra, a + "K", r + code.lower()) for c, a, r in grown]
            found += [(c + extra + 1, a + "R", r + i) for c, a, r in grown for i in "ua"]
        least: dict = {}
        for c, a, r in found:
            # Only the last role and whether a pair is complete matter for what may follow.
            if LEGAL.match(r) or LEGAL.match(r + "a") or LEGAL.match(r + "ua"):
                state = (r[-1:], r == "")
                least[state, len(a)] = min(least.get((state, len(a)), (c, a, r)), (c, a, r))
        found = list(least.values())
    return min((c, a) for c, a, r in found if LEGAL.match(r))


def test_cells_hold_the_cheapest_repair():
    rng = random.Random(5)
    for n in [*range(1, 7)] * 40:
        codes = "".join(rng.choice("suaoSUAOduaua") for _ in range(n))
        cell = parsed(codes)
        assert min(cell[0, q] for q in conversations.ENDS if (0, q) in cell) == cheapest(codes), codes


def sample(spark):
    talk = [("system", "Be kind."), ("user", "Hi?"), ("assistant", "Hello."), ("assistant", "Hello."), ("user", " "),
            ("user", "And then"), ("tool", "Well!"), ("assistant", "Bye.")]
    rows = [(1, i, r, t, "x") for i, (r, t) in enumerate(talk)]
    rows += [(2, None, None, None, "x"), (3, 5, "user", "A?", "x"), (3, 9, "assistant", "B.", "x"), (None, 1, "user", "C.", "x")]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")


@pytest.mark.parametrize("block", [4096, 3])
def test_repairs_and_faults(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    reports, repaired = repair_conversations(sample(spark))
    got = {r["conv_id"]: tuple(r)[1:] for r in reports.collect()}
    assert got == {1: (0, 1, 1, 1, 4, 7, "KKKDDDRK"), 2: (0, 1, 0, 0, 0, 2, "D"), 3: (3, 0, 0, 0, 0, 0, "KK"), None: (0, 0, 0, 0, 0, 2, "D")}
    turns = [(r["role"], r["text"]) for r in sorted(repaired.filter("conv_id = 1").collect(), key=lambda r: r["place"])]
    assert turns == [("system", "Be kind."), ("user", "Hi?"), ("assistant", "Hello."), ("user", "Well!"), ("assistant", "Bye.")]
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(repaired).collect()}
    assert digests == {1: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest(),
                       3: hashlib.sha256(b"user:A?\nassistant:B.").hexdigest()}


def test_no_turns(spark):
    reports, repaired = repair_conversations(sample(spark).limit(0))
    assert reports.count() == repaired.count() == conversation_digests(repaired).count() == 0

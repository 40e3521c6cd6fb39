"""Shared passages and repeated byte strings against brute force."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from ledgerline.llm import passages, repeats
from tests.llm.rows import documents, odd_texts

LAST = 2**63


def spread(rows):
    return [(LAST if i is None else i, i, t or "") for i, t in rows]


@pytest.mark.parametrize("size", [2_000, 10_000_000])
def test_passages_equal_brute_force(spark, monkeypatch, size):
    for name in ("PER_BLOCK", "PER_BUCKET"):
        monkeypatch.setattr(passages, name, size)
    rows = spread(odd_texts())
    words = [re.findall(r"[^\x20\x09-\x0D]+", t) for *_, t in rows]
    first: dict[tuple, int] = {}
    for (order, *_), w in zip(rows, words, strict=True):
        for s in range(len(w) - 12):
            first[tuple(w[s:s + 13])] = min(order, first.get(tuple(w[s:s + 13]), LAST))
    want = Counter()
    for (order, doc_id, _), w in zip(rows, words, strict=True):
        gone = {k for s in range(len(w) - 12) if first[tuple(w[s:s + 13])] < order for k in range(s, s + 13)}
        want[doc_id, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    got = passages.without_shared_passages(documents(spark, odd_texts())).collect()
    assert Counter(map(tuple, got)) == want


@pytest.mark.parametrize("size", [2_000, 10_000_000])
def test_repeats_equal_brute_force(spark, monkeypatch, size):
    for name in ("PER_BLOCK", "PER_ANCHORS", "PER_PIECES"):
        monkeypatch.setattr(repeats, name, size)
    rows = spread(odd_texts())
    first: dict[bytes, tuple[int, int]] = {}
    for order, _, t in rows:
        raw = t.encode()
        for s in range(len(raw) - 99):
            first[raw[s:s + 100]] = min((order, s), first.get(raw[s:s + 100], (LAST, LAST)))
    want = Counter()
    for order, doc_id, t in rows:
        raw = t.encode()
        gone = {k for s in range(len(raw) - 99) if first[raw[s:s + 100]] < (order, s) for k in range(s, s + 100)}
        spans = sum(k - 1 not in gone for k in gone)
        want[doc_id, len(raw), len(gone), spans, bytes(b for k, b in enumerate(raw) if k not in gone)] += 1
    got = repeats.without_repeats(documents(spark, odd_texts())).collect()
    assert Counter((*r[:4], bytes(r[4])) for r in got) == want


def test_words_made_to_collide_are_told_apart(spark):
    # Two made-up words of 1,024 letters whose polynomial hashes are equal for any base.
    bits = [i.bit_count() % 2 for i in range(1024)]
    words = ["".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)]
    docs = documents(spark, [(i, " ".join(map(str, range(12))) + " " + w) for i, w in enumerate(words)])
    assert [r["n_removed"] for r in passages.without_shared_passages(docs).collect()] == [0, 0]


def test_empty_tables(spark):
    assert passages.without_shared_passages(documents(spark, [(1, "a")]).limit(0)).count() == 0
    assert repeats.without_repeats(documents(spark, [(1, "a")]).limit(0)).count() == 0

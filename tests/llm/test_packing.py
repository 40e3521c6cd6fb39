"""Packed sequences: token ids against the tokenizer's own library, and places without gaps."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm.packing import SIZE, AddedTokens, pack, plan_sequences, tokenized_pieces
from tests.llm.rows import documents, odd_texts

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no vocabulary")


@needs_tokenizer
def test_pieces_hold_the_tokenizers_ids(spark):
    rows = [*odd_texts(), (90, "  two  spaces \n\n and others 12345 don't  "), (91, "日本語 🙂 \r\n x"), (92, "a \n b\t c   "),
            (93, "a <|endoftext|> b"), (94, "<|endoftext|><|endoftext|>  x  <|endoftext|>\n"), (95, "<|endoftext <|endoftext|>|>")]
    tokenizer, want = Tokenizer.from_file(TOKENIZER), defaultdict(list)
    for i, text in rows:
        want[i].append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
    got = defaultdict(list)
    for r in sorted(tokenized_pieces(documents(spark, rows), TOKENIZER).collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"], r["start"])):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= SIZE
        assert r["piece"] == 0 or r["length"] == SIZE
        if r["piece"]:
            got[r["doc_id"]][-1] += ids
        else:
            got[r["doc_id"]].append(ids)
    assert {i: sorted(v) for i, v in got.items()} == {i: sorted(v) for i, v in want.items()}


def test_added_tokens_follow_their_flags():
    added = [{"id": 1, "content": "<a>", "lstrip": True}, {"id": 2, "content": "<a>b", "rstrip": True}, {"id": 3, "content": "end", "single_word": True}]
    parts = [(text, int.from_bytes(token, "little")) for text, token in AddedTokens(added).split("x  <a> <a>b  y bend end")]
    assert parts == [("x", 1), (" ", 2), ("y bend ", 3), ("", 0)]
    assert list(AddedTokens([]).split("x")) == [("x", b"")]


def test_places_leave_no_gap_and_waste_little(spark):
    rng = np.random.default_rng(3)
    lengths = np.minimum(SIZE, rng.lognormal(6, 1, 4_000).astype(int) + 1).tolist()
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    sequences = defaultdict(list)
    for r in pack(pieces).collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert sorted(n for s in sequences.values() for _, n in s) == sorted(lengths)
    for places in sequences.values():
        end = 0
        for offset, n in sorted(places):
            assert offset == end
            end += n
        assert end <= SIZE
    assert len(sequences) <= 1.01 * sum(lengths) / SIZE + 1


def test_few_pieces_are_planned_like_many():
    rng, lengths = np.random.default_rng(1), []
    while len(lengths) < 240:  # eighty sequences of three pieces that fill them
        a, b = rng.integers(450, 900, 2)
        lengths += [a, b, SIZE - a - b] if 450 <= SIZE - a - b <= 900 else []
    plan = plan_sequences(dict(Counter(map(int, lengths))))
    assert sum(times for times, _ in plan) <= 84
    packed = Counter()
    for times, filling in plan:
        assert sum(n * copies for n, copies in filling) <= SIZE
        packed += Counter({n: copies * times for n, copies in filling})
    assert packed == Counter(lengths)


def test_plan_of_nothing_and_of_full_pieces(spark):
    assert plan_sequences({}) == []
    assert plan_sequences({SIZE: 5}) == [(5, ((SIZE, 1),))]
    assert pack(spark.createDataFrame([], "doc_id long, length long")).count() == 0

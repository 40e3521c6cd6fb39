"""Spelling variants against a comparison of all words; the words are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ledgerline.llm import spelling
from ledgerline.llm.spelling import spelling_variants, word_runs
from tests.llm.rows import documents, odd_texts


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words: list[str]) -> set[tuple]:
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 5 and n >= 3}
    form, rows = {}, set()
    close = {w: sorted((v for v in counts if near(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    for w, found in close.items():
        form[w] = found[0] if found and counts[found[0]] >= 2 * counts[w] else None
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(close[w]), counts.get(form[w])))
    return rows


@pytest.mark.parametrize("block", [2048, 7])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(7)
    bases = ["".join(rng.choice("abcdeéßz") for _ in range(rng.randint(5, 8))) for _ in range(40)]
    words = []
    for base in [*bases, "a" * 600]:
        for _ in range(6):
            i, kind = rng.randrange(len(base)), rng.randrange(4)
            word = base[:i] + ("", "x", base[i] + "y", base[i])[kind] + base[i + 1:]
            words += [word] * rng.choice((1, 3, 4, 7, 20))
        words += [base] * rng.choice((3, 40, 200))
    runs = spark.createDataFrame([(w, 1) for w in [*words, None, "", "abc"]], "word string, n long")
    assert {tuple(r) for r in spelling_variants(runs).collect()} == expected(words)


def test_runs_of_letters(spark):
    docs = documents(spark, [(1, "Ärger ABC-def d'été 12x×y"), (2, None), (3, "")])
    assert Counter(r["word"] for r in word_runs(docs).collect()) == Counter(["Ärger", "abc", "def", "d", "été", "x×y"])
    runs = word_runs(documents(spark, odd_texts()))
    assert {tuple(r) for r in spelling_variants(runs).collect()} == expected([r["word"] for r in runs.collect()])
    assert spelling_variants(runs.limit(0)).count() == 0

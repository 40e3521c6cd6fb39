"""SimHash classes against all pairs of fingerprints."""

from __future__ import annotations

import re
from itertools import combinations

import xxhash

from ledgerline.llm.simhash import drop_near_duplicates, near_duplicates, near_links
from tests.llm.rows import documents, odd_texts, prose


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def components(prints, radius):
    root = {p: p for p in prints}
    for a, b in combinations(sorted(set(prints)), 2):
        if (a ^ b).bit_count() <= radius:
            x, y = root[a], root[b]
            root = {p: x if r == y else r for p, r in root.items()}
    return root


def test_classes_equal_all_pairs(spark):
    rows = [r for r in odd_texts() if r[0] is not None]
    rows += [(100 + i, prose(7, 300) + " end" * i) for i in range(12)]
    prints = [plain_fingerprint(t) for _, t in rows]
    root = components(prints, 4)
    least = {}
    for (i, _), p in zip(rows, prints, strict=True):
        least[root[p]] = min(i, least.get(root[p], i))
    want = sorted((i, p, least[root[p]]) for (i, _), p in zip(rows, prints, strict=True))
    got = near_duplicates(documents(spark, rows)).collect()
    assert sorted((r["doc_id"], r["print"] % 2**64, r["component_id"]) for r in got) == want


def test_links_reach_four_bits_and_no_further(spark):
    base = 0x0123456789ABCDEF
    near = [base ^ sum(1 << b for b in bits) for bits in ((0, 1, 2, 3), (60, 61, 62), (5, 20, 40, 62))]
    far = base ^ sum(1 << b for b in (7, 17, 27, 37, 47, 57))
    links = near_links(spark.createDataFrame([(p,) for p in [base, *near, far]], "print long")).collect()
    assert {p for r in links for p in r} == {base, *near}


def test_one_document_of_each_class_stays(spark):
    rows = [(3, prose(1, 50)), (1, prose(1, 50)), (2, prose(2, 50)), (2, prose(2, 50)), (9, None), (7, ""), (None, prose(3, 50))]
    kept = drop_near_duplicates(documents(spark, rows))
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in kept.collect()) == [(False, 1), (False, 2), (False, 7), (True, 0)]
    assert kept.columns == documents(spark, rows).columns
    assert drop_near_duplicates(documents(spark, rows).limit(0)).count() == 0

"""Licence phrases against a plain search, and notices with small changes."""

from __future__ import annotations

import re

from ledgerline.llm.licenses import PHRASES, find_licenses
from tests.llm.rows import documents, odd_texts


def test_phrases_equal_a_plain_search(spark):
    rows = [*odd_texts(), (70, "CC BY cc-by; the GNU General Public License. All rights\nreserved all rights reserved"),
            (71, "general public general public license"), (72, "cc"), (73, "ccé by cc by")]
    want = []
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = sorted((at, label) for label, phrase in PHRASES for at in range(len(words))
                        if words[at:at + len(phrase.split())] == phrase.split())
        want.append((i, len(words), places))
    got = [(r["doc_id"], r["n_words"], sorted((s["start"], s["label"]) for s in r["spans"] if s["phrase"]))
           for r in find_licenses(documents(spark, rows)).collect()]
    key = lambda r: (r[0] is None, *map(str, r))
    assert sorted(got, key=key) == sorted(want, key=key)


def test_notices_stand_small_changes(spark):
    notice = "Permission is hereby granted, free of charge, to any {}person obtaining a copy of this software"
    rows = [(1, "x " + notice.format("")), (2, notice.format("other ")), (3, "free of charge to any person")]
    found = {r["doc_id"]: [s["label"] for s in r["spans"]] for r in find_licenses(documents(spark, rows)).collect()}
    assert found == {1: ["mit"], 2: ["mit"], 3: []}


def test_short_and_full_notices_of_each_licence(spark):
    short = {"apache-2.0": "Licensed under the Apache License, Version 2.0.", "bsd": "Distributed under the BSD license.",
             "cc-by-nc-4.0": "Shared as CC BY-NC 4.0.", "gpl-3.0": "Published under the GNU General Public License v3.",
             "mit": "Released under the MIT License.", "mpl-2.0": "This is under the Mozilla Public License 2.0."}
    full = {"apache-2.0": "Apache License Version 2.0, January 2004",
            "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided",
            "cc-by-nc-4.0": "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions "
                            "of this Creative Commons Attribution-NonCommercial 4.0 International Public License",
            "gpl-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
            "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "mpl-2.0": "Mozilla Public License Version 2.0"}
    others = ["Under the Apache License, Version 1.1.", "GNU General Public License v2", "She studied at MIT. License plates are blue.",
              "Mozilla Public License 1.1"]
    texts = [*short.values(), *full.values(), *others]
    found = {r["doc_id"]: {s["label"] for s in r["spans"] if not s["phrase"]} for r in find_licenses(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == [{label} for label in (*short, *full)] + [set()] * len(others)

"""Small document tables for the tests of the text operators.  All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, place int, length string"
WORDS = ["river", "Stone", "walks", "été", "über", "seven", "lamp", "quiet", "bread", "oak", "the", "and", "of", "to"]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + str(rng.randrange(40)) + rng.choice("    \n\t") for _ in range(n)).strip()


def documents(spark, texts):
    """Documents with extra columns whose names operators also use; ``texts`` holds texts or (doc_id, text)."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", None, None, "x", 1, "y") for i, t in rows], SCHEMA).repartition(3)


def odd_texts():
    """Shared passages, copies, repeats inside a text, missing, empty, tiny and long texts, and missing ids."""
    shared, line = prose(1, 60), "All rights reserved by the quiet river company of the seven lamps; do not copy this line at all, ever. "
    texts = [None, "", " ", "a", "a" * 700, "ab" * 400, prose(2, 90), prose(2, 90), prose(3, 40) + " " + shared,
             shared + " " + prose(4, 40), shared[5:] + prose(5, 5), prose(6, 2_500), line * 4, "x\x00y " * 60]
    texts += [prose(10 + i, 12) + " " + line + prose(50 + i, 12) for i in range(25)]
    rows = list(enumerate(texts))
    return [*rows, (None, shared), (None, None), (6, prose(2, 90)), (8, prose(8, 30) + shared)]

"""Group words that differ by one letter with the spelling they most likely stand for.

Words become vectors of letter counts.  Two words one edit apart have count vectors whose
squared distance is at most two, so a Gram matrix of two blocks of vectors, |a|² + |b|² - 2ab,
finds all candidates at once; their letters are then compared place by place.  One edit changes
the length by at most one and the share of any group of letters too, so only blocks of adjacent
lengths and shares are multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.store import saved

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT = 5, 3
TIMES = 2  #: how much more frequent the form of a word has to be
BLOCK = 2048  #: words whose vectors are multiplied together
BINS = 32  #: letters are counted by code point modulo this; a-z all differ
TOGETHER = 1000  #: words for which their length alone would be enough to define blocks


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_runs(docs: DataFrame) -> DataFrame:
    """Every maximal run of letters of every text, A-Z in lower case: ``doc_id, word``.  A NULL text has none."""
    runs = F.regexp_extract_all(lower_ascii("text"), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def codes_of(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter stands in each word."""
    counts = np.zeros((len(codes), BINS), np.float32)
    np.add.at(counts, (np.arange(len(codes))[:, None], codes % BINS), 1)
    return counts


def near_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` one edit apart; words of ``right`` are as long or one letter longer."""
    a, b = letter_counts(left), letter_counts(right)
    distance = (a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T
    i, j = np.nonzero(distance <= 2)
    n = left.shape[1]
    ahead = left[i] == right[j, :n]
    if right.shape[1] == n:
        near = ahead.sum(1) == n - 1
    else:
        # The letters before the inserted one agree from the front, those after it from the back.
        behind = left[i] == right[j, 1:]
        near = np.cumprod(ahead, 1).sum(1) + np.cumprod(behind[:, ::-1], 1).sum(1) >= n
    return i[near], j[near]


def _multiplied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for words, counts, others, other_counts, same in batch.itertuples(index=False):
            i, j = near_pairs(codes_of(list(words)), codes_of(list(others)))
            if same:  # a block with itself gives each pair twice already
                i, j = i[i < j], j[i < j]
            words, others = np.asarray(words, object), np.asarray(others, object)
            yield pd.DataFrame({"word": np.r_[words[i], others[j]], "near": np.r_[others[j], words[i]],
                                "near_n": np.r_[np.asarray(other_counts)[j], np.asarray(counts)[i]]})


def _moves(shares: int) -> list[tuple[int, ...]]:
    """How length and shares can differ between two words one edit apart, each pair of blocks once."""
    moves = []
    for s in product((-1, 0, 1), repeat=shares):
        # A replaced letter can leave one share and join another; a new one joins at most one.
        if sum(map(abs, s)) <= 2 and abs(sum(s)) <= 1 and s >= (0,) * shares:
            moves.append((0, *s))
        if min(s) >= 0 and sum(s) <= 1:
            moves.append((1, *s))
    return moves


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of words one edit apart: ``word, near, near_n``.  ``words`` has distinct ``word`` and ``n``."""
    # The rest of the letters need no share of their own: the length tells their number.
    letters = [chr(c) for c in [*range(ord("a"), ord("z") + 1), *range(ord("À"), ord("ÿ") + 1)]]
    # Every further share divides blocks by about four, so they do not grow with the vocabulary.
    n_shares = 1 + int(np.log(1 + words.count() / TOGETHER) / np.log(4))
    groups = ["".join(letters[g::n_shares + 1]) for g in range(n_shares)]
    shares = [F.length("word") - F.length(F.translate("word", group, "")) for group in groups]
    place = F.array(F.length("word"), *shares)
    keyed = words.select("word", "n", place.alias("place"))
    chunks = 1 + F.floor(F.count("*").over(Window.partitionBy("place")) / BLOCK)
    blocks = saved(keyed.withColumn("chunk", F.pmod(F.xxhash64("word"), chunks)).groupBy("place", "chunk").agg(
        F.collect_list("word").alias("words"), F.collect_list("n").alias("counts")), "words")
    moves = F.explode(F.array(*[F.array(*map(F.lit, s)) for s in _moves(n_shares)]))
    left = blocks.select("*", moves.alias("move")).select(
        "words", "counts", "chunk", F.col("place").alias("own"), F.zip_with("place", "move", lambda a, b: a + b).alias("place"))
    right = blocks.select("place", F.col("chunk").alias("other"), F.col("words").alias("others"), F.col("counts").alias("other_counts"))
    same = F.col("own") == F.col("place")
    pairs = left.join(right, "place").filter(~same | (F.col("chunk") <= F.col("other")))
    return pairs.select("words", "counts", "others", "other_counts", (same & (F.col("chunk") == F.col("other"))).alias("same")).mapInPandas(
        _multiplied, "word string, near string, near_n long")


def spelling_variants(runs: DataFrame) -> DataFrame:
    """The words of ``runs`` with the more frequent spelling each stands for.

    ``runs`` has a row per occurrence with the column ``word``; NULL words and other columns are
    ignored.  Words of at least five characters that occur three times count.  Words are near if one inserted, deleted
    or replaced character leads from one to the other.  Returns ``word, form, root, n, n_near,
    form_n``: ``form`` is the near word of largest ``n`` (of equals the first in code-point order)
    if it is at least twice as frequent, else NULL; ``root`` follows the forms to the last.
    """
    words = saved(runs.filter(F.length("word") >= MIN_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
                  .filter(F.col("n") >= MIN_COUNT), "vocabulary")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    likely = -F.col("best.less") >= TIMES * F.col("n")
    found = saved(words.join(best, "word", "left").select(
        "word", F.when(likely, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(likely, -F.col("best.less")).alias("form_n")), "forms")

    # Every step at least doubles n, so chains are short; each round doubles the distance followed.
    roots = found.select("word", F.coalesce("form", "word").alias("root"))
    top = found.agg(F.max("n")).first()[0] or 1
    for _ in range(int(np.log2(np.log2(top) + 1)) + 1):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(ahead, "root").select("word", F.col("next").alias("root")), "roots")
    return found.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")

"""Toxicity of documents, voted by their nearest labelled examples.

Examples and documents are TF-IDF vectors over the terms that go with the label.  The
nearest examples by exact cosine come from an inverted index in blocks: each block knows
the largest weight of every term, so blocks that cannot beat the neighbours found so far
are skipped.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.store import saved

#: Labelled documents that are used at most; those with the smallest hashed ids are taken.
MAX_EXAMPLES = 20_000
#: Terms are whole words and word beginnings of this length, for inflected and compound words.
PREFIX = 4
#: Terms kept at most.  They have at least this log-likelihood ratio against the label, and
#: at least this share of the examples that hold them carry it.
MAX_TERMS, MIN_EVIDENCE, MIN_DOCUMENTS, MIN_SHARE = 2_000, 20.0, 5, 0.4
NEIGHBOURS = 25
#: Added to distances before they weigh votes, and the weight that an equal example then has.
FLOOR = 0.02
NEAREST = FLOOR ** -2
BLOCK = 64
_WORD = re.compile(r"[^\W\d_]+")


def text_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode())


def term_counts(text: str | None) -> Counter:
    """Whole words (ending in ``$``) and word beginnings of a text, with their counts."""
    words = Counter(_WORD.findall((text or "").lower()))
    terms: Counter = Counter()
    for word, n in words.items():
        terms[word + "$"] = n
        if len(word) >= PREFIX:
            terms[word[:PREFIX]] += n
    return terms


class Finder:
    """Counts given terms in texts, as ``term_counts`` does, without listing all words."""

    def __init__(self, terms):
        self.terms = frozenset(terms)
        self.automaton = ahocorasick.Automaton()
        for term in self.terms:
            self.automaton.add_word(term.rstrip("$"), term.rstrip("$"))
        if self.terms:
            self.automaton.make_automaton()

    def counts(self, text: str | None) -> dict[str, int]:
        found: dict[str, int] = defaultdict(int)
        text = (text or "").lower()
        if not text or not self.terms:
            return found
        for last, stem in self.automaton.iter(text):
            first = last - len(stem) + 1
            if first and _WORD.match(text[first - 1]):
                continue
            if len(stem) == PREFIX and stem in self.terms:
                found[stem] += 1
            if stem + "$" in self.terms and not _WORD.match(text, last + 1):
                found[stem + "$"] += 1
        return found


def _evidence(has, toxic, rows: int, toxic_rows: int):
    """Log-likelihood ratio of a term against the label; 0 where the label is no likelier with it."""
    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    share = toxic_rows / rows
    ratio = 2 * (part(toxic, has * share) + part(has - toxic, has * (1 - share))
                 + part(toxic_rows - toxic, (rows - has) * share)
                 + part(rows - has - toxic_rows + toxic, (rows - has) * (1 - share)))
    return F.when(toxic > has * share, ratio).otherwise(0.0)


class Index:
    """Inverted index over example vectors; examples with equal vectors are one entry with several votes.

    An example without any of the terms has no vector.  ``copies`` has such examples by the hash of their text
    (``doc_id`` and label), so that at least a copy of one finds it.
    """

    def __init__(self, examples: list[tuple[int, int, dict[str, int]]], idf: dict[str, float],
                 copies: dict[int, tuple[int, int]] | None = None):
        self.copies = copies or {}
        self.idf = idf
        self.term = {t: i for i, t in enumerate(sorted(idf))}
        votes: dict[tuple, list] = defaultdict(lambda: [0, 0, None])
        for doc_id, toxic, counts in examples:
            entry = votes[self.vector(counts)]
            entry[0] += 1
            entry[1] += toxic
            entry[2] = min(entry[2], doc_id) if entry[2] is not None and doc_id is not None else entry[2] if doc_id is None else doc_id
        plain = votes.pop((), [0, 0, None])
        #: Share of the label among examples without any of the terms.
        self.base = plain[1] / plain[0] if plain[0] else 0.0
        entries = sorted(votes.items())  # vectors that begin alike share blocks
        self.rows, self.toxic, self.example = (np.array([v[i] if v[i] is not None else -1 for _, v in entries], np.int64) for i in range(3))
        blocks = -(-len(entries) // BLOCK)
        postings = sorted((t, e, w) for e, (vector, _) in enumerate(entries) for t, w in vector)
        self.entry = np.array([p[1] for p in postings], np.int64)
        self.weight = np.array([p[2] for p in postings])
        terms = np.array([p[0] for p in postings], np.int64)
        cell = terms * blocks + self.entry // BLOCK
        self.start = np.searchsorted(cell, np.arange(len(self.term) * blocks + 1)).astype(np.int64)
        self.largest = np.zeros(len(self.term) * blocks)
        np.maximum.at(self.largest, cell, self.weight)
        self.largest = self.largest.reshape(len(self.term), blocks)
        self.blocks = blocks

    def vector(self, counts: dict[str, int]) -> tuple[tuple[int, float], ...]:
        """Unit TF-IDF vector over the index's terms, as sorted (term number, weight)."""
        raw = {self.term[t]: (1 + math.log(n)) * self.idf[t] for t, n in counts.items() if t in self.term}
        norm = math.sqrt(sum(w * w for w in raw.values()))
        return tuple(sorted((t, round(w / norm, 6)) for t, w in raw.items()))

    def nearest(self, vector: tuple[tuple[int, float], ...], k: int = NEIGHBOURS) -> list[tuple[float, int]]:
        """The ``k`` entries of highest cosine (above 0), exactly; ties go to the smaller entry."""
        if not vector or not self.blocks:
            return []
        terms = np.array([t for t, _ in vector])
        weights = np.array([w for _, w in vector])
        bound = weights @ self.largest[terms]
        order = np.argsort(-bound, kind="stable")
        best, entries, at, width = np.zeros(0), np.zeros(0, np.int64), 0, 4
        while at < len(order) and bound[order[at]] > 0 and (len(best) < k or bound[order[at]] >= best[-1] - 1e-9):
            blocks = order[at:at + width]
            cells = (terms[:, None] * self.blocks + blocks).ravel()
            first, sizes = self.start[cells], self.start[cells + 1] - self.start[cells]
            postings = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            place = np.repeat(np.tile(np.arange(len(blocks)) * BLOCK, len(terms)), sizes) + self.entry[postings] % BLOCK
            cosine = np.bincount(place, np.repeat(np.repeat(weights, len(blocks)), sizes) * self.weight[postings], len(blocks) * BLOCK)
            hits = np.flatnonzero(cosine)
            best = np.r_[best, np.round(cosine[hits], 9)]
            entries = np.r_[entries, blocks[hits // BLOCK] * BLOCK + hits % BLOCK]
            top = np.lexsort((entries, -best))[:k]
            best, entries, at, width = best[top], entries[top], at + width, 2 * width
        return list(zip(best.tolist(), entries.tolist(), strict=True))

    def score(self, counts: dict[str, int], text: str | None = None) -> tuple[float, list[int]]:
        """Chance of the label by distance-weighted votes, and the ids of the three nearest examples."""
        near = self.nearest(self.vector(counts))
        if not near:
            copied = self.copies.get(text_hash(text)) if text and not counts else None
            if copied is None:
                return self.base, []
            return (NEAREST * copied[1] + self.base) / (NEAREST + 1), [copied[0]]
        entries = np.array([e for _, e in near])
        weight = (1 + FLOOR - np.minimum(1, [c for c, _ in near])) ** -2
        share = self.toxic[entries] / self.rows[entries]
        # One far vote of the base share keeps scores of few or distant neighbours moderate.
        score = (float((weight * share).sum()) + self.base) / (float(weight.sum()) + 1)
        return score, [int(self.example[e]) for e in entries[:3]]


def fit(docs: DataFrame, labels: DataFrame) -> Index:
    """Build the index of labelled examples.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; NULL rows are left out).  At most
    ``MAX_EXAMPLES`` labelled documents become examples, chosen by hashed id, so that the
    index can be sent to every task.  How common a term is, is counted over all ``docs``.
    """
    spark = docs.sparkSession
    chosen = (labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES))
    # Copies of one text are one example, or their every word would look like a sign of the label.
    sample = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                   .groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")), "examples")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            has, toxic = Counter(), Counter()
            for text, label in zip(batch["text"], batch["toxic"], strict=True):
                terms = term_counts(text)
                has.update(terms.keys())
                if label:
                    toxic.update(terms.keys())
            yield pd.DataFrame({"term": list(has), "has": list(has.values()), "toxic": [toxic[t] for t in has]})

    rows, toxic_rows = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic_rows or toxic_rows == rows:
        return Index([(0, int(bool(toxic_rows)), {})], {})
    evidence = _evidence(F.col("has"), F.col("toxic"), rows, toxic_rows)
    terms = [r["term"] for r in sample.select("text", "toxic").mapInPandas(counted, "term string, has long, toxic long")
             .groupBy("term").agg(F.sum("has").alias("has"), F.sum("toxic").alias("toxic"))
             .filter((F.col("has") >= MIN_DOCUMENTS) & (evidence >= MIN_EVIDENCE) & (F.col("toxic") >= MIN_SHARE * F.col("has")))
             .orderBy(evidence.desc(), "term").limit(MAX_TERMS).collect()]

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder, seen, total = Finder(terms), Counter(), 0
        for batch in batches:
            total += len(batch)
            for text in batch["text"]:
                seen.update(finder.counts(text).keys())
        yield pd.DataFrame({"term": ["", *seen], "n": [total, *seen.values()]})

    found = {r["term"]: r["n"] for r in docs.select("text").mapInPandas(frequencies, "term string, n long")
             .groupBy("term").agg(F.sum("n").alias("n")).collect()}  # at most MAX_TERMS rows
    idf = {t: 1 + math.log((1 + found[""]) / (1 + found.get(t, 0))) for t in terms}

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = Finder(terms)
        for batch in batches:
            kept = [finder.counts(text) for text in batch["text"]]
            plain = [text_hash(text).to_bytes(8) if text and not k else None for text, k in zip(batch["text"], kept, strict=True)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"].astype("int64"), "terms": [list(k) for k in kept],
                                "counts": [list(k.values()) for k in kept], "plain": plain})

    examples = sample.mapInPandas(vectors, "doc_id long, toxic long, terms array<string>, counts array<long>, plain binary").collect()
    return Index([(r["doc_id"], r["toxic"], dict(zip(r["terms"], r["counts"], strict=True))) for r in examples], idf,
                 {int.from_bytes(r["plain"]): (r["doc_id"], r["toxic"]) for r in examples if r["plain"] is not None})


def toxicity(text, index: Index):
    """Column expression: ``struct<score, examples>`` of a text column.

    ``score`` is the chance that the text is toxic (0 to 1) and ``examples`` holds the ids
    of the nearest labelled examples.  NULL, empty and unrelated texts get the share of
    toxic examples that hold none of the terms, unless they equal one of those.
    """

    @F.pandas_udf("score double, examples array<long>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finder = Finder(index.idf)
        for batch in batches:
            counts = [finder.counts(text) for text in batch]
            alike = {frozenset(c.items()): c for c in counts if c}
            by_counts = {key: index.score(c) for key, c in alike.items()}
            scored = [by_counts[frozenset(c.items())] if c else index.score(c, text) for c, text in zip(counts, batch, strict=True)]
            yield pd.DataFrame({"score": [s for s, _ in scored], "examples": [e for _, e in scored]})

    return of(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Documents whose toxicity score is below ``threshold``; all columns are kept."""
    index = fit(docs, labels)
    return docs.filter(toxicity(F.col("text"), index)["score"] < threshold)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside a held-out fifth of the ids."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    index = fit(docs, spark.read.parquet(f"{source_dir}/labels.parquet").filter(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         toxicity(F.col("text"), index).alias("scored"))
    return scored.select("doc_id", "held_out", F.col("scored.score").alias("score"),
                         (F.col("scored.score") >= 0.5).cast("int").alias("predicted"),
                         F.col("scored.examples").alias("examples"))

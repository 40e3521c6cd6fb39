"""Benchmark items inside documents, by size-partitioned MinHash containment search.

A short item hardly resembles a long document, so both are brought to one size first:
items are partitioned by their number of shingles, and for each partition documents are
cut into overlapping windows of up to four times that number.  An item that a window
contains then has a Jaccard similarity near a quarter with it or more, and one of the 64
MinHash values agrees but for about one case in a million.  Agreeing items are verified
by exact containment of their shingles in the whole document.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.rolling import Substrings, word_bounds

SHINGLE = 5
CONTAINED = 0.8
HASHES = 64
#: Items searched for in one pass over the documents; more items take more passes.
ITEMS_AT_ONCE = 20_000
_WORD = re.compile(r"[^\W_]+")
_ODD = np.random.Generator(np.random.PCG64(7)).integers(0, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, lower-cased, without punctuation."""
    words = _WORD.findall((text or "").lower())
    if len(words) < size:
        return np.zeros(0, np.uint64)
    raw = [w.encode() for w in words] if not (text or "").isascii() else words
    starts, ends = word_bounds(raw)
    joined = b" ".join(raw) if raw is not words else " ".join(words).encode()
    return Substrings(joined).hashes(starts[:len(words) - size + 1], ends[size - 1:])


class Items:
    """Benchmark items by size partition, with their MinHash values."""

    def __init__(self, rows: list[tuple[int, str | None]], shingle: int, contained: float):
        self.contained = contained
        self.ids, self.sets = [], []
        self.parts: dict[tuple[int, int], list[int]] = defaultdict(list)  # (shingle length, window half) -> items
        for item_id, text in rows:
            size = min(shingle, len(_WORD.findall((text or "").lower())))
            if size:
                hashes = np.unique(shingle_hashes(text, size))
                self.parts[size, 1 << (len(hashes) - 1).bit_length()].append(len(self.ids))
                self.ids.append(item_id)
                self.sets.append(hashes)
        self.least = {}
        for part, items in self.parts.items():
            values = np.array([[(self.sets[i] * odd).min() for i in items] for odd in _ODD])
            order = np.argsort(values, axis=1, kind="stable")
            self.least[part] = np.take_along_axis(values, order, 1), np.array(items)[order]

    def search(self, texts: list[str | None]) -> list[list[tuple[int, float]]]:
        """For each text the contained items, as (item_id, share of its shingles)."""
        found: list[list[tuple[int, float]]] = [[] for _ in texts]
        for size in {size for size, _ in self.parts}:
            hashes = [shingle_hashes(text, size) for text in texts]
            counts = np.array([len(h) for h in hashes])
            if not counts.sum():
                continue
            flat, first = np.concatenate(hashes), np.cumsum(counts) - counts
            candidates = set()
            for part in (p for p in self.parts if p[0] == size):
                step = part[1]
                blocks = -(-counts // step)
                owner = np.repeat(np.arange(len(texts)), blocks)
                nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                cuts = first[owner] + nth * step
                pairs = np.flatnonzero(owner[1:] == owner[:-1])
                for odd, values, items in zip(_ODD, *self.least[part], strict=True):
                    least = np.minimum.reduceat(flat * odd, cuts)
                    window = least.copy()
                    window[pairs] = np.minimum(least[pairs], least[pairs + 1])
                    low, high = np.searchsorted(values, window), np.searchsorted(values, window, "right")
                    for w in np.flatnonzero(high > low):
                        candidates.update((int(owner[w]), int(i)) for i in items[low[w]:high[w]])
            for doc, item in sorted(candidates):
                share = float(np.isin(self.sets[item], hashes[doc]).mean())
                if share >= self.contained:
                    found[doc].append((self.ids[item], share))
        return found


def _blocks(items: DataFrame, shingle: int, contained: float) -> Iterator[Items]:
    rows = items.select("item_id", "text").toLocalIterator()
    while block := list(islice(rows, ITEMS_AT_ONCE)):
        yield Items([(r["item_id"], r["text"]) for r in block], shingle, contained)


def _matches(text, items: Items):
    @F.pandas_udf("array<struct<item_id: long, containment: double>>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([m for i in range(0, len(batch), 500) for m in
                             ([{"item_id": a, "containment": b} for a, b in ms] for ms in items.search(list(batch[i:i + 500])))], dtype=object)

    return of(text)


def benchmark_matches(docs: DataFrame, items: DataFrame, shingle: int = SHINGLE, contained: float = CONTAINED) -> DataFrame:
    """Pairs of documents and the benchmark items they contain.

    Reads ``doc_id, text`` and ``item_id, text``; other columns are ignored.  Returns
    ``doc_id, item_id, containment`` for every item of which the document holds at least
    the share ``contained`` of the distinct word shingles.  Items shorter than a shingle
    count as one shingle; items and documents without words match nothing.  Repeated
    rows give repeated pairs.
    """
    out = None
    for block in _blocks(items, shingle, contained):
        part = docs.select("doc_id", F.explode(_matches(F.col("text"), block)).alias("match")).select("doc_id", "match.*")
        out = part if out is None else out.unionByName(part)
    if out is None:
        return docs.select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("containment")).limit(0)
    return out


def drop_contaminated(docs: DataFrame, items: DataFrame, shingle: int = SHINGLE, contained: float = CONTAINED) -> DataFrame:
    """Documents that contain no benchmark item; all columns are kept."""
    for block in _blocks(items, shingle, contained):
        docs = docs.filter(F.size(_matches(F.col("text"), block)) == 0)
    return docs


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items that each document contains, with the share of the item that it holds."""
    return benchmark_matches(spark.read.parquet(f"{source_dir}/documents.parquet"),
                             spark.read.parquet(f"{source_dir}/benchmark.parquet"))

"""Near-duplicate documents by SimHash, found with meet-in-the-middle ball hashing.

Two 64-bit fingerprints within four differing bits have a common neighbour within
two bits of each.  So every distinct fingerprint stands for all values within half
the radius (2,081 of them), and fingerprints that share a value are linked.

The values are not shuffled one by one.  A fingerprint is sent to every prefix that
one of its values starts with, and the task of that prefix lists the values below
it.  With ``q`` prefix bits that is ``1 + q + q(q-1)/2`` rows a fingerprint instead
of 2,081, for the same comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import component_roots
from ledgerline.llm.store import saved

BITS = 64
SEED = 42
#: Fingerprints that a prefix holds on average, and values that a task lists at once.
PER_PREFIX = 8_192
VALUES_AT_ONCE = 16_000_000


def text_fingerprint(raw: bytes | None, shingle: int) -> int:
    """SimHash of a UTF-8 text over word shingles, as a signed 64-bit number; 0 without words.

    Words are separated by ASCII white space and A-Z are lower-cased.  A bit is set
    when it is set in over half of the XXH64 values of the shingles, repeats included.
    """
    words = (raw or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        digests = xxhash.xxh64_digest(joined, SEED)
    else:
        ends = list(accumulate([len(w) + 1 for w in words]))
        starts = [0, *ends]
        digest = xxhash.xxh64_digest
        digests = b"".join([digest(joined[a:b - 1], SEED) for a, b in zip(starts, ends[shingle - 1:], strict=False)])
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
    majority = np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits))
    return int.from_bytes(majority.tobytes(), "big", signed=True)


def fingerprints(text, shingle: int):
    """Column expression: the fingerprint of a text column as a BIGINT."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([text_fingerprint(raw, shingle) for raw in batch], dtype="int64")

    return of(text.cast("binary"))


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` points reaches over the links ``a - b``."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        for ends in (a, b, root[a], root[b]):
            np.minimum.at(new, ends, least)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _flips(bits: int, count: int) -> np.ndarray:
    return np.array([sum(1 << i for i in c) for c in combinations(range(bits), count)], np.uint64)


def _shared_values(points: np.ndarray, left: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield links (two index arrays) of points that share a value.

    Values agree with a point but for at most ``left`` of its lowest ``bits`` bits;
    higher bits no longer count.  Too many values at once are split by the next bit.
    """
    if len(points) < 2:
        return
    half = int(left.max())
    sizes = [len(_flips(bits, k)) if k else 1 for k in range(half + 1)]
    index = [np.flatnonzero(left >= k) for k in range(half + 1)]
    if bits > 8 and sum(s * len(i) for s, i in zip(sizes, index, strict=True)) > VALUES_AT_ONCE:
        top = (points >> np.uint64(bits - 1)) & np.uint64(1)
        for value in (0, 1):
            budget = left - (top != value)
            own = np.flatnonzero(budget >= 0)
            for a, b in _shared_values(points[own], budget[own], bits - 1):
                yield own[a], own[b]
        return
    low = points & np.uint64((1 << bits) - 1)

    def listed() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Values row by row for each flip mask, with the indices of their points."""
        for k, own in enumerate(index):
            masks = _flips(bits, k) if k else np.zeros(1, np.uint64)
            step = max(1, 2_000_000 // max(1, len(own)))
            for i in range(0, len(masks), step):
                yield masks[i:i + step, None] ^ low[own][None, :], own

    values = np.concatenate([v.ravel() for v, _ in listed()])
    values.sort()
    twice = np.unique(values[1:][values[1:] == values[:-1]])
    del values
    if not len(twice):
        return
    odd, shift = np.uint64(0x9E3779B97F4A7C15), np.uint64(BITS - 22)
    maybe = np.zeros(1 << 22, bool)
    maybe[(twice * odd) >> shift] = True
    found, owners = [], []
    for v, own in listed():
        row, col = np.nonzero(maybe[(v * odd) >> shift])
        v = v[row, col]
        at = np.minimum(np.searchsorted(twice, v), len(twice) - 1)
        hit = twice[at] == v
        found.append(at[hit])
        owners.append(own[col[hit]])
    at, owner = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort((owner, at))
    at, owner = at[order], owner[order]
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    yield owner, np.repeat(owner[first], np.diff(np.r_[first, len(at)]))


def near_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links that connect all fingerprints with ``radius`` or fewer differing bits.

    ``prints`` has one distinct BIGINT column ``print``.  Returns ``node, root``:
    per prefix a spanning forest of the verified pairs, not the pairs themselves,
    so a large group of close fingerprints adds one link a member.
    """
    half = radius // 2 + radius % 2
    count = prints.count()
    q = max(1, min(24, (max(count, 1) // PER_PREFIX).bit_length()))
    masks = [sum(1 << i for i in c) for k in range(half + 1) for c in combinations(range(q), k)]
    sent = prints.select("print", F.explode(F.array(*map(F.lit, masks))).alias("mask")).select(
        "print", F.shiftrightunsigned("print", BITS - q).bitwiseXOR(F.col("mask")).alias("prefix"))

    def linked(group: pd.DataFrame) -> pd.DataFrame:
        points = np.sort(group["print"].to_numpy("int64"))
        raw = points.view(np.uint64)
        prefix = np.uint64(group["prefix"].iloc[0])
        left = half - np.bitwise_count((raw >> np.uint64(BITS - q)) ^ prefix).astype(np.int64)
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for x, y in _shared_values(raw, left, BITS - q):
            near = (x != y) & (np.bitwise_count(raw[x] ^ raw[y]) <= radius)
            a.append(x[near])
            b.append(y[near])
        root = _roots(len(points), np.concatenate(a), np.concatenate(b))
        moved = root != np.arange(len(points))
        return pd.DataFrame({"node": points[moved], "root": points[root[moved]]})

    return sent.groupBy("prefix").applyInPandas(linked, "node long, root long")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row per document with its fingerprint and the class of its near duplicates.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id,
    text_hash, print, component_id, component_hash``.  ``component_id`` is the smallest
    ``doc_id`` reachable over links, the document itself included; documents without
    an id sort last, so it is NULL only where no member has one.  ``component_hash`` is
    that member's ``text_hash`` and tells copies of one id apart.  NULL and wordless
    texts have fingerprint 0, which links like any other.  Repeated rows stay.
    """
    if radius % 2:
        raise ValueError("the radius must be even: links meet in the middle")
    docs = saved(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                             fingerprints(F.col("text"), shingle).alias("print")), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash"))
    prints = saved(docs.groupBy("print").agg(first.alias("first")), "prints")
    roots = component_roots(near_links(prints.select("print"), radius)).withColumnRenamed("node", "print")
    # Only fingerprints of linked classes need a common first member; the others keep their own.
    member = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    shared = member.groupBy("root").agg(F.min("first").alias("shared"))
    classes = member.join(shared, "root").select(
        "print", F.col("shared.doc_id").alias("component_id"), F.col("shared.text_hash").alias("component_hash"))
    return docs.join(classes, "print").select("doc_id", "text_hash", "print", "component_id", "component_hash")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Keep one document of each class of near duplicates: the one with the smallest id.

    All columns are kept.  Of repeated rows with one id and text a single one stays.
    """
    classes = near_duplicates(docs, shingle, radius)
    kept = (classes.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))
                           & (F.col("text_hash") == F.col("component_hash")))
            .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct())
    named = docs.withColumn("_text_hash", F.xxhash64("text"))
    return (named.join(kept, named["doc_id"].eqNullSafe(kept["_id"]) & (named["_text_hash"] == kept["_hash"]),
                       "left_semi")
            .dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash"))


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    classes = near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return classes.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")

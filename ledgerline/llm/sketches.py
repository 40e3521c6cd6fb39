"""Document fingerprints that tell how much two versions share.

A text is a set of paragraph digests.  An invertible Bloom lookup sketch adds every
digest to three cells; the cells of two versions are subtracted, which cancels what they
share, and peeling recovers the digests that differ.  A document's fingerprint is such a
sketch, so stored ones can be compared without the texts (``differing_digests``).  When peeling
gets stuck the sketch was too small for the difference, and both are built again with more cells.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.rolling import Substrings

#: Cells of a fingerprint.
CELLS = 12
_CELL = np.dtype([("sum", "<u8"), ("check", "<u8"), ("count", "<i4")])
#: Long paragraphs are also cut after about every fifth word, chosen by its hash.
CUT = np.uint64(5)
#: and in any case after so many words since such a cut, so that an added word moves few cuts.
LONGEST = 8
#: Documents that are compared with their neighbours in one task group.
PER_GROUP = 1_000
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def _mixed(keys: np.ndarray, i: int) -> np.ndarray:
    h = (keys ^ (keys >> np.uint64(29))) * _ODD[i]
    return h ^ (h >> np.uint64(32))


def paragraph_digests(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct paragraph digests of each text: text numbers and 64-bit digests, sorted."""
    owners, digests = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    at = 0
    while at < len(texts):
        size, stop = 0, at
        while stop < len(texts) and (stop == at or size + len(texts[stop]) < 500_000):
            size += len(texts[stop]) + 1
            stop += 1
        joined = b"\n".join(texts[at:stop]) + b"\n"
        data = np.frombuffer(joined, np.uint8)
        space = _SPACE[data]
        starts = np.flatnonzero(~space & np.r_[True, space[:-1]])
        if len(starts):
            ends = np.flatnonzero(space & np.r_[False, ~space[:-1]])
            hashes = Substrings(joined)
            lines = np.cumsum(data == 10)
            opens = np.r_[True, lines[starts[1:]] != lines[starts[:-1]]]
            chosen = hashes.hashes(starts, ends) % CUT == 0
            number = np.arange(len(starts))
            number -= np.maximum.accumulate(np.where(opens | np.r_[True, chosen[:-1]], number, 0))
            last = np.r_[opens[1:], True] | chosen | (number % LONGEST == LONGEST - 1)
            first = np.r_[True, last[:-1]]
            bounds = np.cumsum([len(t) + 1 for t in texts[at:stop]])
            owners.append(np.searchsorted(bounds, starts[first], "right") + at)
            digests.append(hashes.hashes(starts[first], ends[last]))
        at = stop
    owner, digest = np.concatenate(owners), np.concatenate(digests)
    order = np.lexsort((digest, owner))
    owner, digest = owner[order], digest[order]
    fresh = np.r_[True, (owner[1:] != owner[:-1]) | (digest[1:] != digest[:-1])][:len(owner)]
    return owner[fresh], digest[fresh]


def _cells(keys: np.ndarray, base: np.ndarray, third: np.ndarray) -> Iterator[np.ndarray]:
    """The three cells of every key, one in each third of its own sketch."""
    for i in range(3):
        yield base + i * third + (_mixed(keys, i) % third.astype(np.uint64)).astype(np.int64)


def fingerprint(digests: np.ndarray) -> str:
    """The sketch of a text in ``CELLS`` cells as a string: sums of digests and of their check sums, and counts."""
    cells = np.zeros(CELLS, _CELL)
    for cell in _cells(digests, np.zeros(len(digests), np.int64), np.full(len(digests), CELLS // 3)):
        np.bitwise_xor.at(cells["sum"], cell, digests)
        np.bitwise_xor.at(cells["check"], cell, _mixed(digests, 3))
        cells["count"] += np.bincount(cell, minlength=CELLS).astype("<i4")
    return base64.b64encode(cells.tobytes()).decode()


def differing_digests(left: str, right: str) -> tuple[set[int], set[int]] | None:
    """Paragraph digests that only one of two fingerprinted texts has; None if they differ in too many."""
    a, b = (np.frombuffer(base64.b64decode(f), _CELL) for f in (left, right))
    rest = a.copy()
    for part in ("sum", "check"):
        rest[part] ^= b[part]
    rest["count"] -= b["count"]
    only: dict[int, set[int]] = {1: set(), -1: set()}
    while True:
        pure = np.flatnonzero((np.abs(rest["count"]) == 1) & (rest["check"] == _mixed(rest["sum"], 3)))
        if not len(pure):
            return (only[1], only[-1]) if rest.tobytes() == bytes(rest.nbytes) else None
        key, sign = rest["sum"][pure[:1]].copy(), int(rest["count"][pure[0]])
        only[sign].add(int(key[0]))
        for cell in _cells(key, np.zeros(1, np.int64), np.full(1, CELLS // 3)):
            rest["sum"][cell] ^= key
            rest["check"][cell] ^= _mixed(key, 3)
            rest["count"][cell] -= sign


def _differences(pair: np.ndarray, sign: np.ndarray, keys: np.ndarray, pairs: int) -> np.ndarray:
    """Digests that only one version of each pair has, counted by subtracting and peeling sketches.

    The first sketches are the fingerprints; pairs that differ in more than they can tell get larger ones.
    """
    differing = np.zeros(pairs, np.int64)
    size = np.bincount(pair, minlength=pairs)
    third = np.full(pairs, CELLS // 3)
    todo = size > 0
    while todo.any():
        use = todo[pair]
        p, s, k = pair[use], sign[use], keys[use]
        width = np.where(todo, 3 * third, 0)
        base = np.cumsum(width) - width
        owner = np.repeat(np.arange(pairs), width)
        sums, checks, counts = np.zeros(len(owner), np.uint64), np.zeros(len(owner), np.uint64), np.zeros(len(owner), np.int64)
        recovered = np.zeros(pairs, np.int64)
        while len(k):  # at first all digests go in; then what is peeled comes out
            check = _mixed(k, 3)
            for cell in _cells(k, base[p], third[p]):
                np.bitwise_xor.at(sums, cell, k)
                np.bitwise_xor.at(checks, cell, check)
                np.add.at(counts, cell, s)
            pure = np.flatnonzero(np.abs(counts) == 1)
            pure = pure[checks[pure] == _mixed(sums[pure], 3)]
            order = np.lexsort((sums[pure], owner[pure]))
            pure = pure[order]
            once = np.r_[True, (owner[pure][1:] != owner[pure][:-1]) | (sums[pure][1:] != sums[pure][:-1])][:len(pure)]
            pure = pure[once]
            p, k, s = owner[pure], sums[pure], -counts[pure]
            recovered += np.bincount(p, minlength=pairs)
        stuck = np.bincount(owner[(counts != 0) | (sums != 0)], minlength=pairs) > 0
        differing[todo & ~stuck] = recovered[todo & ~stuck]
        todo &= stuck
        third = np.where(todo, np.maximum(3 * third, 3 + size // 12), third)
    return differing


def likeness(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], pairs: int) -> np.ndarray:
    """Shared part of all paragraph digests of each pair of texts (Jaccard, 0 to 1); 1 if neither has any."""
    pair, keys = np.concatenate([left[0], right[0]]), np.concatenate([left[1], right[1]])
    sign = np.repeat([1, -1], [len(left[0]), len(right[0])])
    differing = _differences(pair, sign, keys, pairs)
    total = np.bincount(pair, minlength=pairs)
    shared = (total - differing) / 2
    return np.where(total > 0, shared / np.maximum(total - shared, 1), 1.0)


def _with_guests(docs: DataFrame) -> DataFrame:
    """Documents in groups by falling id; each group also gets the first document of the next one.

    Only group bounds and first ids are collected.  The last group gets the very first document.
    """
    lowest = -(2**63)
    docs = docs.select("doc_id", "text")
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest))
    groups = max(1, docs.count() // PER_GROUP)
    bounds = docs.select(key.cast("double").alias("key")).approxQuantile(
        "key", [i / groups for i in range(1, groups)], 0.2 / groups) if groups > 1 else []
    bounds = np.unique(np.array(bounds, np.float64))

    @F.pandas_udf("long")
    def group_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy("float64")), dtype="int64")

    firsts = sorted(((r["group"], r["first"]) for r in docs.select(key.alias("key")).groupBy(group_of("key").alias("group"))
                     .agg(F.max("key").alias("first")).collect()), reverse=True)
    numbers = [g for g, _ in firsts]
    guest_of = {first: numbers[i - 1] for i, (_, first) in enumerate(firsts)}

    @F.pandas_udf("array<struct<group: long, guest: boolean>>")
    def places(keys: pd.Series) -> pd.Series:
        own = np.searchsorted(bounds, keys.to_numpy("float64"))
        return pd.Series([[{"group": int(g), "guest": False}]
                          + ([{"group": guest_of[k], "guest": True}] if k in guest_of else []) for k, g in zip(keys, own, strict=True)])

    return docs.withColumn("key", key).select("doc_id", "text", "key", F.inline(places("key")))


def version_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare with sketches.

    Reads ``doc_id`` and ``text`` (NULL: empty); other columns are ignored.  In the edited
    version the last third of the code points gives way to the beginning of the next
    document by falling ``doc_id``; after the last comes the first, documents without id
    come last, and rows of one id follow each other by text.  Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    """
    def compared(group: pd.DataFrame) -> pd.DataFrame:
        group = group.assign(text=group["text"].fillna("")).sort_values(["guest", "key", "text"], ascending=[True, False, True])
        own = int((~group["guest"]).sum())
        texts = list(group["text"][:own + 1])
        edited = [t[:len(t) - len(t) // 3] + n[:len(t) // 3] for t, n in zip(texts, texts[1:], strict=False)]
        raw, raw_edited = [t.encode() for t in texts], [t.encode() for t in edited]
        digests, changed = paragraph_digests(raw), paragraph_digests(raw_edited)
        mine = digests[0] < own
        left = digests[0][mine], digests[1][mine]
        later = digests[0] > 0
        prints = [[fingerprint(part) for part in np.split(d[1], np.searchsorted(d[0], np.arange(1, own)))]
                  for d in (left, changed)] if own else [[], []]
        return pd.DataFrame({
            "doc_id": group["doc_id"][:own].to_numpy(), "n_chars": [len(t) for t in texts[:own]],
            "edited_sha256": [hashlib.sha256(t).hexdigest() for t in raw_edited],
            "fingerprint": prints[0], "edited_fingerprint": prints[1],
            "near_edited": likeness(left, changed, own),
            "near_next": likeness(left, (digests[0][later] - 1, digests[1][later]), own)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return _with_guests(docs).groupBy("group").applyInPandas(
        compared, f"doc_id {id_type}, n_chars long, edited_sha256 string, fingerprint string, "
                  "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and an edited version, with their likeness."""
    return version_likeness(spark.read.parquet(f"{source_dir}/documents.parquet"))

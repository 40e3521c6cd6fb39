"""Passages that documents share, found with difference-cover anchors.

Only windows at some positions are hashed: those whose remainder modulo seven is 0, 1 or
3.  Any two remainders differ by a difference of these three, so two equal runs of 13
words always hold a common seven-word anchor at such positions in both documents.
Anchors that a second document has are then extended to the full windows around them,
and these are compared in turn.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.blocks import among, bucket_of, held_elsewhere, listed, starts_of
from ledgerline.llm.rolling import Substrings, word_bounds

WINDOW = 13
PERIOD, COVER = 7, (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1
#: Bytes of text for each block of documents and for each bucket of hashes.
PER_BLOCK, PER_BUCKET = 4_000_000, 16_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LAST = 2**63 - 1  # stands for a missing doc_id: such documents come last


def _runs(words: list[bytes], *sizes: int) -> list[np.ndarray]:
    """For each size the hashes of all runs of so many words."""
    if len(words) < min(sizes):
        return [np.zeros(0, np.uint64) for _ in sizes]
    starts, ends = word_bounds(words)
    text = Substrings(b" ".join(words))
    return [text.hashes(starts[:max(0, len(words) - n + 1)], ends[n - 1:]) for n in sizes]


def _covered(anchors: np.ndarray) -> np.ndarray:
    """Positions of a document's anchors."""
    return np.flatnonzero(np.isin(np.arange(len(anchors)) % PERIOD, COVER))


def _anchors(buckets: int):
    """Function that lists the anchors of a block of texts."""

    def of(block: pd.DataFrame) -> pd.DataFrame:
        runs = [_runs((text or b"").split(), ANCHOR)[0] for text in block["text"]]
        return listed(block["block"].iloc[0], np.concatenate([r[_covered(r)] for r in runs]), buckets)

    return of


def _windows(block: pd.DataFrame, elsewhere: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows around shared anchors: rows of the block, places and hashes."""
    runs = [_runs((text or b"").split(), ANCHOR, WINDOW) for text in block["text"]]
    places = [_covered(anchors) for anchors, _ in runs]
    shared = among(np.concatenate([r[0][at] for r, at in zip(runs, places, strict=True)]), elsewhere)
    shared = np.split(shared, np.cumsum([len(at) for at in places])[:-1])
    found = []
    for (anchors, windows), at, use in zip(runs, places, shared, strict=True):
        held = np.zeros(len(anchors) + 1, np.int64)
        held[at[use] + 1] = 1
        seen = np.cumsum(held)
        found.append(np.flatnonzero(seen[PERIOD:] > seen[:-PERIOD]) if len(windows) else np.zeros(0, np.int64))
    row = np.repeat(np.arange(len(block)), [len(f) for f in found])
    hashes = [windows[f] ^ _word_sums(text, f) if len(f) else windows[f]
              for text, (_, windows), f in zip(block["text"], runs, found, strict=True)]
    return row, np.concatenate(found), np.concatenate(hashes)


def _word_sums(text: bytes, places: np.ndarray) -> np.ndarray:
    """A second hash of the windows at some places, of another kind: from checksums of the words.

    Texts can be made up whose polynomial hashes are equal; they differ in this one.
    """
    words = np.array([crc32(w) for w in text.split()], np.uint64)
    sums = np.zeros(len(places), np.uint64)
    for i in range(WINDOW):
        sums = (sums ^ words[places + i]) * _ODD
        sums ^= sums >> np.uint64(31)
    return sums


def _first_documents(doc: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes and the smallest document of each."""
    order = np.lexsort((doc, hashes))
    first = order[starts_of(hashes[order])]
    return hashes[first], doc[first]


def _sent(buckets: int):
    """Function that sends the windows of a block, each with its first document there."""

    def of(block: pd.DataFrame, elsewhere: pd.DataFrame) -> pd.DataFrame:
        row, _, hashes = _windows(block, elsewhere)
        hashes, doc = _first_documents(block["doc"].to_numpy(np.int64)[row], hashes)
        bucket = bucket_of(hashes, buckets)
        first = starts_of(bucket)
        parts = [[x.tobytes() for x in np.split(column, first[1:])][:len(first)] for column in (hashes, doc)]
        return pd.DataFrame({"bucket": bucket[first], "block": np.repeat(block["block"].to_numpy(np.int64)[:1], len(first)),
                             "hashes": parts[0], "docs": parts[1]})

    return of


def _in_earlier_documents(bucket: pd.DataFrame) -> pd.DataFrame:
    """The windows of each block that an earlier document of another block has."""
    hashes = [np.frombuffer(h, np.uint64) for h in bucket["hashes"]]
    docs = np.frombuffer(b"".join(bucket["docs"]), np.int64)
    _, same = np.unique(np.concatenate(hashes), return_inverse=True)
    least = np.full(same.max() + 1, _LAST)
    np.minimum.at(least, same, docs)
    later = np.split(docs > least[same], np.cumsum([len(h) for h in hashes])[:-1])
    return pd.DataFrame({"block": bucket["block"], "hashes": [h[use].tobytes() for h, use in zip(hashes, later, strict=True)]})


def _kept(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
    """What is left of a block's texts.  ``found`` has its shared anchors and its windows that stand earlier elsewhere."""
    anchors = found[~found["earlier"]]
    row, place, hashes = _windows(block, anchors)
    doc = block["doc"].to_numpy(np.int64)
    own, least = _first_documents(doc[row], hashes)
    earlier = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(h, np.uint64) for h in found.loc[found["earlier"], "hashes"])])
    gone = np.isin(hashes, earlier)
    if len(own):
        gone |= doc[row] > least[np.searchsorted(own, hashes)]
    starts = np.split(place[gone], np.searchsorted(row[gone], np.arange(1, len(block))))
    rows = []
    for i, text, start in zip(doc, block["text"], starts, strict=True):
        words = (text or b"").split()
        left = words
        if len(start):
            change = np.zeros(len(words) + 1, np.int64)
            change[start] += 1
            np.subtract.at(change, start + WINDOW, 1)
            left = [w for w, covered in zip(words, np.cumsum(change) > 0, strict=False) if not covered]
        rows.append((i, len(words), len(words) - len(left), b" ".join(left).decode()))
    return pd.DataFrame(rows, columns=["doc", "n_words", "n_removed", "kept"])


def without_shared_passages(docs: DataFrame) -> DataFrame:
    """Remove every run of 13 words that also starts in a document with a smaller id.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Words are separated by
    ASCII white space and compared as they are.  Returns one row per input row: ``doc_id,
    n_words, n_removed, kept`` (the remaining words, joined by single spaces).  NULL texts
    have no words.  Documents without an id come last; rows that repeat an id do not
    remove each other's words.  Runs are judged on the input, not on what is left.

    Blocks of documents send each hash once, with its first document, so a passage that
    stands in a third of all documents does not fill one task.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + size // PER_BLOCK)).alias("block")
    buckets = 1 + size // PER_BUCKET
    blocks = docs.select(block, F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), F.col("text").cast("binary").alias("text")).groupBy("block")
    elsewhere = held_elsewhere(blocks.applyInPandas(_anchors(buckets), "bucket long, block long, hashes binary"))
    earlier = (blocks.cogroup(elsewhere.groupBy("block"))
               .applyInPandas(_sent(buckets), "bucket long, block long, hashes binary, docs binary")
               .groupBy("bucket").applyInPandas(_in_earlier_documents, "block long, hashes binary"))
    found = elsewhere.withColumn("earlier", F.lit(False)).unionByName(earlier.withColumn("earlier", F.lit(True)))
    left = blocks.cogroup(found.groupBy("block")).applyInPandas(_kept, "doc long, n_words long, n_removed long, kept string")
    return left.select(F.nullif("doc", F.lit(_LAST)).alias("doc_id"), "n_words", "n_removed", "kept")


def shared_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document stand in passages of earlier ones, and a checksum of the rest."""
    left = without_shared_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

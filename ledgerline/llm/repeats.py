"""Long byte strings that stand somewhere before, removed exactly.

Sorting all suffixes of a corpus column by column adds one symbol per text each round and
keeps the Burrows-Wheeler order and the common prefixes up to date.  Only matches of a
fixed length count here, so texts are first cut into short pieces, and pieces that may
match are lined up on a common anchor:

* The anchor of a window is the k-gram in it with the smallest hash.  It depends on the
  window's bytes alone, so equal windows have equal anchors at equal distances.
* Neighbouring windows with one anchor form a piece.  Pieces whose anchor stands elsewhere
  too are shuffled by anchor.
* Each task takes its pieces column by column, from the last to the first.  A round sorts
  them by one more symbol and updates the common prefixes of neighbours in that order.
  Neighbours with a common prefix of a whole window are equal there.

The rounds are as many as a piece has columns, however long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.blocks import among, bucket_of, held_elsewhere, listed, several
from ledgerline.llm.rolling import Substrings

WINDOW = 100
GRAM = 24
#: Anchors lie at most this far behind the start of their window.
REACH = WINDOW - GRAM
COLUMNS = REACH + WINDOW
#: Bytes of text for each block of documents, for each bucket of anchors and for each
#: bucket of pieces, and bytes that are hashed together.
PER_BLOCK, PER_ANCHORS, PER_PIECES = 4_000_000, 32_000_000, 4_000_000
AT_ONCE = 1 << 18
#: Pieces that are packed together.
PACKED = 20_000
#: K-grams in this share of a sample of texts become anchors only where a window has no other.
SAMPLE, FREQUENT = 1_000, 0.01
_LAST = 2**63 - 1  # stands for a missing doc_id: such documents come last
_POSITION = np.uint64((1 << 24) - 1)
_COMMON = np.uint64(1 << 63)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)  # anchors have small hashes; their multiples fill all buckets alike
_PIECE = np.dtype([("key", "<i8"), ("doc", "<i8"), ("gram", "<u4"), ("start", "<u4"), ("left", "u1"), ("windows", "u1")])


def _grams(raw: bytes) -> np.ndarray:
    at = np.arange(max(0, len(raw) - GRAM + 1))
    return Substrings(raw).hashes(at, at + GRAM)


def frequent_grams(texts: DataFrame, rows: int) -> np.ndarray:
    """Hashes of k-grams that many texts hold, found in a sample.

    They only spread the work: windows around a frequent line get anchors outside of it.
    Any set gives the same result as long as all tasks use the same one.
    """
    every = max(1, rows // SAMPLE)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(_grams(raw[:AT_ONCE])) for raw in batch["text"].dropna()]
            grams, texts_with = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            some = texts_with > 1
            yield pd.DataFrame({"gram": grams[some].view(np.int64), "texts": texts_with[some]})

    sample = texts.filter(F.pmod(F.xxhash64("key"), F.lit(every)) == 0).select("text").repartition(8)
    found = (sample.mapInPandas(counted, "gram long, texts long").groupBy("gram").agg(F.sum("texts").alias("texts"))
             .filter(F.col("texts") >= max(3, FREQUENT * min(rows, SAMPLE))).select("gram").toPandas())
    return np.sort(found["gram"].to_numpy(np.int64).view(np.uint64))


def _pieces(raw: bytes, ends: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pieces of texts that stand one after the other in ``raw``.

    Returns for each piece where its first window starts, how many windows it has, where
    its anchor stands, and hashes of the anchor and of the whole piece.
    """
    table = np.zeros(1 << 16, bool)
    table[common >> np.uint64(48)] = True
    out: list[list[np.ndarray]] = [[np.zeros(0, t)] for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64)]
    for at in range(0, len(raw) - WINDOW + 1, AT_ONCE):
        part = raw[at:at + AT_ONCE + WINDOW - 1]
        sums, place = Substrings(part), np.arange(len(part) - GRAM + 1)
        gram = sums.hashes(place, place + GRAM)
        worth = (gram >> np.uint64(1)) & ~_POSITION | place.astype(np.uint64)
        maybe = np.flatnonzero(table[gram >> np.uint64(48)])
        worth[maybe[np.isin(gram[maybe], common)]] |= _COMMON
        least, width = worth, 1
        while 2 * width <= REACH + 1:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        rest = REACH + 1 - width
        least = np.minimum(least[:len(least) - rest], least[rest:]) if rest else least
        anchor = (least & _POSITION).astype(np.int64)
        start = np.arange(len(anchor))
        end = ends[np.searchsorted(ends, start + at, "right")]
        start = start[start + at + WINDOW <= end]
        if not len(start):
            continue
        anchor = anchor[start]
        first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        windows = np.diff(np.r_[first, len(start)])
        start, anchor = start[first], anchor[first]
        whole = sums.hashes(start, start + windows + WINDOW - 1) + (anchor - start).astype(np.uint64)
        for column, values in zip(out, (start + at, windows, anchor + at, gram[anchor] * _SPREAD, whole), strict=True):
            column.append(values)
    return tuple(np.concatenate(column) for column in out)


def _spans(key: np.ndarray, start: np.ndarray, windows: np.ndarray) -> pd.DataFrame:
    """One row for each document, with the windows to remove as packed (start, count) pairs."""
    order = np.argsort(key, kind="stable")
    key, pairs = key[order], np.stack([start[order], windows[order]], 1).astype("<u4")
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])[:len(key)]
    return pd.DataFrame({"key": key[first], "spans": [p.tobytes() for p in np.split(pairs, first[1:])][:len(first)]})


def _lined_up(pieces: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Bytes of pieces, which stand one after the other in ``text``, as rows with the anchors in one column."""
    rows = np.zeros((len(pieces), COLUMNS), np.uint8)
    lengths = pieces["windows"].astype(np.int64) + WINDOW - 1
    shift = np.arange(len(pieces)) * COLUMNS + REACH - pieces["left"] - (np.cumsum(lengths) - lengths)
    rows.ravel()[np.repeat(shift, lengths) + np.arange(len(text))] = text
    return rows


def _repeated_windows(pieces: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """For every distance of the anchor and every piece, whether an equal window starts before.

    ``pieces`` have the layout ``_PIECE``; ``columns`` has their bytes, lined up by anchor.
    """
    n = len(pieces)
    left, windows = pieces["left"].astype(np.int64), pieces["windows"].astype(np.int64)
    anchor = pieces["start"].astype(np.int64) + left
    by_place = np.lexsort((anchor, pieces["doc"]))
    fresh = (np.diff(pieces["doc"][by_place]) != 0) | (np.diff(anchor[by_place]) != 0)
    rank = np.zeros(n, np.int64)
    rank[by_place[1:]] = np.cumsum(fresh)

    repeated = np.zeros((REACH + 1, n), bool)
    order = np.arange(n)
    common = np.full(n, COLUMNS)  # column where the common prefix with the neighbour before ends
    for column in range(COLUMNS - 1, -1, -1):
        symbols = columns[column, order]
        moved = np.argsort(symbols, kind="stable")
        order, symbols = order[moved], symbols[moved]
        between = np.minimum.reduceat(np.r_[common, column], moved + 1)
        common = np.r_[column, np.where(symbols[1:] == symbols[:-1], between[:-1], column)]
        distance = REACH - column
        if distance < 0:
            continue
        # Pieces that have a window at this distance before their anchor.
        has = (distance <= left[order]) & (distance > left[order] - windows[order])
        opens = np.flatnonzero(common < column + WINDOW)
        ranks = np.where(has, rank[order], n)
        least = np.repeat(np.minimum.reduceat(ranks, opens), np.diff(np.r_[opens, n]))
        repeated[distance, order[has & (ranks > least)]] = True
    return repeated


def _joined(texts: pd.Series) -> tuple[bytes, np.ndarray]:
    """Texts one after the other, and where each of them ends."""
    return b"".join(texts), np.cumsum(texts.str.len().to_numpy(np.int64))


def _anchors(common: np.ndarray, buckets: int):
    """Function that lists the anchors of a block of texts."""
    return lambda block: listed(block["block"].iloc[0], _pieces(*_joined(block["text"]), common)[3], buckets)


def _cut(common: np.ndarray, buckets: int):
    """Function that cuts a block of texts into packed pieces for each bucket, given the anchors that others have."""

    def of(block: pd.DataFrame, elsewhere: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"bucket": np.zeros(0, np.int64), "pieces": [], "text": [], "key": np.zeros(0, np.int64), "spans": []})
        raw, ends = _joined(block["text"])
        start, windows, anchor, gram, whole = found = _pieces(raw, ends, common)
        use = among(gram, elsewhere)
        if not use.any():
            return empty
        start, windows, anchor, gram, whole = (x[use] for x in found)
        row = np.searchsorted(ends, start, "right")
        doc, key = block["doc"].to_numpy(np.int64)[row], block["key"].to_numpy(np.int64)[row]
        begin = (ends - np.diff(np.r_[0, ends]))[row]
        # Of equal pieces in a block the earliest is sent; the others are settled here.
        order = np.lexsort((key, anchor - begin, doc, whole))
        start, windows, anchor, gram, whole, doc, key, begin = (
            x[order] for x in (start, windows, anchor, gram, whole, doc, key, begin))
        group = np.r_[True, whole[1:] != whole[:-1]]
        earliest = np.maximum.accumulate(np.where(group, np.arange(len(group)), 0))
        later = (doc != doc[earliest]) | (anchor - begin != (anchor - begin)[earliest])
        settled = _spans(key[later], (start - begin)[later], windows[later])
        own = np.flatnonzero(~later & (group | (key != np.roll(key, 1))))
        bucket = bucket_of(gram[own], buckets)
        own = own[np.argsort(bucket, kind="stable")]
        bucket.sort()
        data, pack, rows = np.frombuffer(raw, np.uint8), zstandard.ZstdCompressor(level=3).compress, []
        cuts = np.flatnonzero(np.diff(bucket) | (np.arange(1, len(own)) % PACKED == 0)) + 1
        for part in np.split(own, cuts):
            pieces = np.zeros(len(part), _PIECE)
            for name, values in (("key", key), ("doc", doc), ("gram", gram), ("start", start - begin),
                                 ("left", anchor - start), ("windows", windows)):
                pieces[name] = values[part].astype(_PIECE[name])
            lengths = windows[part] + WINDOW - 1
            at = np.repeat(start[part] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            rows.append((pieces.tobytes(), pack(data[at].tobytes())))
        sent = pd.DataFrame(rows, columns=["pieces", "text"]).assign(bucket=bucket[np.r_[0, cuts]], key=0, spans=b"")
        return pd.concat([settled.assign(bucket=settled["key"] % buckets, pieces=b"", text=b""), sent])[list(empty.columns)]

    return of


def _compared(group: pd.DataFrame) -> pd.DataFrame:
    """Windows of a bucket's pieces that start somewhere before."""
    settled = group["pieces"].str.len() == 0
    known, group = group.loc[settled, ["key", "spans"]], group[~settled]
    if not len(group):
        return known
    packed = [np.frombuffer(p, _PIECE) for p in group["pieces"]]
    # An anchor that stands in a single piece repeats nothing.
    shared = several([p["gram"] for p in packed])
    pieces = np.concatenate([p[use] for p, use in zip(packed, shared, strict=True)])
    if not len(pieces):
        return known
    unpack = zstandard.ZstdDecompressor().decompress
    columns = np.concatenate([_lined_up(p, np.frombuffer(unpack(text), np.uint8))[use].T
                              for p, use, text in zip(packed, shared, group["text"], strict=True)], axis=1)
    distance, piece = np.nonzero(_repeated_windows(pieces, columns))
    start = pieces["start"][piece].astype(np.int64) + pieces["left"][piece] - distance
    key = pieces["key"][piece]
    order = np.lexsort((start, key))
    key, start = key[order], start[order]
    first = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (start[1:] > start[:-1] + 1)][:len(key)])
    last = np.r_[first[1:], len(key)][:len(first)] - 1
    return pd.concat([known, _spans(key[first], start[first], start[last] - start[first] + 1)])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte that a 100-byte string covers which also starts earlier.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Texts count as UTF-8 bytes,
    and strings never cross documents.  Earlier is a smaller ``doc_id``, or an earlier start
    in the same document; documents without an id come last, and rows that repeat an id
    count as one document.  Strings are judged on the input, not on what is left.  Returns
    one row per input row: ``doc_id, n_bytes, n_removed, n_spans, kept`` (binary).  NULL
    texts count as empty.
    """
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), raw.alias("text"))
    rows, size = texts.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    common = frequent_grams(texts, rows)
    block = F.pmod("key", F.lit(1 + size // PER_BLOCK)).alias("block")
    blocks = texts.select(block, "key", "doc", "text").groupBy("block")  # shuffled once, read three times
    elsewhere = held_elsewhere(blocks.applyInPandas(_anchors(common, 1 + size // PER_ANCHORS), "bucket long, block long, hashes binary"))
    pieces = blocks.cogroup(elsewhere.groupBy("block")).applyInPandas(
        _cut(common, 1 + size // PER_PIECES), "bucket long, pieces binary, text binary, key long, spans binary")
    found = pieces.groupBy("bucket").applyInPandas(_compared, "key long, spans binary").select(block, "key", "spans")

    def kept(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        spans = found.groupby("key")["spans"].agg(b"".join).to_dict()
        rows = []
        for key, doc, text in zip(block["key"], block["doc"], block["text"], strict=True):
            gone = np.zeros(len(text) + 1, np.int64)
            start, windows = np.frombuffer(spans.get(key, b""), "<u4").reshape(-1, 2).T.astype(np.int64)
            np.add.at(gone, start, 1)
            np.subtract.at(gone, start + windows + WINDOW - 1, 1)
            covered = np.cumsum(gone) > 0
            left = np.frombuffer(text, np.uint8)[~covered[:-1]].tobytes()
            n_spans = int((covered & ~np.r_[False, covered[:-1]]).sum())
            rows.append((doc, len(text), len(text) - len(left), n_spans, left))
        return pd.DataFrame(rows, columns=["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    left = blocks.cogroup(found.groupBy("block")).applyInPandas(
        kept, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
    return left.select(F.nullif("doc", F.lit(_LAST)).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")


def repeat_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many bytes of every document repeat earlier text, and a checksum of the rest."""
    left = without_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

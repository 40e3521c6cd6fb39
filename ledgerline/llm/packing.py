"""Pack tokenised documents into fixed-length training sequences.

The packing plan depends only on how many pieces there are of each length, and there
are at most ``size`` lengths.  So the driver plans over a histogram, by linear grouping,
and Spark numbers the pieces of each length and looks their places up in the plan.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.store import saved

SIZE = 2048
END = 0  #: id that closes every document
#: The usual split of byte-level BPE vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A configuration is used once more if at least this part of a repeat is left.
PART = 0.3
#: Chunks whose ids a task remembers.
REMEMBERED = 400_000
#: Pieces of one length that are numbered together.
NUMBERED = 5_000


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_encoder(vocabulary: dict) -> tiktoken.Encoding:
    """An encoder for a ``tokenizers`` file of a byte-level BPE whose ids follow its merges."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {x["content"] for x in vocabulary["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class AddedTokens:
    """Finds the tokens that a vocabulary adds to its merges; each is one id wherever it stands."""

    def __init__(self, added: list[dict]):
        self.tokens = {x["content"]: x for x in added if x["content"]}
        # Of two tokens at one place, the longer counts.
        self.pattern = regex.compile("|".join(map(regex.escape, sorted(self.tokens, key=len, reverse=True))))

    def split(self, text: str) -> Iterator[tuple[str, bytes]]:
        """The text between added tokens, each part with the id that follows it (none after the last)."""
        at = 0
        for found in self.pattern.finditer(text) if any(content in text for content in self.tokens) else ():
            token, (start, stop) = self.tokens[found[0]], found.span()
            if token.get("single_word") and regex.search(r"\w", text[max(0, start - 1):start] + text[stop:stop + 1]):
                continue
            if token.get("lstrip"):
                start = at + len(text[at:start].rstrip())
            if token.get("rstrip"):
                stop = regex.compile(r"\s*").match(text, stop).end()
            yield text[at:start], np.array([token["id"]], "<u4").tobytes()
            at = stop
        yield text[at:], b""


class _Chunks(dict):
    """Token ids (as bytes) of text chunks that begin with a space."""

    def __init__(self, encoder: tiktoken.Encoding):
        super().__init__()
        self.encoder = encoder

    def encode(self, text: str) -> bytes:
        return np.array(self.encoder.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[chunk] = self.encode(" " + chunk)
        return ids


#: A space between other white space joins its neighbours into one token.
_JOINING = regex.compile(r"\s \s")


def token_ids(text: str, chunks: _Chunks) -> bytes:
    """Ids of a text without added tokens.  No token crosses a single space, so chunks between spaces are looked up."""
    if not text:
        return b""
    if _JOINING.search(text):
        return chunks.encode(text)
    first, *rest = text.split(" ")
    return chunks.encode(first) + b"".join([chunks[c] for c in rest])


def tokenized_pieces(docs: DataFrame, tokenizer_file: str | None = None, size: int = SIZE) -> DataFrame:
    """Token ids of every document, cut only where a document is longer than ``size``.

    Reads ``doc_id`` and ``text``; a NULL text counts as empty.  Every document ends with
    id 0, so an empty one is a single id.  Returns ``doc_id, piece, start, length, ids``:
    pieces from 0, all full but perhaps the first, and ``ids`` as little-endian unsigned
    32-bit numbers.
    """
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as file:
        vocabulary = json.load(file)
    vocabulary = {"added_tokens": vocabulary["added_tokens"], "model": {"vocab": vocabulary["model"]["vocab"]}}

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, added = _Chunks(load_encoder(vocabulary)), AddedTokens(vocabulary["added_tokens"])
        end = np.array([END], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = b"".join([token_ids(part, chunks) + token for part, token in added.split(text or "")]) + end
                total = len(ids) // 4
                cuts = [0, *range(total % size or size, total + 1, size)]
                rows += [(doc_id, i, a, b - a, ids[4 * a:4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            kinds = (batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary())
            names = ("doc_id", "piece", "start", "length", "ids")
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encoded, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def _configurations(sizes: np.ndarray, demand: np.ndarray, size: int) -> list[tuple[np.ndarray, int]]:
    """How often to fill a sequence with which few sizes: column generation over the sizes.

    Returns patterns (copies of each size) with their repeats.
    """
    k = len(sizes)
    basis = np.diag((size // sizes).astype(float))
    for _ in range(20 * k):
        prices = np.linalg.solve(basis.T, np.ones(k))
        worth, chosen = np.zeros(size + 1), np.full(size + 1, -1)
        for room in range(int(sizes.min()), size + 1):
            fits = np.flatnonzero(sizes <= room)
            value = prices[fits] + worth[room - sizes[fits]]
            best = int(value.argmax())
            worth[room], chosen[room] = (value[best], fits[best]) if value[best] > worth[room - 1] else (worth[room - 1], -1)
        if worth[size] <= 1.0005:
            break
        column, room = np.zeros(k), size
        while room > 0:
            if chosen[room] < 0:
                room -= 1
            else:
                column[chosen[room]] += 1
                room -= int(sizes[chosen[room]])
        repeats, step = np.linalg.solve(basis, demand), np.linalg.solve(basis, column)
        ratio = np.where(step > 1e-9, repeats / np.where(step > 1e-9, step, 1), np.inf)
        basis[:, int(ratio.argmin())] = column
    repeats = np.linalg.solve(basis, demand)
    # Whole repeats first; then what rounding left, the larger parts first, once each.
    whole = np.floor(repeats + 1e-6).astype(int)
    rest = [i for i in np.argsort(whole - repeats, kind="stable") if repeats[i] - whole[i] > PART]
    return ([(basis[:, i].astype(int), int(whole[i])) for i in range(k) if whole[i]]
            + [(basis[:, i].astype(int), 1) for i in rest])


def plan_sequences(counts: dict[int, int], size: int = SIZE, groups: int = 32) -> list[tuple]:
    """Fill sequences by linear grouping; ``counts`` has the number of pieces of each length.

    Lengths over an eighth of ``size`` form ``groups`` groups of equal cardinality and are
    rounded up within them; configurations of the few rounded sizes are optimised.  Each
    configuration then takes actual lengths: the largest of each group, and at last the
    length that fits the room best.  All others go where they fit best.  Returns fillings
    ``(repeats, ((length, copies), ...))``.  The work depends on ``size``, not on the
    number of pieces.
    """
    left = np.zeros(size + 1, np.int64)
    for n, c in counts.items():
        left[n] = c
    fillings = [(int(left[size]), ((size, 1),))] if left[size] else []
    left[size] = 0
    open_by_room: dict[int, list] = defaultdict(list)  # free room -> [(repeats, filling)]
    large = np.flatnonzero(left[size // 8:])[::-1] + size // 8
    total = int(left[large].sum())
    if total:
        groups = min(groups, total)
        group = (np.cumsum(left[large]) - left[large]) * groups // total
        tops = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        sizes, demand = large[tops], np.add.reduceat(left[large], tops).astype(float)
        floors = np.r_[large[tops[1:] - 1], large[-1]]
        for pattern, repeats in _configurations(sizes, demand, size):
            slots = sorted((g for g, copies in enumerate(pattern) for _ in range(copies)), key=lambda g: -sizes[g])
            while repeats:
                drawn: dict[int, int] = defaultdict(int)
                room = size
                for i, g in enumerate(slots):
                    top, floor = (room, size // 8) if i == len(slots) - 1 else (min(room, int(sizes[g])), int(floors[g]))
                    own = next((n for n in range(min(top, size - 1), floor - 1, -1) if left[n] > drawn[n]), None)
                    if own is None:
                        break
                    drawn[own] += 1
                    room -= own
                drawn = {n: c for n, c in drawn.items() if c}
                if sum(drawn.values()) < len(slots):
                    break
                times = min(repeats, *(int(left[n]) // c for n, c in drawn.items()))
                for n, c in drawn.items():
                    left[n] -= c * times
                repeats -= times
                open_by_room[room].append((times, tuple(drawn.items())))
    for n in map(int, np.flatnonzero(left)[::-1]):
        while left[n]:
            room = next((r for r in range(n, size) if open_by_room.get(r)), size)
            times, filling = open_by_room[room].pop() if room < size else (int(left[n]), ())
            copies = min(room // n, int(left[n]))
            used = min(times, int(left[n]) // copies)
            if room < size and used < times:
                open_by_room[room].append((times - used, filling))
            left[n] -= copies * used
            open_by_room[room - copies * n].append((used, (*filling, (n, copies))))
    return fillings + [(times, filling) for same in open_by_room.values() for times, filling in same]


def pack(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """Give every piece a place: ``sequence_id`` and ``offset`` beside its own columns.

    ``pieces`` has ``length`` (1 to ``size``); other columns are kept as they are.  The
    pieces of a sequence stand one after the other from offset 0.  Repeated rows are
    packed like any others; an empty table gives an empty result.
    """
    pieces = saved(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    places, sequence, taken = [], 0, defaultdict(int)
    for times, filling in plan_sequences(counts, size):
        offset = 0
        for n, copies in filling:
            places.append((n, taken[n], taken[n] + times * copies, sequence, copies, offset))
            taken[n] += times * copies
            offset += n * copies
        sequence += times
    spark = pieces.sparkSession
    plan = spark.createDataFrame(places, "_length long, _from long, _to long, _sequence long, _copies long, _offset long")

    salts = 1 + sum(counts.values()) // NUMBERED // 8
    order = F.xxhash64(*pieces.columns)
    salted = pieces.withColumn("_order", order).withColumn("_salt", F.pmod(F.col("_order"), F.lit(salts)))
    share = Window.partitionBy("length").orderBy("_salt")
    before = (salted.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
              .select("length", "_salt", (F.sum("_n").over(share) - F.col("_n")).alias("_before")))
    rank = F.row_number().over(Window.partitionBy("length", "_salt").orderBy("_order", *pieces.columns)) - 1
    ranked = (salted.withColumn("_rank", rank).join(before, ["length", "_salt"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    # The plan's size depends on ``size`` alone, so it can always be broadcast.
    placed = ranked.join(F.broadcast(plan), (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from"))
                         & (F.col("_rank") < F.col("_to")))
    nth = F.col("_rank") - F.col("_from")
    return placed.select(*pieces.columns,
                         (F.col("_sequence") + F.floor(nth / F.col("_copies"))).alias("sequence_id"),
                         (F.col("_offset") + nth % F.col("_copies") * F.col("length")).alias("offset"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document stands in the packed sequences, with a checksum of its ids."""
    pieces = tokenized_pieces(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))

"""SentencePiece encoding that keeps the place of every piece in the original text, and decoding.

A text is normalised first: at each place the longest prefix that the model's compiled
character map knows is replaced, and every normalised character remembers the source byte it
comes from.  The library then only segments normalised text, and adding up the lengths of its
pieces leads through that record to byte spans of the original.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"  #: stands for a space in pieces
#: Fields of a normalizer_spec message (the third of a model) that switch all normalising off; they come last and so count.
NO_NORMALISING = b"\x1a\x08" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00" + b"\x28\x00"
#: Texts that a task returns together.
TOGETHER = 200


def default_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Normalizer:
    """Normalises as the model asks and records where each character comes from."""

    def __init__(self, model: bytes):
        probe = sentencepiece.SentencePieceProcessor(model_proto=model)
        try:
            self.rules = dict(sentencepiece.SentencePieceNormalizer(model_proto=model).decompile())
        except RuntimeError:  # the model has no character map
            self.rules = {}
        self._set_rules(probe.normalize("x").startswith(SPACE), probe.normalize("x  x").count(SPACE * 2) == 0)

    def _set_rules(self, prefix: bool, squeeze: bool) -> None:
        self.prefix, self.squeeze = prefix, squeeze
        self.longest = max(map(len, self.rules), default=0)
        first = {k[0] for k, v in self.rules.items() if k != v}
        self.mapped = regex.compile("[" + "".join(map(regex.escape, sorted(first))) + "]") if first else None

    def _replaced(self, text: str, starts: np.ndarray) -> tuple[str, np.ndarray]:
        """The text after the character map, and the source byte of each of its characters."""
        out, places, at = [], [], 0
        while (found := self.mapped.search(text, at)) is not None:
            i = found.start()
            size = next((n for n in range(min(self.longest, len(text) - i), 0, -1) if text[i:i + n] in self.rules), 0)
            new = self.rules[text[i:i + size]] if size else text[i]
            out += [text[at:i], new]
            places += [starts[at:i], np.full(len(new), starts[i])]
            at = i + (size or 1)
        return "".join([*out, text[at:]]), np.concatenate([*places, starts[at:]])

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its characters and its end the byte of ``text`` it comes from."""
        source = np.frombuffer(text.encode(), np.uint8)
        places = np.append(np.flatnonzero((source & 0xC0) != 0x80), len(source))
        if self.mapped is not None:
            text, places = self._replaced(text, places)
        if self.squeeze:
            # A space counts if it follows a character other than a space and is not at the end.
            held = np.array([c != " " for c in text], bool)
            keep = held | (np.r_[False, held[:-1]] & (np.arange(len(text)) < np.flatnonzero(held).max(initial=-1)))
            end = np.flatnonzero(keep).max(initial=-1) + 1
            text = "".join(np.array(list(text), object)[keep])
            places = np.append(places[:-1][keep], places[end])
        if self.prefix and text:
            text, places = " " + text, np.r_[places[:1], places]
        return text.replace(" ", SPACE), places


class Encoder:
    """Ids of the pieces of texts and the places where those pieces end."""

    def __init__(self, model: bytes):
        self.normalize = Normalizer(model)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model + NO_NORMALISING)
        ids = range(self.library.vocab_size())
        byte = [self.library.is_byte(i) for i in ids]
        #: Bytes of normalised text that each id covers; None if unknown characters become one piece of any length.
        self.widths = np.array([1 if b else len(self.library.id_to_piece(i).encode()) for i, b in zip(ids, byte, strict=True)]) if any(byte) else None

    def segment(self, normal: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces of a normalised text, and the byte of that text at which each ends."""
        if self.widths is None:
            found = self.library.encode(normal, return_type="proto").pieces
            return np.array([p.id for p in found], "<u4"), np.array([p.end for p in found], np.int64)
        ids = np.array(self.library.encode(normal), "<u4")
        return ids, np.cumsum(self.widths[ids])

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """Ids with begin and end, and the byte of ``text`` at which each piece ends."""
        normal, places = self.normalize(text)
        ids, ends = self.segment(normal)
        # A character that becomes several byte pieces ends with the last of them; the others end where it begins.
        starts = (np.frombuffer(normal.encode(), np.uint8) & 0xC0) != 0x80
        ends = places[np.cumsum(np.append(starts, True))[ends] - 1]
        return (np.r_[self.library.bos_id(), ids, self.library.eos_id()].astype("<u4").tobytes(),
                np.r_[0, ends, len(text.encode())].astype("<u4").tobytes())


def _model(path: str | None) -> bytes:
    with open(path or default_model(), "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Token ids of every text and the places of its pieces: ``doc_id, ids, ends``.

    Reads ``doc_id`` and ``text`` and ignores other columns; a NULL text counts as empty and has only the
    begin and end ids.  ``ids`` equals what the sentencepiece library gives, as little-endian
    unsigned 32-bit numbers.  ``ends`` has as many numbers: the byte of the UTF-8 text at which each piece
    ends.  A piece begins where the one before it ends.  Repeated rows stay repeated.
    """
    model = _model(model_file)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for whole in batches:
            for start in range(0, whole.num_rows, TOGETHER):
                batch = whole.slice(start, TOGETHER)
                rows = [encoder.encode(text or "") for text in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1)]],
                                                 ["doc_id", "ids", "ends"])

    return docs.select("doc_id", "text").mapInArrow(
        encoded, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, ends binary")


def decode_pieces(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """Texts of token ids: ``doc_id, ids, text``.  Reads ``doc_id`` and ``ids`` as ``encode_pieces`` gives them."""
    model = _model(model_file)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        for whole in batches:
            for start in range(0, whole.num_rows, TOGETHER):
                batch = whole.slice(start, TOGETHER)
                texts = [library.decode(np.frombuffer(ids, "<u4").tolist()) for ids in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(
        decoded, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids binary, text string")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text they decode to."""
    texts = decode_pieces(encode_pieces(spark.read.parquet(f"{source_dir}/documents.parquet")))
    return texts.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))

"""Encoding and decoding against the sentencepiece library, on made-up texts."""

from __future__ import annotations

import io
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from ledgerline.llm.pieces import Encoder, Normalizer, decode_pieces, encode_pieces
from tests.llm.rows import documents, odd_texts

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
needs_model = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no model")
TEXTS = ["  two  spaces \n\n and others 12345 don't  ", "日本語 🙂🙂 \r\n x", "a \n b\t c   ", "▁x ▁", "<s> </s> <0x0A>",
         "é ‍ x", "   ", "z" * 3_000, "日本語" * 2_000]


@needs_model
def test_ids_spans_and_round_trip(spark):
    rows = [*odd_texts(), *enumerate(TEXTS, 100)]
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    want = Counter((i, tuple(library.encode(t or "", add_bos=True, add_eos=True))) for i, t in rows)
    encoded = encode_pieces(documents(spark, rows), MODEL)
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in encoded.collect()) == want
    texts = decode_pieces(encoded, MODEL).collect()
    assert Counter((r["doc_id"], r["text"]) for r in texts) == Counter((i, library.decode(list(ids))) for i, ids in want.elements())
    assert encode_pieces(documents(spark, rows).limit(0), MODEL).count() == 0


@needs_model
def test_pieces_end_where_the_library_says():
    with open(MODEL, "rb") as file:
        encoder = Encoder(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for text in [t for _, t in odd_texts() if t] + TEXTS:
        ends = np.frombuffer(encoder.encode(text)[1], "<u4").tolist()
        pieces = library.encode(text, return_type="proto").pieces
        assert ends[0] == 0 and ends[-1] == len(text.encode())
        assert [e for e, p in zip(ends[1:-1], pieces, strict=True) if p.surface] == [p.end for p in pieces if p.surface]


@needs_model
def test_a_text_is_segmented_in_one_call():
    with open(MODEL, "rb") as file:
        encoder = Encoder(file.read())
    library, seen = encoder.library, []

    class Counting:
        def __getattr__(self, name):
            return getattr(library, name)

        def encode(self, text, **options):
            seen.append(text)
            return library.encode(text, **options)

    encoder.library = Counting()
    encoder.encode(" ".join(f"word{i}" for i in range(500)))
    assert len(seen) == 1


def test_model_that_has_no_byte_pieces():
    written = io.BytesIO()
    sentencepiece.SentencePieceTrainer.train(sentence_iterator=iter(["the oak and the river walk"] * 20), model_writer=written,
                                             vocab_size=24, model_type="bpe", minloglevel=2)
    library, encoder = sentencepiece.SentencePieceProcessor(model_proto=written.getvalue()), Encoder(written.getvalue())
    for text in ["the river", "the 日本語 oak", "日本 語", ""]:
        ids, ends = (np.frombuffer(part, "<u4").tolist() for part in encoder.encode(text))
        assert ids == library.encode(text, add_bos=True, add_eos=True), text
        assert len(ends) == len(ids) and ends == sorted(ends) and ends[-1] == len(text.encode())


def test_longest_prefixes_of_a_character_map():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    normalizer = Normalizer.__new__(Normalizer)
    normalizer.rules = dict(library.decompile())
    normalizer._set_rules(prefix=True, squeeze=True)
    for text in ["ｈello  ﬁ x ", " 　 ạ́ ① \t b", "é", "", "  ", "각 Å\x01 x", "日本 ㌔ \n"]:
        normal, places = normalizer(text)
        want, _ = library.normalize(text, with_offsets=True)
        assert normal == want, text
        assert len(places) == len(normal) + 1 and (np.diff(places) >= 0).all()
    normal, places = normalizer("ﬁx ｈ")
    assert normal == "▁fix▁h" and places.tolist() == [0, 0, 0, 3, 4, 5, 8]

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from ledgerlens.llm import pieces
from ledgerlens.llm.pieces import PieceEncoder, Vocabulary, encode_pieces


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def made_up_texts(library, count):
    rng = random.Random(3)
    letters = [*"abcdefghij aeiou the  \n\t.,;-=*#▁éßñ執0123456789ABC\x00\x85 ", "\U0001f600", "é"]
    names = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.vocab_size())]
    pick = lambda: rng.choice(letters if rng.random() < 0.6 else names)
    return ["", " ", "   ", "▁", "a▁ b", "\n\n", " " * 37 + "x  ", "-" * 50, "<0x41></s><unk>", "執𠀀",
            *("".join(pick() for _ in range(rng.randrange(1, 14))) for _ in range(count))]


def test_same_ids_and_text_as_the_library(model):
    library, encoder = SentencePieceProcessor(model_proto=model), PieceEncoder(Vocabulary.load(model))
    for text in made_up_texts(library, 4000):
        ids = encoder.encode(text)
        assert ids.tolist() == library.encode(text)
        assert encoder.decode(ids) == library.decode(ids.tolist())


def test_long_texts_are_cut_where_no_piece_crosses(model, monkeypatch):
    library, encoder = SentencePieceProcessor(model_proto=model), PieceEncoder(Vocabulary.load(model))
    monkeypatch.setattr(pieces, "SLICE", 20)
    for text in ("".join(made_up_texts(library, 300)), "ab" * 5000, " " * 999, "a " * 999, "\n" * 99):
        assert encoder.encode(text).tolist() == library.encode(text)


def test_broken_bytes_decode_as_in_the_library(model):
    library, encoder = SentencePieceProcessor(model_proto=model), PieceEncoder(Vocabulary.load(model))
    for text in (b"\xe5\x9f", b"\xffa\xc3", b"\xf0\x9f\x98 \xe5\x9f\xb7"):
        ids = [library.piece_to_id("▁x"), *(library.piece_to_id(f"<0x{b:02X}>") for b in text), library.piece_to_id("▁x"), 0, 2]
        assert encoder.decode(ids) == library.decode(ids)


def test_nulls_repeats_and_clashing_columns(spark, model):
    rows = [(1, None, "x"), (1, "The end.", "y"), (1, "The end.", "y"), (None, "", None)]
    found = encode_pieces(spark.createDataFrame(rows, "doc_id long, text string, piece_ids string"), model)
    library = SentencePieceProcessor(model_proto=model)
    assert sorted(map(str, found.collect())) == sorted(
        f"Row(doc_id={i}, text={t!r}, piece_ids={library.encode(t or '')}, decoded_text={t or ''!r})" for i, t, _ in rows)
    assert encode_pieces(spark.createDataFrame([], "text string"), model).collect() == []


def test_refuses_other_files():
    with pytest.raises(Exception):
        Vocabulary.load(b"not a model")

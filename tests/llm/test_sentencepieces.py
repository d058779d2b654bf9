"""Piece ids and decoded texts against the sentencepiece library."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from claimsmith.llm.sentencepieces import PieceCodec, encode_and_decode, read_model
from tests.llm.made_up import corpus, empty, table


@pytest.fixture(scope="module")
def model():
    return read_model()


def test_odd_strings(model):
    draw, codec, library = random.Random(5), PieceCodec(model), SentencePieceProcessor(model_proto=model)
    letters = "abcdeéßİΣ ▁\n\t\r\x00\x85 0123;){}<>/s🙂́क़ﬁ梦"
    vocabulary = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    texts = ["", " ", "  ", "<s></s><unk><0x0A>", "a" * 5000, " " * 100 + "x", "▁a", "ab" * 3000]
    texts += ["".join(draw.choice(letters) for _ in range(draw.randint(1, 40))) for _ in range(3000)]
    texts += ["".join(draw.sample(vocabulary, 3)) for _ in range(3000)]
    for text, (ids, decoded), expected in zip(texts, codec.encode(texts), library.encode(texts), strict=True):
        assert list(ids) == expected, text
        assert decoded == codec.decode(ids) == library.decode(expected)
    assert codec.corrected == 0


def test_tables(spark, model):
    library, rows = SentencePieceProcessor(model_proto=model), corpus(50, seed=1)
    found = {r["doc_id"]: r for r in encode_and_decode(table(spark, rows), model).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        ids = library.encode(text or "")
        assert (found[i]["ids"], found[i]["decoded"]) == (ids, library.decode(ids))
    assert encode_and_decode(empty(spark), model).count() == 0


def test_unsupported_model():
    with pytest.raises(ValueError):
        PieceCodec(b"")

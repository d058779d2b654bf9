"""Token ids and decoded texts against the tokenizers library."""

import random

import pytest
from tokenizers import Tokenizer

from claimsmith.llm.bpe import WordCodec, encode_and_decode, read_tokenizer
from tests.llm.made_up import corpus, empty, table


@pytest.fixture(scope="module")
def spec():
    return read_tokenizer()


def test_odd_strings(spec):
    draw, codec, library = random.Random(5), WordCodec(spec), Tokenizer.from_str(spec)
    letters = "abcdeéßİΣσςI'stlv<|>/w \n\t\x1c\x85 0123½!?#🙂́̈क़ﬁ"
    vocabulary = [t.replace("</w>", "") for t in library.get_vocab()]
    texts = ["", "<|endoftext|>a<|startoftext|> <|END", "a" * 5000, "don't I'LL we've's"]
    texts += ["".join(draw.choice(letters) for _ in range(draw.randint(1, 40))) for _ in range(3000)]
    texts += ["".join(draw.sample(vocabulary, 3)) for _ in range(3000)]
    expected = library.encode_batch(texts, add_special_tokens=False)
    for text, ids, known in zip(texts, codec.encode(texts), expected, strict=True):
        assert list(ids) == known.ids, text
        assert codec.decode(ids) == library.decode(known.ids, skip_special_tokens=False)


def test_tables(spark, spec):
    library, rows = Tokenizer.from_str(spec), corpus(50, seed=1)
    found = {r["doc_id"]: r for r in encode_and_decode(table(spark, rows), spec).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (found[i]["ids"], found[i]["decoded"]) == (ids, library.decode(ids, skip_special_tokens=False))
    assert encode_and_decode(empty(spark), spec).count() == 0

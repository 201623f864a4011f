"""Encoding, spans and decoding against the sentencepiece library, on texts made up for the tests."""

import random
import time

import pytest
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from cohortkit.llm.pieces import PieceCoder, PieceModel, decode_pieces, default_model, encode_texts

ALPHABET = ["a", "b", "the", " ", "  ", "\n", "\t", "é", "é", "ß", "漢字", "ｶﾞ", "①", "▁", " ", "​", "🙂", "ing", "12", "!", "가", "ﬁ", "\0", "x" * 9]


def texts():
    rng = random.Random(3)
    yield from ("", " ", "  ", " a", "a ", "▁", "▁▁a", "<s>", "<0x41>", "Hello, world!  Two  spaces ", "\n", "🙂")
    for _ in range(400):
        yield "".join(rng.choice(ALPHABET) for _ in range(rng.randrange(1, 30)))


def model_with(rule, squeeze):
    """The public model with another normaliser: a rule set that the library has compiled in."""
    proto = ModelProto.FromString(PieceModel(default_model()).content)
    if rule:
        normaliser = sentencepiece.SentencePieceNormalizer(rule_name=rule)
        compiled = ModelProto.FromString(normaliser.serialized_model_proto())
        proto.normalizer_spec.precompiled_charsmap = compiled.normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = squeeze
    return proto.SerializeToString()


@pytest.mark.parametrize("rule, squeeze", [(None, False), (None, True), ("nfkc", False), ("nmt_nfkc", True), ("nmt_nfkc_cf", True)])
def test_same_pieces_and_texts_as_the_library(rule, squeeze):
    content = model_with(rule, squeeze)
    library, coder = sentencepiece.SentencePieceProcessor(model_proto=content), PieceCoder(content)
    for text in texts():
        ids, begins, ends = coder.encode(text)
        assert ids.tolist() == library.encode(text), repr(text)
        assert coder.decode(ids.tolist()) == library.decode(ids.tolist()), repr(text)
        assert (begins <= ends).all() and (begins[1:] >= begins[:-1]).all() and (not len(ends) or ends[-1] <= len(text.encode()))


def test_spans_cover_the_text():
    coder = PieceModel(default_model()).coder
    for text in texts():
        data = text.encode()
        ids, begins, ends = coder.encode(text)
        assert b"".join(data[a:b] for a, b in zip(begins, ends)) == data
        for piece, a, b in zip(ids.tolist(), begins, ends):
            assert coder.surfaces[piece].lstrip(b" ") == data[a:b].replace("▁".encode(), b" ").lstrip(b" ")


def test_decoding_of_any_pieces():
    library, coder = sentencepiece.SentencePieceProcessor(model_file=default_model()), PieceModel(default_model()).coder
    rng = random.Random(4)
    for _ in range(500):
        ids = [rng.choice([0, 1, 2, rng.randrange(3, 259), rng.randrange(259, 32000)]) for _ in range(rng.randrange(8))]
        assert coder.decode(ids) == library.decode(ids), ids


def test_long_texts_take_linear_time():
    coder = PieceModel(default_model()).coder
    begin = time.monotonic()
    for text in ("a" * 300_000, " " * 300_000, "ab1 " * 100_000):
        assert len(coder.encode(text)[0])
    assert time.monotonic() - begin < 30


def test_documents(spark):
    rows = [(i, text, 1) for i, text in enumerate([None, *texts()])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    model = PieceModel(default_model())
    found = decode_pieces(encode_texts(docs, model), model).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    for row in found:
        assert row.ids == library.encode(rows[row.doc_id][1] or "") and row.decoded == library.decode(row.ids)
    assert len(found) == len(rows)

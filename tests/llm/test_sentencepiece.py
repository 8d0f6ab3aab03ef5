"""SentencePiece encoding against the library itself."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from tessera.llm.sentencepiece import CharacterMap, Encoder, encode_pieces, piece_digests, read_model

LIBRARY = SentencePieceProcessor(model_proto=read_model())
ENCODER = Encoder(read_model())
TEXTS = st.lists(st.sampled_from(["the", " ", "  ", "▁", "\n", "\t", "é", "ﬁ", "Ａ", "\u0000", "\U0001f600", "ing", "▁a", "1", "한", "é"])
                 | st.text(max_size=5), max_size=12).map("".join)


@settings(max_examples=500, deadline=None)
@given(TEXTS)
def test_ids_and_spans(text):
    ids, starts, ends = ENCODER.encode(text)
    assert ids == LIBRARY.encode(text, add_eos=True)
    assert list(starts[1:]) == list(ends[:-1]) and starts[0] == 0 and ends[-1] == len(text.encode())
    if "▁" not in text:
        for i, start, end in zip(ids[1:-1], starts[1:], ends[1:]):
            piece = LIBRARY.id_to_piece(i)
            assert LIBRARY.is_byte(i) or text.encode()[start:end].decode() == piece.replace("▁", " ")


@pytest.fixture(scope="module")
def compatibility_map():
    library = SentencePieceNormalizer(rule_name="nfkc", add_dummy_prefix=False, remove_extra_whitespaces=False, escape_whitespaces=False)
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(library.serialized_model_proto())
    return library, CharacterMap(proto.normalizer_spec.precompiled_charsmap)


@settings(max_examples=300, deadline=None)
@given(text=TEXTS.map(lambda t: t.replace("▁", "")))
def test_compiled_map_normalises_like_the_library(compatibility_map, text):
    library, own = compatibility_map
    data, sources = own.normalise(text.encode())
    assert data.decode() == library.normalize(text)
    assert len(sources) == len(data) + 1 and sources[-1] == len(text.encode())


def test_odd_rows(spark):
    long = "abc déf " * 50_000
    df = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, long, 0), (3, long, 0)], "doc_id long, text string, pieces int")
    rows = encode_pieces(df, read_model()).collect()
    assert [r.pieces.ids for r in rows[:2]] == [[2], [2]] and rows[2] == rows[3]
    digests = piece_digests(df).collect()
    ids = LIBRARY.encode(long, add_eos=True)
    assert digests[2].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert digests[2].decoded_sha256 == hashlib.sha256(LIBRARY.decode(ids).encode()).hexdigest()
    assert encode_pieces(df.limit(0), read_model()).count() == 0

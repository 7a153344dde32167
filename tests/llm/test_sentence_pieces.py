"""Parity tests for the reimplemented tokenizer against the sentencepiece library."""

import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpus import (
    BLANK_TEXTS,
    TextGenerator,
    index_by_doc_id,
    make_documents_df,
)
from valuescreen.llm.piece_model import Algorithm, PieceType
from valuescreen.llm.sentence_pieces import (
    PARITY_TEST_TEXTS,
    PieceCodec,
    decode_pieces,
    default_model_path,
    encode_pieces,
    verify_parity,
)
from valuescreen.llm.tables import read_corpus_table

TEXT_FRAGMENTS = [
    "a",
    "b",
    "ab",
    "c",
    " ",
    " " * 7,
    "▁",
    "\n",
    "<s>",
    "<0x41>",
    "ﬁ",
    "é",
    "𝔘",
    "\0",
    "<x>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), min_size=1
)

no_deadline = settings(deadline=None, database=None)


def encode_proto_field(field_number: int, value: int | float | bytes) -> bytes:
    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def build_serialized_model(
    algorithm: Algorithm, byte_fallback: bool, *extra_pieces: str
) -> bytes:
    """Serialize a hand-built model that applies NFKC normalization and removes extra whitespace."""
    pieces = [("<unk>", 0.0, PieceType.UNKNOWN), ("<s>", 0.0, PieceType.CONTROL)]
    pieces += [("<x>", 0.0, PieceType.USER_DEFINED)]
    pieces += [
        (f"<0x{value:02X}>", 0.0, PieceType.BYTE)
        for value in range(256 * byte_fallback)
    ]
    texts = [
        "ab",
        "▁a",
        "▁",
        "a",
        "ba",
        "b",
        "▁ab",
        "f",
        "i",
        "fi",
        *"<>s0x41",
        *extra_pieces,
    ]
    pieces += [
        (text, -((2.0 + rank) ** 0.37), PieceType.NORMAL)
        for rank, text in enumerate(texts)
    ]
    entries = (
        encode_proto_field(1, text.encode())
        + encode_proto_field(2, score)
        + encode_proto_field(3, piece_type)
        for text, score, piece_type in pieces
    )
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    return (
        b"".join(encode_proto_field(1, entry) for entry in entries)
        + encode_proto_field(
            2, encode_proto_field(3, algorithm) + encode_proto_field(35, byte_fallback)
        )
        + encode_proto_field(3, normalizer.serialized_normalizer_spec())
    )


MODELS = {
    "published": lambda: default_model_path().read_bytes(),
    "unigram": lambda: build_serialized_model(Algorithm.UNIGRAM, True),
    "unigram with unknowns": lambda: build_serialized_model(Algorithm.UNIGRAM, False),
    "pairs across words": lambda: build_serialized_model(Algorithm.BPE, False, "b▁"),
}


@pytest.fixture(scope="module", params=MODELS)
def both(request) -> tuple[PieceCodec, SentencePieceProcessor]:
    serialized = MODELS[request.param]()
    return PieceCodec(serialized), SentencePieceProcessor(model_proto=serialized)


@no_deadline
@given(TEXTS)
def test_encode_and_decode_match_reference(both, texts):
    codec, reference = both
    token_ids = codec.encode(pa.array([*texts, *PARITY_TEST_TEXTS]))
    assert token_ids.to_pylist() == reference.encode(
        [*texts, *PARITY_TEST_TEXTS], num_threads=1
    )
    assert codec.decode(token_ids).to_pylist() == [
        reference.decode(ids) or "" for ids in token_ids.to_pylist()
    ]


@pytest.mark.parametrize("both", ["published"], indirect=True)
@no_deadline
@given(st.text(), st.lists(st.integers(0, 400), min_size=1))
def test_arbitrary_text_and_token_ids_match_reference(both, text, token_ids):
    codec, reference = both
    assert codec.agrees(pa.array([text])) == [True]
    assert codec.decode(pa.array([token_ids])).to_pylist() == [
        reference.decode(token_ids)
    ]


def test_encode_decode_round_trip(spark):
    texts = [
        *BLANK_TEXTS,
        *PARITY_TEST_TEXTS,
        TextGenerator(1).text(50_000),
        "the marker ▁ reads as a space",
    ]
    encoded_df = encode_pieces(make_documents_df(spark, texts), default_model_path())
    actual = index_by_doc_id(
        decode_pieces(encoded_df, default_model_path()), "decoded", "round_trip"
    )
    expected = [
        ((text or "").replace("▁", " "), "▁" not in (text or "")) for text in texts
    ]
    assert actual == dict(enumerate(expected))


def test_decodes_null_and_out_of_range_token_ids(spark):
    tokens_df = spark.sql(
        "VALUES (0, NULL), (1, array(1, NULL, -5, 32000, 2)) AS t(doc_id, token_ids)"
    )
    decoded_df = decode_pieces(tokens_df, default_model_path())
    assert index_by_doc_id(decoded_df, "decoded") == {0: ("",), 1: (" ⁇ " * 3,)}


def test_parity_on_full_corpus(spark, medium):
    parity_df = verify_parity(
        read_corpus_table(spark, medium, "documents"), default_model_path()
    )
    assert set(index_by_doc_id(parity_df, "parity").values()) == {(True,)}


def test_parity_check_detects_different_segmentation_of_same_text():
    serialized = default_model_path().read_bytes()
    texts = pa.array(["the"])
    codec = PieceCodec(serialized)
    reference = SentencePieceProcessor(model_proto=serialized)
    chars = "".join(reference.encode("the", out_type=str))
    char_token_ids = pa.array(
        [reference.piece_to_id(list(chars))], pa.list_(pa.int32())
    )
    assert codec.decode(char_token_ids) == texts
    assert codec.agrees(texts, char_token_ids) == [False]


def test_rejects_invalid_model_file(spark, tmp_path):
    (tmp_path / "model").write_text('{"vocabulary": []}')
    with pytest.raises(ValueError, match="not a SentencePiece model"):
        encode_pieces(make_documents_df(spark, []), tmp_path / "model")

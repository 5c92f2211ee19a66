"""Test the batched Viterbi tokenizer against the SentencePiece library."""

from __future__ import annotations

import base64
import random
import struct
from functools import cache
from itertools import product
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, run_sql
from tests.support import collect_records, sample_dir
from wickwork.llm import queries
from wickwork.llm.piece_model import read_model
from wickwork.llm.pieces import BatchCodec, PieceCodec
from wickwork.llm.pretokens import read_tokenizer
from wickwork.llm.viterbi import Segmenter


def field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def serialize_piece(text: str, score: float, piece_type: int = 1) -> bytes:
    return field(
        1,
        field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([0x18, piece_type]),
    )


def make_synthetic_model(model_type: int) -> bytes:
    """Build a model of random pieces over three letters, with tied scores, random merge order and no byte fallback."""
    rng = random.Random(0)
    multi_char_texts = [
        first + "".join(rest)
        for size in (1, 2, 3)
        for first in "▁abé"
        for rest in product("abé", repeat=size)
    ]
    texts = [*"▁abé", *multi_char_texts[:9], *rng.sample(multi_char_texts[9:], 70)]
    pieces = [
        serialize_piece("<unk>", 0, 2),
        serialize_piece("<s>", 0, 3),
        serialize_piece("</s>", 0, 3),
    ]
    pieces += [serialize_piece(text, -rng.randrange(1, 30)) for text in texts]
    return (
        b"".join(pieces)
        + field(2, bytes([0x18, model_type]))
        + field(3, field(1, b"identity"))
    )


@cache
def codecs(name: str) -> tuple[BatchCodec, SentencePieceProcessor]:
    model = (
        read_tokenizer(name)
        if name == queries.PIECE_MODEL
        else make_synthetic_model({"unigram": 1, "bpe": 2}[name])
    )
    return BatchCodec(model, read_model(model)), SentencePieceProcessor(
        model_proto=model
    )


@pytest.mark.parametrize("name", [queries.PIECE_MODEL, "unigram", "bpe"])
@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.text()
        | st.text("aabbé  ▁\n日😀", max_size=80)
        | st.text("abé", min_size=20),
        min_size=1,
    )
)
def test_encode_and_decode_match_sentencepiece(name, texts):
    codec, reference = codecs(name)
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == [reference.encode(text) for text in texts]
    assert codec.decode(encoded).to_pylist() == [
        reference.decode(ids) or "" for ids in encoded.to_pylist()
    ]


def test_long_texts_without_spaces_are_segmented_in_short_chunks():
    codec, reference = codecs(queries.PIECE_MODEL)
    rng = random.Random(0)
    ideographs = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(200_000))
    texts = [
        ideographs,
        base64.b64encode(rng.randbytes(300_000)).decode(),
        '{"key":[1,2.5,null]},' * 10_000,
    ]
    with mock.patch.object(
        Segmenter, "_lattice", autospec=True, side_effect=Segmenter._lattice
    ) as lattice_spy:
        assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(texts)
    assert max(len(call.args[1]) for call in lattice_spy.call_args_list) < 100


def test_decode_handles_special_and_invalid_ids():
    codec, reference = codecs(queries.PIECE_MODEL)
    word_ids = reference.encode("word")
    partial_utf8_ids = [reference.piece_to_id(byte) for byte in ("<0xE6>", "<0x97>")]
    edge_case_ids = [
        [1, *word_ids, 2],
        [*word_ids, *partial_utf8_ids, *word_ids],
        [0, *word_ids],
        [2],
    ]
    assert codec.decode(pa.array(edge_case_ids)).to_pylist() == reference.decode(
        edge_case_ids
    )
    assert codec.decode(pa.array([None, [], [None, -1, 10**6]])).to_pylist() == [
        None,
        "",
        reference.decode([0, 0, 0]),
    ]


def test_rejects_model_with_pieces_spanning_words():
    with pytest.raises(ValueError, match="span"):
        read_model(make_synthetic_model(1) + serialize_piece("a▁b", -1))


def test_edge_case_and_long_texts_round_trip_on_spark(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(0, 200_000),
        " " * 100 + "x",
    ]
    codec = PieceCodec(spark, read_tokenizer(queries.PIECE_MODEL))
    reference = codecs(queries.PIECE_MODEL)[1]
    encoded_df = (
        documents(spark, texts)
        .withColumn("ids", F.lit("stale"))
        .withColumn("ids", codec.encode("text"))
    )
    actual = collect_records(
        encoded_df.withColumn("decoded", codec.decode("ids")).orderBy("doc_id")
    )
    assert [row["ids"] for row in actual] == [
        None if text is None else reference.encode(text) for text in texts
    ]
    assert [row["decoded"] for row in actual] == texts


def test_query_matches_sentencepiece(spark):
    data_dir = sample_dir("sf0.01")
    reference = codecs(queries.PIECE_MODEL)[1]
    expected = {
        doc["doc_id"]: reference.encode(doc["text"])
        for doc in run_sql("SELECT * FROM documents", data_dir)
    }
    actual = collect_records(queries.sentence_pieces(spark, data_dir))
    assert {row["doc_id"]: row["ids"] for row in actual} == expected
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["ids"]) for row in actual
    )

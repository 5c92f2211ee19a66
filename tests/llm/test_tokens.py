"""Test token counts and token files against the tokenizers library."""

from __future__ import annotations

import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    generate_text,
    run_sql,
    table,
)
from tests.support import get_physical_plan, collect_records, sample_dir
from wickwork.llm import batches, queries, range_coder
from wickwork.llm.pretokens import CachedEncoder, read_tokenizer
from wickwork.llm.token_counts import find_frequent_pre_tokens, with_token_counts
from wickwork.llm.token_files import (
    pack_file,
    read_token_files,
    unpack_file,
    write_token_files,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *"aZs tlLe'1.<|\n\tàÉß×İΣ日न\x00\x1c\x85\xa0\u0301\u0338\u2003\u3000",
    "<|endoftext|>",
    "'ll",
    "  ",
]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_buffer(read_tokenizer(name))


@cache
def encoder(name: str) -> CachedEncoder:
    return CachedEncoder(read_tokenizer(name))


def reference_token_ids(text: str | None, name: str = WORDS) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_pre_tokenization_preserves_token_ids(name, texts):
    assert encoder(name).encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(text, name) for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "tiers"), [(WORDS, ()), (WORDS, (0, 1)), (BYTES, (20, 50))]
)
def test_token_counts_match_reference_for_any_cache_tier_sizes(spark, name, tiers):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 200_000)]
    docs_df = documents(spark, texts).withColumns(
        {"n_tokens": F.lit("stale"), "words": F.lit(1)}
    )
    actual = collect_records(
        with_token_counts(docs_df, read_tokenizer(name), *tiers).orderBy("doc_id")
    )
    assert [row["n_tokens"] for row in actual] == [
        len(reference_token_ids(text, name)) for text in texts
    ]


def test_finds_most_frequent_pre_tokens_and_counts_without_shuffle(spark):
    docs_df = documents(spark, ["so to be or not to be, to be"] * 20)
    assert set(
        find_frequent_pre_tokens(docs_df, read_tokenizer(WORDS), 2).to_pylist()
    ) == {b" to", b" be"}
    assert "Exchange" not in get_physical_plan(
        with_token_counts(docs_df, read_tokenizer(WORDS))
    )


def test_token_queries_match_reference_tokenizer(spark):
    data_dir = sample_dir("sf0.01")
    docs = run_sql("SELECT doc_id, text FROM documents ORDER BY doc_id", data_dir)
    token_ids = [reference_token_ids(doc["text"]) for doc in docs]
    expected_counts = [
        (doc["doc_id"], len(doc["text"].encode()), len(ids), len(ids) > 2048)
        for doc, ids in zip(docs, token_ids)
    ]
    assert (
        sorted(
            tuple(row.values())
            for row in collect_records(queries.token_counts(spark, data_dir))
        )
        == expected_counts
    )
    offsets = accumulate((len(ids) + 1 for ids in token_ids), initial=0)
    expected_stored = [
        (doc["doc_id"], offset, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        for doc, offset, ids in zip(docs, offsets, token_ids)
    ]
    assert (
        sorted(
            tuple(row.values())
            for row in collect_records(queries.stored_tokens(spark, data_dir))
        )
        == expected_stored
    )


def test_edge_case_rows_round_trip_in_order_across_small_files(spark, tmp_path):
    rows = make_document_rows(
        [
            *EDGE_CASE_TEXTS,
            generate_text(0, 5000),
            *(generate_text(seed, 40) for seed in range(30)),
        ]
    )
    rows = [
        {"doc_id": None, "text": "no id"},
        {"doc_id": -5, "text": '"'},
        *rows,
        rows[-1],
    ]
    docs_df = table(spark, "documents", rows[::-1]).withColumn("content", F.lit(1))
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        docs_df,
        output_dir,
        read_tokenizer(WORDS),
        end_id=70_000,
        block_ids=100,
        file_ids=500,
    )
    actual = collect_records(read_token_files(spark, output_dir).orderBy("start"))
    assert len(list(tmp_path.glob("tokens/*.tokens"))) > 5
    expected = [
        (row["doc_id"], [*reference_token_ids(row["text"]), 70_000]) for row in rows
    ]
    assert [(row["doc_id"], row["ids"]) for row in actual] == expected
    assert [row["start"] for row in actual] == [
        *accumulate((row["n_tokens"] for row in actual[:-1]), initial=0)
    ]


@pytest.mark.parametrize(
    ("vocabulary", "length"), [(1, 50), (2, 1), (7, 5000), (65_535, 300), (2**22, 300)]
)
def test_blocks_decode_independently(vocabulary, length):
    blocks = (
        np.random.default_rng(0)
        .integers(0, vocabulary, (20, length))
        .astype(range_coder.get_id_dtype(vocabulary))
    )
    blocks[1], blocks[2] = vocabulary - 1, np.arange(length) % vocabulary
    words, sizes = range_coder.encode(blocks, vocabulary)
    assert (range_coder.decode(words, sizes, length, vocabulary) == blocks).all()
    if length < 1000:
        assert (
            range_coder.decode(words[-sizes[-1] :], sizes[-1:], length, vocabulary)
            == blocks[-1]
        ).all()


def test_each_context_order_compresses_sequences_of_that_order():
    rng = np.random.default_rng(0)
    order_2_indices = [0, 1]
    for _ in range(4094):
        order_2_indices.append((order_2_indices[-1] + order_2_indices[-2]) % 13)
    # Context hashes occasionally collide, so check the median over several random sets of token IDs.
    blocks = [
        [
            rng.integers(0, 50_000, 4096),
            rng.choice(alphabet, 4096),
            np.resize(alphabet, 4096),
            alphabet[order_2_indices],
        ]
        for alphabet in rng.choice(50_000, (9, 16), replace=False)
    ]
    sizes = range_coder.encode(np.array(blocks, "<u2").reshape(-1, 4096), 50_000)[1]
    noise_bits, order_0_bits, order_1_bits, order_2_bits = (
        32 / 4096 * np.median(sizes.reshape(-1, 4), axis=0)
    )
    assert (
        noise_bits < 15.8
        and order_0_bits < 4.5
        and order_1_bits < 0.2
        and order_2_bits < 0.5
    )


def test_detects_file_corruption_at_any_offset():
    ids = np.array(reference_token_ids(generate_text(0, 40)), "<u2")
    content = pack_file(pa.array([7]), np.array([len(ids)]), ids, 49_408, 32)
    assert (unpack_file(content)[2] == ids).all()
    # Simulate corruption at each offset with a single bit flip and with truncation.
    for offset in range(len(content)):
        for corrupted in (
            content[:offset] + bytes([content[offset] ^ 4]) + content[offset + 1 :],
            content[:offset],
        ):
            with pytest.raises(ValueError):
                unpack_file(corrupted)


def test_iter_slices_does_not_split_rows():
    texts = pa.array(["aaaa", None, "b" * 50, "", "cc", "dd"])
    chunks = [
        texts[row_slice].to_pylist() for row_slice in batches.iter_slices(texts, 8)
    ]
    assert chunks == [["aaaa", None, "b" * 50], ["", "cc"], ["dd"]]

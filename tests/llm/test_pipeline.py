"""Test the corpus pipeline, and all corpus queries on empty tables. Texts, insults and addresses are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    generate_text,
    write_corpus,
)
from tests.support import collect_records, sample_dir
from wickwork.concurrency import run_concurrently
from wickwork.llm import queries
from wickwork.llm.pretokens import read_tokenizer
from wickwork.llm.tables import read_corpus
from wickwork.sources.files import stage


@pytest.fixture(scope="module")
def pieces() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=read_tokenizer(queries.PIECE_MODEL))


def test_each_stage_transforms_data_and_preserves_edge_case_rows_and_extra_columns(
    spark, tmp_path, pieces
):
    texts = [
        generate_text(seed, 80) + " rustbucket" * (seed % 5 == 0) for seed in range(200)
    ]
    rows = make_document_rows(
        [
            *texts,
            texts[1],
            texts[2] + " more",
            "write to kit@example.com, Dr. Quell",
            *EDGE_CASE_TEXTS,
        ]
    )
    rows += [rows[3], {"doc_id": None, "text": "no id"}]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id % 5 == 0)} for doc_id in range(150)
    ]
    data_dir = write_corpus(tmp_path, documents=rows, labels=labels)
    extra_columns = (
        "score",
        "component_id",
        "entities",
        "document",
        "topic",
        "n_tokens",
        "sampled",
        "ids",
    )
    docs = input_df = read_corpus(spark, data_dir, "documents").withColumns(
        dict.fromkeys(extra_columns, F.lit("mine"))
    )

    outputs = {}
    for name, stage_fn in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = stage(stage_fn(spark, docs, data_dir))
        outputs[name] = collect_records(docs.orderBy("doc_id"))

    def get_doc_ids(name: str) -> list:
        return [row["doc_id"] for row in outputs[name]]

    non_toxic_ids = [
        doc_id for doc_id in range(len(rows) - 2) if doc_id % 5 or doc_id >= 200
    ]
    assert get_doc_ids("toxicity") == [None, *sorted([*non_toxic_ids, 3])]
    assert (
        get_doc_ids("near_duplicates")
        == get_doc_ids("personal_data")
        == [None, *(doc_id for doc_id in non_toxic_ids if doc_id not in (200, 201))]
    )
    (changed_row,) = (
        row
        for row, original_row in zip(
            outputs["personal_data"], outputs["near_duplicates"]
        )
        if row != original_row
    )
    assert "kit@" not in changed_row["text"] and "Quell" not in changed_row["text"]
    assert changed_row["n_chars"] == len(changed_row["text"])
    assert 60 < len(outputs["mixing"]) < 115 and all(
        row in outputs["personal_data"] for row in outputs["mixing"]
    )
    expected = [pieces.encode(row["text"] or "") for row in outputs["mixing"]]
    assert [row["ids"] for row in outputs["sentence_pieces"]] == expected


def test_end_to_end_run_produces_distinct_texts(spark, pieces):
    actual = collect_records(corpus_pipeline.run(spark, sample_dir("sf0.001")))
    assert 50 < len(actual) == len({pieces.decode(row["ids"]) for row in actual}) < 150


def test_empty_tables_produce_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    query_fns = [
        corpus_pipeline.run,
        queries.nearest_neighbours,
        queries.near_duplicates,
        queries.quality_verdicts,
        queries.sentence_pieces,
        queries.archived_pages,
        queries.token_counts,
        queries.surrogate_texts,
        queries.toxicity_scores,
        queries.stored_tokens,
        queries.mixed_sources,
    ]
    assert run_concurrently(
        spark, lambda query: collect_records(query(spark, data_dir)), query_fns
    ) == [[]] * len(query_fns)

"""Test the factorization machine using held-out accuracy. The insults and target groups are fictional."""

from __future__ import annotations

import random
import zlib
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_sql,
    table,
    write_corpus,
)
from tests.support import pairwise_auc, collect_records, sample_dir
from wickwork.llm import factorization, queries
from wickwork.llm.factorization import (
    Regularization,
    TrainingConfig,
    train_shard,
    initialize_state,
    predict_probabilities,
)
from wickwork.llm.toxicity import fit_toxicity


def test_predictions_match_brute_force_pairwise_sum():
    rng = np.random.default_rng(0)
    model = rng.normal(size=(4, 9))
    features = np.array([0, 3, 4, 8])
    values = rng.random(4)
    pairs = combinations(zip(features, values), 2)
    margin = model[0, features] @ values + sum(
        model[1:, i] @ model[1:, j] * x * y for (i, x), (j, y) in pairs
    )
    assert predict_probabilities(
        model, features, values, np.array([0, 4])
    ) == pytest.approx([1 / (1 + np.exp(-margin))])


def test_training_pass_uses_every_row_of_large_shard():
    num_rows = 10_000
    config = TrainingConfig(factors=0)
    ones = np.ones(num_rows, np.int32)
    shard = {
        "labels": ones,
        "lengths": ones,
        "features": np.arange(num_rows),
        "values": ones.astype(np.float32),
    }
    regularization = Regularization(
        np.ones((1, num_rows)), np.zeros((1, num_rows)), np.zeros((1, num_rows))
    )
    model, _ = train_shard(
        initialize_state(regularization, config),
        shard,
        regularization,
        num_rows,
        config,
        [0],
    )
    assert np.count_nonzero(model) == num_rows


def test_duplicate_texts_do_not_skew_shards(spark):
    docs_df = documents(
        spark,
        [generate_text(0, 10)] * 600
        + [generate_text(seed, 10) for seed in range(1, 301)],
    )
    labels_df = table(
        spark,
        "labels",
        [{"doc_id": doc_id, "toxic": int(doc_id >= 800)} for doc_id in range(900)],
    )
    with mock.patch.object(
        factorization, "stage", wraps=factorization.stage
    ) as stage_spy:
        fit_toxicity(
            docs_df, labels_df, training=TrainingConfig(passes=0, shard_rows=100)
        )
    shard_sizes = [
        len(row["labels"]) // 4 for row in collect_records(stage_spy.call_args.args[0])
    ]
    assert sum(shard_sizes) == 900 and max(shard_sizes) < 150


def test_latent_factors_learn_interaction_that_linear_model_cannot(spark):
    rng = random.Random(0)
    pairs = [
        (rng.choice(["rusty", "mossy"]), rng.choice(["robots", "trolls"]))
        for _ in range(2400)
    ]
    is_toxic = [pair in {("rusty", "robots"), ("mossy", "trolls")} for pair in pairs]
    docs_df = documents(
        spark,
        [
            f"{word} {generate_text(seed, 8)} {group}!"
            for seed, (word, group) in enumerate(pairs)
        ],
    )
    labels_df = table(
        spark,
        "labels",
        [{"doc_id": doc_id, "toxic": int(is_toxic[doc_id])} for doc_id in range(2000)],
    )

    def evaluate_accuracy(num_factors: int) -> float:
        model = fit_toxicity(
            docs_df,
            labels_df,
            training=TrainingConfig(num_factors, passes=3, shard_rows=1500),
        )
        held_out = collect_records(
            docs_df.filter("doc_id >= 2000").select(
                "doc_id", model.score(spark, "text").alias("score")
            )
        )
        return np.mean(
            [(row["score"] >= 0.5) == is_toxic[row["doc_id"]] for row in held_out]
        )

    assert evaluate_accuracy(8) > 0.95 and evaluate_accuracy(0) < 0.8


def test_detects_single_insult_in_long_text_and_scores_edge_cases(spark):
    texts = [
        generate_text(seed, 40) + " “Rustbucket”" * (seed % 4 == 0)
        for seed in range(400)
    ]
    label_rows = [
        {"doc_id": doc_id, "toxic": int(doc_id % 4 == 0)} for doc_id in range(400)
    ]
    label_rows += [
        label_rows[0],
        label_rows[0] | {"toxic": 0},
        {"doc_id": 400, "toxic": 0},
        {"doc_id": None, "toxic": 1},
        {"doc_id": 5},
    ]
    docs_df = documents(
        spark,
        [
            *texts,
            *EDGE_CASE_TEXTS,
            generate_text(0, 200_000),
            generate_text(0, 200_000) + " RUSTBUCKET",
        ],
    )
    docs_df = docs_df.withColumns({"label": F.lit("x"), "terms": F.lit(1)})
    model = fit_toxicity(
        docs_df,
        table(spark, "labels", label_rows),
        most_examples=300,
        training=TrainingConfig(passes=2),
    )
    predictions = collect_records(
        docs_df.filter("doc_id >= 400")
        .orderBy("doc_id")
        .select(model.score(spark, "text").alias("score"))
    )
    assert [round(row["score"]) for row in predictions] == [0] * (
        len(EDGE_CASE_TEXTS) + 1
    ) + [1]


def test_toxicity_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, tmp_path
):
    data_dir = sample_dir("sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in run_sql("SELECT * FROM labels", data_dir)
    }
    predictions = collect_records(
        queries.toxicity_scores(spark, data_dir).orderBy("doc_id")
    )
    held_out = [
        row | {"label": labels[row["doc_id"]]}
        for row in predictions
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert len(predictions) == 10_000
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in predictions
    )
    assert (
        pairwise_auc(held_out) > 0.95
        and np.mean([row["predicted"] == row["label"] for row in held_out]) > 0.97
    )

    labels |= {row["doc_id"]: 1 - row["label"] for row in held_out}
    flipped_data_dir = write_corpus(
        tmp_path,
        documents=run_sql("SELECT doc_id, text FROM documents ORDER BY text", data_dir),
        labels=[{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in labels.items()],
    )
    rerun_predictions = collect_records(
        queries.toxicity_scores(spark, flipped_data_dir).orderBy("doc_id")
    )
    assert [row["score"] for row in rerun_predictions] == pytest.approx(
        [row["score"] for row in predictions], abs=1e-6
    )

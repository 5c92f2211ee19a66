"""Test raking against a reference iterative proportional fit, and the sample against its target shares."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import create_df, collect_records, sample_dir
from wickwork.llm import queries
from wickwork.llm.mixing import with_sampling, with_token_count_and_topic
from wickwork.operators import skew

PROFILE_SCHEMA = "doc_id bigint, source string, lang string, topic int, n_tokens bigint"


def weighted_shares(
    rows: list[dict], column: str, weight_column: str | None = None
) -> dict:
    totals = Counter()
    for row in rows:
        totals[row[column]] += max(row["n_tokens"] or 0, 0) * (
            row[weight_column] if weight_column else 1
        )
    return {value: total / totals.total() for value, total in totals.items()}


def test_raking_meets_three_correlated_marginals_and_matches_reference_fit(spark):
    rng = np.random.default_rng(0)
    sources = rng.choice(3, 20_000, p=[0.6, 0.3, 0.1])
    langs = (rng.random(20_000) < 0.3 + 0.2 * sources).astype(int)
    topics = (sources + rng.integers(0, 3, 20_000)) % 4
    token_counts = rng.integers(50, 150, 20_000)
    profiles = zip(
        sources.tolist(), langs.tolist(), topics.tolist(), token_counts.tolist()
    )
    rows = [
        {
            "doc_id": doc_id,
            "source": "abc"[source],
            "lang": "xy"[lang],
            "topic": topic,
            "n_tokens": n_tokens,
        }
        for doc_id, (source, lang, topic, n_tokens) in enumerate(profiles)
    ]
    targets = {
        "source": {"a": 4, "b": 4, "c": 2, "absent": 9},
        "lang": {"x": 0.4, "y": 0.6},
        "topic": 0.0,
    }
    actual = collect_records(
        with_sampling(
            create_df(spark, PROFILE_SCHEMA, rows), targets, keep_share=0.2
        ).orderBy("doc_id")
    )

    weights = np.ones(20_000)
    for values, target_shares in [
        (sources, [0.4, 0.4, 0.2]),
        (langs, [0.4, 0.6]),
        (topics, [0.25] * 4),
    ] * 100:
        weights *= (
            0.2
            * token_counts.sum()
            * np.array(target_shares)
            / np.bincount(values, weights * token_counts)
        )[values]
    assert [row["probability"] for row in actual] == pytest.approx(weights, rel=0.01)
    assert weighted_shares(actual, "source", "sampled") == pytest.approx(
        {"a": 0.4, "b": 0.4, "c": 0.2}, abs=0.02
    )
    assert weighted_shares(actual, "lang", "sampled") == pytest.approx(
        {"x": 0.4, "y": 0.6}, abs=0.02
    )


def test_edge_case_rows_form_separate_strata_and_infeasible_targets_are_logged(
    spark, caplog, monkeypatch
):
    monkeypatch.setattr(skew, "SMALL_BYTES", 0)
    rows = [{"doc_id": doc_id, "source": "big", "n_tokens": 10} for doc_id in range(90)]
    rows += [{"doc_id": None, "source": None, "n_tokens": 25}] * 2 + [
        rows[0],
        {"doc_id": 91, "source": "big"},
    ]
    rows += [
        {"doc_id": 92, "source": "unwanted", "n_tokens": 40},
        {"doc_id": 93, "source": "blank", "n_tokens": -1},
    ]
    docs = create_df(spark, PROFILE_SCHEMA, rows).withColumns(
        {"cell": F.lit("mine"), "Chance": F.lit(2), "sampled": F.lit(3)}
    )
    actual = collect_records(
        with_sampling(docs, {"source": {"big": 1, None: 1, "blank": 1}, "lang": 1.0})
    )
    assert len(actual) == len(rows) and {
        (row["cell"], row["Chance"]) for row in actual
    } == {("mine", 2)}
    probabilities = {row["source"]: row["probability"] for row in actual}
    assert probabilities == pytest.approx(
        {"big": 450 / 910, None: 1.0, "unwanted": 0.0, "blank": 0.0}, abs=0.05
    )
    assert all(
        row["sampled"] == (row["source"] is None)
        for row in actual
        if row["source"] != "big"
    )
    assert "the targets are missed" in caplog.text


def test_similar_texts_share_a_topic(spark):
    texts = [
        *EDGE_CASE_TEXTS[:5],
        generate_text(0, 100_000),
        generate_text(0, 100_000) + " and more",
    ]
    actual = collect_records(
        with_token_count_and_topic(documents(spark, texts), topics=1000).orderBy(
            "doc_id"
        )
    )
    assert [row["n_tokens"] for row in actual] == [0, 0, 0, 1, 2, 100_000, 100_002]
    assert (
        actual[0]["topic"] is None
        and actual[-1]["topic"] == actual[-2]["topic"] != actual[4]["topic"]
    )


def test_query_meets_temperature_scaled_target_shares(spark):
    actual = collect_records(queries.mixed_sources(spark, sample_dir("sf0.01")))
    assert len(actual) == 1000
    for column, exponent in queries.MIX_TARGETS.items():
        target_weights = {
            value: share**exponent
            for value, share in weighted_shares(actual, column).items()
        }
        target_shares = {
            value: weight / sum(target_weights.values())
            for value, weight in target_weights.items()
        }
        assert weighted_shares(actual, column, "probability") == pytest.approx(
            target_shares, abs=0.002
        )

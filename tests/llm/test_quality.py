"""Test text statistics against reference SQL and robust estimates against a NumPy implementation."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_document_rows,
    generate_text,
    run_sql,
    table,
    write_corpus,
)
from tests.support import create_df, collect_records, sample_dir
from wickwork.llm import queries, queries_sql, robust
from wickwork.llm.quality import evaluate_quality


def reference_robust_estimate(
    points: np.ndarray, support_fraction: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the reweighted minimum covariance determinant (MCD) estimate, using random starts and exact C-steps."""
    dimension = points.shape[1]
    rng = np.random.default_rng(1)

    def estimate(subset: np.ndarray, fraction: float) -> tuple[np.ndarray, np.ndarray]:
        consistency_factor = fraction / robust.chi_squared_cdf(
            robust.chi_squared_quantile(fraction, dimension), dimension + 2
        )
        return subset.mean(axis=0), consistency_factor * np.cov(
            subset.T, bias=True
        ) + np.eye(dimension)

    def squared_mahalanobis(centre: np.ndarray, covariance: np.ndarray) -> np.ndarray:
        return np.einsum(
            "ni,ij,nj->n", points - centre, np.linalg.inv(covariance), points - centre
        )

    fits = []
    for _ in range(30):
        fit = estimate(rng.choice(points, dimension + 1), support_fraction)
        for _ in range(20):
            fit = estimate(
                points[
                    np.argsort(squared_mahalanobis(*fit))[
                        : int(support_fraction * len(points))
                    ]
                ],
                support_fraction,
            )
        fits.append(fit)
    best_fit = min(fits, key=lambda fit: np.linalg.det(fit[1]))
    return estimate(
        points[
            squared_mahalanobis(*best_fit)
            <= robust.chi_squared_quantile(0.975, dimension)
        ],
        0.975,
    )


def test_chi_squared_functions_match_known_values():
    assert robust.chi_squared_quantile(0.95, 1) == pytest.approx(3.8415, abs=1e-4)
    assert robust.chi_squared_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)
    assert robust.chi_squared_cdf(3, 2) == pytest.approx(1 - math.exp(-1.5))


def test_robust_estimates_match_reference_with_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal(
        [10, -5, 0], [[100, 90, 0], [90, 100, 0], [0, 0, 0]], 800
    )
    groups = {
        "masked": np.vstack([inliers, rng.normal([25, -25, 0], 1, (200, 3))]),
        "equal": np.ones((60, 3)),
    }
    rows = [
        {"group": name, "x": x}
        for name, points in groups.items()
        for x in points.tolist()
    ]
    estimates = collect_records(
        robust.fit_robust_estimates(
            create_df(spark, "group string, x array<double>", rows), 3
        )
    )
    assert {row["group"]: row["size"] for row in estimates} == {
        "masked": 1000,
        "equal": 60,
    }
    for row in estimates:
        centre, covariance = reference_robust_estimate(groups[row["group"]], 0.75)
        assert row["estimate"]["centre"] == pytest.approx(centre, abs=0.2)
        assert np.linalg.inv(
            np.reshape(row["estimate"]["precision"], (3, 3))
        ) == pytest.approx(covariance, rel=0.03)


def test_edge_case_statistics_match_sql_and_small_groups_skip_outlier_detection(
    spark, tmp_path
):
    repetitive_texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b c a b\nc a",
        "A b c a b c",
        f"{generate_text(1, 30)} " * 2,
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=make_document_rows(
            [
                *EDGE_CASE_TEXTS,
                *repetitive_texts,
                generate_text(0, 100_000),
                generate_text(2, 50),
            ]
        ),
    )
    quality_df = queries.quality_verdicts(spark, data_dir)
    assert_matches_sql(quality_df, queries_sql.TEXT_STATISTICS, data_dir)
    assert all(
        row["kept"] != row["base_failed"] and row["distance"] is None
        for row in collect_records(quality_df)
    )


def test_outliers_are_detected_per_language_and_source(spark):
    def make_tabular_text(seed: int) -> str:
        return generate_text(seed, 100).replace(" ", "| ")

    rows = [
        {"doc_id": seed, "text": generate_text(seed, 80 + seed)} for seed in range(200)
    ]
    rows += [
        {"doc_id": seed, "text": make_tabular_text(seed), "source": "tables"}
        for seed in range(200, 255)
    ]
    rows += [{"doc_id": 300, "text": make_tabular_text(0)}] * 2 + [
        {"doc_id": 301, "text": make_tabular_text(1), "source": "rare"}
    ]
    rows += [{"doc_id": None, "text": generate_text(0, 90), "lang": "rare"}]
    quality_df = evaluate_quality(
        table(spark, "documents", rows).withColumns(
            {"words": F.lit(1), "kept": F.lit("x")}
        )
    )
    results = collect_records(quality_df)
    assert len(results) == len(rows) and all(
        row["distance"] is not None for row in results
    )
    assert sorted(row["doc_id"] for row in results if not row["kept"]) == [
        300,
        300,
        301,
    ]


def test_low_variance_group_rejects_moderate_outliers_but_keeps_minor_defects(spark):
    # Synthetic defects: 40% and 20% repeated words, 30 times the typical length, and two negligible ones.
    words = generate_text(300, 200).split()
    repetitive_texts = [" ".join(words[:-count] + words[:count]) for count in (40, 20)]
    minor_defect_texts = [
        f"one two three {generate_text(301, 194)} one two three",
        f"{generate_text(302, 200)} &",
    ]
    texts = [
        *(generate_text(seed, 150 + seed) for seed in range(100)),
        *repetitive_texts,
        generate_text(303, 6000),
        *minor_defect_texts,
    ]
    results = collect_records(
        evaluate_quality(table(spark, "documents", make_document_rows(texts)))
    )
    assert not any(row["base_failed"] for row in results)
    assert sorted(row["doc_id"] for row in results if not row["kept"]) == [
        100,
        101,
        102,
    ]


def test_quality_query_matches_sql_and_labels(spark):
    data_dir = sample_dir("sf0.01")
    quality_df = queries.quality_verdicts(spark, data_dir)
    assert_matches_sql(quality_df, queries_sql.TEXT_STATISTICS, data_dir)
    quality_labels = {
        row["doc_id"]: row["quality"]
        for row in run_sql("SELECT * FROM labels", data_dir)
    }
    labeled_rows = [
        row
        for row in collect_records(quality_df)
        if row["doc_id"] in quality_labels and not row["base_failed"]
    ]
    assert (
        np.mean([row["kept"] for row in labeled_rows if quality_labels[row["doc_id"]]])
        > 0.98
    )
    assert (
        np.mean(
            [row["kept"] for row in labeled_rows if not quality_labels[row["doc_id"]]]
        )
        < 0.1
    )

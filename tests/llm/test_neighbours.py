"""Test collision-counting LSH search against exact nearest neighbours."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import run_sql, table
from tests.support import collect_records, sample_dir
from wickwork.llm import queries, queries_sql
from wickwork.llm.neighbours import LshConfig, build_index, search


def embeddings(spark, vectors):
    return table(
        spark,
        "embeddings",
        [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in vectors],
    )


def test_query_reaches_90_percent_recall_with_exact_scores(spark):
    data_dir = sample_dir("sf0.1")
    exact_scores = {
        (row["query_id"], row["vec_id"]): row["score"]
        for row in run_sql(queries_sql.EXACT_NEIGHBOURS, data_dir)
    }
    actual = sorted(
        collect_records(queries.nearest_neighbours(spark, data_dir)),
        key=lambda row: (row["query_id"], row["score"]),
    )
    hits = [row for row in actual if (row["query_id"], row["vec_id"]) in exact_scores]
    assert [row["rank"] for row in actual] == [*range(1, 11)] * (
        len(exact_scores) // 10
    )
    assert len(hits) >= 0.9 * len(exact_scores)
    assert all(
        row["score"]
        == pytest.approx(exact_scores[row["query_id"], row["vec_id"]], rel=1e-12)
        for row in hits
    )


def test_recall_holds_across_shards_blocks_and_vector_magnitudes(spark):
    rng = np.random.default_rng(0)
    points = (
        rng.standard_normal((1500, 24)) * 10.0 ** (10 * rng.integers(-2, 3, (1500, 1)))
    ).astype(np.float32)
    vectors_df = embeddings(spark, enumerate(points.tolist()))
    actual = collect_records(
        search(
            build_index(vectors_df, LshConfig(shard_rows=400)),
            vectors_df.filter("vec_id % 25 = 0"),
            5,
            16,
        )
    )
    distances_by_query = {
        query_id: np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        for query_id in range(0, 1500, 25)
    }
    true_neighbours = {
        query_id: np.argsort(distances)[1:6]
        for query_id, distances in distances_by_query.items()
    }
    assert len(actual) == 300
    assert (
        sum(row["vec_id"] in true_neighbours[row["query_id"]] for row in actual)
        >= 0.9 * 300
    )


def test_block_size_does_not_affect_results_when_duplicate_ids_span_blocks(spark):
    points = np.random.default_rng(1).standard_normal((400, 8)).tolist()
    vectors_df = embeddings(spark, ((i % 300, point) for i, point in enumerate(points)))
    index = build_index(vectors_df, LshConfig(shard_rows=50))
    query_df = vectors_df.filter("vec_id % 10 = 0")
    single_block, multi_block = (
        collect_records(
            search(index, query_df, 4, block_size).orderBy("query_id", "rank")
        )
        for block_size in (1000, 12)
    )
    assert (
        single_block == multi_block
        and len({(row["query_id"], row["vec_id"]) for row in single_block})
        == len(single_block)
        == 120
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [(vec_id, [1.0, 0.0]) for vec_id in range(30)] + list(
        enumerate(invalid_vectors, 30)
    )
    rows += [
        (None, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (40, [3.0]),
        (41, [-1.0]),
        (41, [2.0]),
        (50, [1.0, 2.0, 3.0]),
    ]
    vectors_df = embeddings(spark, rows).withColumns(
        {"id": F.lit(0), "shard": F.lit("x")}
    )
    query_df = vectors_df.filter(
        "vec_id IS NULL OR vec_id IN (1, 40, 50) OR vec_id BETWEEN 30 AND 39"
    )
    index = build_index(vectors_df, LshConfig(shard_rows=16))
    actual = sorted(
        tuple(row.values()) for row in collect_records(search(index, query_df, 3))
    )
    assert actual == [(1, 1, 0, 0.0), (1, 2, 2, 0.0), (1, 3, 3, 0.0), (40, 1, 41, 1.0)]

from __future__ import annotations

import re
from collections import Counter
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    create_df,
    get_physical_plan,
    collect_records,
)
from wickwork.jobs.logs import (
    REJECTED_SEARCHES,
    validate_searches,
    embed_missing,
    with_stored_embeddings,
)
from wickwork.plans.logs_sql import LOG_TEXT_SEARCH, LOG_VECTOR_SEARCH
from wickwork.search import index
from wickwork.search.embedding import encode, fit_encoder
from wickwork.search.index import CELLS, build_index, search_index
from wickwork.search.ranking import get_first_logs, add_log_content
from wickwork.search.text import search_text
from wickwork.search.vectors import assign_cells_by_dimension, search_vectors
from wickwork.session import temporarily
from wickwork.sources.tables import read_table


def tables(spark, data_dir: str):
    searches = read_table(spark, data_dir, "log_requests").filter("kind = 'search'")
    return searches, read_table(spark, data_dir, "log_entries")


def recall(approx_hits: list[dict], exact_hits: list[dict]) -> float:
    """Return the fraction of hits scoring at least as high as their request's last exact hit; hit counts must match."""
    assert Counter(row["request_id"] for row in approx_hits) == Counter(
        row["request_id"] for row in exact_hits
    )
    assert len({(row["request_id"], row["log_id"]) for row in approx_hits}) == len(
        approx_hits
    )
    cutoff_scores = {
        row["request_id"]: row["score"]
        for row in sorted(exact_hits, key=lambda row: row["rank"])
    }
    return np.mean(
        [row["score"] >= cutoff_scores[row["request_id"]] - 1e-6 for row in approx_hits]
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("broadcast_queries", [1000, 4])
def test_exact_search_matches_sql_with_small_batches_and_tiling(
    spark, data_dirs, data, broadcast_queries
):
    searches, logs = tables(spark, data_dirs[data])
    with temporarily(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        hits = search_vectors(searches, logs, broadcast_queries)
        assert_matches_sql(
            add_log_content(hits, logs), LOG_VECTOR_SEARCH, data_dirs[data]
        )


def test_exact_search_handles_empty_tiles(spark, data_dirs):
    searches, logs = tables(spark, data_dirs["awkward"])
    assert_matches_sql(
        add_log_content(search_vectors(searches, logs, 1), logs),
        LOG_VECTOR_SEARCH,
        data_dirs["awkward"],
    )


def test_get_first_logs_when_every_search_has_a_limit(spark):
    logs = create_df(
        spark,
        "log_entries",
        [{"log_seq": n, "log_id": str(n)} for n in (10, 9, 100, 2)],
    )
    searches = create_df(
        spark,
        "log_requests",
        [{"request_id": top_k, "top_k": top_k} for top_k in (0, 1, 3)],
    )
    hits = (
        get_first_logs(searches, logs).select("request_id", "rank", "log_id").collect()
    )
    assert sorted(map(tuple, hits)) == [
        (1, 1, "2"),
        (3, 1, "2"),
        (3, 2, "9"),
        (3, 3, "10"),
    ]


def test_rejected_searches_are_recorded(spark, store):
    search_params = [(-1, [1.0]), (5, [0.0]), (5, None), (0, [1.0]), (None, [1.0])]
    rows = [
        {"request_id": n, "kind": "search", "top_k": k, "embedding": vector}
        for n, (k, vector) in enumerate(search_params)
    ]
    assert (
        validate_searches(
            create_df(spark, "log_requests", rows), store, needs_embedding=True
        ).count()
        == 2
    )
    reasons = dict(store.read(REJECTED_SEARCHES).collect())
    assert reasons == {
        0: "negative_top_k",
        1: "unusable_embedding",
        2: "unusable_embedding",
    }


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_index_search_has_high_recall(spark, result, data_dirs, data):
    top_k_request_ids = {
        row["request_id"]
        for row in collect_records(
            tables(spark, data_dirs[data])[0].filter("top_k > 0")
        )
    }
    exact_hits = [
        row
        for row in result("log_vector_search", data).to_pylist()
        if row["request_id"] in top_k_request_ids
    ]
    assert (
        recall(result("log_vector_search_approx", data).to_pylist(), exact_hits) >= 0.95
    )


@pytest.mark.parametrize(("noise", "probes"), [(0.1, 6), (100, 36)])
def test_clustered_embeddings_reach_target_recall_with_fewer_probes(
    spark, store, noise, probes
):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(30, 24))
    vectors = (
        centroids[rng.integers(30, size=3050)] + rng.normal(0, noise, (3050, 24))
    ).tolist()
    logs = create_df(
        spark,
        "log_entries",
        [
            {"log_id": str(n), "embedding": vector}
            for n, vector in enumerate(vectors[50:])
        ],
    )
    searches = create_df(
        spark,
        "log_requests",
        [{"request_id": n, "top_k": 10, "embedding": vectors[n]} for n in range(50)],
    )
    build_index(logs, store)
    cell_sizes = [row["size"] for row in collect_records(store.read(CELLS))]
    assert sum(cell_sizes) == 3000 and 50 <= len(cell_sizes) <= 54
    assert (
        recall(
            collect_records(search_index(searches, store, probes)),
            collect_records(search_vectors(searches, logs)),
        )
        >= 0.93
    )


@pytest.mark.parametrize(("noise", "most_share"), [(0.1, 0.2), (100, 1)])
def test_default_index_search_is_exact_and_prunes_cells_without_hits(
    spark, store, noise, most_share
):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(30, 64))
    vectors = (
        centroids[rng.integers(30, size=3050)] + rng.normal(0, noise, (3050, 64))
    ).tolist()
    logs = create_df(
        spark,
        "log_entries",
        [
            {"log_id": str(n), "embedding": vector}
            for n, vector in enumerate(vectors[50:])
        ],
    )
    searches = create_df(
        spark,
        "log_requests",
        [{"request_id": n, "top_k": 10, "embedding": vectors[n]} for n in range(50)],
    )
    build_index(logs, store)
    with mock.patch.object(index, "contenders", wraps=index.contenders) as scan_spy:
        index_hits = search_index(searches, store)
    exact_hits = search_vectors(searches, logs)
    assert sorted(index_hits.drop("score").collect()) == sorted(
        exact_hits.drop("score").collect()
    )
    num_probes = sum(call.args[0].count() for call in scan_spy.call_args_list[1:])
    assert num_probes <= most_share * 50 * store.read(CELLS).count()


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_only_rare_tokens_are_shuffled_by_token(spark, data_dirs, data):
    searches, logs = tables(spark, data_dirs[data])
    with temporarily(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(
            search_text(searches, logs, common_tokens=3),
            LOG_TEXT_SEARCH,
            data_dirs[data],
        )
        plan_text = get_physical_plan(
            search_text(searches.filter("top_k <= 10"), logs, common_tokens=3)
        )
    token_exchanges = re.findall(
        r"Exchange hashpartitioning\(token#.*\n.*\n.*", plan_text
    )
    rare_or_vocabulary = r"Filter isnull\(idf|FileScan parquet \[token#\d+,idf"
    assert token_exchanges and all(
        re.search(rare_or_vocabulary, exchange) for exchange in token_exchanges
    )


def test_text_search_partition_count_scales_with_matches(spark, monkeypatch):
    logs = spark.range(400).selectExpr(
        "string(id) AS log_id", "IF(id < 200, 'rise ', 'fall ') || id % 7 AS content"
    )
    searches = spark.range(10).selectExpr(
        "id AS request_id", "3 AS top_k", "'rise' AS query_text"
    )
    expected = sorted(search_text(searches, logs).collect())
    monkeypatch.setattr("wickwork.search.text.MATCHES_PER_TASK", 20)
    hits = search_text(searches, logs)
    assert re.search(r"hashpartitioning\(log_id#\d+, 100\)", get_physical_plan(hits))
    assert sorted(hits.collect()) == expected and len(expected) == 30


def test_computed_embeddings_approximate_held_out_embeddings(spark, store, data_dirs):
    searches, logs = tables(spark, data_dirs["sample"])
    is_held_out = F.col("log_seq") % 5 == 0
    masked_logs = logs.withColumn("embedding", F.when(~is_held_out, F.col("embedding")))
    embed_missing(masked_logs, searches, store)
    embedded_logs = with_stored_embeddings(masked_logs, store, "log")
    embedded_searches = with_stored_embeddings(searches, store, "query")
    assert [
        assign_cells_by_dimension(df).filter("cell = 64").count()
        for df in (embedded_logs, embedded_searches)
    ] == [logs.count(), searches.count()]

    ground_truth = (
        assign_cells_by_dimension(logs)
        .filter(is_held_out)
        .filter("cell = 64 AND content != ''")
        .selectExpr("log_id", "embedding AS true")
    )
    similarities = [
        np.dot(row["embedding"], row["true"]) / np.linalg.norm(row["true"])
        for row in collect_records(embedded_logs.join(ground_truth, "log_id"))
    ]
    assert len(similarities) > 50 and np.mean(similarities) > 0.9


def test_shared_tokens_increase_similarity_without_training_embeddings(spark):
    texts = ["feed is down", "Feed DOWN", "order was filled"]
    logs = create_df(
        spark,
        "log_entries",
        [{"log_seq": n, "content": text} for n, text in enumerate(texts)],
    )
    encoded = encode(
        logs.select("log_seq", "content"), "content", fit_encoder(logs)
    ).orderBy("log_seq")
    anchor, similar, unrelated = (
        np.array(row["embedding"]) for row in collect_records(encoded)
    )
    assert anchor @ similar > anchor @ unrelated + 0.2

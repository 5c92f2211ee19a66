"""Tests for the skew-handling operators that split a large group across tasks, and the metrics built on them."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    create_df,
    pairwise_auc,
    get_physical_plan,
    collect_records,
    run_sql,
)
from wickwork.operators.metrics import CONFUSION_COLUMNS, estimate_auc, evaluate
from wickwork.operators.ordering import (
    compute_range_bounds,
    with_range_id,
    with_running_totals,
)
from wickwork.operators.skew import (
    materialize_lookup,
    collect_if_small,
    join_salted,
    salt_groups,
    with_group_aggregates,
)
from wickwork.plans.evaluation_sql import POOLED_ROC_AUC
from wickwork.session import temporarily

SCORE_SCHEMA = "model string, label int, score double"


def make_clustered_scores(count: int) -> list[dict]:
    """Return scores for three models: one varying by about 1e-10, one with three distinct values, one single-class."""
    rng = random.Random(3)
    labels = [rng.randrange(2) for _ in range(count)]
    return [
        *(
            {
                "model": "narrow",
                "label": label,
                "score": 0.5 + rng.gauss(label, 1) * 1e-10,
            }
            for label in labels
        ),
        *(
            {"model": "tied", "label": label, "score": (label + rng.randrange(2)) / 2}
            for label in labels[:300]
        ),
        {"model": "lone", "label": 1, "score": 0.9},
    ]


@pytest.mark.parametrize("range_rows", [10_000, 20])
def test_running_totals_match_sequential_cumulative_sum(spark, range_rows):
    sizes = {"hot": 700, 'é"\\': 40, "": 1}
    rows = [
        {"key": key, "step": step, "amount": step % 7}
        for key, size in sizes.items()
        for step in range(size)
    ]
    expected = []
    for key in sizes:
        group = [row for row in rows if row["key"] == key]
        totals = list(accumulate(row["amount"] for row in group))
        expected += [
            row | {"sum": total, "sum_total": totals[-1]}
            for row, total in zip(group, totals)
        ]
    df = create_df(spark, "key string, step int, amount int", rows[::-1])
    assert_same_rows(
        collect_records(
            with_running_totals(
                df, ["key"], ["step"], {"sum": F.col("amount")}, range_rows
            )
        ),
        expected,
    )


def test_range_partitioning_is_balanced_and_ordered_for_clustered_values(spark):
    scores_df = create_df(spark, SCORE_SCHEMA, make_clustered_scores(4000))
    order_cols = ("model", "score")
    rows = collect_records(
        with_range_id(
            scores_df, order_cols, compute_range_bounds(scores_df, order_cols, 200)
        ).orderBy(*order_cols)
    )
    range_ids = [row["_range"] for row in rows]
    assert range_ids == sorted(range_ids)
    assert max(Counter(range_ids).values()) < 700


def test_salt_groups_splits_only_hot_keys(spark):
    df = spark.range(3000).selectExpr("id", "IF(id < 1000, -1, id % 40) AS key")
    salted_df, salts_df = salt_groups(df, ["key"], ["id"], slice_rows=100)
    sizes = Counter((row["key"], row["_slice"]) for row in collect_records(salted_df))
    assert (
        sum(sizes.values()) == 3000 and max(sizes.values()) < 150 and len(sizes) == 50
    )
    assert set(sizes) == {
        (row["key"], row["_slice"]) for row in collect_records(salts_df)
    }


def test_salted_join_and_group_aggregates_distribute_hot_key_across_partitions(spark):
    df = spark.range(3000).selectExpr("id", "IF(id < 2000, -1, id % 40) AS key")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    min_ids_df = df.groupBy("key").agg(F.min("id").alias("least"))
    with temporarily(spark, shuffle_join_conf):
        for joined_df in (
            join_salted(df, min_ids_df, ["key"], ["id"]),
            with_group_aggregates(df, ["key"], ["id"], least=(F.min, "id")),
        ):
            actual = collect_records(
                joined_df.withColumn("task", F.spark_partition_id())
            )
            assert sorted((row["id"], row["least"]) for row in actual) == [
                (row_id, 0 if row_id < 2000 else 2000 + row_id % 40)
                for row_id in range(3000)
            ]
            assert max(Counter(row["task"] for row in actual).values()) < 1200


def test_lookup_is_broadcast_only_within_size_limits(spark):
    df = spark.range(11)
    assert collect_if_small(df, 11).num_rows == 11
    with temporarily(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert [
            "Broadcast"
            in get_physical_plan(df.join(materialize_lookup(df, max_rows), "id"))
            for max_rows in (10, 11)
        ] == [False, True]
    assert (
        collect_if_small(
            spark.range(40).selectExpr("repeat(string(id % 10), 1000000) AS text")
        )
        is None
    )


def test_score_equal_to_threshold_is_classified_negative(spark):
    rows = [
        {"model": "m", "label": label, "score": score}
        for label, score in zip((0, 0, 1, 1), (0.1, 0.5, 0.5, 0.8))
    ]
    actual = (
        evaluate(create_df(spark, SCORE_SCHEMA, rows), ["model"])
        .select("accuracy", "auc", *CONFUSION_COLUMNS)
        .first()
    )
    assert tuple(actual) == (0.75, 0.875, 1, 2, 0, 1)


@pytest.mark.parametrize("range_rows", [10_000, 30])
def test_exact_auc_matches_pairwise_reference(spark, range_rows):
    rows = make_clustered_scores(900)
    actual = dict(
        evaluate(create_df(spark, SCORE_SCHEMA, rows), ["model"], range_rows=range_rows)
        .select("model", "auc")
        .collect()
    )
    expected = {
        name: pairwise_auc([row for row in rows if row["model"] == name])
        for name in ("narrow", "tied")
    }
    assert actual == pytest.approx(expected | {"lone": None}, abs=1e-12)


def test_estimated_auc_is_within_error_bound(spark):
    scores_df = create_df(spark, SCORE_SCHEMA, make_clustered_scores(120_000))
    exact, estimated = (
        dict(metric_fn(scores_df, ["model"]).select("model", "auc").collect())
        for metric_fn in (evaluate, estimate_auc)
    )
    assert estimated == pytest.approx(exact, abs=0.002)


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_pooled_auc_estimate_matches_reference_sql(result, data_dirs, data):
    def get_auc_by_group(table) -> dict:
        return {tuple(row.values())[:-1]: row["auc"] for row in table.to_pylist()}

    expected = get_auc_by_group(run_sql(POOLED_ROC_AUC, data_dirs[data]))
    assert get_auc_by_group(result("roc_auc_approx", data)) == pytest.approx(
        expected, abs=0.002
    )

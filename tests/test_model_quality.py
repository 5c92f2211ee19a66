"""Quality checks for the model queries on the sample tables, which contain a learnable signal."""

from __future__ import annotations

from collections import Counter, defaultdict
from statistics import fmean

import pytest

from tests.support import assert_same_rows, pairwise_auc, run_sql
from wickwork.operators.metrics import CONFUSION_COLUMNS
from wickwork.plans.market_sql import SERIES


def get_product_key(row: dict) -> tuple[str, str]:
    return row["provider"], row["product_id"]


def group_by_product(table) -> dict[tuple[str, str], list[dict]]:
    groups = defaultdict(list)
    for row in table.to_pylist():
        groups[get_product_key(row)].append(row)
    return groups


def get_dataset_profiles(result, data: str) -> dict[tuple[str, str], Counter]:
    return defaultdict(
        Counter,
        {
            get_product_key(row): Counter(row)
            for row in result("dataset_profile", data).to_pylist()
        },
    )


def has_both_classes(profile: Counter, split: str) -> bool:
    return 0 < profile[f"{split}_positives"] < profile[f"{split}_samples"]


def assert_confusion_matrix_matches_validation(
    row: dict, accuracy: float, profile: Counter
) -> None:
    assert sum(row[name] for name in CONFUSION_COLUMNS) == profile["validation_samples"]
    assert (
        row["true_positive"] + row["false_negative"] == profile["validation_positives"]
    )
    assert accuracy == pytest.approx(
        (row["true_positive"] + row["true_negative"]) / profile["validation_samples"]
    )


@pytest.mark.parametrize(
    ("query", "least"),
    [
        ("train_random_forest", 0.85),
        ("score_saved_models", 0.8),
        ("stream_score_orders", 0.8),
        ("collect_train_score", 0.75),
        ("rolling_retrain", 0.75),
        ("forecast_next_trend", 0.52),
    ],
)
def test_held_out_auc_meets_minimum(result, query, least):
    rows = [
        row
        for row in result(query).to_pylist()
        if row["score"] is not None and row.get("split") != "train"
    ]
    assert pairwise_auc(rows) >= least
    assert all(
        0 <= row["score"] <= 1 and row.get("predicted") in (None, row["score"] > 0.5)
        for row in rows
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_training_reports_match_dataset_profiles(result, data):
    profiles = get_dataset_profiles(result, data)
    for row in result("train_product_forests", data).to_pylist():
        profile = profiles[get_product_key(row)]
        split_sizes = (profile["training_samples"], profile["validation_samples"])
        assert (
            row["training_samples"],
            row["validation_samples"],
            row["feature_count"],
        ) == (*split_sizes, 8)
        assert row["status"] == (
            "no_data"
            if 0 in split_sizes
            else "trained" if has_both_classes(profile, "training") else "one_class"
        )
        if row["status"] == "trained":
            assert_confusion_matrix_matches_validation(
                row, row["val_accuracy"], profile
            )
            assert split_sizes[0] < 200 or row["val_auc"] >= 0.75
        else:
            assert set(list(row.values())[6:]) == {None}


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_task_reports_match_dataset_profiles(result, data):
    profiles = get_dataset_profiles(result, data)
    action_counts = Counter(result("dispatch_tasks", data)["action"].to_pylist())
    training_reports, prediction_reports = (
        result(name, data).to_pylist()
        for name in ("run_training_tasks", "prediction_report")
    )
    assert (len(training_reports), len(prediction_reports)) == (
        action_counts["train"],
        action_counts["predict"],
    )
    for row in training_reports:
        profile = profiles[get_product_key(row)]
        assert (row["status"] == "completed") == (
            has_both_classes(profile, "training")
            and has_both_classes(profile, "validation")
        )
        assert row["training_samples"] == profile["training_samples"]
        assert row["training_samples"] < 200 or (
            row["accuracy"] >= 0.7 and 1 <= row["best_iteration"] <= 100
        )
    for row in prediction_reports:
        profile = profiles[get_product_key(row)]
        assert row["sample_count"] == profile["validation_samples"]
        assert (row["status"] == "no_model") != has_both_classes(profile, "training")
        if row["status"] == "completed":
            assert_confusion_matrix_matches_validation(row, row["accuracy"], profile)
        else:
            assert set(list(row.values())[6:]) == {None}


def test_each_saved_model_type_scores_all_samples(result):
    rows_by_model = {name: [] for name in ("logistic", "boosted", "margin")}
    for row in result("score_any_model").to_pylist():
        rows_by_model[row["model_name"]].append(row)
    sample_keys = sorted(
        (row["line_id"], row["position"])
        for row in result("score_saved_models").to_pylist()
    )
    assert all(
        sorted((row["line_id"], row["position"]) for row in rows) == sample_keys
        for rows in rows_by_model.values()
    )
    logistic, boosted, margin = (
        [row for row in rows if row["score_type"]] for rows in rows_by_model.values()
    )
    assert {row["score_type"] for row in logistic + boosted} == {"probability"} and len(
        boosted
    ) == len(sample_keys)
    assert {(row["score_type"], row["score"]) for row in margin} == {
        ("class", 0),
        ("class", 1),
    }
    assert (
        pairwise_auc(boosted) >= 0.8
        and fmean(row["score"] == row["label"] for row in margin) >= 0.7
    )


def test_feature_importances_sum_to_one_and_rank_order_value_above_price(result):
    profiles = get_dataset_profiles(result, "sample")
    for product, rows in group_by_product(result("feature_importance")).items():
        importances = {row["feature"]: row["importance"] for row in rows}
        assert len(importances) == 8 and sum(importances.values()) == pytest.approx(1)
        if profiles[product]["training_samples"] >= 200:
            assert (
                importances["filled_value"] + importances["total_value_after_fees"]
                > importances["average_filled_price"]
            )


def test_model_save_load_round_trip_preserves_scores(result):
    rows = result("model_round_trip").to_pylist()
    assert all(row["score_before"] == row["score_after"] for row in rows)
    unversioned_scores, v2_scores = (
        {
            row["line_id"]: row["score_after"]
            for row in rows
            if row["model_version"] == v
        }
        for v in ("none", "2")
    )
    assert (
        unversioned_scores.keys() == v2_scores.keys()
        and unversioned_scores != v2_scores
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_boosting_stops_early_after_ten_iterations_without_improvement(result, data):
    curve = result("train_boosted_trees", data).sort_by("iteration").to_pylist()
    best = max(curve, key=lambda row: row["val_auc"])
    assert [row["iteration"] for row in curve] == list(
        range(1, min(best["iteration"] + 10, 100) + 1)
    )
    assert [row for row in curve if row["is_best"]] == [best]
    assert data != "sample" or (
        best["val_auc"] >= 0.85 and curve[-1]["train_loss"] < curve[0]["train_loss"]
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_tuning_selects_highest_auc_and_breaks_ties_by_lowest_depth(result, data):
    trials = result("tune_forest", data).sort_by("max_depth").to_pylist()
    assert [row["max_depth"] for row in trials] == [3, 5, 6, 8]
    assert [row for row in trials if row["selected"]] == [
        max(trials, key=lambda row: row["val_auc"])
    ]


def test_candle_models_train_on_first_two_thirds(result):
    for rows in group_by_product(result("train_candle_trend_models")).values():
        train_rows = [row for row in rows if row["split"] == "train"]
        assert len(train_rows) == 67 * len(rows) // 100
        if len({row["label"] for row in train_rows}) == 2:
            negative_mean, positive_mean = (
                fmean(row["score"] for row in train_rows if row["label"] == label)
                for label in (0, 1)
            )
            assert positive_mean > negative_mean


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_forecast_labels_are_derived_from_next_candle(result, data_dirs, data):
    labels_sql = f"""
    SELECT provider, product_id, start,
           lead(coalesce(close > open, false)::INT) OVER (PARTITION BY provider, product_id ORDER BY start) AS label
    FROM ({SERIES}) QUALIFY label IS NOT NULL AND start > (SELECT max(start) FROM candles) - INTERVAL 40 DAYS
    """
    actual = result("forecast_next_trend", data).drop_columns("score")
    assert_same_rows(
        actual.to_pylist(), run_sql(labels_sql, data_dirs[data]).to_pylist()
    )

"""Tests for computing feature importances across many products."""

from __future__ import annotations

from tests.many_products import (
    run_and_count_jobs,
    make_product_lines,
    make_product_samples,
)
from tests.support import collect_records
from wickwork.plans.models import feature_importance


def test_does_not_run_a_job_per_product_to_collect_splits(spark, tmp_path):
    make_product_lines(make_product_samples(spark, 40, 60)).write.parquet(
        f"{tmp_path}/dataset_lines.parquet"
    )
    rows, num_jobs = run_and_count_jobs(
        spark, lambda: collect_records(feature_importance(spark, str(tmp_path)))
    )
    assert num_jobs < 40 and len(rows) == 40 * 8
    assert all(row["importance"] == (row["feature_index"] == 1) for row in rows)


def test_splits_of_large_products_stay_on_executors(spark, tmp_path):
    make_product_lines(make_product_samples(spark, 4, 16_000)).write.parquet(
        f"{tmp_path}/dataset_lines.parquet"
    )
    rows, num_jobs = run_and_count_jobs(
        spark, lambda: collect_records(feature_importance(spark, str(tmp_path)))
    )
    assert num_jobs < 40 and len(rows) == 4 * 8
    assert all(row["importance"] == (row["feature_index"] == 1) for row in rows)

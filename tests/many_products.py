"""Helpers for generating samples for any number of products and counting Spark jobs and tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.sources.files import stage
from wickwork.sources.store import Store, Table


def make_product_samples(
    spark: SparkSession, num_products: int, samples_per_product: int
) -> DataFrame:
    """Generate samples whose label is a noisy function of the first feature, inverted for every second product."""
    signal_df = spark.range(0, num_products * samples_per_product, 1, 2).selectExpr(
        "id", f"id DIV {samples_per_product} AS product", "randn(1) AS signal"
    )
    return stage(
        signal_df.selectExpr(
            "id AS number",
            "'P' AS provider",
            "string(product) AS product_id",
            "IF(id % 3 = 0, 'validation', 'train') AS split",
            "int(IF(product % 2 = 0, signal, -signal) + 0.4 * randn(100) > 0) AS label",
            "array(50 * signal, randn(200), 0.1D) AS features",
        )
    )


def make_product_lines(
    samples_df: DataFrame,
    folder_expr: str = "split",
    line_expr: str = "label || ' 1:' || features[0]",
) -> DataFrame:
    """Convert ``make_product_samples`` output to ``dataset_lines``; ``folder_expr`` and ``line_expr`` are SQL expressions."""
    location_exprs = (
        f"{folder_expr} AS folder",
        "'a' AS file_name",
        "int(number + 1) AS line_no",
    )
    return samples_df.selectExpr(
        "number AS line_id",
        "provider",
        "product_id",
        *location_exprs,
        f"{line_expr} AS line",
        "timestamp_seconds(0) AS ingest_ts",
    )


def count_write_tasks(store: Store, table: Table) -> int:
    """Count the tasks that wrote a table, using the task number in each part file's name."""
    return len(
        {
            path.name.split("-")[1]
            for path in Path(store.path, table.name).rglob("part-*")
        }
    )


def run_and_count_jobs(spark: SparkSession, action: Callable) -> tuple:
    """Run the action and return its result and the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        return action(), len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def make_skewed_samples(spark: SparkSession, sizes: list[int]) -> DataFrame:
    """Generate one product per size, with distinct, tied, sparse and constant features. A third of the rows are duplicates."""
    ids_df = (
        spark.range(max(sizes))
        .withColumn("size", F.explode(F.lit(sizes)))
        .filter("id < size")
    )
    return stage(
        ids_df.selectExpr("size", "IF(id % 3 = 2, 2, id) AS n").selectExpr(
            "'P' AS provider",
            "string(size) AS product_id",
            "'train' AS split",
            "int(sin(n) + cos(n * n) > 0) AS label",
            "array(sin(n), n % 5, IF(n % 4 = 0, tan(n), 0), 0.1D, hash(n) % 200, 2 + cos(7 * n), 0D) AS features",
        )
    )

"""Train and apply one model per product.

Each model depends only on its own product's samples. MLlib fits several products concurrently, each in separate Spark
jobs; a ``JointLearner`` shares jobs across all products. The models are returned as rows of a single table, and saved
trees score all products in one job.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from typing import Protocol, runtime_checkable

import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wickwork.concurrency import Result, run_concurrently
from wickwork.functions.vectors import to_matrix
from wickwork.ml.pooled import fit_with_count
from wickwork.ml.trees import predict_ensemble
from wickwork.operators.skew import materialize_lookup, salt_groups
from wickwork.schemas import PRODUCT_KEY
from wickwork.session import tasks_for
from wickwork.sources.files import exists, staging, new_staging_path
from wickwork.sources.tables import create_literal_df

GROUPS_PER_CHUNK = 1_000
SCORING_SLICE_ROWS = 20_000

_COUNT_PREFIX = {"train": "training", "validation": "validation"}


class Learner(Protocol):
    """A learner that trains on the given ``splits``, one group at a time."""

    schema: str
    splits: tuple[str, ...]

    def fit_table(self, samples: DataFrame) -> DataFrame:
        """Fit a single group of any size and return its model as rows of ``schema``."""


@runtime_checkable
class JointLearner(Protocol):
    """A learner that trains on the given ``splits`` for all groups at once."""

    splits: tuple[str, ...]

    def fit_all(
        self, samples: DataFrame, groups: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Fit all ``groups`` (from ``count_samples``) and return model rows with keys and ``training_seconds``."""


def count_samples(
    samples: DataFrame, keys: Sequence[str] = PRODUCT_KEY, *extra_aggs: Column
) -> DataFrame:
    """Count the samples and positives in each group's train and validation splits, and compute any ``extra_aggs``."""
    counts = [
        F.expr(f"count_if(split = '{split}'{condition}) AS {prefix}_{metric}")
        for metric, condition in (("samples", ""), ("positives", " AND label = 1"))
        for split, prefix in _COUNT_PREFIX.items()
    ]
    return samples.groupBy(*keys).agg(*counts, *extra_aggs)


def has_both_labels(*splits: str) -> Column:
    """Return a predicate on ``count_samples`` output that is true if every given split contains both classes."""
    prefixes = (_COUNT_PREFIX[split] for split in splits)
    return F.expr(
        " AND ".join(
            f"{prefix}_positives BETWEEN 1 AND {prefix}_samples - 1"
            for prefix in prefixes
        )
    )


def _map_group_chunks(
    df: DataFrame,
    groups: DataFrame,
    func: Callable[[Row, DataFrame], Result],
    keys: Sequence[str],
) -> Iterator[list[Result]]:
    """Apply ``func`` to each non-empty group in ``groups``, yielding the results one chunk of groups at a time.

    The data is first staged in a single pass, partitioned by group, so that each call reads only its own partition.
    Calls run concurrently.
    """
    spark = df.sparkSession
    staging_path = new_staging_path(df.sparkSession)
    group_lookup = materialize_lookup(
        groups.withColumn("_group", F.sha2(F.to_json(F.struct(*keys)), 256))
    )
    keyed_df = df.join(group_lookup.select(*keys, "_group"), list(keys)).drop(*keys)
    keyed_df.hint("rebalance", "_group").write.partitionBy("_group").parquet(
        staging_path
    )
    data_schema = keyed_df.drop("_group").schema

    def process_group(group: Row) -> list[Result]:
        partition_path = f"{staging_path}/_group={group['_group']}"
        return (
            [func(group, spark.read.schema(data_schema).parquet(partition_path))]
            if exists(spark, partition_path)
            else []
        )

    # A small group runs one task at a time with idle gaps in between, so it takes two groups to saturate a core.
    pending_groups = group_lookup.toLocalIterator()
    concurrency = min(64, max(8, 2 * spark.sparkContext.defaultParallelism))
    while chunk := list(islice(pending_groups, GROUPS_PER_CHUNK)):
        yield [
            result
            for results in run_concurrently(spark, process_group, chunk, concurrency)
            for result in results
        ]


def for_each_group(
    df: DataFrame,
    groups: DataFrame,
    func: Callable[[Row, DataFrame], DataFrame],
    schema: str,
    keys: Sequence[str] = PRODUCT_KEY,
) -> DataFrame:
    """Run a distributed ``func`` on each non-empty group in ``groups`` and return the results with their keys.

    The results must match ``schema`` and are never collected to the driver.
    """
    spark = df.sparkSession
    staging_path = new_staging_path(df.sparkSession)

    def process_group(group: Row, group_df: DataFrame) -> None:
        with staging(spark):
            key_values = {
                key: F.lit(group[key]).cast(groups.schema[key].dataType) for key in keys
            }
            func(group, group_df).withColumns(key_values).write.parquet(
                f"{staging_path}/{group['_group']}"
            )

    num_processed = sum(map(len, _map_group_chunks(df, groups, process_group, keys)))
    output_schema = f"{groups.select(*keys).schema.toNullable().toDDL()}, {schema}"
    if not num_processed:
        return create_literal_df(spark, [], output_schema)
    return spark.read.schema(output_schema).parquet(
        staging_path, recursiveFileLookup=True
    )


def fit_estimators(
    samples: DataFrame,
    groups: DataFrame,
    estimator: Estimator,
    model_to_row: Callable[[Row, Model], dict],
    schema: str,
    keys: Sequence[str] = PRODUCT_KEY,
) -> DataFrame:
    """Fit an MLlib estimator on the ``train`` split of each group in ``groups`` (from ``count_samples``).

    ``model_to_row`` converts a group and its model to one small row of ``schema``. These rows are returned with their
    keys and ``training_seconds``. Writes are batched by chunk, so a group triggers no Spark jobs beyond MLlib's own.
    """
    spark = samples.sparkSession
    staging_path = new_staging_path(samples.sparkSession)
    output_schema = f"{groups.select(*keys).schema.toNullable().toDDL()}, {schema}, training_seconds double"

    def fit_group(group: Row, group_df: DataFrame) -> dict:
        start_time = time.monotonic()
        model_row = model_to_row(
            group, fit_with_count(estimator.copy(), group_df, group.training_samples)
        )
        return (
            model_row
            | {key: group[key] for key in keys}
            | {"training_seconds": time.monotonic() - start_time}
        )

    for model_rows in _map_group_chunks(
        samples.filter("split = 'train'").select(*keys, "label", "features"),
        groups,
        fit_group,
        keys,
    ):
        create_literal_df(spark, model_rows, output_schema).coalesce(1).write.mode(
            "append"
        ).parquet(staging_path)
    return (
        spark.read.schema(output_schema).parquet(staging_path)
        if exists(spark, staging_path)
        else create_literal_df(spark, [], output_schema)
    )


def fit_groups_separately(
    samples: DataFrame, groups: DataFrame, learner: Learner, keys: Sequence[str]
) -> DataFrame:
    """Run a separate distributed fit for each group and return the model rows with ``training_seconds``."""

    def fit_group(_: Row, group_df: DataFrame) -> DataFrame:
        start_time = time.monotonic()
        model = learner.fit_table(group_df)
        return model.withColumn(
            "training_seconds", F.lit(time.monotonic() - start_time)
        )

    return for_each_group(
        samples, groups, fit_group, f"{learner.schema}, training_seconds double", keys
    )


def fit_groups(
    samples: DataFrame,
    counts: DataFrame,
    learner: Learner | JointLearner,
    keys: Sequence[str] = PRODUCT_KEY,
) -> DataFrame:
    """Fit each group in ``counts`` that has both labels and return the model rows with ``training_seconds``.

    ``counts`` is the output of ``count_samples`` for ``samples``.
    """
    samples = samples.filter(F.col("split").isin(*learner.splits)).select(
        *keys, "split", "label", "features"
    )
    trainable_groups = counts.filter(has_both_labels(*learner.splits)).select(
        *keys, "training_samples", "validation_samples"
    )
    if isinstance(learner, JointLearner):
        return learner.fit_all(samples, trainable_groups, keys)
    return fit_groups_separately(samples, trainable_groups, learner, keys)


def score_groups(
    samples: DataFrame,
    trees: DataFrame,
    keys: Sequence[str] = PRODUCT_KEY,
    rows_per_slice: int = SCORING_SLICE_ROWS,
) -> DataFrame:
    """Replace each sample's ``features`` with the ``score`` from its group's trees, or null if the group has none.

    Models are not broadcast because their number is unbounded. Instead, each group is salted into slices and its trees
    are replicated to every slice. The columns other than ``features`` must uniquely identify a sample.
    """
    passthrough_df = samples.drop("features")
    output_schema = f"{passthrough_df.schema.toNullable().toDDL()}, score double"
    passthrough_columns = passthrough_df.columns

    def score_slice(sample_rows: pa.Table, tree_rows: pa.Table) -> pa.Table:
        can_score = tree_rows.num_rows and sample_rows.num_rows
        scores = (
            predict_ensemble(tree_rows, to_matrix(sample_rows["features"]))
            if can_score
            else [None] * sample_rows.num_rows
        )
        columns = {name: sample_rows[name] for name in passthrough_columns}
        return pa.table(columns | {"score": pa.array(scores, pa.float64())})

    salted_samples, slices = salt_groups(
        samples, keys, passthrough_columns, rows_per_slice
    )
    replicated_trees = trees.select(*keys, "kind", "tree", "nodes").join(
        slices, list(keys)
    )
    num_partitions = tasks_for(samples)
    salted_keys = (*keys, "_slice")
    left, right = (
        side.repartition(num_partitions, *salted_keys).groupBy(*salted_keys)
        for side in (salted_samples, replicated_trees.toDF(*replicated_trees.columns))
    )
    return left.cogroup(right).applyInArrow(score_slice, output_schema)

"""Fit, apply, save and load a single MLlib model trained on a whole table of samples.

Samples have a ``label`` (0 or 1) and ``features`` (an array of doubles).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.sources.store import Store

UNVERSIONED = "none"

_TASK_ROWS = 1_000_000
_COPIES_TOGETHER = 1_000
_UNSHUFFLED_ROWS = 20_000
# Declaring two classes in the label metadata saves MLlib from repartitioning and scanning the samples again to infer it.
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class ModelNotFoundError(LookupError):
    """No model was saved under the requested name and version."""


def fit(
    estimator: Estimator,
    samples: DataFrame,
    columns: tuple[str, ...] = ("label", "features"),
) -> Model:
    """Run a distributed fit. The model depends only on the values in ``columns``, not on row order or the cluster."""
    return fit_with_count(estimator, samples, samples.count(), columns)


def fit_with_count(
    estimator: Estimator,
    samples: DataFrame,
    total: int,
    columns: tuple[str, ...] = ("label", "features"),
) -> Model:
    """Like ``fit``, but with a precomputed row count, ``total``."""
    training_df = repartition_deterministically(samples.select(*columns), total)
    if "label" in columns:
        training_df = training_df.withMetadata("label", _TWO_CLASSES)
    return estimator.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )


def repartition_deterministically(df: DataFrame, total: int) -> DataFrame:
    """Partition and sort rows based only on their values and count, since MLlib samples by partition and position.

    Duplicate rows are counted first and distributed in bundles, so that they do not skew a single partition.
    """
    df = df.coalesce(1) if total <= _UNSHUFFLED_ROWS else df
    num_partitions = get_partition_count(total)
    bundles = _bundle_duplicates(df)
    bundle_key = (*df.columns, "_first")
    partitioned = (
        bundles.repartition(num_partitions, F.xxhash64(*bundle_key))
        if num_partitions > 1
        else bundles.coalesce(1)
    )
    sorted_bundles = partitioned.sortWithinPartitions(
        F.xxhash64(*bundle_key), *bundle_key
    )
    explode_expr = (
        f"explode(sequence(_first, least(_first + {_COPIES_TOGETHER - 1}, _copies)))"
    )
    return sorted_bundles.selectExpr("*", explode_expr).select(*df.columns)


def get_partition_count(total: int) -> int:
    """Return the number of partitions used to fit ``total`` samples."""
    return max(math.isqrt(total // _COPIES_TOGETHER), total // _TASK_ROWS, 1)


def _bundle_duplicates(df: DataFrame) -> DataFrame:
    duplicate_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return duplicate_counts.selectExpr(
        "*", f"explode(sequence(1L, _copies, {_COPIES_TOGETHER}L)) AS _first"
    )


def assign_bundle_partitions(
    samples: DataFrame, keys: Sequence[str], total: str
) -> DataFrame:
    """Bundle each group's duplicate samples and assign the partition and sort order that ``fit`` would use for it.

    ``total`` names the column holding the group's row count. Each bundle gets its size (``copies``), its partition
    (``part``) and its sort key within that partition (``rank``).
    """
    rank = F.xxhash64("label", "features", "_first")
    copies = F.expr(f"least(_copies - _first + 1, {_COPIES_TOGETHER})")
    num_partitions = F.expr(
        f"greatest(floor(sqrt({total} DIV {_COPIES_TOGETHER})), {total} DIV {_TASK_ROWS}, 1)"
    )
    bundle_columns = {
        "copies": copies,
        "part": F.pmod(F.hash(rank), num_partitions),
        "rank": rank,
    }
    return (
        _bundle_duplicates(samples.select(*keys, total, "label", "features"))
        .withColumns(bundle_columns)
        .drop("_copies", "_first")
    )


def with_score(
    samples: DataFrame, model: Model | None, name: str = "score"
) -> DataFrame:
    """Add the probability of class 1, or the prediction if the model outputs no probability; null without a model."""
    if model is None:
        return samples.withColumn(name, F.lit(None).cast("double"))
    vectorized = samples.select(
        F.struct("*").alias("sample"), array_to_vector("features").alias("features")
    )
    scored = model.transform(vectorized)
    score = (
        vector_to_array("probability")[1]
        if "probability" in scored.columns
        else F.col("prediction")
    )
    return scored.select("sample.*", score.alias(name))


def _get_model_path(name: str, version: str | None) -> str:
    return f"named_models/name={quote(name, safe='')}/version={quote(version or UNVERSIONED, safe='')}"


def save_model(
    store: Store, name: str, model: Model, version: str | None = None
) -> str:
    """Save a model with its hyperparameters and return its path. Other versions are left unchanged."""
    with store.commit() as commit:
        path = commit.folder(_get_model_path(name, version), replacing=True)
        PipelineModel([model]).save(path)
    return path


def has_model(store: Store, name: str, version: str | None = None) -> bool:
    """Return whether this model version has been fully saved."""
    return bool(store.folders(_get_model_path(name, version)))


def load_model(store: Store, name: str, version: str | None = None) -> Model:
    """Load the model most recently saved under this name and version."""
    paths = store.folders(_get_model_path(name, version))
    if not paths:
        raise ModelNotFoundError(
            f"{store.path} has no version {version or UNVERSIONED!r} of the model {name!r}"
        )
    return PipelineModel.load(paths[-1]).stages[0]

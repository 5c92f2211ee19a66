"""A logistic factorization machine (Rendle, 2010), trained by averaging per-shard models after each epoch.

A model is a matrix with one column per feature: row 0 holds the linear weights and the other rows hold the latent
factors. The interaction of two features is the dot product of their factors, so no per-pair weights are needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.llm import batches
from wickwork.sources.files import stage

_PARTS = 8
_PART = "part int, total binary"
_SHARD = "shard bigint, labels binary, lengths binary, features binary, values binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for ``passes`` epochs of AdaGrad, with mini-batches of ``batch_rows`` and shards of about ``shard_rows``.

    Each epoch reads every shard in full. A shard with fewer than ``steps`` mini-batches is cycled to reach that many.
    """

    factors: int = 8
    passes: int = 6
    steps: int = 64
    batch_rows: int = 96
    shard_rows: int = 4_096
    seed: int = 0


@dataclass(frozen=True)
class Regularization:
    """Per-parameter learning rates and L1 and L2 penalties. Penalties are relative to the total loss over all examples."""

    rates: np.ndarray
    l1: np.ndarray
    l2: np.ndarray


def predict_probabilities(
    model: np.ndarray, features: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the probability of class 1 for each sparse row of features and values. Rows must not be empty."""
    sums = np.stack(
        [
            np.add.reduceat(weights.take(features) * values, offsets[:-1])
            for weights in model
        ]
    )
    return _probabilities_from_sums(model, sums, features, values, offsets)


def _probabilities_from_sums(
    model: np.ndarray,
    sums: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    self_interactions = np.add.reduceat(
        np.square(model[1:]).sum(axis=0).take(features) * values**2, offsets[:-1]
    )
    margins = sums[0] + (np.square(sums[1:]).sum(axis=0) - self_interactions) / 2
    return np.exp(-np.logaddexp(0, -margins.astype(np.float64)))


def _gradient(
    model: np.ndarray,
    labels: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Compute the gradient of the mean logistic loss."""
    lengths = np.diff(offsets)
    num_features = model.shape[1]
    sums = np.add.reduceat(model.take(features, axis=1) * values, offsets[:-1], axis=1)
    weighted_errors = (
        np.repeat(
            (_probabilities_from_sums(model, sums, features, values, offsets) - labels)
            / len(labels),
            lengths,
        )
        * values
    )
    sums[0] = 1
    gradient = np.array(
        [
            np.bincount(
                features, weighted_errors * np.repeat(row, lengths), num_features
            )
            for row in sums
        ],
        np.float32,
    )
    gradient[1:] -= model[1:] * np.bincount(
        features, weighted_errors * values, num_features
    ).astype(np.float32)
    return gradient


def train_shard(
    state: np.ndarray,
    shard: dict,
    regularization: Regularization,
    num_examples: int,
    training: TrainingConfig,
    seed: list[int],
) -> np.ndarray:
    """Train for one epoch on one shard. ``state`` stacks the model and its accumulated squared gradients."""
    state = state.copy()
    model, squared_gradients = state
    offsets = batches.lengths_to_offsets(shard["lengths"])
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(shard["labels"]))
    num_steps = max(training.steps, -(-len(order) // training.batch_rows))
    for rows in np.resize(order, (num_steps, training.batch_rows)):
        lengths = shard["lengths"][rows]
        indices = batches.concat_ranges(offsets[rows], lengths)
        features = shard["features"][indices].astype(np.intp)
        values = shard["values"][indices]
        gradient = _gradient(
            model,
            shard["labels"][rows],
            features,
            values,
            batches.lengths_to_offsets(lengths),
        )
        squared_gradients += gradient**2
        rates = regularization.rates / np.sqrt(squared_gradients)
        model -= rates * gradient
        rates /= num_examples
        model -= np.clip(model, -rates * regularization.l1, rates * regularization.l1)
        model /= 1 + rates * regularization.l2
    return state


def initialize_state(
    regularization: Regularization, training: TrainingConfig
) -> np.ndarray:
    """Initialize linear weights to zero and trainable factors to small random values, as zero factors get no gradient."""
    model = (
        np.random.default_rng(training.seed).normal(0, 0.1, regularization.rates.shape)
        * regularization.rates
    )
    model[0] = 0
    return np.stack([model, np.full(model.shape, training.batch_rows**-2)]).astype(
        np.float32
    )


def fit(
    examples: DataFrame,
    num_examples: int,
    regularization: Regularization,
    training: TrainingConfig,
) -> np.ndarray:
    """Fit a model to ``num_examples`` rows of ``(key, label, features, values)``.

    Rows are sharded by a hash of ``key``, so the result does not depend on the cluster or on row order. Only the
    model state is collected to the driver.
    """
    sc = examples.sparkSession.sparkContext
    sharded_examples = examples.withColumn(
        "shard",
        F.pmod(F.xxhash64("key"), F.lit(num_examples // training.shard_rows + 1)),
    )
    shards = stage(sharded_examples.groupBy("shard").applyInArrow(_pack_shard, _SHARD))
    state = initialize_state(regularization, training)
    for epoch in range(training.passes if num_examples else 0):
        broadcast = sc.broadcast((state, vars(regularization)))

        def train_partition(rows, broadcast=broadcast, epoch=epoch):
            batches.release_memory()
            initial_state, reg_params = broadcast.value
            for batch in rows:
                for row in range(len(batch)):
                    shard_id, shard = _unpack_shard(batch, row)
                    seed = [training.seed, epoch, shard_id]
                    updated_state = train_shard(
                        initial_state,
                        shard,
                        Regularization(**reg_params),
                        num_examples,
                        training,
                        seed,
                    )
                    parts = np.array_split(
                        updated_state.ravel()
                        * np.float32(len(shard["labels"]) / num_examples),
                        _PARTS,
                    )
                    yield pa.record_batch(
                        {
                            "part": np.arange(_PARTS, dtype=np.int32),
                            "total": [*map(bytes, parts)],
                        }
                    )

        summed_parts = (
            shards.mapInArrow(train_partition, _PART)
            .groupBy("part")
            .applyInArrow(_sum_parts, _PART)
            .toArrow()
        )
        state = np.frombuffer(
            b"".join(summed_parts.sort_by("part")["total"].to_pylist()), np.float32
        ).reshape(state.shape)
        broadcast.destroy()
    return state[0]


def _pack_shard(rows: pa.Table) -> pa.Table:
    batches.release_memory()
    rows = rows.sort_by([("key", "ascending"), ("label", "ascending")])
    features, offsets = batches.values_of(rows["features"])
    columns = {
        "labels": rows["label"].to_numpy().astype(np.int32),
        "lengths": np.diff(offsets).astype(np.int32),
        "features": features,
        "values": batches.values_of(rows["values"])[0],
    }
    return pa.table(
        {"shard": rows["shard"][:1]}
        | {name: [values.tobytes()] for name, values in columns.items()}
    )


def _unpack_shard(batch: pa.RecordBatch, row: int) -> tuple[int, dict[str, np.ndarray]]:
    dtypes = {
        "labels": np.int32,
        "lengths": np.int32,
        "features": np.int32,
        "values": np.float32,
    }
    arrays = {
        name: np.frombuffer(batch[name][row].as_buffer(), dtype)
        for name, dtype in dtypes.items()
    }
    return batch["shard"][row].as_py(), arrays


def _sum_parts(parts: pa.Table) -> pa.Table:
    total = sum(
        np.frombuffer(part.as_buffer(), np.float32).astype(np.float64)
        for part in parts["total"]
    )
    return pa.table(
        {"part": parts["part"][:1], "total": [total.astype(np.float32).tobytes()]}
    )

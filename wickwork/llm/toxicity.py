"""Toxicity scoring with a factorization machine over hashed terms.

A text's terms are its distinct lowercase words and their stems. *Markers*, the terms significantly associated with one
class in the labeled documents, get dedicated features that are not length-normalized, so a single insult is not diluted
in a long text. All other terms are hashed into buckets and L2-normalized. Every feature has a weight and latent
factors, so the model can capture interactions, such as an insult combined with the mention of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.llm import batches
from wickwork.llm.factorization import (
    Regularization,
    TrainingConfig,
    fit,
    predict_probabilities,
)
from wickwork.operators.skew import materialize_lookup
from wickwork.sources.files import stage

MAX_EXAMPLES = 400_000
MAX_MARKERS = 16_384
NUM_HASH_BUCKETS = 16_384

_STEM_BYTES = 6
# (learning rate, L1 penalty, L2 penalty) for the bias, the markers and the hash buckets, in that order.
_WEIGHT_PENALTIES = ((1.0, 0.0, 0.0), (3.0, 0.3, 0.005), (0.1, 0.0, 2.0))
_FACTOR_PENALTIES = ((0.0, 0.0, 0.0), (0.3, 0.0, 2.0), (0.3, 0.0, 2.0))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted ``markers`` hashes, and ``weights`` with columns for the bias, markers and buckets."""

    markers: np.ndarray
    weights: np.ndarray

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts are scored by the bias alone."""
        broadcast_model = spark.sparkContext.broadcast((self.markers, self.weights))

        def predict_batch(texts: pa.Array) -> pa.Array:
            markers, weights = broadcast_model.value
            return pa.array(
                predict_probabilities(
                    weights, *build_features(*hash_terms(texts), markers)
                )
            )

        return batches.sliced_udf(predict_batch, "double")(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    most_examples: int = MAX_EXAMPLES,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the full ``text`` of the documents that have a ``(doc_id, toxic)`` row in ``labels``.

    At most ``most_examples`` labeled ids are used, sampled by hash. Null ids and labels other than 0 and 1 are ignored,
    an id with both labels is treated as toxic, and each duplicate document counts as a separate example. With no
    training examples, every text scores close to 0.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
    )
    # Downsample to about twice the limit first, to keep the task that selects the examples small.
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    candidates = valid_labels.filter(
        sample_key * valid_labels.count() < 2 * most_examples
    )
    sampled_labels = materialize_lookup(
        candidates.orderBy(sample_key).limit(most_examples), most_examples
    )
    terms_udf = batches.sliced_udf(
        lambda texts: batches.binary_array(*hash_terms(texts)), "binary"
    )
    labeled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    # Hashing the id spreads duplicate texts across shards; hashing the text breaks ties between duplicate ids.
    key = F.xxhash64("doc_id", "text").alias("key")
    examples = stage(
        labeled_docs.select(key, "label", terms_udf("text").alias("terms"))
    )
    num_examples, num_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()

    markers = _select_markers(examples, num_toxic, num_examples - num_toxic)

    def encode_features(packed_terms: pa.Array) -> pa.Array:
        features, values, offsets = build_features(
            *_unpack_terms(packed_terms), markers
        )
        list_arrays = [
            batches.list_array(features, offsets),
            batches.list_array(values, offsets),
        ]
        return pa.StructArray.from_arrays(list_arrays, ["features", "values"])

    encoded = batches.sliced_udf(
        encode_features, "features array<int>, values array<float>"
    )("terms")
    train_df = examples.withColumn("encoded", encoded).select(
        "key", "label", "encoded.*"
    )
    weights = fit(
        train_df, num_examples, build_penalties(markers, training), training
    ).copy()
    if not num_examples:
        weights[0, 0] = -10
    return ToxicityModel(markers, weights)


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 32-bit hashes of each text's words and stems, with their list offsets."""
    data, offsets = batches.bytes_of(pc.utf8_lower(texts))
    is_word_byte = (
        batches.between(data, "a", "z")
        | batches.between(data, "0", "9")
        | (data >= 0x80)
    )
    # Exclude the two- and three-byte UTF-8 characters with these lead bytes, which are punctuation and symbols.
    for lead_byte, num_bytes in ((0xC2, 2), (0xE2, 3)):
        is_word_byte.put(
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(num_bytes),
            False,
            mode="clip",
        )
    starts, lengths, word_offsets = batches.find_marked_runs(is_word_byte, offsets)
    hashes = np.empty((len(starts), 2), np.int32)
    hashes[:, 0] = batches.hash_spans(data, starts, lengths)
    hashes[:, 1] = batches.hash_spans(data, starts, np.minimum(lengths, _STEM_BYTES))
    return batches.sort_and_deduplicate_lists(hashes.ravel(), 2 * word_offsets)


def build_features(
    terms: np.ndarray, offsets: np.ndarray, markers: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert term hashes to sparse ``(features, values, offsets)`` vectors, each starting with the bias feature."""
    marker_indices = batches.lookup_sorted(markers, terms)
    is_marker = marker_indices >= 0
    features = np.where(
        is_marker, 1 + marker_indices, 1 + len(markers) + terms % NUM_HASH_BUCKETS
    ).astype(np.int32)
    inverse_norms = np.maximum(np.diff(offsets), 1).astype(np.float32) ** -0.5
    values = np.maximum(np.repeat(inverse_norms, np.diff(offsets)), is_marker)
    return (
        np.insert(features, offsets[:-1], 0),
        np.insert(values, offsets[:-1], 1),
        offsets + np.arange(len(offsets)),
    )


def build_penalties(markers: np.ndarray, training: TrainingConfig) -> Regularization:
    """Build per-feature penalties that allow large but sparse marker weights and shrink bucket weights and factors."""
    group_penalties = np.array(
        [_WEIGHT_PENALTIES, *[_FACTOR_PENALTIES] * training.factors], np.float32
    )
    return Regularization(
        *np.repeat(
            group_penalties.transpose(2, 0, 1),
            [1, len(markers), NUM_HASH_BUCKETS],
            axis=2,
        )
    )


def _unpack_terms(packed_terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = batches.bytes_of(packed_terms)
    return data.view(np.int32), offsets // 4


def _count_terms(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches.split_batches(rows, "terms", batches.BATCH_BYTES):
        terms, offsets = _unpack_terms(batch["terms"])
        unique_terms, doc_counts = np.unique(terms, return_counts=True)
        toxic_terms = np.sort(
            terms[np.repeat(batch["label"].to_numpy() == 1, np.diff(offsets))]
        )
        toxic_counts = np.bincount(
            np.searchsorted(unique_terms, toxic_terms), minlength=len(unique_terms)
        )
        yield pa.record_batch(
            {
                "term": unique_terms,
                "toxic": toxic_counts,
                "clean": doc_counts - toxic_counts,
            }
        )


def _select_markers(examples: DataFrame, num_toxic: int, num_clean: int) -> np.ndarray:
    """Select the terms most strongly associated with the label, using a G-test over all examples.

    More examples mean more terms to test, so the significance threshold grows with the log of the example count.
    """
    partial_counts = examples.select("label", "terms").mapInArrow(
        _count_terms, "term int, toxic bigint, clean bigint"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )

    def log_likelihood(positives: Column, negatives: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / (positives + negatives))).otherwise(0.0)
            for n in (positives, negatives)
        )

    split_log_likelihood = log_likelihood(
        F.col("toxic"), F.col("clean")
    ) + log_likelihood(num_toxic - F.col("toxic"), num_clean - F.col("clean"))
    scored = counts.withColumn(
        "evidence",
        2 * (split_log_likelihood - log_likelihood(F.lit(num_toxic), F.lit(num_clean))),
    )
    significant = scored.filter(
        F.col("evidence") >= 2 * math.log(num_toxic + num_clean + 1)
    )
    top_terms = significant.orderBy(F.desc("evidence"), "term").limit(MAX_MARKERS)
    return np.sort(top_terms.select("term").toArrow()["term"].to_numpy())

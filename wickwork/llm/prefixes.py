"""Word shingling and prefix-filter signatures. Any two similar shingle sets are guaranteed to share a signature.

The signatures are the partitioned k-wise prefixes of Wang et al., "Local Similarity Search for Unstructured Text"
(2016). A *token* is the 64-bit hash of a shingle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wickwork.llm import batches


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their ``width``-word shingle sets is at least ``percent`` percent.

    Tokens are assigned to classes by document frequency. Those up to the first of ``class_limits`` are indexed
    individually, those up to the second in pairs, the next in triples, and so on. The classes only affect which
    candidates are verified, never which matches are found.
    """

    width: int = 5
    percent: int = 80
    class_limits: tuple[int, ...] = (16, 256)

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("the width must be positive, and percent from 1 to 100")

    def holds(self, overlap, size, other_size):
        """Return whether two sets meet the Jaccard threshold. Accepts scalars, arrays and columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap each set needs for a match, which is also the minimum size of a matching set."""
        return -(-self.percent * sizes // 100)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct tokens of each ASCII-lowercased text, as values and offsets.

    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
    """
    data, offsets = batches.bytes_of(pc.ascii_lower(texts))
    starts, lengths, word_offsets = batches.find_marked_runs(
        ~batches.is_ascii_whitespace(data), offsets
    )
    word_counts = np.diff(word_offsets)
    # Zero-pad each text so that short texts still fill one shingle.
    padded_offsets = batches.lengths_to_offsets(word_counts + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[batches.concat_ranges(padded_offsets[:-1], word_counts)] = (
        batches.hash_spans(data, starts, lengths)
    )
    rolling_hash = np.zeros(padded_offsets[-1], np.uint64)
    for step in range(width):
        rolling_hash *= batches.GOLDEN
        rolling_hash += padded[step : step + len(rolling_hash)]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    tokens = batches.mix64(
        rolling_hash[batches.concat_ranges(padded_offsets[:-1], shingle_counts)]
    ).view(np.int64)
    return batches.sort_and_deduplicate_lists(
        tokens, batches.lengths_to_offsets(shingle_counts)
    )


def signatures(
    tokens: np.ndarray,
    doc_freqs: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    similarity: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the signatures of each set from its tokens, which must be sorted by ``(document frequency, token)``.

    Tokens unique to one set may be omitted from ``tokens`` but still count towards ``sizes``. Two sets are compared at
    the scale of the smaller one (its size rounded down to a power of two), so signatures are generated for every
    scale that a smaller matching set could have.
    """
    set_ids = batches.parent_indices(offsets)
    classes = np.searchsorted(similarity.class_limits, doc_freqs) + 1
    scales = 2 ** (np.frexp(sizes)[1].astype(np.int64) - 1)
    results = [(set_ids[:0], tokens[:0])]
    while (active := (2 * scales > similarity.least_overlap(sizes))[set_ids]).any():
        results.append(
            _generate_signatures(
                set_ids[active],
                tokens[active],
                classes[active],
                sizes,
                scales,
                similarity,
            )
        )
        scales //= 2
    sig_set_ids, sigs = map(np.concatenate, zip(*results))
    counts = np.bincount(sig_set_ids, minlength=len(sizes))
    return batches.sort_and_deduplicate_lists(
        sigs[np.argsort(sig_set_ids, kind="stable")], batches.lengths_to_offsets(counts)
    )


def _generate_signatures(
    set_ids: np.ndarray,
    tokens: np.ndarray,
    classes: np.ndarray,
    sizes: np.ndarray,
    scales: np.ndarray,
    similarity: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(set id, signature)`` for each k-token combination from a class-k bucket within the extended prefix.

    Each class is hashed into buckets, which keeps the number of combinations linear in the set size. Two sets can
    share k - 1 tokens per bucket without sharing a signature, so the bucket count is kept low enough that no match
    is missed. For the same reason, only a bucket's k-th and later tokens count towards the prefix length. The prefix
    ends once that count exceeds the number of unshared tokens a match allows.
    """
    slack_per_bucket = sum(range(len(similarity.class_limits) + 1))
    num_buckets = (
        (similarity.least_overlap(scales) - 1) // max(1, 2 * slack_per_bucket)
    )[set_ids]
    arities = np.where(num_buckets > 0, classes, 1)
    buckets = np.where(arities > 1, (tokens >> 32) % np.maximum(num_buckets, 1), 0)

    order = np.lexsort((buckets, arities, set_ids))
    ranks = np.empty(len(tokens), np.int64)
    ranks[order] = batches.concat_ranges(
        0, np.diff(batches.run_offsets(set_ids[order], arities[order], buckets[order]))
    )

    set_offsets = batches.run_offsets(set_ids)
    num_shared = np.diff(set_offsets)
    cumulative_counts = batches.lengths_to_offsets(ranks >= arities - 1)
    preceding_counts = cumulative_counts[:-1] - np.repeat(
        cumulative_counts[set_offsets[:-1]], num_shared
    )
    in_prefix = (
        preceding_counts
        <= np.repeat(num_shared, num_shared) - similarity.least_overlap(sizes)[set_ids]
    )

    prefix = order[in_prefix[order]]
    set_ids = set_ids[prefix]
    tokens = tokens[prefix]
    ranks = ranks[prefix]
    arities = arities[prefix]
    sig_set_ids, sigs = [], []
    for arity in range(1, len(similarity.class_limits) + 2):
        positions = np.flatnonzero(arities == arity)
        combined = tokens[positions]
        for _ in range(arity - 1):
            num_preceding = ranks[positions]
            positions = batches.concat_ranges(positions - num_preceding, num_preceding)
            combined = np.repeat(combined, num_preceding) + tokens[positions]
        sig_set_ids.append(set_ids[positions])
        sigs.append(combined)
    return np.concatenate(sig_set_ids), np.concatenate(sigs)

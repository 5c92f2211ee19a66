"""Exact Jaccard similarity join on word shingles, and near-duplicate grouping based on it.

Candidates are sets that share a signature (see ``prefixes``), but candidate pairs are never materialized:

1. Each set is assigned an *anchor*, the most central set it shares a signature with, and is verified against it.
2. Sets that match their anchor form one *anchor group* (the ``team`` column) and need no pairwise comparison. The
   anchor's unmatched sets form a second group.
3. Groups that share a signature are compared in bounded-size blocks to verify the remaining candidates. In each
   comparison (``meeting``), the build side (``host``) is indexed and the probe side (``is_guest``) is looked up in it.

The cost of a near-duplicate group is therefore linear in its size, however large, and every candidate pair that is not
already connected is checked. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.llm import batches
from wickwork.llm.components import connected_components
from wickwork.llm.prefixes import SimilarityConfig
from wickwork.llm.shingle_index import SizingConfig, build_index
from wickwork.llm.tables import deduplicate_by_doc_id
from wickwork.operators.skew import (
    materialize_lookup,
    join_salted,
    with_group_aggregates,
)
from wickwork.sources.files import stage

_ANCHOR_PASSES = 4
_GUEST_BLOCKS = 4
# Fixed per-set overhead that counts toward block size, in addition to tokens and signatures.
_ROW_WEIGHT = 64
_MEMBER = ("id", "weight", "slack")


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sizing: SizingConfig = SizingConfig(),
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)``, where ``component_id`` is the smallest id in the document's group.

    Only ``doc_id`` and the full ``text`` are read. A text that is null or has no words matches nothing.
    Rows with the same id are treated as one document with the maximum text; rows with a null id are dropped.
    """
    index = build_index(docs, similarity, sizing)
    anchor_groups = _build_anchor_groups(index.sets, similarity, sizing)
    edges = (
        index.members.select("doc_id", "representative")
        .union(anchor_groups.filter("team.linked").select("id", "team.anchor"))
        .union(
            _compare_blocks(
                index.sets, anchor_groups, similarity, sizing, every_link=False
            ).select("left_id", "right_id")
        )
    )
    roots = connected_components(edges).withColumnRenamed("node", "doc_id")
    with_roots = index.members.join(roots, "doc_id", "left")
    return with_roots.select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sizing: SizingConfig = SizingConfig(),
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to those sets.

    The first DataFrame is ``(left_id, right_id, jaccard)`` between representatives, smaller id first. The second is
    ``(doc_id, n_shingles, representative)``. Nulls and duplicate ids are handled as in ``near_duplicate_groups``.
    Prefer that function if only the groups are needed: the number of pairs is quadratic in group size.
    """
    index = build_index(docs, similarity, sizing)
    anchor_groups = _assign_group_blocks(
        stage(
            _with_anchors_and_slack(index.sets).selectExpr(
                *_MEMBER, "anchor", "false AS linked"
            )
        ),
        sizing,
    )
    return (
        _compare_blocks(
            index.sets, anchor_groups, similarity, sizing, every_link=True
        ).distinct(),
        index.members,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, preserving all columns.

    Rows with no words or a null id belong to no group and are kept.
    """
    groups = near_duplicate_groups(docs, similarity)
    duplicate_ids = materialize_lookup(
        groups.filter("doc_id != component_id").select("doc_id"), most_rows=2_000_000
    )
    unique_docs = deduplicate_by_doc_id(docs)
    return unique_docs.join(
        duplicate_ids, unique_docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _with_anchors_and_slack(sets: DataFrame) -> DataFrame:
    """Add ``anchor``, ``weight`` and ``slack``, the ratio of tokens unique to a set to the tokens it shares."""
    postings = sets.select(
        "id", "centrality", F.explode("signatures").alias("signature")
    )
    anchor_candidates = with_group_aggregates(
        postings, ["signature"], ["id"], best=(F.max, F.struct("centrality", "id"))
    )
    anchors = stage(
        anchor_candidates.groupBy("id").agg(F.max("best")["id"].alias("anchor"))
    )
    weight = F.size("tokens") + F.size("signatures") + _ROW_WEIGHT
    slack = F.col("size") / F.size("tokens") - 1
    return sets.join(anchors, "id").withColumns({"weight": weight, "slack": slack})


def _passes_jaccard_bound(
    slack: str, other_slack: str, similarity: SimilarityConfig
) -> Column:
    """Check whether the Jaccard upper bound ``1 / (1 + slack + other_slack)`` meets the threshold.

    This prunes texts that share a long passage but little else, without comparing them pairwise.
    """
    return 1 + F.col(slack) + F.col(other_slack) <= 100 / similarity.percent + 1e-9


def _verify_anchor_links(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each set's ``anchor`` and a ``linked`` flag, true if the set matches its anchor or is its own anchor."""
    anchors = sets.selectExpr(
        "id AS anchor", "size AS anchor_size", "tokens AS anchor_tokens"
    )
    pairs = join_salted(_with_anchors_and_slack(sets), anchors, ["anchor"], ["id"])
    overlap = F.size(F.array_intersect("tokens", "anchor_tokens")).cast("bigint")
    is_linked = (F.col("id") == F.col("anchor")) | similarity.holds(
        overlap, F.col("size"), F.col("anchor_size")
    )
    return stage(pairs.select(*_MEMBER, "anchor", is_linked.alias("linked")))


def _assign_group_blocks(members: DataFrame, sizing: SizingConfig) -> DataFrame:
    """Assign each set an anchor group (``team``) and a ``block`` within it. Groups sort by total weight first."""
    aggregates = {"total": (F.sum, "weight"), "least_slack": (F.min, "slack")}
    with_stats = with_group_aggregates(
        members, ["anchor", "linked"], ["id"], **aggregates
    )
    num_blocks = F.ceil(F.col("total") / sizing.block_tokens)
    group_key = F.struct(*aggregates, num_blocks.alias("blocks"), "anchor", "linked")
    return stage(
        with_stats.select(
            *_MEMBER,
            group_key.alias("team"),
            F.pmod(F.xxhash64("id"), num_blocks).alias("block"),
        )
    )


def _build_anchor_groups(
    sets: DataFrame, similarity: SimilarityConfig, sizing: SizingConfig
) -> DataFrame:
    """Group sets by anchor. Sets in oversized unlinked groups are reassigned to new anchors chosen among themselves."""
    anchor_groups = _assign_group_blocks(_verify_anchor_links(sets, similarity), sizing)
    is_oversized = F.expr(f"NOT team.linked AND team.blocks > {_GUEST_BLOCKS}")
    for _ in range(_ANCHOR_PASSES - 1):
        if anchor_groups.filter(is_oversized).isEmpty():
            break
        unchanged = anchor_groups.filter(~is_oversized).select(
            *_MEMBER, "team.anchor", "team.linked"
        )
        reassigned = _verify_anchor_links(
            sets.join(anchor_groups.filter(is_oversized), "id", "left_semi"), similarity
        )
        anchor_groups = _assign_group_blocks(unchanged.union(reassigned), sizing)
    return anchor_groups


def _plan_block_comparisons(
    sets: DataFrame,
    anchor_groups: DataFrame,
    similarity: SimilarityConfig,
    sizing: SizingConfig,
) -> DataFrame:
    """Return ``(team, block, meeting)``, assigning probe blocks in small batches to build blocks of larger groups.

    Unlinked groups are also compared with themselves.
    """
    group_signatures = (
        sets.join(anchor_groups, "id")
        .select("team", F.explode("signatures").alias("signature"))
        .distinct()
    )
    cross_pairs = group_signatures.join(
        group_signatures.withColumnRenamed("team", "host"), "signature"
    ).filter("team < host")
    self_pairs = anchor_groups.filter("NOT team.linked").selectExpr(
        "team", "team AS host"
    )
    passes_bound = _passes_jaccard_bound(
        "team.least_slack", "host.least_slack", similarity
    )
    pairs = (
        cross_pairs.select("team", "host")
        .union(self_pairs)
        .filter(passes_bound)
        .distinct()
    )
    probe_blocks = pairs.selectExpr(
        "team", "host", "explode(sequence(0, team.blocks - 1)) AS block"
    )
    window = Window.partitionBy("host").orderBy("team", "block")
    batch_id = F.floor(
        F.sum(F.expr("team.total / team.blocks")).over(window)
        / (_GUEST_BLOCKS * sizing.block_tokens)
    )
    return stage(
        probe_blocks.withColumn("shift", batch_id)
        .selectExpr(
            "*",
            "explode(sequence(IF(team = host, block, 0), host.blocks - 1)) AS host_block",
        )
        .selectExpr("team", "block", "struct(host, host_block, shift) AS meeting")
    )


def _compare_blocks(
    sets: DataFrame,
    anchor_groups: DataFrame,
    similarity: SimilarityConfig,
    sizing: SizingConfig,
    every_link: bool,
) -> DataFrame:
    probe_blocks = _plan_block_comparisons(sets, anchor_groups, similarity, sizing)
    build_blocks = probe_blocks.selectExpr(
        "meeting.host AS team", "meeting.host_block AS block", "meeting"
    ).distinct()
    assignments = build_blocks.withColumn("is_guest", F.lit(False)).union(
        probe_blocks.withColumn("is_guest", F.lit(True))
    )
    return (
        anchor_groups.join(assignments, ["team", "block"])
        .filter(
            ~F.col("is_guest")
            | _passes_jaccard_bound("slack", "meeting.host.least_slack", similarity)
        )
        .selectExpr(
            "id", "meeting", "is_guest", "IF(team.linked, team.anchor, id) AS label"
        )
        .join(sets.drop("centrality"), "id")
        .groupBy("meeting")
        .applyInArrow(
            lambda rows: _verify(rows, similarity, every_link),
            "left_id bigint, right_id bigint, jaccard double",
        )
    )


class _IndexedBlock:
    """An inverted index from signatures to the sets in one block."""

    def __init__(self, build_rows: pa.Table) -> None:
        signatures, signature_offsets = batches.values_of(build_rows["signatures"])
        order = np.argsort(signatures)
        self.signs = signatures[order]
        self.signers = batches.parent_indices(signature_offsets)[order]
        tokens, self.offsets = batches.values_of(build_rows["tokens"])
        self.vocabulary, self.codes = np.unique(tokens, return_inverse=True)

    def candidates(self, signatures: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(self.signs, signatures)
        stops = np.searchsorted(self.signs, signatures, "right")
        return np.flatnonzero(
            np.bincount(self.signers[batches.concat_ranges(starts, stops - starts)])
        )

    def overlaps(self, tokens: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        token_mask = np.zeros(len(self.vocabulary) + 1, bool)
        token_mask[batches.lookup_sorted(self.vocabulary, tokens)] = True
        lengths = self.offsets[candidates + 1] - self.offsets[candidates]
        hits = token_mask[
            self.codes[batches.concat_ranges(self.offsets[candidates], lengths)]
        ]
        return batches.sums(hits, batches.lengths_to_offsets(lengths))


def _verify(rows: pa.Table, similarity: SimilarityConfig, every_link: bool) -> pa.Table:
    """Return matching probe/build pairs: all of them if ``every_link``, otherwise just enough to preserve connectivity."""
    rows = rows.sort_by([("is_guest", "ascending"), ("id", "ascending")])
    ids, sizes, labels, is_probe = (
        rows[name].to_numpy().copy() for name in ("id", "size", "label", "is_guest")
    )
    block = _IndexedBlock(rows[: np.count_nonzero(~is_probe)])
    tokens, offsets = batches.values_of(rows["tokens"])
    signatures, signature_offsets = batches.values_of(rows["signatures"])
    edges = [(ids[:0], ids[:0], np.zeros(0))]
    for probe in np.flatnonzero(is_probe):
        candidates = block.candidates(
            signatures[signature_offsets[probe] : signature_offsets[probe + 1]]
        )
        passes_size_filter = similarity.holds(
            np.minimum(sizes[candidates], sizes[probe]), sizes[candidates], sizes[probe]
        )
        candidates = candidates[
            passes_size_filter & (labels[candidates] != labels[probe])
        ]
        if not len(candidates):
            continue
        overlaps = block.overlaps(
            tokens[offsets[probe] : offsets[probe + 1]], candidates
        )
        matches = np.flatnonzero(
            similarity.holds(overlaps, sizes[candidates], sizes[probe])
        )
        if len(matches) and not every_link:
            merged_labels, first_indices = np.unique(
                labels[candidates[matches]], return_index=True
            )
            labels[np.isin(labels, merged_labels)] = labels[probe]
            matches = matches[first_indices]
        candidates = candidates[matches]
        overlaps = overlaps[matches]
        jaccard = overlaps / (sizes[candidates] + sizes[probe] - overlaps)
        edges.append(
            (
                np.minimum(ids[candidates], ids[probe]),
                np.maximum(ids[candidates], ids[probe]),
                jaccard,
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*edges)],
        ["left_id", "right_id", "jaccard"],
    )

"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_document_rows,
    documents,
    generate_text,
    table,
)
from tests.support import collect_records, sample_dir
from wickwork.llm import batches, jaccard, queries, queries_sql
from wickwork.llm.components import connected_components
from wickwork.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from wickwork.llm.prefixes import SimilarityConfig, signatures
from wickwork.llm.shingle_index import SizingConfig

TINY_SIZING = SizingConfig(
    bucket_tokens=4000, block_tokens=600, hot_holders=20, hot_tokens=30
)


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(
    sets: list[frozenset], threshold_percent: int = 80
) -> set[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return {
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    }


def find_component_roots(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Exact duplicates, near-threshold clusters with and without their original, an edit chain and a shared passage."""
    rng = random.Random(0)
    passage = generate_text(1, 60)
    edit_chain = [generate_text(2, 70)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, rng))
    clustered_texts = [
        apply_random_edits(generate_text(3, 100), rng.randrange(4), rng)
        for _ in range(120)
    ]
    clustered_texts += [
        apply_random_edits(generate_text(4, 150), rng.randrange(1, 5), rng)
        for _ in range(80)
    ]
    overlapping_texts = [f"{passage} {generate_text(100 + i, i)}" for i in range(40)]
    short_texts = [
        "a b",
        "A  B",
        "a b c d e",
        "a b c d e f g h",
        "a b c d e f g h i",
        "É",
        "é",
    ]
    long_texts = [
        generate_text(5, 20_000),
        apply_random_edits(generate_text(5, 20_000), 300, rng),
        apply_random_edits(generate_text(5, 20_000), 900, rng),
    ]
    all_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *clustered_texts,
        *overlapping_texts,
        *short_texts,
        *long_texts,
    ]
    rng.shuffle(all_texts)
    return all_texts


@pytest.mark.parametrize(
    ("similarity", "sizing"),
    [
        (SimilarityConfig(), SizingConfig()),
        (SimilarityConfig(class_limits=(2, 30)), TINY_SIZING),
    ],
    ids=["usual", "tiny"],
)
def test_groups_match_brute_force_regardless_of_partitioning(
    spark, texts, similarity, sizing
):
    sets = [shingles(text) for text in texts]
    expected = find_component_roots(range(len(texts)), brute_force_similar_pairs(sets))
    actual = collect_records(
        near_duplicate_groups(
            documents(spark, texts).withColumn("id", F.lit(7)), similarity, sizing
        )
    )
    assert sorted(tuple(row.values()) for row in actual) == [
        (i, len(sets[i]), expected[i]) for i in range(len(texts))
    ]


def test_similar_pairs_returns_all_matches_between_distinct_sets(spark, texts):
    sets = [shingles(text, 3) for text in texts]
    pairs_df, members_df = similar_pairs(
        documents(spark, texts), SimilarityConfig(3, 70, (2, 30)), TINY_SIZING
    )
    representatives = {
        row["doc_id"]: row["representative"] for row in collect_records(members_df)
    }
    assert representatives == {
        doc_id: sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    }
    edges = sorted(
        (i, j)
        for i, j in brute_force_similar_pairs(sets, 70)
        if representatives[i] == i and representatives[j] == j
    )
    expected = [
        (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j])) for i, j in edges
    ]
    assert sorted(tuple(row.values()) for row in collect_records(pairs_df)) == expected


@pytest.mark.parametrize("percent", [30, 50, 80, 100])
@pytest.mark.parametrize("class_limits", [(), (1,), (1, 1), (8, 20), (3, 10, 20)])
def test_similar_sets_always_share_a_signature(percent, class_limits):
    rng = random.Random(percent)
    for vocab_size in (2, 5, 9, 18, 36, 70, 140):
        tokens = [rng.getrandbits(63) for _ in range(vocab_size)]
        min_size = max(1, vocab_size * percent // 130)
        sets = [
            frozenset(rng.sample(tokens, rng.randint(min_size, vocab_size)))
            for _ in range(30)
        ]
        doc_freq = Counter(token for token_set in sets for token in token_set)
        shared_tokens = [
            sorted(
                (doc_freq[token], token) for token in token_set if doc_freq[token] > 1
            )
            for token_set in sets
        ]
        flat_pairs = np.array(
            [pair for pairs in shared_tokens for pair in pairs], np.int64
        )
        offsets = batches.lengths_to_offsets(np.array([*map(len, shared_tokens)]))
        sizes = np.array([*map(len, sets)])
        signature_arrays = signatures(
            flat_pairs[:, 1],
            flat_pairs[:, 0],
            offsets,
            sizes,
            SimilarityConfig(5, percent, class_limits),
        )
        signature_sets = [*map(set, batches.list_array(*signature_arrays).to_pylist())]
        assert not any(
            signature_sets[i].isdisjoint(signature_sets[j])
            for i, j in brute_force_similar_pairs(sets, percent)
        )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = make_document_rows(
        [
            generate_text(1, 80),
            generate_text(1, 80) + " more",
            None,
            None,
            generate_text(2, 80),
        ]
    )
    rows += [rows[4], rows[4] | {"text": None}, rows[0] | {"doc_id": None}]
    docs = table(spark, "documents", rows).withColumns(
        {"component_id": F.lit("mine"), "row": F.lit(1)}
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.schema.names == docs.schema.names
    assert Counter(
        (row["doc_id"], row["text"], row["component_id"])
        for row in collect_records(deduplicated_df)
    ) == Counter(
        (row["doc_id"], row["text"], "mine")
        for row in (rows[0], rows[2], rows[3], rows[4], rows[-1])
    )


def test_near_duplicates_and_shared_passages_skip_pairwise_verification(
    spark, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("blocks met")

    monkeypatch.setattr(jaccard, "_verify", fail_if_called)
    near_duplicates = [f"{generate_text(1, 100)} own{i}" for i in range(1000)]
    overlapping_texts = [
        generate_text(2, 100) + "".join(f" own{i}x{j}" for j in range(20))
        for i in range(1000)
    ]
    actual = collect_records(
        near_duplicate_groups(
            documents(spark, near_duplicates + overlapping_texts)
        ).orderBy("doc_id")
    )
    assert [row["component_id"] for row in actual] == [0] * 1000 + [*range(1000, 2000)]


def test_connected_components_on_long_path_and_large_star(spark):
    path = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(4000, 6000)),
        (4000, 5000),
    ]
    actual = collect_records(
        connected_components(
            spark.createDataFrame([*edges, (None, 1)], "a bigint, b bigint")
        )
    )
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    expected_non_roots = [
        (node, root) for node, root in expected.items() if node != root
    ]
    assert sorted(tuple(row.values()) for row in actual) == sorted(expected_non_roots)


def test_query_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(
        queries.near_duplicates(spark, data_dir), queries_sql.NEAR_DUPLICATES, data_dir
    )

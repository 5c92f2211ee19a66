"""Store decision trees as table rows and run batch inference with them.

A tree is an array of nodes with the root first. A sample goes left if its ``feature`` is at most the
``threshold``; leaves have ``feature`` set to -1. ``gain`` is the reduction in impurity or loss from the node's split.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

TREE_SCHEMA = """kind string, tree int,
    nodes array<struct<feature: int, threshold: double, left: int, right: int, value: double, gain: double>>"""

NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("left", "i4"),
        ("right", "i4"),
        ("value", "f8"),
        ("gain", "f8"),
    ]
)


def predict_tree(tree: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the value of the leaf that each sample reaches."""
    split_features = tree["feature"].clip(0)
    thresholds = tree["threshold"].copy()
    # Leaves point to themselves, so all samples can advance in lockstep until every one has reached a leaf.
    children = np.where(
        tree["feature"] < 0, np.arange(len(tree)), [tree["left"], tree["right"]]
    ).T.ravel()
    flat_features = features.ravel()
    row_offsets = np.arange(len(features)) * features.shape[1]
    node_ids = np.zeros(len(features), np.intp)
    while True:
        next_node_ids = children[
            2 * node_ids
            + (
                flat_features[row_offsets + split_features[node_ids]]
                > thresholds[node_ids]
            )
        ]
        if np.array_equal(next_node_ids, node_ids):
            return tree["value"][node_ids]
        node_ids = next_node_ids


def trees_from_rows(tree_rows: pa.Table) -> list[np.ndarray]:
    """Convert ``TREE_SCHEMA`` rows to node arrays, ordered by tree index."""
    node_lists = tree_rows.sort_by("tree")["nodes"].combine_chunks()
    node_structs = node_lists.flatten()
    nodes = np.empty(len(node_structs), NODE_DTYPE)
    for name in NODE_DTYPE.names:
        nodes[name] = node_structs.field(name).to_numpy()
    return np.split(nodes, node_lists.value_lengths().to_numpy().cumsum()[:-1])


def trees_to_rows(trees: list[np.ndarray], kind: str) -> pa.Table:
    """Convert node arrays to ``TREE_SCHEMA`` rows; the inverse of ``trees_from_rows``."""
    nodes = np.concatenate(trees)
    node_structs = pa.StructArray.from_arrays(
        [pa.array(nodes[name].copy()) for name in NODE_DTYPE.names], NODE_DTYPE.names
    )
    node_lists = pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, trees)], dtype=np.int32), node_structs
    )
    return pa.table(
        {
            "kind": [kind] * len(trees),
            "tree": np.arange(len(trees), dtype=np.int32),
            "nodes": node_lists,
        }
    )


def predict_ensemble(tree_rows: pa.Table, features: np.ndarray) -> np.ndarray:
    """Return the probability of class 1: the mean tree output for a forest, or the sigmoid of the sum for boosting."""
    total = sum(predict_tree(tree, features) for tree in trees_from_rows(tree_rows))
    return (
        total / tree_rows.num_rows
        if tree_rows["kind"][0].as_py() == "forest"
        else np.exp(-np.logaddexp(0, -total))
    )

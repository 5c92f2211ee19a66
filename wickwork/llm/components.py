"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.operators.skew import with_group_aggregates
from wickwork.sources.files import stage


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = with_group_aggregates(
        _symmetrize_edges(edges),
        ["node"],
        ["other"],
        least=(F.min, F.least("node", "other")),
    )
    return with_min.filter("other > node").selectExpr("other AS high", "least AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_min = with_group_aggregates(edges, ["high"], ["low"], least=(F.min, "low"))
    return with_min.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    neighbour_bounds = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.max("other").alias("most"))
    )
    return neighbour_bounds.filter("least < node AND least < most").count() == 0


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where ``root`` is the smallest id in its component.

    ``raw_edges`` has two id columns and is treated as undirected; self-loops, duplicates and edges with a null
    endpoint are ignored. The number of iterations is logarithmic in component size, and node degree is not limited.
    """
    valid_edges = raw_edges.toDF("one", "other").filter("one != other")
    edges = stage(
        valid_edges.selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        )
    )
    steps = cycle((_large_star, _small_star))
    while not _is_star_forest(edges):
        edges = stage(next(steps)(edges))
    return edges.distinct().toDF("node", "root")

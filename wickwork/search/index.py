"""Approximate cosine search using a persisted inverted file (IVF) index (Jegou, Douze and Schmid, 2011).

Logs are partitioned into cells by nearest centroid. A query probes the nearest cells first, then any that could
still contain a better match. The angle to a cell's centroid minus its radius is a lower bound on the angle to any
of its logs.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from wickwork.ml import pooled
from wickwork.ml.grouped import for_each_group
from wickwork.operators.columns import with_computed
from wickwork.operators.skew import join_lookup
from wickwork.search.ranking import rank_hits
from wickwork.search.vectors import assign_cells_by_dimension, contenders
from wickwork.sources.files import stage, staging
from wickwork.sources.store import Store, Table

# Minimum number of candidate logs to scan per requested hit.
CANDIDATES_PER_HIT = 10

# Tolerance added to a cell's score upper bound, so that rounding never prunes a tied log.
_SLACK = 1e-6

CELLS = Table(
    "index_cells",
    "length int, cell bigint, size bigint, centroid array<float>, radius double",
)
ENTRIES = Table(
    "index_entries",
    "log_id string, embedding array<float>, cell bigint",
    partition_by=("cell",),
)


def _add_normalized_features(df: DataFrame) -> DataFrame:
    """Add the L2-normalized embedding as ``features``."""
    with_norm = with_computed(
        df,
        _norm=F.expr("sqrt(aggregate(embedding, 0D, (total, x) -> total + pow(x, 2)))"),
    )
    return with_norm.withColumn(
        "features", F.expr("transform(embedding, x -> x / _norm)")
    ).drop("_norm")


def _compute_cell_radii(entries: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute each cell's ``radius``: the maximum angle between its centroid and any of its logs."""
    centroids = _add_normalized_features(
        cells.selectExpr("cell", "centroid AS embedding")
    ).selectExpr("cell", "features AS axis")
    members = join_lookup(
        _add_normalized_features(entries), centroids, ["cell"], ["log_id"]
    )
    cosine_sql = "aggregate(zip_with(features, axis, (x, y) -> x * y), 0D, (total, x) -> total + x)"
    return members.groupBy("cell").agg(
        F.expr(f"max({_angle_sql(cosine_sql)}) AS radius")
    )


def _angle_sql(cosine_sql: str) -> str:
    return f"acos(greatest(-1D, least(1D, {cosine_sql})))"


def build_index(
    logs: DataFrame, store: Store, iterations: int = 8, seed: int = 42
) -> None:
    """Build an index over all usable embeddings, overwriting the one in the store.

    Embeddings are grouped by dimension. Each group of n embeddings is clustered into sqrt(n) cells by k-means, fitted
    on the whole group.
    """

    def cluster_group(group: Row, group_df: DataFrame) -> DataFrame:
        num_clusters = math.isqrt(group["count"])
        group_df = _add_normalized_features(group_df)
        if num_clusters < 2:
            return group_df.select("log_id", "embedding", F.lit(0).alias("cluster"))
        model = pooled.fit(
            KMeans(k=num_clusters, maxIter=iterations, seed=seed),
            group_df,
            ("features",),
        )
        return pooled.with_score(group_df, model, "cluster").drop("features")

    logs = assign_cells_by_dimension(logs).selectExpr(
        "log_id", "embedding", "cell AS length"
    )
    with staging(store.spark), store.commit() as commit:
        schema = "log_id string, embedding array<float>, cluster int"
        clustered = for_each_group(
            logs, logs.groupBy("length").count(), cluster_group, schema, ["length"]
        )
        entries = commit.replace(
            ENTRIES,
            clustered.selectExpr(
                "*", "shiftleft(bigint(length), 32) + cluster AS cell"
            ),
        )
        mean = vector_to_array(Summarizer.mean(array_to_vector("features")), "float32")
        cells = (
            _add_normalized_features(entries)
            .groupBy("cell")
            .agg(F.count("*").alias("size"), mean.alias("mean"))
        )
        # Opposite embeddings can average to the zero vector, so fall back to an arbitrary direction.
        centroid_sql = "IF(exists(mean, x -> x != 0), mean, array_repeat(1F, size(mean))) AS centroid"
        cells = stage(
            cells.selectExpr("cell", "size", "size(mean) AS length", centroid_sql)
        )
        commit.replace(CELLS, cells.join(_compute_cell_radii(entries, cells), "cell"))


def search_index(
    searches: DataFrame, store: Store, probes: int | None = None
) -> DataFrame:
    """Return the ``top_k`` logs for each search, with exact scores.

    The nearest cells are probed until there are enough candidates, followed by every cell whose score upper bound
    reaches the lowest top-k score so far. Results therefore match an exact search, but poorly clustered embeddings
    cause more cells to be scanned.

    If ``probes`` is set, only that many nearest cells are probed, or more if needed for enough candidates. A search
    returns the same number of hits but misses better matches in other cells. Searches with a null ``top_k`` are
    skipped, since they request every log and cannot benefit from an index.
    """
    queries = assign_cells_by_dimension(searches.filter("top_k > 0")).select(
        "request_id", "top_k", "embedding", "cell"
    )
    cells = store.read(CELLS).withColumn("log_id", F.col("cell").cast("string"))
    entries = store.read(ENTRIES)
    centroids = cells.selectExpr("length AS cell", "log_id", "centroid AS embedding")
    similarities = contenders(
        queries.withColumn("top_k", F.lit(None).cast("int")), centroids
    ).drop("top_k")

    def probe_cells(selected_cells: DataFrame) -> DataFrame:
        return contenders(stage(selected_cells.select(*queries.columns)), entries)

    similarity_window = Window.partitionBy("request_id").orderBy(
        F.desc("score"), "cell"
    )
    ranked_cells = stage(
        similarities.join(cells.drop("centroid"), "log_id").withColumns(
            {
                "turn": F.row_number().over(similarity_window),
                "read": F.sum("size").over(similarity_window),
            }
        )
    ).join(queries.drop("cell"), "request_id")
    is_initial_probe = F.expr(
        f"turn <= {probes or 0} OR read - size < {CANDIDATES_PER_HIT}L * top_k"
    )
    hits = probe_cells(ranked_cells.filter(is_initial_probe))
    if probes is None:
        hits = stage(hits)
        thresholds = (
            rank_hits(hits, queries)
            .groupBy("request_id")
            .agg(F.min("score").alias("bar"))
        )
        # A cell stored without a radius could contain any log, so it is never pruned.
        upper_bound_sql = (
            f"cos(greatest(0D, {_angle_sql('score')} - coalesce(radius, pi())))"
        )
        extra_cells = (
            ranked_cells.filter(~is_initial_probe)
            .join(thresholds, "request_id")
            .filter(f"{upper_bound_sql} + {_SLACK} >= bar")
        )
        hits = hits.unionByName(probe_cells(extra_cells))
    return rank_hits(hits, queries)

"""Shared helpers for random forests and boosted trees stored as ``trees.TREE_SCHEMA`` rows."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wickwork.functions.vectors import to_matrix
from wickwork.ml.trees import predict_ensemble
from wickwork.schemas import PRODUCT_KEY
from wickwork.sources.files import new_staging_path


def extract_tree_rows(
    spark: SparkSession, model: Model, kind: str, value_expr: str
) -> DataFrame:
    """Convert an MLlib ensemble to tree rows via its saved node table. ``value_expr`` is SQL for a node's value."""
    path = new_staging_path(spark)
    model.save(path)
    return nodes_to_tree_rows(spark.read.parquet(f"{path}/data"), kind, value_expr)


def nodes_to_tree_rows(
    saved_nodes: DataFrame, kind: str, value_expr: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Convert the node tables of saved ensembles to tree rows. ``keys`` identify each ensemble."""
    node_expr = f"""struct(
        IF(leftChild < 0, -1, split.featureIndex) AS feature,
        coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold,
        leftChild AS left, rightChild AS right, {value_expr} AS value, greatest(gain, 0D) * rawCount AS gain)"""
    nodes_by_tree = saved_nodes.selectExpr(
        *keys, "treeID AS tree", "nodeData.*"
    ).groupBy(*keys, "tree")
    trees = nodes_by_tree.agg(
        F.expr(
            f"sort_array(collect_list(struct(id, {node_expr} AS node))).node AS nodes"
        )
    )
    return trees.select(*keys, F.lit(kind).alias("kind"), "tree", "nodes")


def with_tree_score(samples: DataFrame, trees: DataFrame) -> DataFrame:
    """Add a ``score`` column from a single ensemble. Its hyperparameters bound its size, so it is safe to broadcast."""
    broadcast_trees = samples.sparkSession.sparkContext.broadcast(trees.toArrow())
    score_udf = F.arrow_udf(
        lambda features: pa.array(
            predict_ensemble(broadcast_trees.value, to_matrix(features))
        ),
        "double",
    )
    return samples.withColumn("score", score_udf("features"))


def compute_feature_importances(
    trees: DataFrame, feature_names: Sequence[str], keys: Sequence[str] = PRODUCT_KEY
) -> DataFrame:
    """Compute each feature's share of the total split gain in each group's model; all 0 if the model has no splits."""
    gains = F.array(
        *(
            F.expr(f"sum(IF(feature = {index}, gain, 0D))")
            for index in range(len(feature_names))
        )
    )
    feature_gains = (
        trees.select(*keys, F.inline("nodes"))
        .groupBy(*keys)
        .agg(gains.alias("gains"))
        .selectExpr(*keys, "posexplode(gains) AS (index, gain)")
    )
    importance = F.try_divide("gain", F.sum("gain").over(Window.partitionBy(*keys)))
    return feature_gains.select(
        *keys,
        (F.col("index") + 1).alias("feature_index"),
        F.get(F.lit(list(feature_names)), "index").alias("feature"),
        F.coalesce(importance, F.lit(0.0)).alias("importance"),
    )

"""Binary classification metrics, computed for many models at once.

The input has a ``label``, a ``score`` (the probability of class 1) and the grouping columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.functions.features import predicted_class
from wickwork.functions.numbers import is_finite
from wickwork.operators.ordering import (
    ROWS_PER_RANGE,
    compute_range_bounds,
    with_range_id,
)

CONFUSION_COLUMNS = (
    "true_positive",
    "true_negative",
    "false_positive",
    "false_negative",
)


def is_usable() -> Column:
    """Return whether a row has a label of 0 or 1 and a finite score; null if either is missing."""
    return F.col("label").isin(0, 1) & is_finite("score")


def compute_confusion_matrix(
    scores: DataFrame, keys: Sequence[str], threshold: float = 0.5
) -> DataFrame:
    """Compute the confusion matrix, accuracy and number of skipped invalid rows for each group."""
    predictions = scores.withColumn(
        "predicted", F.when(is_usable(), predicted_class(F.col("score"), threshold))
    )
    counts = predictions.groupBy(*keys).agg(
        F.expr("count(predicted) AS n_samples"),
        F.expr("count_if(predicted IS NULL) AS n_skipped"),
        F.expr("count_if(predicted = label) AS n_correct"),
        F.expr("count_if(predicted = 1 AND label = 1) AS true_positive"),
        F.expr("count_if(predicted = 0 AND label = 0) AS true_negative"),
        F.expr("count_if(predicted = 1 AND label = 0) AS false_positive"),
        F.expr("count_if(predicted = 0 AND label = 1) AS false_negative"),
    )
    return counts.withColumn("accuracy", F.try_divide("n_correct", "n_samples"))


def _count_labels_by_score(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys, "score").agg(
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
    )


def _count_preceding_negatives(keys: Sequence[str], order_by: str) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(
        F.sum("negatives").over(preceding_window).cast("double"), F.lit(0.0)
    )


def _wins(keys: Sequence[str]) -> Column:
    """Count concordant pairs between a score's positives and the negatives in its partition; ties count as half."""
    return F.col("positives") * (
        _count_preceding_negatives(keys, "score") + F.col("negatives") / 2
    )


def evaluate(
    scores: DataFrame,
    keys: Sequence[str],
    threshold: float = 0.5,
    range_rows: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Compute the exact ROC AUC, class counts, confusion matrix and accuracy for each group.

    AUC is the fraction of positive-negative pairs that are ranked correctly (Hanley and McNeil, 1982), and is null
    for a single-class group. Pairs are counted without being materialised: equal scores are aggregated before the
    shuffle, pairs within a score range come from a running sum, and pairs across ranges come from range totals.
    """
    valid_scores = scores.filter(is_usable()).select(*keys, "score", "label")
    order_by = (*keys, "score")
    bounds = compute_range_bounds(valid_scores, order_by, range_rows)
    label_counts = with_range_id(
        _count_labels_by_score(valid_scores, keys), order_by, bounds
    )
    predicted = predicted_class(F.col("score"), threshold)
    range_totals = (
        label_counts.withColumn("wins", _wins((*keys, "_range") if bounds else keys))
        .groupBy(*keys, "_range")
        .agg(
            *(F.sum(name).alias(name) for name in ("wins", "positives", "negatives")),
            F.sum(predicted * F.col("positives")).alias("hits"),
            F.sum(predicted * F.col("negatives")).alias("false_alarms"),
        )
    )
    return (
        range_totals.withColumn("below", _count_preceding_negatives(keys, "_range"))
        .groupBy(*keys)
        .agg(
            F.expr("sum(positives + negatives) AS n_samples"),
            F.expr("sum(positives) AS n_positive"),
            F.expr("sum(negatives) AS n_negative"),
            F.expr("sum(hits) AS true_positive"),
            F.expr("sum(negatives - false_alarms) AS true_negative"),
            F.expr("sum(false_alarms) AS false_positive"),
            F.expr("sum(positives - hits) AS false_negative"),
            F.expr(
                "sum(hits + negatives - false_alarms) / sum(positives + negatives) AS accuracy"
            ),
            F.expr(
                "try_divide(sum(wins + positives * below), double(sum(positives)) * sum(negatives)) AS auc"
            ),
        )
    )


def estimate_auc(
    scores: DataFrame, keys: Sequence[str], error: float = 0.002
) -> DataFrame:
    """Compute each group's class counts and its AUC to within ``error``, in one pass that shuffles only sketches.

    Each class is approximated by evenly spaced quantiles of its scores. The bound is a rank error, so it holds
    regardless of ties or skew in the scores.
    """
    num_quantiles = round(1.5 / error)
    probs = F.expr(
        f"array({', '.join(f'{(i + 0.5) / num_quantiles}D' for i in range(num_quantiles))})"
    )
    class_scores = [F.expr(f"IF(label = {label}, score, NULL)") for label in (0, 1)]
    sketches = (
        scores.filter(is_usable())
        .groupBy(*keys)
        .agg(
            F.expr("count_if(label = 1) AS n_positive"),
            F.expr("count_if(label = 0) AS n_negative"),
            F.array(
                *(
                    F.percentile_approx(col, probs, 4 * num_quantiles)
                    for col in class_scores
                )
            ).alias("classes"),
        )
    )
    group_by = (*keys, "n_positive", "n_negative")
    quantiles = sketches.selectExpr(*group_by, "posexplode(classes) AS (label, scores)")
    counts = _count_labels_by_score(
        quantiles.selectExpr(*group_by, "label", "explode(scores) AS score"), group_by
    )
    auc = F.expr("try_divide(sum(wins), sum(positives) * sum(negatives)) AS auc")
    return counts.withColumn("wins", _wins(keys)).groupBy(*group_by).agg(auc)

"""Evaluation metrics for deployed models, computed from recorded scores and ground-truth labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.functions.features import predicted_class
from wickwork.functions.numbers import finite_or_null
from wickwork.functions.times import utc_date
from wickwork.operators.metrics import (
    CONFUSION_COLUMNS,
    compute_confusion_matrix,
    estimate_auc,
    evaluate,
    is_usable,
)
from wickwork.schemas import PRODUCT_KEY
from wickwork.sources.tables import read_table

_MODEL = (*PRODUCT_KEY, "model_version")


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def _read_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(spark, data_dir).filter("split = 'validation'").filter(is_usable())


def classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class for each score: 1 if above 0.5, otherwise 0, or null if the score is not finite."""
    predicted = predicted_class(finite_or_null("score")).alias("predicted")
    return _scores(spark, data_dir).select("score_id", *_MODEL, "label", predicted)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per model and split, with the number of rows skipped for an invalid label or score."""
    return compute_confusion_matrix(_scores(spark, data_dir), (*_MODEL, "split")).drop(
        *CONFUSION_COLUMNS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model on the validation split."""
    return compute_confusion_matrix(
        _read_validation_scores(spark, data_dir), _MODEL
    ).select(*_MODEL, *CONFUSION_COLUMNS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve per model and split."""
    keys = (*_MODEL, "split")
    return evaluate(_scores(spark, data_dir), keys).select(
        *keys, "n_positive", "n_negative", "auc"
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUC per model version and split in a single pass, pooled across products."""
    return estimate_auc(_scores(spark, data_dir), ("model_version", "split"))


def weekly_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation accuracy and AUC per provider, model version and UTC week, pooled across products."""
    keys = ["provider", "model_version", "week"]
    scores = _read_validation_scores(spark, data_dir).withColumn(
        "week", F.trunc(utc_date("scored_at"), "week")
    )
    product_counts = scores.groupBy(*keys).agg(
        F.count_distinct("product_id").alias("n_products")
    )
    return (
        evaluate(scores, keys)
        .join(product_counts, keys)
        .select(*keys, "n_samples", "n_products", "accuracy", "auc")
    )

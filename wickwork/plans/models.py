"""Train, save and apply classifiers for order side (buy/sell) and candle trend (up/down)."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LinearSVC
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.concurrency import run_concurrently
from wickwork.functions.features import predicted_class
from wickwork.functions.times import DAY, seconds
from wickwork.jobs.classifiers import save_classifier
from wickwork.jobs.conversion import load_samples
from wickwork.jobs.pooled_training import (
    boost,
    retrain_monthly,
    train_forest,
    train_versions,
    tune_depth,
)
from wickwork.jobs.scoring import PREDICTION_TASKS, run_predictions, score_files
from wickwork.jobs.training import (
    TRAINING_TASKS,
    collect_and_train,
    fit_logistic_products,
    fit_products,
    run_training,
    train_from_candle_files,
    train_from_files,
)
from wickwork.ml.boosting import Boosting
from wickwork.ml.ensembles import compute_feature_importances
from wickwork.ml.forest import Forest
from wickwork.ml.grouped import fit_groups, count_samples
from wickwork.ml.logistic import Logistic
from wickwork.ml.pooled import UNVERSIONED, load_model, with_score
from wickwork.operators.candles import clean_series, newest
from wickwork.operators.datasets import SPLITS
from wickwork.operators.forecasting import build_forecast_samples
from wickwork.operators.orders import build_order_samples
from wickwork.operators.skew import materialize_lookup
from wickwork.schemas import ORDER_FEATURES, PRODUCT_KEY
from wickwork.sources.files import stage, staging
from wickwork.sources.store import Store
from wickwork.sources.tables import create_literal_df, read_for_parsing, read_table

ORDER_MODEL = "order_side"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "dataset_lines")


def _samples(
    spark: SparkSession, data_dir: str, *folders: str
) -> tuple[DataFrame, Store]:
    store = Store.fresh(spark, "models")
    return load_samples(_lines(spark, data_dir), store, folders), store


def _get_forest_model_store(spark: SparkSession, data_dir: str) -> Store:
    with staging(spark):
        samples, store = _samples(spark, data_dir, "train")
        fit_products(samples, store)
    return store


def train_product_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and evaluate a buy/sell random forest per product, returning metrics from the JSON reports."""
    reports = train_from_files(
        _lines(spark, data_dir), Store.fresh(spark, "models")
    ).reports
    count_columns = ("feature_count", "training_samples", "validation_samples")
    metric_columns = (
        "train_accuracy",
        "val_accuracy",
        "train_auc",
        "val_auc",
        "confusion_matrix.*",
    )
    return reports.select(
        *PRODUCT_KEY, "status", *count_columns, *metric_columns, "model_path"
    )


def run_training_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the queued training tasks with boosted trees and return the outcome of each task."""
    store = Store.fresh(spark, "models")
    run_training(
        read_table(spark, data_dir, "task_messages"), _lines(spark, data_dir), store
    )
    return store.read(TRAINING_TASKS).drop("training_seconds")


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a random forest per product, then reload the models to score the prediction files in input order."""
    scores = score_files(
        _lines(spark, data_dir),
        _get_forest_model_store(spark, data_dir),
        Store.fresh(spark, "scores"),
    )
    return scores.drop("model_version", "score_type")


def score_any_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save three types of classifier, then load each from storage and score the prediction files with it.

    ``logistic`` and ``margin`` (a linear SVM that only outputs class labels) are trained per product.
    ``boosted`` is pooled across products.
    """
    with staging(spark):
        samples, model_store = _samples(spark, data_dir, *SPLITS)
        save_classifier(samples, model_store, Logistic(), "logistic")
        save_classifier(samples, model_store, Boosting(), "boosted", pooled=True)
        save_classifier(
            samples, model_store, LinearSVC(maxIter=20, regParam=0.001), "margin"
        )
    scores = score_files(
        _lines(spark, data_dir),
        model_store,
        Store.fresh(spark, "scores"),
        "logistic",
        "boosted",
        "margin",
    )
    renamed = scores.withColumnRenamed("model_version", "model_name")
    return renamed.select(
        "line_id",
        "model_name",
        *PRODUCT_KEY,
        "position",
        "label",
        "score_type",
        "score",
    )


def prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a random forest per product, then report the model's validation metrics for each queued prediction task."""
    output_store = Store.fresh(spark, "scores")
    tasks = read_table(spark, data_dir, "task_messages")
    run_predictions(
        tasks,
        _lines(spark, data_dir),
        _get_forest_model_store(spark, data_dir),
        output_store,
    )
    return (
        output_store.read(PREDICTION_TASKS)
        .select("*", "confusion_matrix.*")
        .drop("confusion_matrix")
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the importance of each order feature in each product's random forest."""
    samples, _ = _samples(spark, data_dir, "train")
    return compute_feature_importances(
        fit_groups(samples, materialize_lookup(count_samples(samples)), Forest()),
        ORDER_FEATURES,
    )


def fit_logistic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularized logistic regression per product to convergence, using standardized features."""
    with staging(spark):
        models = fit_logistic_products(*_samples(spark, data_dir, "train"))
    return models.select(
        *PRODUCT_KEY, "training_samples", "objective", "intercept", "weights"
    )


def collect_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest orders from raw messages, train a random forest per product on the stored data, and score every order."""
    scores = collect_and_train(
        read_table(spark, data_dir, "collection_messages"), Store.fresh(spark, "models")
    ).scores
    return scores.select(
        "message_id", "position", *PRODUCT_KEY, "split", "label", "score"
    )


def train_candle_trend_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an up/down random forest per product on the first 67% of its candle files, and score every line.

    The label and the features come from the same candle, so this is not a forecast. See ``forecast_next_trend``.
    """
    return train_from_candle_files(
        _lines(spark, data_dir), Store.fresh(spark, "models")
    ).scores


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a single buy/sell random forest on orders from all products, and score the validation set."""
    samples, store = _samples(spark, data_dir, *SPLITS)
    model = train_forest(samples, store, ORDER_MODEL)
    validation_samples = (
        samples.filter("split = 'validation'") if model else samples.limit(0)
    )
    predicted = predicted_class(F.col("score")).alias("predicted")
    return with_score(validation_samples, model).select(
        "line_id", *PRODUCT_KEY, "label", "score", predicted
    )


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation scores of two model versions, before and after a save/load round trip."""
    samples, store = _samples(spark, data_dir, *SPLITS)
    fitted_models = train_versions(
        samples,
        store,
        ORDER_MODEL,
        {None: Forest(max_depth=5), "2": Forest(max_depth=6)},
    )

    def score_round_trip(version: str | None) -> DataFrame:
        df = samples.filter("split = 'validation'")
        df = df.select(
            "line_id", F.lit(version or UNVERSIONED).alias("model_version"), "features"
        )
        df = with_score(df, fitted_models[version], "score_before")
        return with_score(
            df, load_model(store, ORDER_MODEL, version), "score_after"
        ).drop("features")

    empty_df = create_literal_df(
        spark,
        [],
        "line_id bigint, model_version string, score_before double, score_after double",
    )
    return reduce(
        DataFrame.union,
        run_concurrently(spark, score_round_trip, fitted_models),
        empty_df,
    )


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search four tree depths for the pooled random forest on the validation set, and save the best model."""
    with staging(spark):
        return tune_depth(
            *_samples(spark, data_dir, *SPLITS), ORDER_MODEL, (3, 5, 6, 8)
        )


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learning curve of boosted trees trained on all orders, with early stopping on validation AUC."""
    with staging(spark):
        return boost(*_samples(spark, data_dir, *SPLITS))


def forecast_next_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the next candle rises for the last 40 days, using a forest fit on earlier data."""
    candles = read_table(spark, data_dir, "candles")
    samples = stage(
        build_forecast_samples(
            clean_series(candles), newest(candles) - seconds(40 * DAY)
        )
    )
    model = train_forest(samples, Store.fresh(spark, "models"), "next_trend")
    return with_score(samples.filter("split = 'validation'"), model).drop(
        "split", "features"
    )


def rolling_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain a random forest each month on the preceding 60 days, and score that month's order reports with it."""
    reports = read_table(spark, data_dir, "exchange_orders").dropDuplicates(
        ["record_id"]
    )
    samples = build_order_samples(reports).drop(*PRODUCT_KEY)
    scored = retrain_monthly(samples, Store.fresh(spark, "models"), ORDER_MODEL)
    return scored.select(
        "record_id", "model_month", "training_samples", "label", "score"
    )

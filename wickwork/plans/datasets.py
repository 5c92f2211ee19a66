"""Queries that read, convert, profile and maintain stored datasets and tables, and build feature vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.functions import features
from wickwork.functions.indicators import CANDLE_INDICATORS
from wickwork.functions.times import DAY, seconds, utc_date
from wickwork.jobs.candles import (
    CANDLES,
    INDICATORS,
    upsert_candles,
    refresh_indicators,
)
from wickwork.jobs.conversion import (
    conversion_outcomes,
    convert_folder,
    load_csv,
    load_libsvm,
    run_conversions,
)
from wickwork.jobs.maintenance import pack, read_compacted_lines, retain
from wickwork.operators.candles import newest
from wickwork.operators.datasets import (
    LIBSVM_FOLDERS,
    SPLITS,
    compute_feature_deciles,
    get_latest_files,
    split_files_into_lines,
    parse_libsvm,
    profile_datasets,
)
from wickwork.schemas import DATASET_KEY, LINE_ORDER_COLUMNS, OHLCV, PRODUCT_KEY
from wickwork.sources.store import Store
from wickwork.sources.tables import read_for_parsing, read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "dataset_lines")


def _convert_dataset(spark: SparkSession, data_dir: str, data_type: str) -> DataFrame:
    converted_df = convert_folder(
        _lines(spark, data_dir), Store.fresh(spark, "conversion"), data_type
    )
    return converted_df.select(
        *PRODUCT_KEY, *LINE_ORDER_COLUMNS, "label", "features", "libsvm_line"
    )


def read_dataset_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the latest version of each dataset file, plus one row per file with an invalid path."""
    return split_files_into_lines(
        get_latest_files(read_table(spark, data_dir, "dataset_files"))
    ).drop("line_id")


def read_csv_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the candle and order CSV files into typed rows. Malformed lines are flagged and quarantined."""
    parsed_df = load_csv(_lines(spark, data_dir), Store.fresh(spark, "csv"))
    return parsed_df.select(
        *PRODUCT_KEY,
        "data_type",
        *LINE_ORDER_COLUMNS,
        "status",
        "numbers",
        "label_text",
    )


def read_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse train, validation and predict files into labelled vectors. Malformed lines are flagged and quarantined."""
    parsed_df = load_libsvm(
        _lines(spark, data_dir), Store.fresh(spark, "libsvm"), LIBSVM_FOLDERS
    )
    return parsed_df.select(
        *DATASET_KEY, *LINE_ORDER_COLUMNS, "well_formed", "label", "features"
    )


def convert_order_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each product's order CSV files to LIBSVM text, with sells as class 1."""
    return _convert_dataset(spark, data_dir, "order")


def convert_candle_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each product's candle CSV files to LIBSVM text, with the trend ``up`` as class 1."""
    return _convert_dataset(spark, data_dir, "candle")


def run_conversion_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the queued conversion tasks and return the outcome of each."""
    store = Store.fresh(spark, "conversion")
    run_conversions(
        read_table(spark, data_dir, "task_messages"),
        read_table(spark, data_dir, "dataset_lines"),
        store,
    )
    return conversion_outcomes(store).drop("ingest_ts", "source")


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each product's training and validation data, including products whose files are all blank."""
    return profile_datasets(
        _lines(spark, data_dir).filter(F.col("folder").isin(*SPLITS))
    )


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate deciles of each order feature per product and folder, to detect drift between folders."""
    lines_df = _lines(spark, data_dir).filter(F.col("folder").isin(*LIBSVM_FOLDERS))
    return compute_feature_deciles(parse_libsvm(lines_df).filter("well_formed"))


def compact_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each dataset's small files into files of about 1 MB, and read them back."""
    store = Store.fresh(spark, "compaction")
    pack(read_table(spark, data_dir, "dataset_lines"), store)
    return read_compacted_lines(store)


def retain_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 60-day retention relative to the latest ingest time, and report retained and expired line counts."""
    lines_df = read_table(spark, data_dir, "dataset_lines")
    return retain(
        lines_df, Store.fresh(spark, "retention"), newest(lines_df, "ingest_ts")
    )


def merge_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched candles in monthly batches by ingest time, and return the resulting candle table."""
    store = Store.fresh(spark, "candles")
    candles_df = read_table(spark, data_dir, "candles")
    ingest_micros = F.unix_micros("ingest_ts")
    month_bounds_df = candles_df.groupBy(F.trunc(utc_date("ingest_ts"), "month")).agg(
        F.min(ingest_micros), F.max(ingest_micros)
    )
    for _, min_micros, max_micros in sorted(month_bounds_df.collect()):
        in_month = F.col("ingest_ts").between(
            F.timestamp_micros(F.lit(min_micros)), F.timestamp_micros(F.lit(max_micros))
        )
        upsert_candles(candles_df.filter(in_month), store)
    return store.read(CANDLES).select(
        *PRODUCT_KEY, "start", "candle_id", *OHLCV, "ingest_ts"
    )


def refresh_indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the indicator table without the last seven days of ingested candles, then add them incrementally."""
    store = Store.fresh(spark, "indicators")
    candles_df = read_table(spark, data_dir, "candles")
    in_initial_load = F.col("ingest_ts") < newest(candles_df, "ingest_ts") - seconds(
        7 * DAY
    )
    refresh_indicators(candles_df.filter(in_initial_load), store)
    refresh_indicators(candles_df.filter(~in_initial_load), store)
    return store.read(INDICATORS).select(
        *PRODUCT_KEY, "start", "close", *CANDLE_INDICATORS
    )


def candle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched candle's trend, label and six-element feature vector."""
    candles_df = read_table(spark, data_dir, "candles").drop("ingest_ts").distinct()
    return candles_df.select(
        "candle_id",
        *PRODUCT_KEY,
        features.trend().alias("trend"),
        features.is_bullish_candle().cast("int").alias("label"),
        features.candle_vector().alias("features"),
    )


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order report's eight-element feature vector and its collector and converter side labels."""
    side = F.col("side")
    reports_df = read_table(spark, data_dir, "exchange_orders").dropDuplicates(
        ["record_id"]
    )
    return reports_df.select(
        "record_id",
        *PRODUCT_KEY,
        features.order_vector().alias("features"),
        features.collector_label(side).alias("collector_label"),
        features.encode_label(side, features.SIDE_LABELS).alias("converter_label"),
    )


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign order reports to a deterministic 67/33 split, keeping reports from the same message together."""
    reports_df = read_table(spark, data_dir, "exchange_orders").select(
        "record_id", *PRODUCT_KEY, "correlation_id"
    )
    return reports_df.distinct().withColumn(
        "split", features.assign_split(F.col("correlation_id"))
    )

"""Candles, technical indicators and candlestick patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wickwork.functions.indicators import Periods
from wickwork.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    interval_start,
    seconds,
    utc_date,
)
from wickwork.operators.bars import is_valid_trade, resample, build_trade_bars
from wickwork.operators.candles import (
    clean_series,
    get_latest_candles,
    filter_lookback,
    newest,
)
from wickwork.operators.orders import get_latest_reports, parse_reports
from wickwork.operators.patterns import PATTERNS, count_outcomes, flag_patterns
from wickwork.operators.series import (
    with_changes,
    with_close_indicators,
    with_ema,
    with_indicators,
)
from wickwork.operators.skew import materialize_lookup
from wickwork.operators.snapshots import compute_snapshot
from wickwork.operators.trailing import with_candle_as_of, with_trailing_day
from wickwork.schemas import OHLCV, PRODUCT_KEY
from wickwork.sources.files import stage
from wickwork.sources.tables import read_table

_CANDLE = (*PRODUCT_KEY, "start")

# Shorten the periods of indicators a query does not return, so each row needs less close price history.
_AVERAGE_ONLY = Periods(rsi=1)
_LAST_MOVE_ONLY = Periods(average=2, rsi=1)


def _read_series(spark: SparkSession, data_dir: str, *values: str) -> DataFrame:
    return clean_series(read_table(spark, data_dir, "candles")).select(
        *_CANDLE, *values
    )


def _read_last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    candles = read_table(spark, data_dir, "candles")
    return clean_series(filter_lookback(candles, newest(candles)))


def candle_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's cleaned candles for the 24 hours up to the table's latest candle, numbered oldest first."""
    # The lookback leaves at most one day of deduplicated candles per product, which fits in one window partition.
    position = (
        F.row_number()
        .over(Window.partitionBy(*PRODUCT_KEY).orderBy("start"))
        .cast("bigint")
    )
    return _read_last_day(spark, data_dir).select(
        *_CANDLE, position.alias("position"), "candle_id", *OHLCV
    )


def latest_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid candle for each product, regardless of age."""
    return get_latest_candles(read_table(spark, data_dir, "candles")).select(
        *_CANDLE, "candle_id", *OHLCV
    )


def indicator_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eleven current indicators for each product with candles in the table's last 24 hours."""
    return compute_snapshot(_read_last_day(spark, data_dir))


def daily_indicator_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eleven indicators per product and UTC day, using only that day's candles."""
    series = _read_series(spark, data_dir, "close", "volume").withColumn(
        "day", utc_date("start")
    )
    return compute_snapshot(series, (*PRODUCT_KEY, "day"))


def rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-period simple moving average of the close, which is null for a product's first four candles."""
    indicators = with_close_indicators(
        _read_series(spark, data_dir, "close"), _AVERAGE_ONLY
    )
    return indicators.select(*_CANDLE, "close", "rolling_avg")


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the span-5 exponential moving average of the close for each candle."""
    return with_ema(_read_series(spark, data_dir, "close"))


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands: the 5-period mean close plus and minus two sample standard deviations."""
    indicators = with_close_indicators(
        _read_series(spark, data_dir, "close"), _AVERAGE_ONLY
    )
    return indicators.select(
        *_CANDLE, "rolling_avg", "bollinger_upper", "bollinger_lower"
    )


def gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each close-to-close change into a non-negative gain and loss. Both are 0 for a product's first candle."""
    indicators = with_close_indicators(
        _read_series(spark, data_dir, "close"), _LAST_MOVE_ONLY
    )
    return indicators.select(*_CANDLE, "gain", "loss")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period relative strength index for each candle, along with its average gain and loss."""
    indicators = with_close_indicators(_read_series(spark, data_dir, "close"))
    return indicators.select(*_CANDLE, "avg_gain", "avg_loss", "rsi")


def price_volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed change in close and volume between consecutive candles."""
    return with_changes(_read_series(spark, data_dir, "close", "volume")).drop(
        "close", "volume"
    )


def daily_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the highest and lowest close over a trailing 24-hour window for each candle."""
    trailing_stats = with_trailing_day(_read_series(spark, data_dir, "close"))
    return trailing_stats.select(*_CANDLE, "n_candles", "daily_high", "daily_low")


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total gains and total losses over a trailing 24-hour window for each candle."""
    trailing_stats = with_trailing_day(_read_series(spark, data_dir, "close"))
    return trailing_stats.select(
        *_CANDLE, "n_candles", "buying_momentum", "selling_momentum"
    )


def candle_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag doji, hammer, shooting star, and bullish and bearish engulfing patterns on each candle."""
    return flag_patterns(_read_series(spark, data_dir, *OHLCV)).select(
        *_CANDLE, *PATTERNS
    )


def pattern_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pattern is followed by a bullish candle, per product."""
    return count_outcomes(flag_patterns(_read_series(spark, data_dir, *OHLCV)))


def ohlcv_bars(
    spark: SparkSession, data_dir: str, width: int = 5 * MINUTE
) -> DataFrame:
    """Aggregate trades into OHLCV bars of ``width`` seconds, including late arrivals and dropping duplicates."""
    return build_trade_bars(read_table(spark, data_dir, "trades"), width)


def resample_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the stored candles to hourly candles, then roll those up to daily candles."""
    hourly = resample(_read_series(spark, data_dir, *OHLCV), HOUR)
    daily = resample(hourly, DAY)
    combined = hourly.withColumn("granularity", F.lit("hour")).union(
        daily.withColumn("granularity", F.lit("day"))
    )
    return combined.select(*PRODUCT_KEY, "granularity", "start", *OHLCV, "n_candles")


def trades_to_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's current indicators from hourly bars built from the last 24 hours of trades."""
    trades = read_table(spark, data_dir, "trades")
    as_of = interval_start(newest(trades.filter(is_valid_trade()), "traded_at"), HOUR)
    bars = build_trade_bars(
        trades.filter(F.col("traded_at") >= as_of - seconds(DAY - HOUR)), HOUR
    )
    return compute_snapshot(bars.withColumn("as_of", as_of), (*PRODUCT_KEY, "as_of"))


def order_market_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with the close and indicators at its creation time, using an as-of join."""
    reports = parse_reports(
        get_latest_reports(read_table(spark, data_dir, "exchange_orders"))
    )
    orders = stage(reports.select(*PRODUCT_KEY, "order_id", "side", "created_at"))
    traded_products = materialize_lookup(orders.select(*PRODUCT_KEY).distinct())
    candles = read_table(spark, data_dir, "candles").join(
        traded_products, list(PRODUCT_KEY), "left_semi"
    )
    series = with_indicators(clean_series(candles).select(*_CANDLE, "close"))
    return with_candle_as_of(
        orders, series, "created_at", ("close", "rolling_avg", "ema", "rsi")
    )

"""Aggregate trades into candles and resample candles to longer intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.numbers import is_finite
from wickwork.functions.times import MINUTE, interval_start
from wickwork.schemas import PRODUCT_KEY


def is_valid_trade() -> Column:
    """Return whether price and size are both finite and positive; null if either is missing."""
    return (
        (F.col("price") > 0)
        & is_finite("price")
        & (F.col("size") > 0)
        & is_finite("size")
    )


def trade_sequence() -> Column:
    """Return a numeric sort key that orders trades by time, then id.

    A struct would give the same order, but would replace the hash aggregation with a sort of all trades.
    """
    return F.expr(
        f"CAST(unix_micros(traded_at) AS decimal(19, 0)) * {2**64} + trade_id"
    )


def bar_aggregates(sequence: Column) -> list[Column]:
    """Return the OHLCV and trade count aggregates for a group of trades."""
    return [
        F.min_by("price", sequence).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", sequence).alias("close"),
        F.sum("size").alias("volume"),
        F.count("*").alias("n_trades"),
    ]


def build_partial_bars(trades: DataFrame, interval_seconds: int) -> DataFrame:
    """Aggregate deduplicated, valid trades into candles, keeping the first and last trade sequence for later merging."""
    sequence = trade_sequence()
    sequence_bounds = (
        F.min(sequence).alias("first_sequence"),
        F.max(sequence).alias("last_sequence"),
    )
    return trades.groupBy(
        *PRODUCT_KEY, interval_start("traded_at", interval_seconds).alias("start")
    ).agg(*bar_aggregates(sequence), *sequence_bounds)


def merge_bars(bars: DataFrame) -> DataFrame:
    """Merge ``build_partial_bars`` outputs by product and interval. They must come from disjoint sets of trades."""
    return bars.groupBy(*PRODUCT_KEY, "start").agg(
        F.min_by("open", "first_sequence").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "last_sequence").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("n_trades").alias("n_trades"),
        F.min("first_sequence").alias("first_sequence"),
        F.max("last_sequence").alias("last_sequence"),
    )


def build_trade_bars(
    trades: DataFrame, interval_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Build one candle per product and interval with trades, after dropping invalid and duplicate trades."""
    valid_trades = (
        trades.filter(is_valid_trade())
        .select("trade_id", *PRODUCT_KEY, "traded_at", "price", "size")
        .distinct()
    )
    return build_partial_bars(valid_trades, interval_seconds).drop(
        "first_sequence", "last_sequence"
    )


def resample(series: DataFrame, interval_seconds: int) -> DataFrame:
    """Resample a series to candles of ``interval_seconds``, ignoring nulls in each column.

    The result is itself a series and can be resampled again; ``n_candles`` always counts the original rows.
    """
    candle_count = F.sum("n_candles") if "n_candles" in series.columns else F.count("*")
    candles = series.withColumnRenamed("start", "_start")
    return candles.groupBy(
        *PRODUCT_KEY, interval_start("_start", interval_seconds).alias("start")
    ).agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("_start"))).alias(
            "open"
        ),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "_start").alias("close"),
        F.sum("volume").alias("volume"),
        candle_count.alias("n_candles"),
    )

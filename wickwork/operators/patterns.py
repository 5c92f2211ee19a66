"""Detect candlestick patterns and aggregate their next-candle outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.features import is_bullish_candle
from wickwork.operators.series import with_lag_lead
from wickwork.schemas import PRODUCT_KEY

PATTERNS = ("doji", "hammer", "shooting_star", "bullish_engulfing", "bearish_engulfing")


def flag_patterns(
    series: DataFrame, max_body_ratio: float = 0.1, min_shadow_ratio: float = 2.0
) -> DataFrame:
    """Return one row per candle with a flag per pattern and ``next_up``: whether the next candle, if any, is bullish.

    A doji's body is at most ``max_body_ratio`` of its range. A hammer's lower shadow is at least
    ``min_shadow_ratio`` times its body, and its upper shadow is no longer than its body; a shooting star is the
    mirror image. An engulfing candle's body strictly contains the previous body, which has the opposite direction.
    Candles with missing or inconsistent prices are excluded from all patterns.
    """
    is_valid = "high > low AND high >= greatest(open, close) AND low <= least(open, close) AND open IS NOT NULL"
    candles = series.select(
        *PRODUCT_KEY,
        "start",
        F.expr(f"IF({is_valid}, struct(open, high, low, close), NULL)").alias("shape"),
        is_bullish_candle().alias("up"),
    )
    curr, prev = F.col("shape"), F.col("shape_1")
    body = F.abs(curr.close - curr.open)
    upper_shadow = curr.high - F.greatest(curr.open, curr.close)
    lower_shadow = F.least(curr.open, curr.close) - curr.low
    flags = {
        "doji": body <= max_body_ratio * (curr.high - curr.low),
        "hammer": (body > 0)
        & (lower_shadow >= min_shadow_ratio * body)
        & (upper_shadow <= body),
        "shooting_star": (body > 0)
        & (upper_shadow >= min_shadow_ratio * body)
        & (lower_shadow <= body),
        "bullish_engulfing": (prev.close < prev.open)
        & (curr.open < prev.close)
        & (curr.close > prev.open),
        "bearish_engulfing": (prev.close > prev.open)
        & (curr.open > prev.close)
        & (curr.close < prev.open),
    }
    return with_lag_lead(candles, {"shape": 1}, ahead=["up"]).select(
        *PRODUCT_KEY,
        "start",
        *(F.coalesce(flags[name], F.lit(False)).alias(name) for name in PATTERNS),
        "next_up",
    )


def count_outcomes(flagged: DataFrame) -> DataFrame:
    """Count each pattern's occurrences per product, and how often the next candle was bullish."""
    matched_patterns = F.array(*(F.when(F.col(name), name) for name in PATTERNS))
    return (
        flagged.select(
            *PRODUCT_KEY, F.explode(matched_patterns).alias("pattern"), "next_up"
        )
        .filter("pattern IS NOT NULL")
        .groupBy(*PRODUCT_KEY, "pattern")
        .agg(
            F.count("*").alias("n_occurrences"),
            F.count("next_up").alias("n_followed"),
            F.count_if("next_up").alias("n_next_up"),
        )
        .withColumn("up_share", F.try_divide("n_next_up", "n_followed"))
    )

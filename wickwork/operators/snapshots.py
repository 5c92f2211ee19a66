"""Compute a product's eleven snapshot indicators from one day of candles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.indicators import (
    SNAPSHOT_INDICATORS,
    DEFAULT_PERIODS,
    Periods,
    with_formulas,
)
from wickwork.schemas import PRODUCT_KEY


def finalize_snapshot(
    summary_df: DataFrame, passthrough_cols: Sequence[str], periods: Periods
) -> DataFrame:
    """Add the indicators derived from ``closes``, and set all indicators to null if there are too few candles."""
    indicator_exprs = (
        f"IF(n_candles >= {periods.least_candles}, {name}, NULL) AS {name}"
        for name in SNAPSHOT_INDICATORS
    )
    return with_formulas(summary_df, periods).selectExpr(
        *passthrough_cols, "n_candles", *indicator_exprs
    )


def compute_snapshot(
    series_df: DataFrame,
    keys: Sequence[str] = PRODUCT_KEY,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Compute one row of indicators per group, using only that group's candles.

    A group must not span more than one day of one product: apply ``filter_lookback`` first, or include the day in
    ``keys``. The EMA is seeded with the group's first close, and earlier price changes are ignored. The high and
    low are taken from the closing prices.
    """
    desc_window = f"PARTITION BY {', '.join(keys)} ORDER BY start DESC"
    deltas_df = series_df.selectExpr(
        *keys,
        "close",
        f"row_number() OVER ({desc_window}) - 1 AS age",
        f"close - lead(close) OVER ({desc_window}) AS move",
        f"volume - lead(volume) OVER ({desc_window}) AS volume_move",
    )
    close_exprs = [
        f"max(IF(age = {age}, close, NULL))" for age in range(periods.closes)
    ]
    agg_exprs = (
        "count(*) AS n_candles",
        f"array({', '.join(close_exprs)}) AS closes",
        f"{close_exprs[0]} - coalesce(sum(move * pow({periods.decay}D, age + 1)), 0D) AS ema",
        "max(IF(age = 0, volume_move, NULL)) AS volume_change",
        "max(close) AS daily_high",
        "min(close) AS daily_low",
        "sum(greatest(move, 0D)) AS buying_momentum",
        "sum(greatest(-move, 0D)) AS selling_momentum",
    )
    return finalize_snapshot(
        deltas_df.groupBy(*keys).agg(*map(F.expr, agg_exprs)), keys, periods
    )

"""Build samples for predicting whether a product's next candle is bullish."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.features import is_bullish_candle
from wickwork.operators.series import with_indicators
from wickwork.schemas import OHLCV, PRODUCT_KEY

# Features are ratios so that products at any price level can share a model. None of them uses future candles.
FORECAST_FEATURES = (
    "try_divide(close, open) - 1",
    "try_divide(close, close - price_change) - 1",
    "try_divide(close, rolling_avg) - 1",
    "try_divide(close, ema) - 1",
    "try_divide(close - rolling_avg, bollinger_upper - rolling_avg)",
    "try_divide(close - open, high - low)",
    "try_divide(avg_gain - avg_loss, avg_gain + avg_loss)",
)

# Ratios are clipped to this magnitude because implausible prices could make them infinite.
_FEATURE_LIMIT = 1_000_000


def build_forecast_samples(series: DataFrame, cutoff: Column) -> DataFrame:
    """Label each candle with the next candle's trend and split by time, dropping candles with no successor.

    A sample is ``train`` if the next candle starts at or before ``cutoff``, and ``validation`` if its own candle
    starts after it. The one candle per product in between is dropped so that no later data leaks into training.
    """
    candles = series.select(
        *PRODUCT_KEY, "start", *OHLCV, is_bullish_candle().alias("up")
    ).drop("volume")
    features = (
        f"greatest(least(coalesce({ratio}, 0D), {_FEATURE_LIMIT}), -{_FEATURE_LIMIT})"
        for ratio in FORECAST_FEATURES
    )
    split = F.when(F.col("next_start") <= cutoff, "train").when(
        F.col("start") > cutoff, "validation"
    )
    df = with_indicators(candles, ahead=("start", "up")).withColumn("split", split)
    return df.filter("next_start IS NOT NULL AND split IS NOT NULL").selectExpr(
        *PRODUCT_KEY,
        "start",
        "split",
        "int(next_up) AS label",
        f"array({', '.join(features)}) AS features",
    )

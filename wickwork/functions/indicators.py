"""Indicator formulas over a product's most recent closing prices.

Series, snapshots, point-in-time lookups and streams share these formulas. Each builds its own array
column ``closes`` (newest first, with null or missing elements before the start of the series).
The formulas are unrolled per element so that they support whole-stage code generation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

CANDLE_INDICATORS = (
    "rolling_avg",
    "ema",
    "rsi",
    "bollinger_upper",
    "bollinger_lower",
    "price_change",
    "volume_change",
)
SNAPSHOT_INDICATORS = (
    *CANDLE_INDICATORS,
    "daily_high",
    "daily_low",
    "buying_momentum",
    "selling_momentum",
)
CLOSE_INDICATORS = (
    "rolling_avg",
    "bollinger_upper",
    "bollinger_lower",
    "price_change",
    "gain",
    "loss",
    "avg_gain",
    "avg_loss",
    "rsi",
)

_MIN_WEIGHT = 1e-150


@dataclass(frozen=True)
class Periods:
    """Indicator settings. Window lengths are measured in candles, not time."""

    average: int = 5
    ema_span: int = 5
    rsi: int = 14
    band_deviations: float = 2.0
    least_candles: int = 5

    def __post_init__(self) -> None:
        if self.average < 2 or self.ema_span < 2 or self.rsi < 1:
            raise ValueError(
                "average and ema_span must be at least 2, and rsi at least 1"
            )

    @property
    def closes(self) -> int:
        """Number of closing prices the formulas require, including the current one."""
        return max(self.average, self.rsi + 1)

    @property
    def decay(self) -> float:
        """EMA decay factor: the weight given to the previous EMA value."""
        return 1 - 2 / (self.ema_span + 1)

    @property
    def stretch(self) -> int:
        """Maximum number of candles whose EMA weights fit in one double-precision running sum."""
        return int(math.log(_MIN_WEIGHT) / math.log(self.decay))


DEFAULT_PERIODS = Periods()


def with_formulas(df: DataFrame, periods: Periods = DEFAULT_PERIODS) -> DataFrame:
    """Add the ``CLOSE_INDICATORS`` columns, which depend only on the ``closes`` column.

    The RSI uses simple averages rather than Wilder's smoothing, and is null when the window has no losses.
    """
    closes = [f"get(closes, {lag})" for lag in range(periods.closes)]
    window_closes = closes[: periods.average]
    # Sum offsets from the latest close so that the mean and bands of a constant series stay exact.
    offset_sum = " + ".join(f"({close} - {closes[0]})" for close in window_closes[1:])
    sum_of_squares = " + ".join(
        f"pow({close} - rolling_avg, 2)" for close in window_closes
    )

    close_pairs = list(pairwise(closes))[: periods.rsi]
    gains = [
        f"greatest({current} - {previous}, 0D)" for current, previous in close_pairs
    ]
    losses = [
        f"greatest({previous} - {current}, 0D)" for current, previous in close_pairs
    ]
    non_null_flags = [f"int({current} IS NOT NULL)" for current, _ in close_pairs]

    return (
        df.selectExpr(
            "*",
            f"{closes[0]} + ({offset_sum}) / {periods.average} AS rolling_avg",
            f"{' + '.join(gains)} AS _gained",
            f"{' + '.join(losses)} AS _lost",
            f"{' + '.join(non_null_flags)} AS _periods",
        )
        .selectExpr(
            "*",
            f"{periods.band_deviations}D * sqrt(({sum_of_squares}) / {periods.average - 1}) AS _band",
        )
        .selectExpr(
            *df.columns,
            "rolling_avg",
            "rolling_avg + _band AS bollinger_upper",
            "rolling_avg - _band AS bollinger_lower",
            f"{closes[0]} - {closes[1]} AS price_change",
            f"{gains[0]} AS gain",
            f"{losses[0]} AS loss",
            "_gained / _periods AS avg_gain",
            "_lost / _periods AS avg_loss",
            "IF(_lost > 0, 100 * (_gained / (_gained + _lost)), NULL) AS rsi",
        )
    )

"""Pure-Python reference implementations of the indicators, computed over a list of closing prices."""

from __future__ import annotations

from itertools import pairwise
from statistics import fmean, stdev

from wickwork.functions.indicators import SNAPSHOT_INDICATORS, DEFAULT_PERIODS, Periods


def compute_latest_indicators(
    candles: list[dict], periods: Periods = DEFAULT_PERIODS
) -> dict:
    """Compute all indicators as of the last candle."""
    closes = [row["close"] for row in candles]
    volumes = [row["volume"] for row in candles[-2:]]
    deltas = [0.0, *(current - previous for previous, current in pairwise(closes))]
    ema = closes[0]
    for close in closes:
        ema += (close - ema) * 2 / (periods.ema_span + 1)
    window = closes[-periods.average :]
    is_full_window = len(window) == periods.average
    gains, losses = (
        sum(max(sign * delta, 0) for delta in deltas[-periods.rsi :])
        for sign in (1, -1)
    )
    return {
        "rolling_avg": fmean(window) if is_full_window else None,
        "ema": ema,
        "rsi": 100 * gains / (gains + losses) if losses else None,
        "bollinger_upper": (
            fmean(window) + periods.band_deviations * stdev(window)
            if is_full_window
            else None
        ),
        "bollinger_lower": (
            fmean(window) - periods.band_deviations * stdev(window)
            if is_full_window
            else None
        ),
        "price_change": deltas[-1] if len(closes) > 1 else None,
        "volume_change": (
            volumes[1] - volumes[0]
            if len(volumes) == 2 and None not in volumes
            else None
        ),
        "daily_high": max(closes),
        "daily_low": min(closes),
        "buying_momentum": sum(max(delta, 0.0) for delta in deltas),
        "selling_momentum": sum(max(-delta, 0.0) for delta in deltas),
    }


def compute_daily_snapshot(
    candles: list[dict], periods: Periods = DEFAULT_PERIODS
) -> dict:
    has_min_candles = len(candles) >= periods.least_candles
    return {"n_candles": len(candles)} | (
        compute_latest_indicators(candles, periods)
        if has_min_candles
        else dict.fromkeys(SNAPSHOT_INDICATORS)
    )

"""Indicators that are updated incrementally as candles arrive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wickwork.functions.indicators import (
    SNAPSHOT_INDICATORS,
    DEFAULT_PERIODS,
    Periods,
    with_formulas,
)
from wickwork.functions.times import DAY, seconds
from wickwork.jobs.candles import SERIES_SCHEMA
from wickwork.operators.candles import (
    CANDLE_KEY,
    CANDLE_VERSION,
    filter_lookback,
    filter_by_start,
    get_time_bounds,
    filter_usable_candles,
)
from wickwork.operators.skew import materialize_lookup
from wickwork.operators.snapshots import compute_snapshot
from wickwork.schemas import PRODUCT_KEY
from wickwork.sources.store import MOST_COMMITS, Store, Table
from wickwork.streaming.bars import CLOSED_BARS, start_closed_bars
from wickwork.streaming.sinks import append_to_feed, get_feed_path, for_each_batch

_RUNNING = ("rolling_avg", "ema", "rsi", "bollinger_upper", "bollinger_lower")
_CLOSE = "provider string, product_id string, start timestamp, close double"

BAR_INDICATORS = Table(
    "bar_indicators", f"{_CLOSE}, {', '.join(f'{name} double' for name in _RUNNING)}"
)

SNAPSHOTS = Table(
    "snapshots",
    f"""provider string, product_id string, as_of timestamp, n_candles bigint,
    {", ".join(f"{name} double" for name in SNAPSHOT_INDICATORS)}""",
    key=PRODUCT_KEY,
)

# Candles that were within one day of their product's latest candle when they arrived.
RECENT_CANDLES = Table(
    "recent_candles", SERIES_SCHEMA, key=CANDLE_KEY, version=CANDLE_VERSION
)


def update_snapshots(
    candles: DataFrame, store: Store, periods: Periods = DEFAULT_PERIODS
) -> None:
    """Ingest a batch of candles and upsert the snapshot of every affected product.

    The one-day lookback is stored in a table rather than in per-product state, so that a batch containing
    a product's full history can be filtered to its last day in parallel. The update is idempotent.
    """
    usable_df = filter_usable_candles(candles)
    affected_products_df = usable_df.groupBy(*PRODUCT_KEY).agg(
        F.max("start").alias("newest")
    )
    affected_products_df = affected_products_df.join(
        store.read(SNAPSHOTS), list(PRODUCT_KEY), "left"
    )
    as_of_df = materialize_lookup(
        affected_products_df.select(
            *PRODUCT_KEY, F.greatest("newest", "as_of").alias("as_of")
        )
    )

    def filter_last_day(df: DataFrame) -> DataFrame:
        return filter_lookback(df.join(as_of_df, list(PRODUCT_KEY)), F.col("as_of"))

    store.upsert({RECENT_CANDLES: filter_last_day(usable_df)})
    min_as_of, max_as_of = get_time_bounds(as_of_df, "as_of")
    series_df = filter_last_day(
        filter_by_start(store.read(RECENT_CANDLES), min_as_of - seconds(DAY), max_as_of)
    )
    store.upsert(
        {SNAPSHOTS: compute_snapshot(series_df, (*PRODUCT_KEY, "as_of"), periods)}
    )


def prune_expired_candles(store: Store) -> None:
    """Rewrite ``RECENT_CANDLES``, dropping candles outside their product's one-day lookback."""
    candles = store.read(RECENT_CANDLES).join(
        store.read(SNAPSHOTS).select(*PRODUCT_KEY, "as_of"), list(PRODUCT_KEY)
    )
    store.replace({RECENT_CANDLES: filter_lookback(candles, F.col("as_of"))})


def start_snapshots(
    candles: DataFrame, store: Store, periods: Periods = DEFAULT_PERIODS
) -> StreamingQuery:
    """Keep ``SNAPSHOTS`` up to date as new, late and corrected candles arrive in any order."""

    def process_batch(batch_df: DataFrame) -> None:
        update_snapshots(batch_df, store, periods)
        if len(store.folders(RECENT_CANDLES.name)) > MOST_COMMITS:
            prune_expired_candles(store)

    return for_each_batch(candles, store, "snapshots", process_batch, [SNAPSHOTS])


def compute_running_indicators(
    bars: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Compute indicators for every bar of a stream whose micro-batches arrive in event-time order.

    Per-product state holds the most recent closes and the EMA. Each product contributes one row per bar to a
    micro-batch, regardless of its trade count.
    """
    window_size = periods.closes
    ema_span = periods.ema_span

    def update_state(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(pdf_iter).sort_values("micros", ignore_index=True)
        previous_closes, ema = (
            state.get
            if state.exists
            else ([np.nan] * (window_size - 1), pdf["close"][0])
        )
        closes = np.concatenate([previous_closes, pdf["close"]])
        emas = (
            pd.Series([ema, *pdf["close"]])
            .ewm(span=ema_span, adjust=False)
            .mean()
            .to_numpy()[1:]
        )
        state.update((closes[1 - window_size :].tolist(), float(emas[-1])))
        recent_closes = [
            window[~np.isnan(window)][::-1]
            for window in sliding_window_view(closes, window_size)
        ]
        yield pdf.assign(closes=recent_closes, ema=emas)

    indicator_inputs_df = (
        bars.select(*PRODUCT_KEY, F.unix_micros("start").alias("micros"), "close")
        .groupBy(*PRODUCT_KEY)
        .applyInPandasWithState(
            update_state,
            "provider string, product_id string, micros bigint, close double, closes array<double>, ema double",
            "closes array<double>, ema double",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    start = F.timestamp_micros("micros").alias("start")
    return with_formulas(indicator_inputs_df, periods).select(
        *PRODUCT_KEY, start, "close", *_RUNNING
    )


def start_trade_indicators(
    trades: DataFrame, store: Store, periods: Periods = DEFAULT_PERIODS
) -> list[StreamingQuery]:
    """Start the closed-bar queries on the trade feed, and a downstream query that computes their indicators."""
    upstream_queries = start_closed_bars(trades, store)
    bars = store.spark.readStream.schema(CLOSED_BARS.schema).parquet(
        get_feed_path(store, CLOSED_BARS)
    )
    return [
        *upstream_queries,
        append_to_feed(
            compute_running_indicators(bars, periods), store, BAR_INDICATORS
        ),
    ]

"""Streaming aggregation of trades into bars, either finalized by a watermark or updated indefinitely by late data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickwork.functions.times import HOUR, MINUTE, seconds
from wickwork.jobs.candles import with_date
from wickwork.operators.bars import (
    bar_aggregates,
    is_valid_trade,
    merge_bars,
    build_partial_bars,
    trade_sequence,
)
from wickwork.operators.candles import CANDLE_KEY
from wickwork.operators.pruning import build_range_filter, build_date_filter
from wickwork.schemas import INPUT_TABLES, OHLCV, PRODUCT_KEY
from wickwork.sources.files import stage
from wickwork.sources.store import Store, Table
from wickwork.streaming.sinks import append_to_feed, for_each_batch

_BAR_SCHEMA = """provider string, product_id string, start timestamp,
    open double, high double, low double, close double, volume double, n_trades bigint"""

CLOSED_BARS = Table("closed_bars", _BAR_SCHEMA)
REJECTED_TRADES = Table(
    "rejected_trades",
    f"{INPUT_TABLES['trades']}, reason string",
    key=("trade_id",),
    version=("ingest_ts",),
)
PROCESSED_TRADES = Table(
    "counted_trades", "trade_id bigint, arrival bigint", sort_by=("arrival",)
)
CORRECTED_BARS = Table(
    "corrected_bars",
    f"{_BAR_SCHEMA}, first_sequence decimal(38, 0), last_sequence decimal(38, 0), date date",
    partition_by=("date",),
    key=(*CANDLE_KEY, "date"),
)


def start_closed_bars(
    trades: DataFrame,
    store: Store,
    width: int = 5 * MINUTE,
    patience: int = 10 * MINUTE,
) -> list[StreamingQuery]:
    """Emit each bar once, when event time has advanced ``patience`` seconds past its end.

    Lateness is based on each trade's ``ingest_ts`` rather than the watermark, so for a feed in ingestion order
    the bars do not depend on batch boundaries. Rejected trades are deduplicated and written to ``REJECTED_TRADES``.
    """
    rejection_reason = (
        F.when(~is_valid_trade().eqNullSafe(True), "invalid")
        .when(F.col("ingest_ts") > F.col("traded_at") + seconds(patience), "late")
        .when(F.col("ingest_ts") < F.col("traded_at"), "from_the_future")
    )
    validated_df = trades.withColumn("reason", rejection_reason)
    window = F.window("traded_at", f"{width} seconds")
    sequence = trade_sequence().alias("sequence")
    bars_df = (
        validated_df.filter("reason IS NULL")
        .withWatermark("traded_at", f"{patience} seconds")
        # The window is now the only event-time column, so trade ids stay in state exactly as long as their bar is open.
        .select(window, "trade_id", *PRODUCT_KEY, "price", "size", sequence)
        # Unlike streaming ``dropDuplicates``, an aggregation deduplicates replayed trades before the shuffle.
        .groupBy("window", "trade_id", *PRODUCT_KEY, "price", "size", "sequence")
        .count()
        .groupBy("window", *PRODUCT_KEY)
        .agg(*bar_aggregates(F.col("sequence")))
        .select(*PRODUCT_KEY, "window.start", *OHLCV, "n_trades")
    )

    def upsert_rejected(batch_df: DataFrame) -> None:
        store.upsert({REJECTED_TRADES: batch_df})

    rejected_df = validated_df.filter("reason IS NOT NULL")
    return [
        append_to_feed(bars_df, store, CLOSED_BARS),
        for_each_batch(
            rejected_df, store, REJECTED_TRADES.name, upsert_rejected, [REJECTED_TRADES]
        ),
    ]


def read_stored_bars(store: Store, keys_df: DataFrame) -> DataFrame:
    """Read the current ``CORRECTED_BARS`` for the given keys, pruning by date and filtering before deduplication."""
    return store.read(
        CORRECTED_BARS,
        lambda df: df.filter(build_date_filter(keys_df)).join(
            keys_df, list(CORRECTED_BARS.key), "left_semi"
        ),
    )


def upsert_corrected_bars(trades: DataFrame, store: Store, width: int = HOUR) -> None:
    """Merge unprocessed trades into their bars, however old those bars are.

    A replayed trade is an exact duplicate, so only processed ids near this batch's ingestion times are read.
    """
    valid_df = trades.filter(is_valid_trade()).withColumn(
        "arrival", F.unix_micros("ingest_ts")
    )
    processed_df = store.read(PROCESSED_TRADES).filter(
        build_range_filter(valid_df, "arrival")
    )
    new_trades_df = stage(
        valid_df.drop("ingest_ts")
        .distinct()
        .join(processed_df, "trade_id", "left_anti")
    )
    partial_bars_df = stage(with_date(build_partial_bars(new_trades_df, width)))
    merged_df = merge_bars(
        read_stored_bars(store, partial_bars_df).unionByName(partial_bars_df)
    )
    store.upsert(
        {PROCESSED_TRADES: new_trades_df, CORRECTED_BARS: with_date(merged_df)}
    )


def start_corrected_bars(
    trades: DataFrame, store: Store, width: int = HOUR
) -> StreamingQuery:
    """Upsert the bars affected by each micro-batch. The query is stateless and accepts arbitrarily late trades."""

    def upsert_batch(batch_df: DataFrame) -> None:
        upsert_corrected_bars(batch_df, store, width)

    return for_each_batch(
        trades,
        store,
        "corrected_bars",
        upsert_batch,
        [CORRECTED_BARS, PROCESSED_TRADES],
    )

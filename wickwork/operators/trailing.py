"""Trailing 24-hour aggregates and as-of lookups, for each candle or for arbitrary timestamps.

A sliding range frame is recomputed in full for each row, which is quadratic for dense candles. Instead, each
24-hour window is split into the rest of yesterday and today so far. A block is a window partition holding those
two days for one product, and both parts are running aggregates within it: today's in ascending time order,
yesterday's in descending order. The cost is linear in candles plus lookups, and lookup-candle pairs are never
materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.indicators import DEFAULT_PERIODS, Periods
from wickwork.functions.times import DAY, MICROS_PER_SECOND, epoch_day, seconds
from wickwork.operators.series import with_ema_gap
from wickwork.operators.skew import SLICE_ROWS, salt_groups
from wickwork.operators.snapshots import finalize_snapshot
from wickwork.schemas import PRODUCT_KEY
from wickwork.session import tasks_for

_BLOCK_KEY = ("_day", *PRODUCT_KEY)
_SLICE_KEY = (*_BLOCK_KEY, "_slice")
_TOTAL_COLUMNS = (
    "n_candles",
    "daily_high",
    "daily_low",
    "buying_momentum",
    "selling_momentum",
)


def _explode_day_blocks(series_df: DataFrame) -> DataFrame:
    """Duplicate each candle into its own day's block and the next day's, where it counts as yesterday."""
    day = epoch_day("start")
    exploded_df = series_df.select("*", F.explode(F.array(day, day + 1)).alias("_day"))
    return exploded_df.withColumns(
        {"_today": F.col("_day") == day, "_is_lookup": F.lit(False)}
    )


def _interleave_lookups(
    series_df: DataFrame, lookups_df: DataFrame, time_col: str, slice_rows: int
) -> DataFrame:
    """Union the lookups with the candles, preserving each lookup row in the ``_lookup`` struct.

    A block with many lookups is salted into slices, and its candles are replicated to each slice. Candles outside
    the time range the lookups need are dropped. Lookups with a null timestamp go to a sentinel block with no candles.
    """
    null_day_sentinel = F.lit(-(2**31))
    lookup_rows_df = lookups_df.select(
        *PRODUCT_KEY,
        F.col(time_col).alias("start"),
        F.coalesce(epoch_day(time_col), null_day_sentinel).alias("_day"),
        F.lit(True).alias("_today"),
        F.lit(True).alias("_is_lookup"),
        F.struct("*").alias("_lookup"),
    )
    time_bounds = {"_after": F.min("start") - seconds(DAY), "_until": F.max("start")}
    lookup_rows_df, slices_df = salt_groups(
        lookup_rows_df, _BLOCK_KEY, ["_lookup"], slice_rows, **time_bounds
    )
    candles_df = (
        _explode_day_blocks(series_df)
        .join(slices_df, list(_BLOCK_KEY))
        .filter("start > _after AND start <= _until")
    )
    combined_df = candles_df.drop(*time_bounds).unionByName(
        lookup_rows_df, allowMissingColumns=True
    )
    return combined_df.repartition(
        max(tasks_for(series_df), tasks_for(lookups_df)), *_SLICE_KEY
    )


def _forward_window(partition_cols: Sequence[str]) -> str:
    """Return a window spec in ascending time order. A lookup includes a candle with the same timestamp."""
    return f"PARTITION BY {', '.join(partition_cols)} ORDER BY start, _is_lookup"


def _backward_window(partition_cols: Sequence[str]) -> str:
    """Return a window spec in descending time-of-day order. A row excludes the candle exactly 24 hours older."""
    time_of_day = f"pmod(unix_micros(start), {DAY * MICROS_PER_SECOND})"
    return f"PARTITION BY {', '.join(partition_cols)} ORDER BY {time_of_day} DESC, _today DESC"


def _with_running_aggregates(
    df: DataFrame, prefix: str, condition: str, window: str, *extra_exprs: str
) -> DataFrame:
    """Add running aggregates over ``window``, named ``<prefix>_...``, of the closes that match ``condition``.

    ``extra_exprs`` over the same window are evaluated in the same pass. They may reference the price change
    ``<prefix>_step`` and the running counts of matching candles (``<prefix>_rows``) and all candles (``<prefix>_seen``).
    """
    close = f"IF({condition}, close, NULL)"
    over_clause = f"OVER ({window} ROWS UNBOUNDED PRECEDING)"
    prev_close = f"last({close}, true) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    deltas_df = df.selectExpr(
        "*",
        f"{close} - {prev_close} AS {prefix}_step",
        f"count({close}) {over_clause} AS {prefix}_rows",
        f"count(close) {over_clause} AS {prefix}_seen",
    )
    return deltas_df.selectExpr(
        "*",
        f"first({close}, true) {over_clause} AS {prefix}_edge",
        f"max({close}) {over_clause} AS {prefix}_high",
        f"min({close}) {over_clause} AS {prefix}_low",
        f"sum(greatest({prefix}_step, 0D)) {over_clause} AS {prefix}_up",
        f"sum(greatest(-{prefix}_step, 0D)) {over_clause} AS {prefix}_down",
        *extra_exprs,
    )


def _with_totals(df: DataFrame) -> DataFrame:
    """Combine yesterday's and today's aggregates. Yesterday is scanned in reverse, so its up and down are swapped."""
    return df.selectExpr("*", "today_edge - yesterday_edge AS _overnight").selectExpr(
        "*",
        "today_rows + yesterday_rows AS n_candles",
        "greatest(today_high, yesterday_high) AS daily_high",
        "least(today_low, yesterday_low) AS daily_low",
        "yesterday_down + greatest(_overnight, 0D) + today_up AS buying_momentum",
        "yesterday_up + greatest(-_overnight, 0D) + today_down AS selling_momentum",
    )


def _ring_buffer_sql(value_expr: str, size: int, window: str) -> str:
    """Return SQL for an array of the last ``size`` candles' values, with the n-th candle at index ``n % size``.

    Unlike one ``lag`` per value, the slots share a single window frame and are unaffected by interleaved lookup rows.
    """
    slots = (
        f"IF(NOT _is_lookup AND today_seen % {size} = {slot}, {value_expr}, NULL)"
        for slot in range(size)
    )
    elements_sql = ", ".join(
        f"last({slot}, true) OVER ({window} ROWS UNBOUNDED PRECEDING)" for slot in slots
    )
    return f"IF(_is_lookup, array({elements_sql}), NULL)"


def with_trailing_day(series_df: DataFrame) -> DataFrame:
    """Add the count, high, low and momentum of the closes in the 24 hours up to and including each candle."""
    df = _with_running_aggregates(
        _explode_day_blocks(series_df),
        "yesterday",
        "NOT _today",
        _backward_window(_BLOCK_KEY),
    ).filter("_today")
    df = _with_running_aggregates(df, "today", "true", _forward_window(_BLOCK_KEY))
    return _with_totals(df).selectExpr(*series_df.columns, *_TOTAL_COLUMNS)


def with_snapshot_as_of(
    lookups_df: DataFrame,
    series_df: DataFrame,
    time_col: str = "as_of",
    periods: Periods = DEFAULT_PERIODS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add to each lookup the ``compute_snapshot`` indicators for its product over the 24 hours up to ``time_col``.

    The EMA equals the last close minus a gap: the sum of all price changes, each decayed by its age. Like momentum,
    it can therefore be assembled from yesterday's changes, the overnight change and today's changes.
    """
    decay = f"{periods.decay}D"
    num_closes = periods.closes
    forward = _forward_window(_SLICE_KEY)
    backward = _backward_window(_SLICE_KEY)
    df = _interleave_lookups(
        series_df.select(*PRODUCT_KEY, "start", "close", "volume"),
        lookups_df,
        time_col,
        slice_rows,
    )

    weighted_change = f"-yesterday_step * pow({decay}, yesterday_rows - 1)"
    gap_expr = f"coalesce(sum({weighted_change}) OVER ({backward} ROWS UNBOUNDED PRECEDING), 0D) AS yesterday_gap"
    df = _with_running_aggregates(df, "yesterday", "NOT _today", backward, gap_expr)

    # Encode a null volume as NaN so that it overwrites its ring buffer slot instead of being skipped.
    volume = "coalesce(volume, double('NaN'))"
    buffer_exprs = (
        f"{_ring_buffer_sql('close', num_closes, forward)} AS _closes",
        f"{_ring_buffer_sql(volume, 2, forward)} AS _volumes",
    )
    df = _with_running_aggregates(df, "today", "_today", forward, *buffer_exprs).filter(
        "_today"
    )
    df = with_ema_gap(
        df.withColumnsRenamed({"today_rows": "_row", "today_step": "_move"}),
        _SLICE_KEY,
        periods,
    )

    carryover_gap = (
        f"(coalesce(_overnight, 0D) + yesterday_gap) * pow({decay}, today_rows)"
    )
    close_by_age = f"(_, age) -> IF(age < n_candles, _closes[pmod(today_seen - age, {num_closes})], NULL)"
    summary_df = _with_totals(
        df.filter("_is_lookup").withColumnRenamed("_row", "today_rows")
    ).selectExpr(
        "_lookup.*",
        *_TOTAL_COLUMNS,
        "nanvl(_volumes[today_seen % 2] - _volumes[1 - today_seen % 2], NULL) AS volume_change",
        f"transform(_closes, {close_by_age}) AS closes",
        f"_closes[today_seen % {num_closes}] - _gap - {carryover_gap} AS ema",
    )
    return finalize_snapshot(summary_df, lookups_df.columns, periods)


def with_candle_as_of(
    lookups_df: DataFrame,
    series_df: DataFrame,
    time_col: str,
    value_cols: Sequence[str],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """As-of join each lookup to a candle, adding ``candle_start`` and the candle's ``value_cols``.

    The match is the product's latest candle that starts at or before ``time_col`` and less than 24 hours earlier.
    The new columns are null if there is no match.
    """
    candle = F.struct(F.col("start").alias("candle_start"), *value_cols).alias(
        "_candle"
    )
    df = _interleave_lookups(
        series_df.select(*PRODUCT_KEY, "start", candle),
        lookups_df,
        time_col,
        slice_rows,
    )
    latest_candle = F.expr(
        f"last(_candle, true) OVER ({_forward_window(_SLICE_KEY)} ROWS UNBOUNDED PRECEDING)"
    )
    is_within_lookback = F.col("_candle.candle_start") > F.col("start") - seconds(DAY)
    return (
        df.withColumn("_candle", latest_candle)
        .filter("_is_lookup")
        .withColumn("_candle", F.when(is_within_lookback, F.col("_candle")))
        .select("_lookup.*", "_candle.*")
    )

"""Per-candle indicators for time series of any length.

A window partitioned only by product would put a high-volume product into a single task. Windows here are
partitioned by product and UTC day, which is at most 86,400 one-second candles. Cross-day state (a few boundary
rows on either side, and the running EMA) is propagated through a summary table with one row per product and day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.indicators import (
    CLOSE_INDICATORS,
    DEFAULT_PERIODS,
    Periods,
    with_formulas,
)
from wickwork.functions.times import epoch_day
from wickwork.schemas import PRODUCT_KEY
from wickwork.session import tasks_for

_DAY_KEY = ("_day", *PRODUCT_KEY)
_INTRADAY_WINDOW = f"PARTITION BY {', '.join(_DAY_KEY)} ORDER BY start"
_CROSS_DAY_WINDOW = f"PARTITION BY {', '.join(PRODUCT_KEY)} ORDER BY _day"


def with_ema_gap(
    df: DataFrame, partition_by: Sequence[str], periods: Periods
) -> DataFrame:
    """Add ``_gap``: the close minus an EMA seeded with the partition's first close.

    Requires ``_row``, the running count of closes, and ``_move``, the change from the previous close. The recurrence
    ``gap = decay * (gap + move)`` is computed as a running sum of weighted changes. To keep the weights within the
    range of a double, the sum restarts every ``periods.stretch`` rows and adds the carryover from earlier chunks.
    """
    decay = f"{periods.decay}D"
    chunk_size = periods.stretch
    keys = ", ".join(partition_by)
    weight = f"pow({decay}, {chunk_size - 1} - _row % {chunk_size})"
    chunk_gap = f"sum(_move * {weight}) OVER (PARTITION BY {keys}, _stretch ORDER BY start) * {decay} / {weight}"
    end_gaps = f"""collect_list(IF(_row % {chunk_size} = {chunk_size - 1} AND _move IS NOT NULL, _own, NULL)) OVER (
        PARTITION BY {keys} ORDER BY _stretch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    carryover = (
        f"aggregate(_endings, 0D, (gap, own) -> own + gap * pow({decay}, {chunk_size}))"
    )
    return (
        df.selectExpr("*", f"_row div {chunk_size} AS _stretch")
        .selectExpr("*", f"coalesce({chunk_gap}, 0D) AS _own")
        .selectExpr("*", f"{end_gaps} AS _endings")
        .selectExpr(
            "*", f"_own + {carryover} * pow({decay}, _row % {chunk_size} + 1) AS _gap"
        )
        .drop("_stretch", "_own", "_endings")
    )


def _list_lags(lags: Mapping[str, int]) -> list[tuple[str, int]]:
    return [
        (name, offset)
        for name, max_lag in lags.items()
        for offset in range(1, max_lag + 1)
    ]


def _with_intraday_neighbours(
    series: DataFrame, lags: Mapping[str, int], ahead: Sequence[str]
) -> DataFrame:
    """Add the row number ``_row``, the row count ``_rows``, and lag and lead values within each product and day."""
    return (
        series.withColumn("_day", epoch_day("start"))
        # The downstream join would otherwise infer this filter on one side only, which prevents shuffle reuse.
        .filter(" AND ".join(f"{name} IS NOT NULL" for name in _DAY_KEY))
        .repartition(tasks_for(series), *_DAY_KEY)
        .selectExpr(
            "*",
            f"row_number() OVER ({_INTRADAY_WINDOW}) AS _row",
            f"count(*) OVER ({_INTRADAY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS _rows",
            *(
                f"lag({name}, {n}) OVER ({_INTRADAY_WINDOW}) AS {name}_{n}"
                for name, n in _list_lags(lags)
            ),
            *(
                f"lead({name}) OVER ({_INTRADAY_WINDOW}) AS next_{name}"
                for name in ahead
            ),
        )
    )


def _with_ema_carryover(days: DataFrame, periods: Periods) -> DataFrame:
    """Add the carryover ``_surplus``: the previous day's final EMA minus this day's first value.

    A day's final EMA is the EMA of its own rows plus its decayed carryover, so it is computed as a fold over days.
    """
    steps = f"collect_list(_step) OVER ({_CROSS_DAY_WINDOW} ROWS UNBOUNDED PRECEDING)"
    final_ema = "aggregate(_steps, double(NULL), (ema, s) -> s.own + coalesce(s.share * (ema - s.first), 0D))"
    with_steps = days.selectExpr("*", f"{steps} AS _steps")
    return with_steps.selectExpr(
        "*", f"lag({final_ema}) OVER ({_CROSS_DAY_WINDOW}) - _step.first AS _surplus"
    )


def _compute_day_boundaries(
    df: DataFrame,
    lags: Mapping[str, int],
    ahead: Sequence[str],
    ema_of: str | None,
    periods: Periods,
) -> DataFrame:
    """Return the boundary state for each product and day.

    ``_before`` holds the preceding rows, newest first, and ``_after`` the following row. If ``ema_of`` is set,
    ``_surplus`` holds the EMA carryover.
    """
    max_lag = max(lags.values(), default=1)
    head, tail = (f"struct({', '.join(('_row', *names))})" for names in (ahead, lags))
    agg_exprs = [
        "count(*) AS _rows",
        f"first(IF(_row = 1, {head}, NULL), true) AS _head",
        f"sort_array(collect_list(IF(_rows - _row < {max_lag}, {tail}, NULL))) AS _tail",
    ]
    if ema_of:
        gap = f"coalesce(sum(_move * pow({periods.decay}D, _rows - _row + 1)), 0D)"
        day_ema = f"max_by({ema_of}, _row) - {gap}"
        day_decay = f"pow({periods.decay}D, count(*))"
        agg_exprs.append(
            f"struct({day_ema} AS own, {day_decay} AS share, min_by({ema_of}, _row) AS first) AS _step"
        )
    days = df.groupBy(*_DAY_KEY).agg(*map(F.expr, agg_exprs))

    # Every day in the summary has at least one row, so looking back ``max_lag`` days is always enough.
    tails = f"collect_list(_tail) OVER ({_CROSS_DAY_WINDOW} ROWS BETWEEN {max_lag} PRECEDING AND 1 PRECEDING)"
    before = f"slice(reverse(flatten({tails})), 1, {max_lag}) AS _before"
    after = f"lead(_head) OVER ({_CROSS_DAY_WINDOW}) AS _after"
    if ema_of:
        return _with_ema_carryover(days, periods).selectExpr(
            *_DAY_KEY, before, after, "_surplus"
        )
    return days.selectExpr(*_DAY_KEY, before, after)


def with_lag_lead(
    series: DataFrame,
    lags: Mapping[str, int],
    ahead: Sequence[str] = (),
    ema_of: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Add lag and lead columns to a series with one row per product and ``start``.

    Adds ``<column>_1`` to ``<column>_<n>`` for each column and lag count in ``lags``, ``next_<column>`` for each
    column in ``ahead``, and ``ema`` if ``ema_of`` names a column. Offsets are row-based, so time gaps are ignored.
    """
    lags = {ema_of: 1, **lags} if ema_of else lags
    df = _with_intraday_neighbours(series, lags, ahead)
    output_exprs = [
        *(
            f"IF(_row > {n}, {name}_{n}, get(_before, {n} - _row).{name}) AS {name}_{n}"
            for name, n in _list_lags(lags)
        ),
        *(
            f"IF(_row < _rows, next_{name}, _after.{name}) AS next_{name}"
            for name in ahead
        ),
    ]
    if ema_of:
        df = with_ema_gap(
            df.selectExpr("*", f"{ema_of} - {ema_of}_1 AS _move"), _DAY_KEY, periods
        )
        output_exprs.append(
            f"{ema_of} - _gap + coalesce(_surplus * pow({periods.decay}D, _row), 0D) AS ema"
        )
    boundaries = _compute_day_boundaries(df, lags, ahead, ema_of, periods)
    # The rows are already partitioned and sorted by day, so a sort-merge join shuffles only the small side.
    return df.join(boundaries.hint("merge"), list(_DAY_KEY)).selectExpr(
        *series.columns, *output_exprs
    )


def _with_indicator_formulas(df: DataFrame, periods: Periods) -> DataFrame:
    lagged_closes = ", ".join(f"close_{offset}" for offset in range(1, periods.closes))
    return with_formulas(
        df.selectExpr("*", f"array(close, {lagged_closes}) AS closes"), periods
    )


def with_ema(series: DataFrame, periods: Periods = DEFAULT_PERIODS) -> DataFrame:
    """Add ``ema``, the exponential moving average of the close, seeded with the first close and not bias-corrected."""
    return with_lag_lead(series, {}, ema_of="close", periods=periods).drop("close_1")


def with_close_indicators(
    series: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Add the moving average, the Bollinger bands, the price change, gain and loss, and the RSI."""
    df = with_lag_lead(series, {"close": periods.closes - 1})
    return _with_indicator_formulas(df, periods).selectExpr(
        *series.columns, *CLOSE_INDICATORS
    )


def with_changes(series: DataFrame) -> DataFrame:
    """Add the change in close and in volume since the previous candle."""
    return with_lag_lead(series, {"close": 1, "volume": 1}).selectExpr(
        *series.columns,
        "close - close_1 AS price_change",
        "volume - volume_1 AS volume_change",
    )


def with_indicators(
    series: DataFrame,
    periods: Periods = DEFAULT_PERIODS,
    ema_of: str = "close",
    ahead: Sequence[str] = (),
) -> DataFrame:
    """Add all per-candle indicators in one pass, including ``volume_change`` only if the series has ``volume``."""
    lags = {"close": periods.closes - 1}
    output_exprs = [*CLOSE_INDICATORS, "ema", *(f"next_{name}" for name in ahead)]
    if "volume" in series.columns:
        lags["volume"] = 1
        output_exprs.append("volume - volume_1 AS volume_change")
    df = with_lag_lead(series, lags, ahead, ema_of, periods)
    return _with_indicator_formulas(df, periods).selectExpr(
        *series.columns, *output_exprs
    )

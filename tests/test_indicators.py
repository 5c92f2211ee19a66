from __future__ import annotations

import random
from datetime import timedelta
from itertools import accumulate

import pytest

from tests.brute_force import compute_daily_snapshot, compute_latest_indicators
from tests.support import assert_same_rows, at, create_df, collect_records
from wickwork.functions.indicators import CANDLE_INDICATORS, DEFAULT_PERIODS, Periods
from wickwork.operators.series import with_ema, with_indicators
from wickwork.operators.snapshots import compute_snapshot
from wickwork.operators.trailing import (
    with_candle_as_of,
    with_snapshot_as_of,
    with_trailing_day,
)

SERIES_SCHEMA = (
    "provider string, product_id string, start timestamp, close double, volume double"
)
LOOKUP_SCHEMA = "number int, provider string, product_id string, as_of timestamp"
DAY = timedelta(hours=24)
CUSTOM_PERIODS = Periods(
    average=20, ema_span=2, rsi=3, band_deviations=1.5, least_candles=2
)


def make_series(closes, product_id: str = "A", seconds=None) -> list[dict]:
    return [
        {
            "provider": "P",
            "product_id": product_id,
            "start": at(seconds=offset),
            "close": float(close),
            "volume": 10.0 * n,
        }
        for n, (close, offset) in enumerate(
            zip(closes, seconds or range(len(closes))), 1
        )
    ]


@pytest.fixture(scope="module")
def uneven() -> list[dict]:
    """An irregular series with single-candle days, multi-week gaps, and a day spanning several EMA summation blocks."""
    rng = random.Random(1)
    intervals = [*[86_400] * 25, *[3600] * 40, 2_000_000, *[7.5] * 2000, *[40_000] * 10]
    rows = make_series(
        [rng.uniform(50, 150) for _ in intervals], seconds=list(accumulate(intervals))
    )
    return [row | {"volume": None} if rng.random() < 0.1 else row for row in rows]


@pytest.fixture(scope="module")
def lookups(uneven) -> list[dict]:
    """As-of lookups at, just before and a day after candle starts, plus an unknown product and a null timestamp."""
    epsilon = timedelta(microseconds=1)
    candles = [*uneven[20:70:3], *uneven[70::150], *uneven[-12:]]
    keys = [
        ("A", row["start"] + offset)
        for row in candles
        for offset in (0 * epsilon, 0 * epsilon, -epsilon, DAY, DAY - epsilon)
    ]
    return [
        {"number": index, "provider": "P", "product_id": product_id, "as_of": as_of}
        for index, (product_id, as_of) in enumerate(
            [*keys, ("B", at(days=26)), ("A", None)]
        )
    ]


def filter_trailing_day(series: list[dict], product_id: str, as_of) -> list[dict]:
    return [
        row
        for row in series
        if as_of
        and row["product_id"] == product_id
        and as_of - DAY < row["start"] <= as_of
    ]


@pytest.mark.parametrize("step", [10, 3600, 86_400])
def test_ema_does_not_truncate_significant_history(spark, step):
    closes = [100.0] * 5 + [1e200] + [100.0 + n % 7 for n in range(2000)]
    rows = make_series(closes, seconds=range(0, step * len(closes), step))
    expected = list(accumulate(closes, lambda ema, close: close / 3 + 2 * ema / 3))
    actual = collect_records(
        with_ema(create_df(spark, SERIES_SCHEMA, rows)).orderBy("start")
    )
    assert [row["ema"] for row in actual] == pytest.approx(expected, rel=1e-9)


def test_snapshot_matches_known_values(spark):
    closes_by_product = {
        "rise": [1, 2, 3, 4, 5],
        "fall": [5, 4, 3, 2, 1],
        "mixed": [10, 12, 11, 15, 14, 13],
        "short": [1, 2, 3, 4],
    }
    rows = [
        row
        for name, closes in closes_by_product.items()
        for row in make_series(closes, name)
    ]
    actual = {
        row["product_id"]: list(row.values())[2:]
        for row in collect_records(
            compute_snapshot(create_df(spark, SERIES_SCHEMA, rows))
        )
    }
    assert actual == {
        "rise": pytest.approx(
            [5, 3, 3.395062, None, 6.162278, -0.162278, 1, 10, 5, 1, 4, 0], abs=1e-6
        ),
        "fall": pytest.approx(
            [5, 3, 2.604938, 0, 6.162278, -0.162278, -1, 10, 5, 1, 0, 4], abs=1e-6
        ),
        "mixed": pytest.approx(
            [6, 13, 12.860082, 66.666667, 16.162278, 9.837722, -1, 10, 15, 10, 6, 3],
            abs=1e-6,
        ),
        "short": [4, *[None] * 11],
    }


@pytest.mark.parametrize(
    "periods", [DEFAULT_PERIODS, CUSTOM_PERIODS, Periods(ema_span=400)]
)
def test_indicators_match_reference_across_day_boundaries_and_gaps(
    spark, uneven, periods
):
    actual_df = with_indicators(
        create_df(spark, SERIES_SCHEMA, uneven[::-1]), periods
    ).select("start", *CANDLE_INDICATORS)
    assert_same_rows(
        collect_records(actual_df),
        [
            row | compute_latest_indicators(uneven[: n + 1], periods)
            for n, row in enumerate(uneven)
        ],
    )


def test_flat_series_has_exact_average_and_bands(spark):
    flat_series = make_series([0.1] * 60, seconds=range(0, 600_000, 10_000))
    for row in collect_records(
        with_indicators(create_df(spark, SERIES_SCHEMA, flat_series)).orderBy("start")
    )[4:]:
        assert (
            row["ema"]
            == row["rolling_avg"]
            == row["bollinger_upper"]
            == row["bollinger_lower"]
            == 0.1
        )
        assert row["rsi"] is None


def test_ema_preserves_precision_after_large_spike(spark):
    rows = make_series(
        [1e-6, 1e40, *[1e-6, 2e-6] * 200], seconds=range(0, 402_000, 1000)
    )
    actual = collect_records(
        with_indicators(create_df(spark, SERIES_SCHEMA, rows)).select("start", "ema")
    )
    assert_same_rows(
        actual,
        [row | compute_latest_indicators(rows[: n + 1]) for n, row in enumerate(rows)],
    )


def test_trailing_day_matches_reference_for_every_candle(spark, uneven):
    windows = (filter_trailing_day(uneven, "A", row["start"]) for row in uneven)
    expected = [
        window[-1] | compute_daily_snapshot(window, Periods(least_candles=1))
        for window in windows
    ]
    assert_same_rows(
        collect_records(with_trailing_day(create_df(spark, SERIES_SCHEMA, uneven))),
        expected,
    )


@pytest.mark.parametrize(
    ("periods", "slice_rows"),
    [(DEFAULT_PERIODS, 1000), (DEFAULT_PERIODS, 7), (CUSTOM_PERIODS, 20)],
)
def test_snapshot_as_of_join_matches_reference(
    spark, uneven, lookups, periods, slice_rows
):
    actual_df = with_snapshot_as_of(
        create_df(spark, LOOKUP_SCHEMA, lookups),
        create_df(spark, SERIES_SCHEMA, uneven),
        "as_of",
        periods,
        slice_rows,
    )
    expected = [
        row
        | compute_daily_snapshot(
            filter_trailing_day(uneven, row["product_id"], row["as_of"]), periods
        )
        for row in lookups
    ]
    assert_same_rows(collect_records(actual_df), expected)


@pytest.mark.parametrize("slice_rows", [1000, 7])
def test_candle_as_of_join_matches_reference(spark, uneven, lookups, slice_rows):
    def attach_latest_candle(lookup: dict) -> dict:
        candle = [
            {},
            *filter_trailing_day(uneven, lookup["product_id"], lookup["as_of"]),
        ][-1]
        return lookup | {
            "candle_start": candle.get("start"),
            "close": candle.get("close"),
            "volume": candle.get("volume"),
        }

    series_df = create_df(spark, SERIES_SCHEMA, uneven)
    actual_df = with_candle_as_of(
        create_df(spark, LOOKUP_SCHEMA, lookups),
        series_df,
        "as_of",
        ("close", "volume"),
        slice_rows,
    )
    assert_same_rows(
        collect_records(actual_df), [attach_latest_candle(row) for row in lookups]
    )


def test_periods_rejects_ema_span_below_two():
    with pytest.raises(ValueError, match="at least 2"):
        Periods(ema_span=1)

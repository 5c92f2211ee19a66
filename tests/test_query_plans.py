"""Tests for physical plan properties that query results on small tables would not reveal."""

from __future__ import annotations

import re

import pytest

from tests.awkward import product_fields
from tests.support import at, create_df, get_physical_plan, collect_records
from wickwork.jobs.candles import refresh_indicators, read_indicators_since, with_date
from wickwork.operators.elements import bad_elements, validate_elements
from wickwork.operators.messages import judge_collection
from wickwork.plans.catalog import all_queries
from wickwork.session import temporarily
from wickwork.sources.tables import read_table
from wickwork.streaming.bars import upsert_corrected_bars, read_stored_bars


@pytest.fixture
def plan(spark, data_dirs, capsys):
    def explain(query_name: str) -> str:
        session = spark.newSession()
        # Disable AQE so that the plan shows reused exchanges before execution.
        session.conf.set("spark.sql.adaptive.enabled", "false")
        session.conf.set("spark.sql.maxMetadataStringLength", "1000")
        all_queries()[query_name](session, data_dirs["sample"]).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("ema", 4),
        ("rsi", 4),
        ("price_volume_change", 4),
        ("candle_patterns", 4),
        ("pattern_outcomes", 5),
    ],
)
def test_series_is_scanned_once_and_only_daily_summaries_are_grouped_by_product(
    plan, name, shuffles
):
    """Expect two shuffles for candles and two for daily summaries, plus one when counting outcomes."""
    plan_text = plan(name)
    assert plan_text.count("FileScan") == 1
    assert len(re.findall(r"- Exchange hashpartitioning", plan_text)) == shuffles
    assert re.search(
        r"Exchange hashpartitioning\(provider#\d+, product_id#\d+, \d+\).*\n.*Aggregate",
        plan_text,
    )


@pytest.mark.parametrize(
    "name",
    [
        "momentum",
        "request_context",
        "order_market_context",
        "roc_auc",
        "log_head",
        "log_text_search",
    ],
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(plan, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InArrow|InPandas", plan(name)
    )


def test_lookback_filter_is_pushed_down_and_unused_columns_are_pruned(plan):
    (scan,) = re.findall("FileScan.*", plan("indicator_snapshot"))
    assert "GreaterThan(start" in scan and "high" not in scan


def test_bars_are_aggregated_without_sorting_trades(plan):
    assert "Sort" not in plan("ohlcv_bars")


def assert_pruned_before_deduplication(spark, df, expected_dates: str) -> None:
    with temporarily(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan_text = get_physical_plan(df)
    (filters,) = re.findall(r"PartitionFilters: \[([^]]+)]", plan_text)
    assert sorted(re.findall(r"\d{4}-\d\d-\d\d", filters)) == expected_dates.split()
    assert (
        plan_text.index("Exchange hashpartitioning(start")
        < plan_text.index("LeftSemi")
        < plan_text.index(filters)
    )


def test_bar_correction_reads_only_affected_date_partitions(spark, store):
    for day in range(3):
        trade = {
            "trade_id": day,
            **product_fields(0),
            "traded_at": at(days=day),
            "ingest_ts": at(days=day),
        }
        upsert_corrected_bars(
            create_df(spark, "trades", [trade | {"price": 1.0, "size": 1.0}]), store
        )
    bar_keys = with_date(
        create_df(spark, "candles", [{**product_fields(0), "start": at(days=1)}])
    )
    assert_pruned_before_deduplication(
        spark, read_stored_bars(store, bar_keys), "2025-03-02"
    )
    assert [
        row["start"] for row in collect_records(read_stored_bars(store, bar_keys))
    ] == [at(days=1)]


def test_indicator_refresh_reads_only_partitions_from_warmup_period_onward(
    spark, store
):
    for first_id in (0, 20, 40):
        candles = (
            {"candle_id": n, "start": at(hours=3 * n), "ingest_ts": at(days=9)}
            for n in range(first_id, first_id + 20)
        )
        refresh_indicators(
            create_df(
                spark,
                "candles",
                [{**product_fields(0), **candle, "close": 1.0} for candle in candles],
            ),
            store,
        )
    since_df = create_df(
        spark,
        "provider string, product_id string, since timestamp",
        [{**product_fields(0), "since": at(days=7)}],
    )
    indicators_df = read_indicators_since(since_df, store, 14)
    assert_pruned_before_deduplication(
        spark, indicators_df, "2025-03-06 2025-03-07 2025-03-08"
    )
    assert indicators_df.count() == 20


def test_message_body_is_parsed_once_across_validation_rules(spark, data_dirs, capsys):
    messages = read_table(spark, data_dirs["sample"], "collection_messages")
    bad_elements(validate_elements(judge_collection(messages))).explain()
    assert capsys.readouterr().out.count("parseJson") == 1

"""Incremental updates to the candle and indicator tables, including late-arriving and corrected candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickwork.functions.indicators import CANDLE_INDICATORS, DEFAULT_PERIODS, Periods
from wickwork.functions.numbers import is_finite
from wickwork.functions.times import utc_date
from wickwork.operators.candles import (
    CANDLE_KEY,
    CANDLE_VERSION,
    clean_series,
    filter_usable_candles,
)
from wickwork.operators.pruning import build_date_filter
from wickwork.operators.series import with_indicators
from wickwork.operators.skew import materialize_lookup
from wickwork.operators.versions import get_latest_rows
from wickwork.schemas import INPUT_TABLES, PRODUCT_KEY
from wickwork.sources.files import stage, staging
from wickwork.sources.store import MOST_COMMITS, Store, Table


def define_candle_table(name: str, schema: str) -> Table:
    """Define a table that keeps the latest version per product and start, partitioned by date and sorted by product."""
    return Table(
        name,
        f"{schema}, date date",
        partition_by=("date",),
        sort_by=(*PRODUCT_KEY, "start"),
        key=(*CANDLE_KEY, "date"),
        version=CANDLE_VERSION,
    )


CANDLES = define_candle_table("candles", INPUT_TABLES["candles"])
QUARANTINED_CANDLES = Table(
    "unusable_candles",
    INPUT_TABLES["candles"],
    key=("candle_id",),
    version=("ingest_ts",),
)

SERIES_SCHEMA = """provider string, product_id string, start timestamp, close double, volume double,
    ingest_ts timestamp, candle_id bigint"""
SERIES_COLUMNS = (*PRODUCT_KEY, "start", "close", "volume", *CANDLE_VERSION, "date")

INDICATORS = define_candle_table(
    "indicators",
    ", ".join((SERIES_SCHEMA, *(f"{name} double" for name in CANDLE_INDICATORS))),
)

# Number of new rows each commit added to the indicator table, per product and date.
INDICATOR_DAYS = Table(
    "indicator_days", "provider string, product_id string, date date, count bigint"
)
_PRODUCT_DATE_KEY = (*PRODUCT_KEY, "date")


def with_date(candles: DataFrame) -> DataFrame:
    """Add the UTC ``date`` partition column used by candle tables."""
    return candles.withColumn("date", utc_date("start"))


def upsert_candles(candles: DataFrame, store: Store) -> None:
    """Upsert fetched candles, and quarantine those without a finite close.

    The highest version of each candle is kept, so batches can arrive out of order or be replayed.
    """
    invalid_candles = candles.filter(~is_finite("close").eqNullSafe(True))
    store.upsert(
        {
            CANDLES: with_date(filter_usable_candles(candles)),
            QUARANTINED_CANDLES: invalid_candles,
        }
    )
    store.compact(CANDLES, above=MOST_COMMITS)


def _read_indicators_for_days(product_dates: DataFrame, store: Store) -> DataFrame:
    """Read the current indicator rows for the given products and dates, pruning and filtering before deduplication."""
    return store.read(
        INDICATORS,
        lambda df: df.filter(build_date_filter(product_dates)).join(
            product_dates, list(_PRODUCT_DATE_KEY), "left_semi"
        ),
    )


def _detect_changes(incoming: DataFrame, store: Store) -> DataFrame:
    """Return incoming rows that are missing from the indicator table (``is_new``) or newer than the stored version."""
    version = F.struct(*CANDLE_VERSION)
    existing = _read_indicators_for_days(
        materialize_lookup(incoming.select(*_PRODUCT_DATE_KEY).distinct()), store
    )
    joined = incoming.join(
        existing.select(*CANDLE_KEY, version.alias("stored")), list(CANDLE_KEY), "left"
    )
    flagged = joined.withColumn("is_new", F.col("stored").isNull())
    return flagged.filter(F.col("is_new") | (version > F.col("stored"))).drop("stored")


def read_indicators_since(
    start_times: DataFrame, store: Store, warmup_rows: int
) -> DataFrame:
    """Read each product's indicator rows from its ``since`` date on, plus enough earlier days to cover ``warmup_rows``."""
    commit_counts = store.read(INDICATOR_DAYS).join(start_times, list(PRODUCT_KEY))
    daily_counts = commit_counts.groupBy(*_PRODUCT_DATE_KEY, "since").agg(
        F.sum("count").alias("rows")
    )
    prior_rows = F.when(F.col("date") < utc_date("since"), F.col("rows")).otherwise(0)
    rows_between = (
        F.sum(prior_rows).over(Window.partitionBy(*PRODUCT_KEY).orderBy(F.desc("date")))
        - prior_rows
    )
    required_dates = materialize_lookup(
        daily_counts.withColumn("in_between", rows_between)
        .filter(F.col("in_between") < warmup_rows)
        .select(*_PRODUCT_DATE_KEY)
    )
    return _read_indicators_for_days(required_dates, store).join(
        start_times, list(PRODUCT_KEY)
    )


def refresh_indicators(
    candles: DataFrame, store: Store, periods: Periods = DEFAULT_PERIODS
) -> None:
    """Incrementally update the indicator table with new, late-arriving and corrected candles.

    Each product is recomputed from its earliest change onward, using the preceding stored rows as the
    warm-up window. Only new or changed rows are written.
    """
    incoming = with_date(clean_series(candles)).select(*SERIES_COLUMNS)
    if not store.folders(INDICATORS.name):
        with store.commit() as commit:
            initial_rows = commit.append(INDICATORS, with_indicators(incoming, periods))
            commit.append(
                INDICATOR_DAYS, initial_rows.groupBy(*_PRODUCT_DATE_KEY).count()
            )
        return

    with staging(store.spark):
        incoming = stage(_detect_changes(stage(incoming), store))
        start_times = materialize_lookup(
            incoming.groupBy(*PRODUCT_KEY).agg(F.min("start").alias("since"))
        )
        existing = stage(read_indicators_since(start_times, store, periods.closes - 1))

        # Seed the EMA with the first warm-up row's stored value, which accounts for all earlier rows.
        is_first_row = (
            f"start = min(start) OVER (PARTITION BY {', '.join(PRODUCT_KEY)})"
        )
        warmup = get_latest_rows(
            existing.filter("start < since"), PRODUCT_KEY, ["start"], periods.closes - 1
        )
        warmup = warmup.selectExpr(
            *SERIES_COLUMNS, f"IF({is_first_row}, ema, close) AS ema_input"
        )
        affected = (
            existing.filter("start >= since")
            .select(*SERIES_COLUMNS)
            .unionByName(incoming.drop("is_new"))
        )
        affected = get_latest_rows(affected, CANDLE_KEY, CANDLE_VERSION).withColumn(
            "ema_input", F.col("close")
        )
        recomputed = with_indicators(
            warmup.unionByName(affected), periods, ema_of="ema_input"
        )

        row_values = F.struct(*CANDLE_VERSION, *CANDLE_INDICATORS)
        previous = existing.select(*CANDLE_KEY, row_values.alias("before"))
        joined = (
            recomputed.join(start_times, list(PRODUCT_KEY))
            .filter("start >= since")
            .join(previous, list(CANDLE_KEY), "left")
        )
        changed = joined.filter(~row_values.eqNullSafe(F.col("before")))
        store.append(
            {
                INDICATORS: changed,
                INDICATOR_DAYS: incoming.filter("is_new")
                .groupBy(*_PRODUCT_DATE_KEY)
                .count(),
            }
        )
    for table in (INDICATORS, INDICATOR_DAYS):
        store.compact(table, above=MOST_COMMITS)

"""Skew-resistant running totals and row numbers for groups of any size.

A window over a whole group runs in a single task. These operators range-partition rows by their sort order
instead, using bounds sampled from the data, so one huge group is spread across tasks as evenly as many small ones.
The bounds only affect load balancing; results do not depend on them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wickwork.session import get_max_shuffle_partitions

ROWS_PER_RANGE = 50_000
_MAX_RANGES = 32_768
_SAMPLES_PER_RANGE = 8


def compute_range_bounds(
    df: DataFrame, order_by: Sequence[str], range_rows: int = ROWS_PER_RANGE
) -> list[str]:
    """Sample ascending ``order_by`` values, as JSON, that split ``df`` into similar-sized ranges; none if small."""
    row_count = df.count()
    num_ranges = min(
        -(-row_count // range_rows),
        4 * get_max_shuffle_partitions(df.sparkSession),
        _MAX_RANGES,
    )
    if num_ranges <= 1:
        return []
    sampled = df.select(*order_by).sample(
        min(1.0, num_ranges * _SAMPLES_PER_RANGE / row_count), seed=0
    )
    json_keys = F.transform(
        F.sort_array(F.collect_list(F.struct(*order_by))), lambda key: F.to_json(key)
    )
    return sampled.agg(json_keys).first()[0][_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def with_range_id(
    df: DataFrame, order_by: Sequence[str], bounds: list[str]
) -> DataFrame:
    """Add ``_range``, the number of bounds at or below the row's key, by binary search with one projection per step."""
    sort_key = F.struct(*order_by)
    pivots_type = ArrayType(df.select(*order_by).schema)
    df = df.withColumn("_range", F.lit(0))
    for bit in reversed(range(len(bounds).bit_length())):
        pivots = F.from_json(
            F.lit(f"[{','.join(bounds[2**bit - 1 :: 2 ** (bit + 1)])}]"), pivots_type
        )
        in_upper_half = F.when(F.get(pivots, "_range") <= sort_key, 1).otherwise(0)
        df = df.withColumn("_range", 2 * F.col("_range") + in_upper_half)
    return df


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
    range_rows: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add each amount's inclusive running total as ``<name>`` and its group total as ``<name>_total``.

    ``order_by`` must be unique within a group, and ``keys`` must not be null. The input is read more than once, so
    materialise it first if it is expensive to compute.
    """

    def build_running_window(*partition_by: str) -> WindowSpec:
        return (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    bounds = compute_range_bounds(df, (*keys, *order_by), range_rows)
    if not bounds:
        running = {
            name: F.sum(amount).over(build_running_window(*keys))
            for name, amount in amounts.items()
        }
        totals = {
            f"{name}_total": F.sum(amount).over(Window.partitionBy(*keys))
            for name, amount in amounts.items()
        }
        return df.withColumns(running | totals)

    with_ranges = with_range_id(df, (*keys, *order_by), bounds)
    group_window = Window.partitionBy(*keys).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        with_ranges.groupBy(*keys, "_range")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *keys,
            "_range",
            *(
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
                for name in amounts
            ),
            *(F.sum(name).over(full_window).alias(f"{name}_total") for name in amounts),
        )
    )
    running = {
        name: F.col(name) + F.sum(amount).over(build_running_window(*keys, "_range"))
        for name, amount in amounts.items()
    }
    return (
        with_ranges.join(offsets, [*keys, "_range"]).withColumns(running).drop("_range")
    )


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str = "position",
    range_rows: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add the 1-based row number within each group as ``<name>`` and the group's row count as ``<name>_total``."""
    return with_running_totals(df, keys, order_by, {name: F.lit(1)}, range_rows)

"""Deduplicate versioned records by keeping the latest rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int = 1
) -> DataFrame:
    """Return the latest ``limit`` rows per key according to ``order_by``, with all their columns.

    Spark also applies the limit in each task before the shuffle, so a task shuffles at most ``limit`` rows
    per key, however skewed the key is.
    """
    desc_window = Window.partitionBy(*keys).orderBy(
        *(F.desc(name) for name in order_by)
    )
    return (
        df.withColumn("_age", F.row_number().over(desc_window))
        .filter(f"_age <= {limit}")
        .drop("_age")
    )

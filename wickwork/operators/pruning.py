"""Filters that prune a table scan to the data affected by a batch."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 16
_NUM_BUCKETS = 4096


def find_covering_ranges(
    df: DataFrame, col: Column, most: int = MAX_RANGES
) -> list[tuple[int, int]]:
    """Return up to ``most`` inclusive ranges that cover all values of an integer column, skipping the widest gaps.

    An outlier, such as a very late record, therefore gets its own range instead of widening another one.
    """
    low, high = df.agg(F.min(col), F.max(col)).first()
    if low is None:
        return []
    bucket = F.shiftright(
        col.cast("bigint"), ((high - low) // _NUM_BUCKETS).bit_length()
    )
    bounds = sorted(
        row[1:]
        for row in df.groupBy(bucket).agg(F.min(col), F.max(col)).dropna().collect()
    )
    split_points = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )[: most - 1]
    return [
        (bounds[start][0], bounds[stop - 1][1])
        for start, stop in pairwise([0, *sorted(split_points), len(bounds)])
    ]


def build_range_filter(df: DataFrame, col_name: str) -> Column:
    """Build a filter that covers all values of an integer column in ``df`` and can be pushed down to a scan."""
    return reduce(
        or_,
        (
            F.col(col_name).between(*bounds)
            for bounds in find_covering_ranges(df, F.col(col_name))
        ),
        F.lit(False),
    )


def build_date_filter(df: DataFrame) -> Column:
    """Build a filter that matches exactly the ``date`` values in ``df``; distinct dates are few enough to collect."""
    return F.col("date").isin(
        [row.date for row in df.select("date").distinct().collect()]
    )

"""Broadcast size checks and salting helpers for skewed joins and aggregations."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.operators.columns import make_unique_column_name
from wickwork.session import estimate_size_bytes, get_max_shuffle_partitions
from wickwork.sources.files import stage

SMALL_ROWS = 100_000
SMALL_BYTES = 32 * 2**20
SLICE_ROWS = 200_000


def is_small(df: DataFrame, most_rows: int = SMALL_ROWS) -> bool:
    """Return whether ``df`` is within the row and byte limits for one machine. Size is measured on the executors."""
    row_count, size_bytes = df.agg(
        F.count("*"), F.sum(F.octet_length(F.struct("*").cast("string")))
    ).first()
    return row_count <= most_rows and (size_bytes or 0) <= SMALL_BYTES


def collect_if_small(df: DataFrame, most_rows: int = SMALL_ROWS) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it exceeds the size limits. The input is read twice."""
    return df.toArrow() if is_small(df, most_rows) else None


def materialize_lookup(df: DataFrame, most_rows: int = SMALL_ROWS) -> DataFrame:
    """Materialize a lookup table for joining to a large table whose keys may be skewed.

    The result is staged and gets a broadcast hint if it is small. Otherwise the join has a plain shuffle on both
    sides, which adaptive query execution requires in order to split a hot key across tasks.
    """
    staged_df = stage(df)
    return (
        F.broadcast(staged_df) if _fits_broadcast(staged_df, most_rows) else staged_df
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Materialize a lookup table and join it, using a broadcast join if it is small and ``join_salted`` otherwise."""
    staged_df = stage(lookup_df)
    if _fits_broadcast(staged_df, SMALL_ROWS):
        return df.join(F.broadcast(staged_df), list(keys), how)
    return join_salted(df, staged_df, keys, salt_by, how)


def _fits_broadcast(staged_df: DataFrame, most_rows: int) -> bool:
    return estimate_size_bytes(staged_df) <= SMALL_BYTES and is_small(
        staged_df, most_rows
    )


def _add_salt(df: DataFrame, salt_by: Sequence[str]) -> tuple[DataFrame, str]:
    """Add a salt column with one bucket per shuffle partition, and return the DataFrame and the column name."""
    salt_col = make_unique_column_name(df, "_salt")
    return (
        df.withColumn(
            salt_col,
            F.pmod(
                F.xxhash64(*salt_by), F.lit(get_max_shuffle_partitions(df.sparkSession))
            ),
        ),
        salt_col,
    )


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table of any size, salting on ``salt_by`` to distribute each key's rows across all tasks.

    A lookup row is replicated only for the salt values that occur with its key, so rare keys add no overhead.
    ``df`` is read twice.
    """
    salted_df, salt_col = _add_salt(df, salt_by)
    replicated_df = (
        salted_df.select(*keys, salt_col).distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    **values: tuple[Callable, Column | str],
) -> DataFrame:
    """Add each group's minimum, maximum or sum to its rows, as in ``first=(F.min, "id")``.

    Unlike a plain window, this never shuffles a whole group to one task: groups are salted on ``salt_by``, and only
    one partial aggregate per salt value is merged. Rows with a null key are dropped. The input is read twice.
    """
    salted_df, salt_col = _add_salt(df, salt_by)
    partial_df = salted_df.groupBy(*keys, salt_col).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in values.items())
    )
    final_aggs = {
        name: agg_fn(name).over(Window.partitionBy(*keys))
        for name, (agg_fn, _) in values.items()
    }
    return salted_df.join(partial_df.withColumns(final_aggs), [*keys, salt_col]).drop(
        salt_col
    )


def salt_groups(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    slice_rows: int = SLICE_ROWS,
    **aggs: Column,
) -> tuple[DataFrame, DataFrame]:
    """Salt each group into slices of about ``slice_rows`` rows. Most groups need only one slice.

    Returns ``df`` with a ``_slice`` column, and a DataFrame of all ``(*keys, _slice)`` combinations. Joining another
    table to the latter replicates its matching rows to each slice and drops its unmatched rows.
    ``salt_by`` names columns that vary within a group; the per-group ``aggs`` are added to the second DataFrame.
    """
    num_slices = F.ceil(F.count("*") / slice_rows).cast("int").alias("_slices")
    sizes_df = materialize_lookup(
        df.groupBy(*keys).agg(
            num_slices, *(value.alias(name) for name, value in aggs.items())
        )
    )
    salt = F.pmod(F.hash(*salt_by), F.coalesce("_slices", F.lit(1)))
    salted_df = df.join(sizes_df.filter("_slices > 1"), list(keys), "left").withColumn(
        "_slice", salt
    )
    slices_df = sizes_df.selectExpr(
        *keys, *aggs, "explode(sequence(0, _slices - 1)) AS _slice"
    )
    return salted_df.drop("_slices", *aggs), slices_df

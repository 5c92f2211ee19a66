"""Shared test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickwork.schemas import INPUT_TABLES

MIDNIGHT = datetime(2025, 3, 1, tzinfo=timezone.utc)


def at(**offset: float) -> datetime:
    return MIDNIGHT + timedelta(**offset)


def sample_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table. ``schema`` is an input table name or a DDL string; missing columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUT_TABLES.get(schema, schema)))
    )


def create_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without executing the query."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


@contextmanager
def stopping_before_commit(
    seen_as: type[Exception] = InterruptedError,
) -> Iterator[None]:
    """Interrupt the enclosed job after it writes its files but before it commits, expecting it to raise ``seen_as``."""
    with mock.patch(
        "wickwork.sources.files.touch", side_effect=InterruptedError
    ), pytest.raises(seen_as):
        yield


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def _sort_key(row: dict) -> tuple:
    """Sort by non-float values first so that rounding differences cannot change how rows are paired."""
    exact_values = [
        str(value) for value in row.values() if not isinstance(value, float)
    ]
    return exact_values, [value for value in row.values() if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, comparing doubles to nine significant digits."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    expected = [{name: row[name] for name in actual[0]} for row in expected]
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row}\n!=\n{expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the DuckDB result, comparing only the columns that the SQL selects."""
    expected = run_sql(sql, data_dir)
    assert_same_rows(
        df.toArrow().select(expected.column_names).to_pylist(), expected.to_pylist()
    )


def pairwise_auc(rows: list[dict]) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    positives = [row["score"] for row in rows if row["label"] == 1]
    negatives = [row["score"] for row in rows if row["label"] == 0]
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return concordant_pairs / (len(positives) * len(negatives))

"""Test every query on sample, edge-case and empty tables, comparing with its DuckDB reference SQL where available."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support import assert_same_rows, run_sql
from wickwork.plans.catalog import all_queries

# Reference SQL is named after its query, unless it omits columns whose exact format or wording is unspecified.
SQL_NAMES = {
    "quarantine_elements": "QUARANTINED_POSITIONS",
    "convert_order_csv": "CONVERTED_ORDER_VECTORS",
    "convert_candle_csv": "CONVERTED_CANDLE_VECTORS",
    "compact_datasets": "PACKED_LINES",
    "order_features": "ORDER_VECTORS",
    "generate_insights": "INSIGHT_CONTEXT",
    "stream_insights": "REQUEST_OUTCOMES",
}


def get_reference_sql(query: str) -> str | None:
    module_name = f"{all_queries()[query].__module__}_sql"
    return (
        getattr(import_module(module_name), SQL_NAMES.get(query, query.upper()), None)
        if find_spec(module_name)
        else None
    )


@pytest.mark.parametrize(
    "query", [name for name in all_queries() if get_reference_sql(name)]
)
@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_query_matches_reference_sql(result, data_dirs, query, data):
    expected = run_sql(get_reference_sql(query), data_dirs[data])
    assert expected.num_rows > 0
    assert_same_rows(
        result(query, data).select(expected.column_names).to_pylist(),
        expected.to_pylist(),
    )


@pytest.mark.parametrize(
    "query", [name for name in all_queries() if not get_reference_sql(name)]
)
@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_query_without_reference_sql_returns_rows(result, query, data):
    assert result(query, data).num_rows > 0


@pytest.mark.parametrize("query", all_queries())
@pytest.mark.parametrize("data", ["empty"])
def test_empty_input_returns_no_rows_with_same_schema(result, query, data):
    schemas = [
        from_arrow_schema(result(query, name).schema).simpleString()
        for name in (data, "sample")
    ]
    assert result(query, data).num_rows == 0
    assert schemas[0] == schemas[1]

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import create_df
from wickwork.operators.pruning import find_covering_ranges
from wickwork.sources import files
from wickwork.sources.store import Table

SCHEMA = "name string, version int, value string"
APPEND_TABLE = Table("log", SCHEMA)
KEYED_TABLE = Table("keyed", SCHEMA, key=("name",), version=("version",))
PARTITIONED_TABLE = Table(
    "filed", "name string, value string", "text", partition_by=("name",)
)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(
        spark, SCHEMA, [dict(zip(("name", "version", "value"), row)) for row in values]
    )


def content(store, table, **partition) -> list[tuple]:
    return sorted(map(tuple, store.read(table, **partition).collect()))


def test_aborted_commit_leaves_tables_unchanged(store, rows):
    store.append({APPEND_TABLE: rows(("a", 1, "kept"))})
    with pytest.raises(InterruptedError), store.commit() as commit:
        commit.replace(APPEND_TABLE, rows(("b", 1, "lost")))
        commit.append(KEYED_TABLE, rows(("b", 1, "lost")))
        raise InterruptedError
    store.append({APPEND_TABLE: rows(("c", 1, "later"))})
    assert content(store, APPEND_TABLE) == [("a", 1, "kept"), ("c", 1, "later")]
    assert content(store, KEYED_TABLE) == []


def test_replace_supersedes_rows_and_keeps_old_snapshot_readable(store, rows):
    store.append({APPEND_TABLE: rows(("a", 1, "old"))})
    snapshot_df = store.read(APPEND_TABLE)
    store.replace({APPEND_TABLE: rows(("b", 1, "new"))})
    assert content(store, APPEND_TABLE) == [("b", 1, "new")]
    assert snapshot_df.first().value == "old"


def test_upsert_keeps_highest_version_before_and_after_compaction(store, rows):
    store.upsert(
        {KEYED_TABLE: rows(("a", 2, "newer"), ("a", 1, "old"), ("b", 1, "first"))}
    )
    store.upsert({KEYED_TABLE: rows(("a", 1, "late"), ("b", 1, "rewritten"))})
    expected = [("a", 2, "newer"), ("b", 1, "rewritten")]
    assert content(store, KEYED_TABLE) == expected
    store.compact(KEYED_TABLE)
    assert len(store.folders(KEYED_TABLE.name)) == 1
    store.upsert({KEYED_TABLE: rows(("a", 0, "later still"))})
    assert content(store, KEYED_TABLE) == expected


def test_compaction_does_not_rewrite_large_base_commit(spark, store, rows):
    store.upsert(
        {
            KEYED_TABLE: spark.range(5000).selectExpr(
                "string(id) AS name", "1 AS version", "uuid() AS value"
            )
        }
    )
    (base_dir,) = store.folders(KEYED_TABLE.name)
    for version in range(2, 9):
        store.upsert(
            {KEYED_TABLE: rows(("0", version, "newer"), (f"new {version}", 1, "added"))}
        )
        store.append({APPEND_TABLE: rows(("a", version, "logged"))})
        for table in (KEYED_TABLE, APPEND_TABLE):
            store.compact(table, above=2)
            assert len(store.folders(table.name)) <= 2
    assert store.folders(KEYED_TABLE.name)[0] == base_dir
    assert len(content(store, KEYED_TABLE)) == 5007 and content(store, KEYED_TABLE)[
        0
    ] == ("0", 8, "newer")
    assert content(store, APPEND_TABLE) == [
        ("a", version, "logged") for version in range(2, 9)
    ]


def test_commits_are_numbered_and_read_without_listing_commit_markers(store, rows):
    with mock.patch.object(
        files, "list_names", wraps=files.list_names
    ) as list_names_spy:
        for commit_number in range(1, 20):
            with store.commit() as commit:
                assert int(commit.id.partition("-")[0]) == commit_number
        store.append({APPEND_TABLE: rows(("a", 1, "kept"))})
        assert content(store, APPEND_TABLE) == [("a", 1, "kept")]
    assert not any(
        "_commits" in call.args[1].removeprefix(store.path)
        for call in list_names_spy.call_args_list
    )


def test_outlier_does_not_widen_covering_range(spark):
    ids = spark.range(10**9, 10**9 + 5000).union(spark.range(7, 8))
    assert find_covering_ranges(ids, F.col("id")) == [(7, 7), (10**9, 10**9 + 4999)]
    assert find_covering_ranges(ids, F.col("id"), most=1) == [(7, 10**9 + 4999)]
    assert find_covering_ranges(ids.limit(0), F.col("id")) == []


def test_arbitrary_strings_round_trip_as_partition_values(store, rows):
    names = [
        "a",
        "A",
        "",
        " ",
        "007",
        "1e3",
        "..",
        "a/b",
        "50%2F",
        "~",
        "~~x",
        "*",
        "a+b c",
        "é",
        "x" * 300,
        "長" * 99,
    ]
    names.append("__HIVE_DEFAULT_PARTITION__")
    store.append(
        {
            PARTITIONED_TABLE: rows(
                *((name, 0, str(index)) for index, name in enumerate(names))
            )
        }
    )
    store.append({PARTITIONED_TABLE: rows()})
    assert content(store, PARTITIONED_TABLE) == sorted(
        (name, str(index)) for index, name in enumerate(names)
    )
    assert content(store, PARTITIONED_TABLE, name="a/b") == [("a/b", "7")]


def test_staged_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with files.staging(spark):
        staged_path = Path(urlparse(files.stage(spark.range(3)).inputFiles()[0]).path)
        assert staged_path.exists() and staged_path.is_relative_to(
            urlparse(files.get_checkpoint_dir(spark)).path
        )
    assert not staged_path.exists()


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))

"""Job output stored as plain Spark tables, with atomic multi-table commits.

Every write goes to a new directory, ``<store>/<table>/commit=<id>``, and becomes visible once the empty marker file
``<store>/_commits/<number>/<id>`` exists. A job that fails midway therefore leaves every table unchanged, on any
file system, and nothing is ever overwritten or deleted. A store supports only one writer at a time.
"""

from __future__ import annotations

import logging
import math
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from wickwork.concurrency import run_concurrently
from wickwork.operators.versions import get_latest_rows
from wickwork.session import tasks_for, temporarily
from wickwork.sources import files
from wickwork.sources.tables import create_literal_df

log = logging.getLogger(__name__)

# Maximum number of commits a frequently updated table may span before its job compacts it.
MOST_COMMITS = 100

# A directory with the suffix "-from<number>" supersedes earlier directories from that commit number onward.
_COMMIT_DIR_PATTERN = re.compile(
    r"commit=(?P<id>(?P<number>\d+)-[0-9a-f]+)(?:-from(?P<replaces>\d+))?$"
)
_DIGEST_PREFIX = "~~"
_MAX_DIR_NAME_LENGTH = 200
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class Table:
    """The definition of an output table.

    Rows are partitioned by ``partition_by`` and sorted by ``sort_by`` within each file. ``spread`` controls how
    they are distributed across files: ``balanced`` coalesces a small partition into one file and splits a large one,
    ``ordered`` also range-partitions so a partition's files are in sort order, and ``as_given`` does not shuffle.
    ``by_folder`` spreads partitions of about one row across all cores, since per-directory overhead dominates them.

    A table with a ``key`` is deduplicated on read: the row with the greatest ``version`` columns is kept for each
    key, with ties broken by the latest commit.
    """

    name: str
    schema: str
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    spread: Literal["balanced", "ordered", "as_given", "by_folder"] = "balanced"
    key: tuple[str, ...] = ()
    version: tuple[str, ...] = ()
    read_options: Mapping[str, str] = field(default_factory=dict, hash=False)


def encode_partition_value(value: Column) -> Column:
    """Encode a string as a portable directory name: URL-encoded with ``~`` for ``%``, or a digest if too long."""
    encoded = F.translate(F.url_encode(value), "%", "~")
    # Spark would escape "*", and treats both "" and its own "__..." placeholder as the null partition.
    encoded = F.regexp_replace(
        F.replace(encoded, F.lit("*"), F.lit("~2A")), "^_", "~5F"
    )
    return (
        F.when(value.rlike(rf"\A[A-Za-z0-9.-]{{1,{_MAX_DIR_NAME_LENGTH}}}\z"), value)
        .when(value == "", "~")
        .when(F.length(encoded) <= _MAX_DIR_NAME_LENGTH, encoded)
        .otherwise(F.concat(F.lit(_DIGEST_PREFIX), F.sha2(value, 256)))
    )


def _get_string_partition_columns(table: Table, schema: StructType) -> list[str]:
    return [
        name for name in table.partition_by if schema[name].dataType == StringType()
    ]


def _apply_write_layout(table: Table, df: DataFrame) -> DataFrame:
    sort_columns = (*table.partition_by, *table.sort_by)
    if table.spread == "ordered":
        df = df.repartitionByRange(tasks_for(df), *sort_columns)
    elif table.spread == "by_folder":
        df = df.repartition(tasks_for(df), *table.partition_by)
    elif table.spread == "balanced" and table.partition_by:
        df = df.hint("rebalance", *table.partition_by)
    return df.sortWithinPartitions(*sort_columns) if sort_columns else df


class Store:
    """A directory of output tables."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> Store:
        """Create an empty store in the shared temporary directory."""
        return cls(spark, files.new_temp_path(spark, purpose))

    def folders(self, name: str) -> list[str]:
        """List a table's active commit directories, oldest first. Any others may be deleted while no job is running."""
        active_dirs, replaced_from = [], math.inf
        for match in filter(
            None,
            map(
                _COMMIT_DIR_PATTERN.match,
                reversed(files.list_names(self.spark, f"{self.path}/{name}")),
            ),
        ):
            if int(match["number"]) < replaced_from and files.exists(
                self.spark, self._marker(match["id"])
            ):
                active_dirs.append(f"{self.path}/{name}/{match[0]}")
                replaced_from = (
                    int(match["replaces"]) if match["replaces"] else replaced_from
                )
        return active_dirs[::-1]

    def _marker(self, commit_id: str) -> str:
        return f"{self.path}/_commits/{commit_id.partition('-')[0]}/{commit_id}"

    def _next_number(self) -> int:
        """Find the next commit number. Numbers are contiguous, so a binary search avoids listing them all."""

        def is_unused(number: int) -> bool:
            return not files.exists(self.spark, f"{self.path}/_commits/{number:010d}")

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, upper_bound // 2 + 1, key=is_unused
        )

    def read(
        self,
        table: Table,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
        **partition_values: str,
    ) -> DataFrame:
        """Read a table's current rows, or an empty DataFrame if it was never written.

        Keyword arguments select partitions by their unencoded value, such as ``product_id="BTC-USD"``.
        ``key_filter`` filters rows by key before deduplication, so that only matching rows are shuffled.
        """
        commit_dirs = self.folders(table.name)
        df = self.read_folders(table, commit_dirs, **partition_values)
        df = key_filter(df) if key_filter else df
        if table.key and len(commit_dirs) > 1:
            df = get_latest_rows(df, table.key, (*table.version, "commit"))
        return df.drop("commit")

    def read_folders(
        self, table: Table, commit_dirs: list[str], **partition_values: str
    ) -> DataFrame:
        """Read all rows in the given commit directories, including superseded ones, with their ``commit`` id."""
        ddl = f"{table.schema}, commit string"
        if table.format == "text":
            # With no partition directories, Spark would look for the partition columns in the text files.
            commit_dirs = [
                commit_dir
                for commit_dir in commit_dirs
                if files.has_glob_match(self.spark, commit_dir, "[!_]*")
            ]
        if not commit_dirs:
            return create_literal_df(self.spark, [], ddl)
        schema = StructType.fromDDL(ddl)
        reader = self.spark.read.options(
            basePath=f"{self.path}/{table.name}", **table.read_options
        )
        # By default Spark lists each product's directory in its own task, which takes longer to start than to run.
        listing_conf = {
            _LISTING_PARALLELISM_KEY: str(
                2 * self.spark.sparkContext.defaultParallelism
            )
        }
        with temporarily(
            self.spark,
            {} if self.spark.conf.get(_LISTING_PARALLELISM_KEY, None) else listing_conf,
        ):
            df = reader.load(commit_dirs, table.format, schema)
        for name, value in partition_values.items():
            df = df.filter(F.col(name) == encode_partition_value(F.lit(value)))
        return self._decode(
            df, _get_string_partition_columns(table, schema)
        ).selectExpr(*schema.names)

    def _decode(self, df: DataFrame, columns: list[str]) -> DataFrame:
        """Reverse ``encode_partition_value`` for the given columns."""
        decode_exprs = {
            name: f"IF({name} = '~', '', try_url_decode(replace({name}, '~', '%')))"
            for name in columns
        }
        if columns and files.list_names(self.spark, f"{self.path}/_long_names"):
            long_names_df = (
                self.spark.read.schema("text string")
                .parquet(f"{self.path}/_long_names/*")
                .distinct()
            )
            for name in columns:
                lookup_df = long_names_df.select(
                    encode_partition_value(F.col("text")).alias(name),
                    F.col("text").alias(f"_{name}"),
                )
                df, decode_exprs[name] = (
                    df.join(lookup_df, name, "left"),
                    f"coalesce(_{name}, {decode_exprs[name]})",
                )
        return df.withColumns(
            {name: F.expr(expr) for name, expr in decode_exprs.items()}
        )

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Open an atomic commit whose writes become visible only if the block exits successfully."""
        commit = Commit(self, f"{self._next_number():010d}-{uuid.uuid4().hex[:8]}")
        yield commit
        files.touch(self.spark, self._marker(commit.id))
        log.info("committed %s to %s", commit.id, self.path)

    def append(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Append rows to multiple tables in one commit."""
        with self.commit() as commit:
            commit.write_all(dfs_by_table)

    def replace(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Replace the contents of multiple tables in one commit."""
        with self.commit() as commit:
            commit.write_all(dfs_by_table, replacing=True)

    def upsert(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Upsert rows into keyed tables in one commit.

        Only the latest input row per key is written, so the cost scales with the change rather than the table
        size. Superseded rows stay on disk and are filtered out on read until the table is compacted.
        """
        self.append(
            {
                table: (
                    get_latest_rows(df, table.key, table.version)
                    if table.version
                    else df
                )
                for table, df in dfs_by_table.items()
            }
        )

    def compact(self, table: Table, above: int = 1) -> None:
        """Merge a table's newer commits, dropping superseded rows, if it spans more than ``above`` commits.

        An older commit is skipped while it is larger than all later ones combined, so the cost scales with the changes.
        """
        commit_dirs = self.folders(table.name)
        if len(commit_dirs) <= above:
            return
        sizes = [
            files.stored_bytes(self.spark, commit_dir) for commit_dir in commit_dirs
        ]
        start_index = 0
        while start_index + 1 < above and sizes[start_index] > sum(
            sizes[start_index + 1 :]
        ):
            start_index += 1
        with self.commit() as commit:
            commit.merge(table, commit_dirs[start_index:])


@dataclass(frozen=True)
class Commit:
    """An in-progress commit, with at most one write per table."""

    store: Store
    id: str

    def folder(self, name: str, replacing: bool = False) -> str:
        """Return this commit's output directory for a table."""
        return (
            f"{self.store.path}/{name}/commit={self.id}{'-from0' if replacing else ''}"
        )

    def location(self, table: Table) -> Column:
        """Return a column with the partition directory that ``append`` writes each row to."""
        segments = (
            F.concat(F.lit(f"{name}="), encode_partition_value(F.col(name)))
            for name in table.partition_by
        )
        return F.concat_ws("/", F.lit(self.folder(table.name)), *segments)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows and return them as read back from storage. Rows must be unique by key if the table has one."""
        return self._write_and_read(table, df, self.folder(table.name))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table's contents and return the rows as read back from storage."""
        return self._write_and_read(table, df, self.folder(table.name, replacing=True))

    def merge(self, table: Table, commit_dirs: list[str]) -> None:
        """Merge the current rows of a table's newest ``commit_dirs`` into one directory that supersedes them."""
        df = self.store.read_folders(table, commit_dirs)
        if table.key:
            df = get_latest_rows(df, table.key, (*table.version, "commit"))
        oldest_commit = _COMMIT_DIR_PATTERN.search(commit_dirs[0])
        self._write(
            table,
            df,
            f"{self.folder(table.name)}-from{oldest_commit['replaces'] or oldest_commit['number']}",
        )

    def write_all(
        self, dfs_by_table: Mapping[Table, DataFrame], replacing: bool = False
    ) -> None:
        """Append to or replace multiple tables concurrently."""

        def write_table(table: Table) -> None:
            self._write(table, dfs_by_table[table], self.folder(table.name, replacing))

        run_concurrently(self.store.spark, write_table, dfs_by_table)

    def _write_and_read(
        self, table: Table, df: DataFrame, commit_dir: str
    ) -> DataFrame:
        self._write(table, df, commit_dir)
        return self.store.read_folders(table, [commit_dir]).drop("commit")

    def _write(self, table: Table, df: DataFrame, commit_dir: str) -> None:
        schema = StructType.fromDDL(table.schema)
        encoded_columns = {
            name: encode_partition_value(F.col(name))
            for name in _get_string_partition_columns(table, schema)
        }
        writer = (
            _apply_write_layout(table, df.withColumns(encoded_columns)).to(schema).write
        )
        writer.save(
            commit_dir,
            table.format,
            partitionBy=list(table.partition_by),
            ignoreNullFields=False,
        )
        log.info("wrote %s", commit_dir)

        # Digests cannot be decoded, so the rare partition values that were hashed are saved to a lookup table.
        for name in encoded_columns:
            pattern = (
                "*/" * table.partition_by.index(name) + f"{name}={_DIGEST_PREFIX}*"
            )
            if files.has_glob_match(self.store.spark, commit_dir, pattern):
                long_names_df = df.filter(
                    encoded_columns[name].startswith(_DIGEST_PREFIX)
                ).selectExpr(f"{name} AS text")
                long_names_df.distinct().write.parquet(
                    f"{self.store.path}/_long_names/{uuid.uuid4().hex}"
                )

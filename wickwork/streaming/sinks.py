"""Streaming sinks. All resume from their checkpoint without data loss or duplicates."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wickwork.jobs.queues import filter_unprocessed
from wickwork.sources.files import stage, staging
from wickwork.sources.store import MOST_COMMITS, Store, Table


def _create_stream_writer(df: DataFrame, store: Store, name: str) -> DataStreamWriter:
    return df.writeStream.option(
        "checkpointLocation", f"{store.path}/_checkpoints/{name}"
    )


def get_feed_path(store: Store, table: Table) -> str:
    """Return the directory of an append-only stream output, which downstream queries can read as a source."""
    return f"{store.path}/feeds/{table.name}"


def append_to_feed(df: DataFrame, store: Store, table: Table) -> StreamingQuery:
    """Append rows exactly once through Spark's file sink."""
    return _create_stream_writer(df, store, table.name).start(
        get_feed_path(store, table), "parquet"
    )


def read_feed(store: Store, table: Table) -> DataFrame:
    """Read all rows committed by ``append_to_feed``."""
    return store.spark.read.schema(table.schema).parquet(get_feed_path(store, table))


def for_each_batch(
    df: DataFrame,
    store: Store,
    name: str,
    batch_fn: Callable[[DataFrame], None],
    tables_to_compact: Iterable[Table] = (),
) -> StreamingQuery:
    """Run ``batch_fn`` on every micro-batch. It must be idempotent, as the last batch may be rerun after a restart.

    ``tables_to_compact`` are compacted periodically to keep reads cheap.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with staging(store.spark):
            batch_fn(batch_df)
        for table in tables_to_compact:
            store.compact(table, above=MOST_COMMITS)

    return _create_stream_writer(df, store, name).foreachBatch(process_batch).start()


def append_deduplicated(
    df: DataFrame,
    store: Store,
    table: Table,
    key: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda new_df: new_df,
) -> StreamingQuery:
    """Append the first row for each ``key`` to a table, applying ``transform`` to the new rows before writing.

    Duplicates can arrive arbitrarily late, so no watermark can bound the state. Processed keys are therefore tracked
    in a ledger table rather than the state store, and duplicates within a batch are dropped before its shuffle.
    """
    ledger = Table(
        f"{table.name}_ledger",
        df.select(*key).schema.toNullable().toDDL(),
        sort_by=(key[0],),
    )

    def append_batch(batch_df: DataFrame) -> None:
        new_df = stage(filter_unprocessed(batch_df, store, ledger, key))
        store.append({ledger: new_df, table: transform(new_df)})

    return for_each_batch(df, store, table.name, append_batch, [ledger])

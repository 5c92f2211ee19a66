"""Replay stored tables through a streaming job to backfill its output or test checkpoint recovery."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickwork.concurrency import run_concurrently
from wickwork.session import tasks_for, temporarily
from wickwork.sources import files


@contextmanager
def running(
    started: StreamingQuery | Sequence[StreamingQuery],
) -> Iterator[Callable[[], None]]:
    """Yield a function that waits for the queries, upstream first, to process all available data; stop them on exit."""
    queries = [started] if isinstance(started, StreamingQuery) else started

    def process_all_available() -> None:
        for query in queries:
            query.processAllAvailable()

    try:
        yield process_all_available
    finally:
        for query in queries:
            query.stop()


def _write_arrival_batches(df: DataFrame, path: str, num_batches: int) -> None:
    quantiles = [i / num_batches for i in range(1, num_batches)]
    ingest_micros = F.unix_micros("ingest_ts")
    boundaries = (
        df.agg(F.percentile_approx(ingest_micros, quantiles, 100)).first()[0] or []
    )
    batch_index = sum(
        ((ingest_micros > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    df.withColumn("batch", batch_index).write.partitionBy("batch").parquet(path)


def replay_tables(
    tables: Mapping[str, DataFrame],
    start_job: Callable[..., StreamingQuery | Sequence[StreamingQuery]],
    num_batches: int = 3,
    joined: Sequence[DataFrame] = (),
) -> None:
    """Replay the tables through a streaming job in ``ingest_ts`` order, in batches of similar size.

    ``start_job`` receives one stream per table as keyword arguments. The job is stopped before the last batch and
    restarted from its checkpoint. ``joined`` lists any static tables that the job also reads.
    """
    spark = next(iter(tables.values())).sparkSession
    with files.staging(spark):
        staging_dir = files.new_staging_path(spark)
        run_concurrently(
            spark,
            lambda name: _write_arrival_batches(
                tables[name], f"{staging_dir}/waiting/{name}", num_batches
            ),
            tables,
        )
        streams = {
            name: spark.readStream.schema(df.schema).parquet(
                f"{staging_dir}/arrived/{name}/*"
            )
            for name, df in tables.items()
        }

        def publish_batch(batch_index: int) -> None:
            for name in tables:
                if f"batch={batch_index}" in files.list_names(
                    spark, f"{staging_dir}/waiting/{name}"
                ):
                    files.move_path(
                        spark,
                        f"{staging_dir}/waiting/{name}/batch={batch_index}",
                        f"{staging_dir}/arrived/{name}/{batch_index}",
                    )

        # Every micro-batch commits every state partition, so use only as many as the known input size requires.
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(
                max(map(tasks_for, (*tables.values(), *joined)))
            )
        }
        for batch_indices in (range(num_batches - 1), [num_batches - 1]):
            with temporarily(spark, shuffle_conf):
                started = start_job(**streams)
            with running(started) as process_all_available:
                for batch_index in batch_indices:
                    publish_batch(batch_index)
                    process_all_available()

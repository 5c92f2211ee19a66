"""SparkSession setup, default configuration and partition sizing."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing and window functions cost far more per byte than the default 1 MB partition size assumes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The legacy INT96 encoding has no min/max statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch generates more classes than the default 100 entries, which would evict them before the next batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, so whole-stage codegen is slower beyond this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # JSON allows duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_STORED_BYTES_PER_TASK = 8 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("wickwork").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporarily(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override Spark settings within a block. Streaming queries started in it clone the session and keep them."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_max_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial shuffle partition count or its default parallelism, whichever is larger."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        spark.sparkContext.defaultParallelism,
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame. For a plain scan, this is the total file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def tasks_for(rows: DataFrame) -> int:
    """Return the partition count for a compute-bound stage, which AQE would over-coalesce based on size alone.

    The count is at least one per core and scales with the estimated size, up to ``get_max_shuffle_partitions``.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    max_partitions = get_max_shuffle_partitions(spark)
    if max_partitions == num_cores:
        return num_cores
    return min(
        max_partitions,
        max(num_cores, estimate_size_bytes(rows) // _STORED_BYTES_PER_TASK),
    )

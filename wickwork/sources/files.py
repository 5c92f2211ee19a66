"""Hadoop FileSystem helpers and staging storage shared by all executors."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_staging_folder: ContextVar[str | None] = ContextVar("staging_folder", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any path in ``folder`` matches the glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return bool(fs.globStatus(hadoop_path))


def is_smaller_than(spark: SparkSession, path: str, limit: int) -> bool:
    """Return whether the files at or under ``path`` total less than ``limit`` bytes. Listing stops at the limit."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    file_iter = fs.listFiles(hadoop_path, True)
    while limit > 0 and file_iter.hasNext():
        limit -= file_iter.next().getLen()
    return limit > 0


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the fully qualified path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, creating the target's parent directory if needed."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting. It gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="wickwork-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/wickwork/{purpose}-{uuid.uuid4().hex}"


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate result. Inside a ``staging`` block, it is deleted on exit."""
    staging_dir = _staging_folder.get()
    return (
        f"{staging_dir}/{uuid.uuid4().hex}"
        if staging_dir
        else new_temp_path(spark, "staged")
    )


def stage(rows: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Materialize ``rows`` as Parquet under the checkpoint directory and read it back.

    This truncates lineage and survives executor loss. Unlike a checkpoint, the result is columnar and has
    size statistics, so downstream stages can prune columns and Spark can decide whether to broadcast it.
    """
    spark = rows.sparkSession
    path = new_staging_path(spark)
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staging(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged inside the block on exit. Intended for jobs that write their results to storage."""
    staging_dir = new_temp_path(spark, "staged")
    token = _staging_folder.set(staging_dir)
    try:
        yield
    finally:
        _staging_folder.reset(token)
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_dir)
        fs.delete(hadoop_path, True)

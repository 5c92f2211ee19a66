"""Read and write binary files with Spark's built-in data sources.

Spark's text writer copies a value's bytes unchanged and appends a line feed. Formats that tolerate this trailing byte
can therefore use any file system Spark supports, along with its commit protocol, which ensures that failed or retried
tasks leave no partial output.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.concurrency import run_concurrently
from wickwork.sources import files

FILE_SCHEMA = "content binary"

_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*c(\d+)\.txt")


def file_row(content: bytes) -> pa.RecordBatch:
    """Wrap one file's content in a single-row batch for ``write_files``."""
    return pa.record_batch({"content": pa.array([content], pa.binary())})


def write_files(df: DataFrame, output_dir: str, suffix: str) -> None:
    """Write each row's ``content`` to a separate file with a trailing line feed. File names sort in row order.

    The output directory must not already exist.
    """
    spark = df.sparkSession
    df.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(output_dir, "none")

    def rename_part_file(match: re.Match) -> None:
        files.move_path(
            spark,
            f"{output_dir}/{match[0]}",
            f"{output_dir}/{int(match[1]):08d}-{int(match[2]):06d}{suffix}",
        )

    run_concurrently(
        spark,
        rename_part_file,
        filter(
            None, map(_PART_FILE_PATTERN.fullmatch, files.list_names(spark, output_dir))
        ),
    )


def read_files(spark: SparkSession, input_dir: str, suffix: str) -> DataFrame:
    """Return ``(path, content)`` for each non-empty file in ``input_dir`` with the given suffix."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{suffix}")
        .load(input_dir)
    )
    return files_df.filter("length > 0").select("path", "content")

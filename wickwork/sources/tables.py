"""Readers that load the input tables with their declared schemas."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickwork.schemas import INPUT_TABLES
from wickwork.sources import files

_SPLIT_BYTES = 32 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it if it is too small for one scan task per core."""
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = files.is_smaller_than(
        spark, f"{data_dir}/{name}.parquet", num_cores * _SPLIT_BYTES
    )
    return df.repartition(num_cores) if is_small else df


def read_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the files that arrive in the directory ``<data_dir>/<name>.parquet``.

    ``batch_bytes`` splits a backlog into micro-batches of about that size.
    """
    reader = spark.readStream.schema(INPUT_TABLES[name])
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_file_tree(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the text files under ``root`` as a ``dataset_files`` table, with paths relative to ``root``.

    Each file is read whole, so this is intended for collected files of about a megabyte. Like all Spark readers, it
    skips empty files and names that begin with a dot or an underscore.
    """
    path_expr = r"regexp_replace(url_decode(replace(_metadata.file_path, '+', '%2B')), '^[^/]*(//[^/]*)?/', '')"
    return spark.read.load(root, "binaryFile", recursiveFileLookup=True).selectExpr(
        "xxhash64(path) AS file_id",
        f"regexp_replace({path_expr}, '^([^/]*/){{{files.depth(spark, root)}}}', '') AS path",
        "string(content) AS content",
        "modificationTime AS modified_ts",
    )


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame with size statistics, which Spark lacks when given a Python list directly."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))
    )

"""Compaction and retention for stored datasets. Both jobs write a new copy and leave their source unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.functions.times import DAY, seconds
from wickwork.operators.ordering import with_running_totals
from wickwork.schemas import DATASET_KEY, INPUT_TABLES, LINE_ORDER_COLUMNS
from wickwork.sources.store import Store, Table

TARGET_FILE_BYTES = 1_000_000
RETENTION_DAYS = 60

# Each compacted file has its own partition, named after the position of its first line, so paths sort in line order.
PACKED = Table(
    "packed",
    "provider string, product_id string, folder string, first_line string, line string",
    "text",
    partition_by=(*DATASET_KEY, "first_line"),
    sort_by=("position",),
    spread="as_given",
    read_options={"wholetext": "true"},
)

RETAINED = Table(
    "retained",
    INPUT_TABLES["dataset_lines"],
    partition_by=DATASET_KEY,
    sort_by=LINE_ORDER_COLUMNS,
)


def pack(lines: DataFrame, store: Store, file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each dataset into text files of about ``file_bytes``, preserving line order.

    Lines are assigned to files by their starting byte offset divided by ``file_bytes``. This needs only a
    running total, so even a single dataset is compacted by many tasks in parallel.
    """
    line_bytes = F.octet_length("line") + 1
    totals = {"position": F.lit(1), "offset": line_bytes}
    df = with_running_totals(
        lines.select(*DATASET_KEY, *LINE_ORDER_COLUMNS, "line"),
        DATASET_KEY,
        LINE_ORDER_COLUMNS,
        totals,
    )
    df = df.withColumn("stretch", F.floor((F.col("offset") - line_bytes) / file_bytes))
    first_line = F.format_string(
        "%019d", F.min("position").over(Window.partitionBy(*DATASET_KEY, "stretch"))
    )
    store.replace({PACKED: df.withColumn("first_line", first_line)})


def read_compacted_lines(store: Store, table: Table = PACKED) -> DataFrame:
    """Read the compacted files as one row per line, with its ``position`` in the dataset and its ``new_file``."""
    explode_expr = (
        r"posexplode(split(left(line, length(line) - 1), '\n')) AS (index, line)"
    )
    lines = store.read(table).selectExpr(*DATASET_KEY, "first_line", explode_expr)
    return lines.selectExpr(
        *DATASET_KEY,
        "bigint(first_line) + index AS position",
        "line",
        "first_line AS new_file",
    )


def packed_dataset_lines(store: Store) -> DataFrame:
    """Read the compacted files in the ``dataset_lines`` schema for conversion, training and scoring.

    ``ingest_ts`` is null because the text files do not store it.
    """
    return read_compacted_lines(store).selectExpr(
        f"xxhash64({', '.join(DATASET_KEY)}, position) AS line_id",
        *DATASET_KEY,
        "new_file AS file_name",
        "int(position - bigint(new_file) + 1) AS line_no",
        "line",
        "timestamp(NULL) AS ingest_ts",
    )


def is_retained(as_of: Column, days: int = RETENTION_DAYS) -> Column:
    """Check whether a row was ingested less than ``days`` days before ``as_of``, regardless of its event time."""
    return F.col("ingest_ts") > as_of - seconds(days * DAY)


def retain(
    lines: DataFrame,
    store: Store,
    as_of: Column,
    days: int = RETENTION_DAYS,
    table: Table = RETAINED,
) -> DataFrame:
    """Overwrite ``table`` with the unexpired lines and return a summary of retained and expired lines per dataset."""
    store.replace({table: lines.filter(is_retained(as_of, days))})
    retained = store.read(table).select(*DATASET_KEY, "ingest_ts")
    expired = lines.filter(~is_retained(as_of, days)).select(*DATASET_KEY)
    return (
        retained.unionByName(expired, allowMissingColumns=True)
        .groupBy(*DATASET_KEY)
        .agg(
            F.count("ingest_ts").alias("n_kept"),
            F.count_if(F.col("ingest_ts").isNull()).alias("n_expired"),
            F.min("ingest_ts").alias("oldest_kept"),
        )
    )

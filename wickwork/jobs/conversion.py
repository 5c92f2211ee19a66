"""Jobs that load stored dataset lines and convert CSV datasets to the LIBSVM training format."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.lines import CSV_LAYOUTS, get_csv_layout
from wickwork.jobs.queues import dispatch, filter_unprocessed
from wickwork.operators.datasets import (
    convert_csv,
    split_files_into_lines,
    parse_csv,
    parse_libsvm,
)
from wickwork.operators.messages import is_blank
from wickwork.operators.skew import materialize_lookup, join_lookup
from wickwork.operators.versions import get_latest_rows
from wickwork.schemas import DATASET_KEY, LINE_ORDER_COLUMNS, PRODUCT_KEY
from wickwork.sources.files import stage, staging
from wickwork.sources.store import Store, Table

MALFORMED_LINES = Table(
    "malformed_lines",
    "provider string, product_id string, folder string, file_name string, line_no int, status string, line string",
    key=(*DATASET_KEY, *LINE_ORDER_COLUMNS),
)

MISPLACED_FILES = Table("misplaced_files", "path string, ingest_ts timestamp")

CONVERSIONS = Table(
    "conversions",
    """message_id bigint, ingest_ts timestamp, data_type string, source string, target string, status string,
    n_lines bigint, n_positive bigint""",
)

# Stored as rows rather than one file per target to avoid small files: there can be millions of targets, most tiny.
CONVERTED_LINES = Table(
    "converted_lines",
    "target string, message_id bigint, line_no int, libsvm_line string",
    sort_by=("target", "line_no"),
)


def define_libsvm_table(data_type: str) -> Table:
    """Define the LIBSVM text table for a data type, partitioned by product with line order preserved."""
    schema = "provider string, product_id string, libsvm_line string"
    return Table(
        f"{data_type}_libsvm",
        schema,
        "text",
        partition_by=PRODUCT_KEY,
        sort_by=LINE_ORDER_COLUMNS,
        spread="ordered",
    )


def load_files(files: DataFrame, store: Store) -> DataFrame:
    """Split files into ``dataset_lines`` rows, recording any outside the expected directory layout in ``MISPLACED_FILES``."""
    store.replace(
        {
            MISPLACED_FILES: split_files_into_lines(
                files.withColumn("content", F.lit(""))
            )
        }
    )
    return (
        split_files_into_lines(files).filter("NOT misplaced").drop("path", "misplaced")
    )


def _quarantine_malformed(parsed: DataFrame, store: Store) -> DataFrame:
    """Quarantine malformed lines and return all rows without their raw text, staged so that parsing runs only once."""
    staged = stage(parsed.withColumn("line", F.expr("IF(status = 'ok', NULL, line)")))
    store.upsert({MALFORMED_LINES: staged.filter("status != 'ok'")})
    return staged.drop("line")


def load_csv(
    lines: DataFrame, store: Store, data_types: Sequence[str] = tuple(CSV_LAYOUTS)
) -> DataFrame:
    """Parse the CSV lines in each data type's folder. Malformed lines are both returned and quarantined."""
    parsed_dfs = (
        parse_csv(
            lines.filter(F.col("folder") == get_csv_layout(data_type).folder), data_type
        )
        for data_type in data_types
    )
    return _quarantine_malformed(reduce(DataFrame.union, parsed_dfs), store)


def load_libsvm(lines: DataFrame, store: Store, folders: Sequence[str]) -> DataFrame:
    """Parse the LIBSVM lines in the given folders. Malformed lines are both returned and quarantined."""
    parsed = parse_libsvm(lines.filter(F.col("folder").isin(*folders)))
    return _quarantine_malformed(
        parsed.withColumn("status", F.expr("IF(well_formed, 'ok', 'not_libsvm')")),
        store,
    )


def load_samples(lines: DataFrame, store: Store, folders: Sequence[str]) -> DataFrame:
    """Load the well-formed LIBSVM lines in the given folders, using the folder name as the ``split``."""
    parsed = load_libsvm(lines, store, folders).filter("well_formed")
    return parsed.withColumnRenamed("folder", "split").drop(
        "well_formed", "status", "last_index", "ingest_ts"
    )


def convert_folder(lines: DataFrame, store: Store, data_type: str) -> DataFrame:
    """Convert all CSV files of one data type to LIBSVM, overwrite the previous output and return the converted lines."""
    converted = stage(
        convert_csv(
            lines.filter(F.col("folder") == get_csv_layout(data_type).folder), data_type
        ).drop("line")
    )
    store.replace({define_libsvm_table(data_type): converted})
    return converted


def _get_latest_conversions(conversions: DataFrame) -> DataFrame:
    return get_latest_rows(
        conversions.filter("status = 'converted'"),
        ["target"],
        ("ingest_ts", "message_id"),
    )


def run_conversions(messages: DataFrame, lines: DataFrame, store: Store) -> None:
    """Run all pending conversion tasks.

    Each file is converted once per data type, even if several tasks reference it. Failed tasks record the
    reason in their status. When several tasks share a target, the latest successful one determines its contents.
    """
    with staging(store.spark):
        tasks = filter_unprocessed(
            dispatch(messages, store).filter("action = 'convert'"), store, CONVERSIONS
        )
        requested_sources = materialize_lookup(
            tasks.select("source", "data_type").distinct()
        )
        source_lines = lines.select(
            F.concat_ws("/", *DATASET_KEY, "file_name").alias("source"),
            "line_no",
            "line",
        )
        source_lines = source_lines.join(requested_sources, "source")
        converted_dfs = (
            convert_csv(source_lines.filter(F.col("data_type") == data_type), data_type)
            for data_type in CSV_LAYOUTS
        )
        converted = reduce(DataFrame.union, converted_dfs).drop("line", "features")
        # Empty lines produce no output, but are kept so that their file is not reported as missing.
        empty_lines = source_lines.filter("line = ''").drop("line")
        converted = stage(converted.unionByName(empty_lines, allowMissingColumns=True))

        line_counts = converted.groupBy("source", "data_type").agg(
            F.count("label").alias("n_lines"),
            F.count_if(F.col("label") == 1).alias("n_positive"),
        )
        status = (
            F.when(is_blank("source", "target"), "missing_key")
            .when(~F.col("data_type").isin(*CSV_LAYOUTS), "unsupported_data_type")
            .when(F.col("n_lines").isNull(), "no_such_file")
            .otherwise("converted")
        )
        count_cols = {
            name: F.expr(f"IF(status = 'converted', {name}, NULL)")
            for name in ("n_lines", "n_positive")
        }
        outcomes = join_lookup(
            tasks, line_counts, ["source", "data_type"], ["message_id"], "left"
        )
        with store.commit() as commit:
            finished_tasks = commit.append(
                CONVERSIONS,
                outcomes.withColumn("status", status).withColumns(count_cols),
            )
            output = converted.filter("label IS NOT NULL").join(
                _get_latest_conversions(finished_tasks), ["source", "data_type"]
            )
            commit.append(CONVERTED_LINES, output)


def conversion_outcomes(store: Store) -> DataFrame:
    """Return all finished conversion tasks, with ``is_current`` marking the latest successful one per target."""
    conversions = store.read(CONVERSIONS)
    current = _get_latest_conversions(conversions).select(
        "message_id", F.lit(True).alias("is_current")
    )
    return conversions.join(current, "message_id", "left").fillna({"is_current": False})


def read_target_lines(store: Store) -> DataFrame:
    """Read the current LIBSVM lines of each target, with their source line numbers."""
    current = _get_latest_conversions(store.read(CONVERSIONS)).select(
        "target", "message_id"
    )
    return (
        store.read(CONVERTED_LINES)
        .join(current, ["target", "message_id"], "left_semi")
        .drop("message_id")
    )

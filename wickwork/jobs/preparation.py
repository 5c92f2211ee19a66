"""End-to-end pipeline that builds training files from queue messages."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame

from wickwork.jobs.collection import collect, collected_lines
from wickwork.jobs.maintenance import (
    TARGET_FILE_BYTES,
    PACKED,
    RETAINED,
    pack,
    read_compacted_lines,
    retain,
)
from wickwork.operators.datasets import convert_csv, parse_libsvm
from wickwork.schemas import CANDLE_FEATURES, DATASET_KEY, PRODUCT_KEY
from wickwork.sources.store import Store, Table

# Compaction scans all retained lines several times, so they are stored unpartitioned in a few large files.
RETAINED_LINES = replace(RETAINED, name="retained_lines", partition_by=(), sort_by=())

# A LIBSVM copy of each compacted candle file.
PACKED_CANDLE_LIBSVM = replace(PACKED, name="packed_candle_libsvm")


def prepare_training_files(
    messages: DataFrame,
    collection_store: Store,
    output_store: Store,
    as_of: Column,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Ingest new messages, then run retention, compaction and LIBSVM conversion in sequence on all collected data.

    Each step commits separately and all but the first overwrite their output, so an interrupted run is safe to repeat.
    Orders are written to the compacted ``train`` and ``validation`` files; see ``maintenance.packed_dataset_lines``.
    """
    collect(messages, collection_store)
    retain(collected_lines(collection_store), output_store, as_of, table=RETAINED_LINES)
    pack(output_store.read(RETAINED_LINES), output_store, file_bytes)
    converted = convert_csv(
        read_compacted_lines(output_store).filter("folder = 'historical'"), "candle"
    )
    lines = converted.selectExpr(
        *DATASET_KEY, "new_file AS first_line", "position", "libsvm_line AS line"
    )
    output_store.replace({PACKED_CANDLE_LIBSVM: lines})


def retained_lines(store: Store) -> DataFrame:
    """Read the latest retention output, whether written by ``retain`` directly or by ``prepare_training_files``."""

    def list_commit_ids(table: Table) -> list[str]:
        return [folder.rpartition("/")[2] for folder in store.folders(table.name)]

    return store.read(max(RETAINED, RETAINED_LINES, key=list_commit_ids))


def read_training_vectors(output_store: Store) -> DataFrame:
    """Read and parse the final LIBSVM files, returning candles with their ``candle_no`` and orders with their ``split``."""
    candles = parse_libsvm(
        read_compacted_lines(output_store, PACKED_CANDLE_LIBSVM), len(CANDLE_FEATURES)
    ).selectExpr(
        "'candles' AS route",
        *PRODUCT_KEY,
        "position AS candle_no",
        "string(NULL) AS split",
        "label",
        "features",
    )
    orders = parse_libsvm(
        read_compacted_lines(output_store).filter("folder != 'historical'")
    )
    return candles.union(
        orders.selectExpr(
            "'orders'", *PRODUCT_KEY, "bigint(NULL)", "folder", "label", "features"
        )
    )

"""Tests for dataset and candle table conversion and maintenance jobs. Malformed lines are synthetic test data."""

from __future__ import annotations

import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.awkward import dataset_lines, message_body, product_fields, queue
from tests.brute_force import compute_latest_indicators
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    create_df,
    collect_records,
    stopping_before_commit,
)
from wickwork.functions.indicators import CANDLE_INDICATORS
from wickwork.jobs import conversion
from wickwork.jobs.candles import (
    CANDLES,
    INDICATORS,
    QUARANTINED_CANDLES,
    upsert_candles,
    refresh_indicators,
)
from wickwork.jobs.maintenance import (
    RETAINED,
    pack,
    packed_dataset_lines,
    read_compacted_lines,
    retain,
)
from wickwork.jobs.preparation import prepare_training_files, read_training_vectors
from wickwork.operators import skew
from wickwork.operators.candles import newest
from wickwork.operators.datasets import SPLITS, parse_csv
from wickwork.plans.collection_sql import COLLECT_RETAIN_CONVERT
from wickwork.schemas import DATASET_KEY, LINE_ORDER_COLUMNS
from wickwork.sources.tables import read_file_tree, read_table


def make_lines_df(spark, files: dict):
    return create_df(spark, "dataset_lines", dataset_lines(files)[::-1])


def candle(
    candle_id: int, hour: int, close: float | None, ingest_offset_days: int = 0
) -> dict:
    timestamps = {
        "start": at(hours=hour),
        "ingest_ts": at(days=99 + ingest_offset_days),
    }
    return {
        "candle_id": candle_id,
        **product_fields(0),
        **timestamps,
        "close": close,
        "volume": float(candle_id),
    }


def test_load_files_reads_directory_tree_into_lines_table(spark, store, tmp_path):
    texts = {
        "P/BTC-USD/train/a.libsvm": "1 1:2\n\n0\n",
        "P/E+H/USD 5%/orders/b.csv": "x\r\ny",
        "P/stray.txt": "?",
    }
    for name, text in texts.items():
        (tmp_path / "tree" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "tree" / name).write_bytes(text.encode())
    lines_df = conversion.load_files(
        read_file_tree(spark, str(tmp_path / "tree")), store
    )
    actual = lines_df.select(*DATASET_KEY, *LINE_ORDER_COLUMNS, "line").collect()
    assert sorted(lines_df.dtypes) == sorted(make_lines_df(spark, {}).dtypes)
    assert [
        row["path"] for row in collect_records(store.read(conversion.MISPLACED_FILES))
    ] == ["P/stray.txt"]
    assert sorted(map(tuple, actual)) == [
        *(
            ("P", "BTC-USD", "train", "a.libsvm", n, line)
            for n, line in enumerate(["1 1:2", "", "0"], 1)
        ),
        *(
            ("P", "E+H/USD 5%", "orders", "b.csv", n, line)
            for n, line in enumerate("xy", 1)
        ),
    ]


def test_parse_csv_rejects_unsupported_data_type(spark):
    with pytest.raises(ValueError, match="unsupported data type"):
        parse_csv(make_lines_df(spark, {}), "trade")


def test_malformed_lines_are_quarantined_once_with_raw_text(spark, store):
    lines_df = make_lines_df(
        spark,
        {(0, "train", "a"): ["1 1:2", "1 2:x", "# note"], (0, "orders", "a"): ["1,2"]},
    )
    for _ in range(2):
        assert conversion.load_samples(lines_df, store, ["train"]).count() == 1
    conversion.load_csv(lines_df, store)
    actual = store.read(conversion.MALFORMED_LINES).select("line", "status").collect()
    assert sorted(map(tuple, actual)) == [
        ("1 2:x", "not_libsvm"),
        ("1,2", "field_count"),
    ]


def test_convert_folder_preserves_line_order_and_overwrites_previous_output(
    spark, store
):
    files = {
        (0, "orders", name): [f"{offset + n},1e-9,,4,5,6,7,8,SELL" for n in range(200)]
        for name, offset in (("b", 200), ("a", 0))
    }
    conversion.convert_folder(
        make_lines_df(spark, {(1, "orders", "old"): ["1"]}), store, "order"
    )
    conversion.convert_folder(make_lines_df(spark, files), store, "order")
    (folder,) = store.folders(conversion.define_libsvm_table("order").name)
    output_lines = [
        line
        for path in sorted(Path(folder).rglob("part-*"))
        for line in path.read_text().splitlines()
    ]
    assert [line.split()[1] for line in output_lines] == [
        f"1:{n}.0" for n in range(400)
    ]
    first_row = (
        spark.read.format("libsvm").option("numFeatures", 8).load(folder).first()
    )
    assert (first_row.label, list(first_row.features.toArray()[1:])) == (
        1,
        [1e-9, 0, 4, 5, 6, 7, 8],
    )


@pytest.mark.parametrize("query", ["convert_order_csv", "convert_candle_csv"])
@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_libsvm_line_round_trips_label_and_features(result, query, data):
    for row in result(query, data).to_pylist():
        label, *pairs = (token.split(":") for token in row["libsvm_line"].split(" "))
        assert label == [str(row["label"])]
        assert [(int(index), float(value)) for index, value in pairs] == list(
            enumerate(row["features"], 1)
        )


@pytest.mark.parametrize("broadcast_bytes", [skew.SMALL_BYTES, 0])
def test_latest_successful_task_overwrites_target_across_runs(
    spark, store, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "SMALL_BYTES", broadcast_bytes)
    lines_df = make_lines_df(
        spark,
        {(0, "orders", "long"): ["1", "2", "3"], (0, "orders", "short"): ["", "4"]},
    )
    bodies = [
        message_body(
            operation="run",
            S3_CSV_KEY=f"VELMORAX/AAA-USD/orders/{name}",
            S3_LIBSVM_KEY="out",
        )
        for name in ("long", "long", "short", "absent")
    ]
    for batch in (queue(bodies)[:1], queue(bodies)[2:], queue(bodies)):
        conversion.run_conversions(
            create_df(spark, "task_messages", batch), lines_df, store
        )
    outcomes = collect_records(
        conversion.conversion_outcomes(store).orderBy("message_id")
    )
    assert [row["is_current"] for row in outcomes] == [False, False, True, False]
    assert [
        (row["line_no"], row["libsvm_line"][:7])
        for row in collect_records(conversion.read_target_lines(store))
    ] == [(2, "0 1:4.0")]


def test_compaction_rolls_over_files_and_preserves_lines_in_order(spark, store):
    rng, max_bytes = random.Random(5), 500
    texts = [
        "é" * rng.choice([0, 0, 5, 40, 900]) + str(n) * rng.randrange(2)
        for n in range(120)
    ]
    pack(
        make_lines_df(
            spark, {(3, "train", f"{n:03}"): texts[n : n + 4] for n in range(0, 120, 4)}
        ),
        store,
        max_bytes,
    )
    actual = collect_records(read_compacted_lines(store).orderBy("position"))
    assert [(row["position"], row["line"]) for row in actual] == list(
        enumerate(texts, 1)
    )

    part_files = [
        path.read_bytes() for path in sorted(Path(store.path).rglob("part-*"))
    ]
    assert b"".join(part_files).decode().split("\n") == [*texts, ""]
    assert (
        len({row["new_file"] for row in actual})
        == len(part_files)
        <= 1 + sum(map(len, part_files)) // max_bytes
    )
    assert all(content.rfind(b"\n", 0, -1) + 1 <= max_bytes for content in part_files)


def test_prepare_training_files_writes_small_readable_files_after_interruption(
    spark, store, data_dirs
):
    messages_df = read_table(spark, data_dirs["sample"], "collection_messages")
    args = (store, store, newest(messages_df, "ingest_ts"), 2_000)
    prepare_training_files(messages_df.filter("message_id % 2 = 0"), *args)
    with stopping_before_commit():
        prepare_training_files(messages_df, *args)
    prepare_training_files(messages_df, *args)
    assert_matches_sql(
        read_training_vectors(store), COLLECT_RETAIN_CONVERT, data_dirs["sample"]
    )
    lines_df = packed_dataset_lines(store)
    assert lines_df.select("file_name").distinct().count() > 2
    orders_df = read_training_vectors(store).filter("route = 'orders'")
    assert (
        conversion.load_samples(lines_df, store, SPLITS).count()
        == orders_df.count()
        > 0
    )


def test_retention_expires_lines_at_exactly_sixty_days_and_is_idempotent(spark, store):
    lines_df = make_lines_df(spark, {(0, "train", "a"): ["a", "b", "c"]})
    as_of = F.lit(at(days=60, hours=6))
    (first_run,) = collect_records(retain(lines_df, store, as_of))
    (second_run,) = collect_records(retain(store.read(RETAINED), store, as_of))
    assert (first_run["n_kept"], first_run["n_expired"], first_run["oldest_kept"]) == (
        1,
        2,
        at(hours=12),
    )
    assert second_run == first_run | {"n_expired": 0}


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_approx_deciles_are_observed_values_within_rank_tolerance(result, data):
    samples = defaultdict(list)
    for row in result("read_libsvm", data).to_pylist():
        if row["well_formed"]:
            samples[row["provider"], row["product_id"], row["folder"]].append(
                row["features"]
            )
    deciles = result("feature_quantiles_approx", data).to_pylist()
    assert len(deciles) == len(samples) * 8 * 9
    for row in deciles:
        values = np.array(samples[row["provider"], row["product_id"], row["folder"]])[
            :, row["feature_index"] - 1
        ]
        assert row["n_samples"] == len(values) and row["cut"] in values
        assert (
            (values < row["cut"]).mean() - 0.01
            <= row["decile"] / 10
            <= (values <= row["cut"]).mean() + 0.01
        )


def test_upsert_candles_is_order_independent_and_idempotent(spark, store):
    old = [candle(1, 0, 1.0), candle(2, 30, 2.0)]
    new = [candle(3, 0, 3.0, 1), candle(4, 30, None, 1)]
    for batch in (new, old, new):
        upsert_candles(create_df(spark, "candles", batch), store)
    assert sorted(row["candle_id"] for row in collect_records(store.read(CANDLES))) == [
        2,
        3,
    ]
    assert [
        row["candle_id"] for row in collect_records(store.read(QUARANTINED_CANDLES))
    ] == [4]


def test_refresh_indicators_is_incremental_and_recovers_from_interruption(spark, store):
    rng = random.Random(9)
    history = [candle(n, 2 * n, rng.uniform(1, 9)) for n in range(60)]
    stale = candle(60, 20, 99.0, -1)
    corrected = candle(61, 80, 50.0, 1)
    late = candle(62, 91, 20.0, 1)
    updates_df = create_df(spark, "candles", [stale, corrected, late])

    refresh_indicators(create_df(spark, "candles", history), store)
    with stopping_before_commit():
        refresh_indicators(updates_df, store)
    assert store.read(INDICATORS).count() == 60
    for _ in range(2):
        refresh_indicators(updates_df, store)

    series = sorted(
        [*history[:40], corrected, late, *history[41:]], key=lambda row: row["start"]
    )
    expected = [
        row | compute_latest_indicators(series[: n + 1]) for n, row in enumerate(series)
    ]
    assert_same_rows(
        collect_records(
            store.read(INDICATORS).select("start", "close", *CANDLE_INDICATORS)
        ),
        expected,
    )
    rows_written = sum(
        spark.read.schema("close double").parquet(folder).count()
        for folder in store.folders(INDICATORS.name)
    )
    assert rows_written == 60 + 21

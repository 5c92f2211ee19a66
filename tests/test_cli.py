from __future__ import annotations

import shutil

import pytest

from wickwork.cli import main
from wickwork.jobs import candles, collection, conversion, maintenance
from wickwork.jobs.queues import OUTBOX
from wickwork.plans.catalog import all_queries
from wickwork.search.index import ENTRIES
from wickwork.streaming.orders import ORDERS


def test_queries_command_lists_all_queries(capsys):
    main(["queries"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_queries())


def test_query_command_writes_to_output_path(spark, data_dirs, tmp_path):
    main(
        [
            "query",
            "log_lookup",
            "--data",
            data_dirs["awkward"],
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 6


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("collect", collection.DATASETS),
        ("convert --data-type candle", conversion.define_libsvm_table("candle")),
        ("retain --as-of 2025-06-01", maintenance.RETAINED),
        ("merge-candles", candles.INDICATORS),
        ("insights --provider VELMORAX", OUTBOX),
        ("index-logs", ENTRIES),
    ],
)
def test_job_populates_output_table(store, data_dirs, command, table):
    main([*command.split(), "--data", data_dirs["awkward"], "--store", store.path])
    assert store.read(table).count() > 0


def test_stream_with_once_flag_processes_available_data(store, data_dirs, tmp_path):
    (tmp_path / "exchange_orders.parquet").mkdir()
    shutil.copy(
        f"{data_dirs['awkward']}/exchange_orders.parquet",
        tmp_path / "exchange_orders.parquet",
    )
    main(
        [
            "stream-orders",
            "--once",
            "--batch-bytes",
            "1000",
            "--data",
            str(tmp_path),
            "--store",
            store.path,
        ]
    )
    assert store.read(ORDERS).count() > 0


def test_rejects_unknown_hyperparameter(store):
    with pytest.raises(SystemExit, match="unknown hyperparameters"):
        main(["train", "--set", "leaves=3", "--store", store.path])

"""Command-line interface for running a job against a store or running a predefined query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.jobs import (
    candles,
    chat,
    collection,
    conversion,
    insights,
    logs,
    maintenance,
    scoring,
    training,
)
from wickwork.jobs.preparation import prepare_training_files, retained_lines
from wickwork.jobs.queues import OUTBOX_KINDS
from wickwork.ml.boosting import Boosting
from wickwork.ml.forest import Forest
from wickwork.operators.candles import newest
from wickwork.plans.catalog import all_queries
from wickwork.search.index import build_index
from wickwork.session import build_session
from wickwork.sources.clients import (
    HostedModelClient,
    WebhookClient,
    get_service_settings,
)
from wickwork.sources.store import Store
from wickwork.sources.tables import read_file_tree, read_stream, read_table
from wickwork.streaming import bars, indicators, orders, queues
from wickwork.streaming.replay import running

LEARNERS = {"forest": Forest(), "boosting": Boosting()}

LINE_READERS = {
    "collected": collection.collected_lines,
    "retained": retained_lines,
    "packed": maintenance.packed_dataset_lines,
}


class Run:
    """Job runner that holds the inputs and store of one CLI invocation. Each public method is a job."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self.options = options
        self.store = Store(spark, options.store)

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.options.data, name)

    def _stream(self, name: str) -> DataFrame:
        return read_stream(
            self.spark, self.options.data, name, self.options.batch_bytes
        )

    def _lines(self) -> DataFrame:
        if self.options.files:
            return conversion.load_files(
                read_file_tree(self.spark, self.options.files), self.store
            )
        return (
            LINE_READERS[self.options.lines](self.store)
            if self.options.lines
            else self._table("dataset_lines")
        )

    def _as_of(self, df: DataFrame) -> Column:
        return (
            F.lit(self.options.as_of) if self.options.as_of else newest(df, "ingest_ts")
        )

    def _models(self) -> Store:
        return Store(self.spark, self.options.models or self.options.store)

    def _learner(self, default: str) -> Forest | Boosting:
        learner = LEARNERS[self.options.learner or default]
        defaults = asdict(learner)
        overrides = dict(setting.split("=", 1) for setting in self.options.set)
        if unknown := sorted(overrides.keys() - defaults.keys()):
            raise SystemExit(
                f"unknown hyperparameters {unknown}; expected some of {sorted(defaults)}"
            )
        return replace(
            learner,
            **{
                name: type(defaults[name])(float(value))
                for name, value in overrides.items()
            },
        )

    def _analyst(self) -> insights.Analyst:
        if not self.options.provider:
            raise SystemExit("--provider is required for insights")
        if not self.options.client:
            return insights.create_dry_run_analyst(self.spark, self.options.provider)
        model = HostedModelClient(*get_service_settings(self.spark, "model"))
        configs = self._table("llm_configs")
        return insights.Analyst(
            model, configs, self.options.client, self.options.provider, screened=True
        )

    def collect(self) -> None:
        """Ingest candles and orders from new collector messages."""
        collection.collect(self._table("collection_messages"), self.store)

    def convert(self) -> None:
        """Convert all CSV datasets of --data-type to LIBSVM."""
        conversion.convert_folder(self._lines(), self.store, self.options.data_type)

    def pack(self) -> None:
        """Compact each dataset's small files."""
        maintenance.pack(self._lines(), self.store)

    def retain(self) -> None:
        """Copy the dataset lines ingested in the 60 days before --as-of."""
        if self.options.lines == "packed":
            raise SystemExit(
                "packed files do not tell when their lines were stored; retain them before packing"
            )
        lines = self._lines()
        maintenance.retain(lines, self.store, self._as_of(lines))

    def prepare(self) -> None:
        """Run collection, retention, compaction and conversion as one job."""
        messages = self._table("collection_messages")
        prepare_training_files(messages, self.store, self.store, self._as_of(messages))

    def merge_candles(self) -> None:
        """Upsert fetched candles and refresh their indicators."""
        candles.upsert_candles(self._table("candles"), self.store)
        candles.refresh_indicators(self._table("candles"), self.store)

    def train(self) -> None:
        """Fit, evaluate and save a model per product."""
        learner = self._learner("forest")
        training.train_from_files(
            self._lines(),
            self.store,
            learner,
            self.options.version,
            self.options.correlation_id,
        )

    def score(self) -> None:
        """Score each product's prediction files with its saved model."""
        scoring.score_files(
            self._lines(), self._models(), self.store, self.options.version
        )

    def tasks(self) -> None:
        """Run the queued conversion, training and prediction tasks, in that order."""
        messages = self._table("task_messages")
        lines = self._lines()
        conversion.run_conversions(messages, lines, self.store)
        training.run_training(messages, lines, self.store, self._learner("boosting"))
        scoring.run_predictions(
            messages, lines, self._models(), self.store, self.options.version
        )

    def insights(self) -> None:
        """Process pending insight requests."""
        insights.process_insight_requests(
            self._table("prompt_messages"),
            self._table("candles"),
            self.store,
            self._analyst(),
        )

    def deliver(self) -> None:
        """Post pending insights and training completions to the webhook."""
        chat.deliver_outbox(
            self.store,
            dict.fromkeys(
                OUTBOX_KINDS,
                WebhookClient(*get_service_settings(self.spark, "webhook")),
            ),
        )

    def index_logs(self) -> None:
        """Compute missing log embeddings and index all logs."""
        entries = self._table("log_entries")
        logs.embed_missing(
            entries, self._table("log_requests").filter("kind = 'search'"), self.store
        )
        build_index(logs.with_stored_embeddings(entries, self.store, "log"), self.store)

    def stream_collect(self) -> None:
        """Run the collector continuously."""
        self._follow(
            queues.start_collector(self._stream("collection_messages"), self.store)
        )

    def stream_dead_letters(self) -> None:
        """Continuously write rejected messages from all queues to the dead-letter table."""
        streams = {
            queue: self._stream(f"{queue}_messages")
            for queue in ("collection", "prompt", "task")
        }
        self._follow(queues.start_dead_lettering(self.store, **streams))

    def stream_insights(self) -> None:
        """Process insight requests continuously."""
        read_candles = partial(self._table, "candles")
        self._follow(
            queues.start_insights(
                self._stream("prompt_messages"),
                read_candles,
                self.store,
                self._analyst(),
            )
        )

    def stream_orders(self) -> None:
        """Continuously upsert the latest state of each order."""
        self._follow(
            orders.start_order_merge(self._stream("exchange_orders"), self.store)
        )

    def stream_bars(self) -> None:
        """Publish finalized 5-minute candles and their indicators from the trade feed."""
        self._follow(
            indicators.start_trade_indicators(self._stream("trades"), self.store)
        )

    def stream_corrected_bars(self) -> None:
        """Continuously update hourly candles, including arbitrarily late trades."""
        self._follow(bars.start_corrected_bars(self._stream("trades"), self.store))

    def stream_snapshots(self) -> None:
        """Update each product's indicator snapshot as candles arrive."""
        self._follow(indicators.start_snapshots(self._stream("candles"), self.store))

    def _follow(self, streaming_queries) -> None:
        with running(streaming_queries) as process_available:
            process_available()
            if not self.options.once:
                self.spark.streams.awaitAnyTermination()


def _discover_jobs() -> dict[str, Callable[[Run], None]]:
    return {
        name.replace("_", "-"): job
        for name, job in vars(Run).items()
        if not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument(
        "--data", default=".", help="folder of input tables, one <name>.parquet each"
    )

    job_parser = argparse.ArgumentParser(add_help=False, parents=[data_parser])
    job_parser.add_argument(
        "--store", required=True, help="folder of the job's output tables"
    )
    job_parser.add_argument(
        "--files",
        help="read datasets from <files>/<provider>/<product>/<folder>/ instead of --data",
    )
    job_parser.add_argument(
        "--lines",
        choices=LINE_READERS,
        help="read datasets that an earlier job left in --store",
    )
    job_parser.add_argument(
        "--data-type",
        default="order",
        choices=("order", "candle"),
        help="which CSV files to convert",
    )
    job_parser.add_argument(
        "--as-of",
        type=instant,
        help="ISO-8601, UTC without an offset (default: the newest line)",
    )
    job_parser.add_argument(
        "--learner", choices=LEARNERS, help="the kind of model to train"
    )
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a hyperparameter",
    )
    job_parser.add_argument("--version", help="the model version to save or load")
    job_parser.add_argument("--correlation-id", help="recorded in the training reports")
    job_parser.add_argument(
        "--models", help="the store to load models from (default: --store)"
    )
    job_parser.add_argument(
        "--provider", help="the provider of insight requests that name none"
    )
    job_parser.add_argument(
        "--client",
        help="the row of llm_configs that writes insights (default: a dry run)",
    )
    job_parser.add_argument(
        "--batch-bytes", type=int, help="input per micro-batch of a stream"
    )
    job_parser.add_argument(
        "--once", action="store_true", help="stop a stream when it has caught up"
    )

    parser = argparse.ArgumentParser(prog="wickwork", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("queries", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", parents=[data_parser], help="Run a ready-made query."
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet (default: show its first rows)",
    )
    for name, method in _discover_jobs().items():
        subparsers.add_parser(
            name, parents=[job_parser], help=method.__doc__, description=method.__doc__
        )
    return parser


def instant(text: str) -> datetime:
    """Parse an ISO-8601 timestamp argument, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wickwork").setLevel(logging.INFO)
    if options.command == "queries":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    elif options.command == "query":
        result = all_queries()[options.name](build_session(), options.data)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(truncate=60)
    else:
        _discover_jobs()[options.command](Run(build_session(), options))

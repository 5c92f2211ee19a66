from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor, wait
from functools import cache
from unittest import mock

import pytest

from tests import awkward
from tests.support import sample_dir, write_tables
from wickwork.ml import pooled
from wickwork.plans.catalog import all_queries
from wickwork.session import build_session
from wickwork.sources.store import Store


@pytest.fixture(scope="session", autouse=True)
def spark():
    # Use a time zone far from UTC, with daylight saving, to expose results that depend on the session time zone.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def data_dirs(spark, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample_dir("sf0.01"),
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables()),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


def cache_fit_results(fit):
    """Memoize ``fit``. The result depends only on the estimator's params and samples, so queries can share it."""
    fit_cache: dict[tuple, Future] = {}

    def cached_fit(estimator, samples, columns=("label", "features")):
        params = sorted(
            (param.name, value) for param, value in estimator.extractParamMap().items()
        )
        fingerprint = samples.selectExpr(
            "count(*)", f"sum(hash({', '.join(columns)}))"
        ).first()
        new_future = Future()
        cached_future = fit_cache.setdefault(
            (type(estimator), str(params), *fingerprint), new_future
        )
        if cached_future is new_future:
            try:
                new_future.set_result(fit(estimator, samples, columns))
            except Exception as exc:
                new_future.set_exception(exc)
        return cached_future.result()

    return cached_fit


@pytest.fixture(scope="session")
def result(spark, data_dirs, request):
    """Provide ``result(query, data)``, which returns a catalog query's rows, computed once per session.

    On small tables, planning dominates query time, so the queries that the selected tests reference through their
    ``query`` and ``data`` parameters are precomputed concurrently.
    """
    test_params = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    query_data_pairs = [
        (params["query"], params["data"])
        for params in test_params
        if {"query", "data"} <= params.keys()
    ]
    with ThreadPoolExecutor(6) as pool:

        @cache
        def submit_query(query: str, data: str) -> Future:
            return pool.submit(
                lambda: all_queries()[query](spark, data_dirs[data]).toArrow()
            )

        with mock.patch.object(pooled, "fit", cache_fit_results(pooled.fit)):
            wait([submit_query(*pair) for pair in query_data_pairs])
        yield lambda query, data="sample": submit_query(query, data).result()

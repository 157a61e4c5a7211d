"""Run registered queries in background threads, since each spends most of its time waiting on small Spark jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from ladderlens.registry import Query
from ladderlens.storage.scratch import scratch_scope
from tests.sessions import create_large_data_session

_MAX_CONCURRENT_RUNS = 8


def runs(queries: Iterable[Query], *datasets: str) -> pytest.MarkDecorator:
    """Parametrize a test over each query and dataset. The ``result`` fixture provides the query output."""
    cases = [
        pytest.param(query, name, id=f"{query.__name__}-{name}")
        for query in queries
        for name in datasets
    ]
    return pytest.mark.parametrize(("query", "tables"), cases)


def case_of(test: pytest.Item) -> tuple[Query, str] | None:
    """Return the query and dataset of a test marked with `runs`, or None if it does not use ``result``."""
    params = test.callspec.params if hasattr(test, "callspec") else {}
    return (
        (params["query"], params["tables"]) if "result" in test.fixturenames else None
    )


class QueryRunner:
    """Run each (query, dataset) pair once in its own session. The messy dataset exercises the large-data code paths."""

    def __init__(self, spark: SparkSession, dataset_dirs: Mapping[str, str]) -> None:
        self._spark = spark
        self._folders = dataset_dirs
        self._pool = ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_RUNS)
        self._started: dict[tuple[Query, str], Future] = {}

    def start(self, query: Query, dataset: str) -> Future:
        """Submit the query unless it was already submitted for this dataset, and return its future."""
        if (query, dataset) not in self._started:
            self._started[query, dataset] = self._pool.submit(self._run, query, dataset)
        return self._started[query, dataset]

    def stop(self) -> None:
        """Shut down the thread pool, cancelling queries that have not started."""
        self._pool.shutdown(cancel_futures=True)

    def _run(self, query: Query, dataset: str) -> pa.Table:
        session = (
            create_large_data_session(self._spark)
            if dataset == "messy"
            else self._spark.newSession()
        )
        with scratch_scope(session):
            return query(session, self._folders[dataset]).toArrow()

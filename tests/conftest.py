"""Shared fixtures for Spark sessions and input datasets."""

from __future__ import annotations

import os

import pytest

from ladderlens import build_session
from ladderlens.storage import scratch
from tests.builders import write_dataset
from tests.messy_data import generate_messy_tables
from tests.query_runs import QueryRunner, case_of
from tests.sessions import create_large_data_session
from tests.small_seasons import make_dirty_day_tables, make_five_deck_tables
from tests.traffic import DataMovementMetrics


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            # Thousands of tiny jobs run faster without the C2 JIT compiler. Hadoop spawns a process for every
            # local file and checksum that it writes, so skip checksums and use vfork to make spawning cheap.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
                "-Djdk.lang.Process.launchMechanism=vfork"
            ),
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def large(spark):
    """Return a session that forces small inputs through the large-data code paths."""
    return create_large_data_session(spark)


@pytest.fixture(params=["small", "large"])
def either(request, spark):
    """Parametrize a test over the small-data and large-data code paths."""
    return create_large_data_session(spark) if request.param == "large" else spark


@pytest.fixture
def traffic(large, monkeypatch):
    """Collect data movement metrics for every DataFrame staged in the ``large`` session."""
    large.conf.set("spark.sql.adaptive.enabled", "false")
    metrics = DataMovementMetrics()
    original_write = scratch._written

    def write_with_metrics(df, *args):
        return original_write(
            metrics.add(df) if df.sparkSession is large else df, *args
        )

    monkeypatch.setattr(scratch, "_written", write_with_metrics)
    return metrics


class DatasetDirs(dict):
    """Maps dataset names to directories. Datasets that the tests do not generate resolve under ``TEST_DATA_DIR``."""

    def __missing__(self, name):
        return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory):
    """Return directories for the external datasets, a messy dataset, an empty one, and two with known results."""
    datasets = {
        "messy": generate_messy_tables(seed=7),
        "empty": {},
        "five decks": make_five_deck_tables(),
        "dirty day": make_dirty_day_tables(),
    }
    return DatasetDirs(
        {
            name: write_dataset(tmp_path_factory.mktemp("tables"), **tables)
            for name, tables in datasets.items()
        }
    )


@pytest.fixture(scope="session", autouse=True)
def query_runs(request, spark, folders):
    """Start the queries for all selected tests in the background."""
    runner = QueryRunner(spark, folders)
    for case in filter(None, map(case_of, request.session.items)):
        runner.start(*case)
    yield runner
    runner.stop()


@pytest.fixture
def result(query_runs, query, tables):
    """Return the result of the test's query as an Arrow table."""
    return query_runs.start(query, tables).result()


def pytest_collection_modifyitems(items):
    """Order tests that wait on a background query last, so that the others run in the meantime."""
    items.sort(key=lambda item: case_of(item) is not None)

"""Shared pytest fixtures for the Spark session and the test datasets."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tamis.catalog import all_queries
from tamis.session import build_session
from tests.awkward_tables import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(sample_tables, tmp_path_factory):
    return write_edge_case_tables(sample_tables, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(sample_tables, tmp_path_factory):
    return write_empty_tables(sample_tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def tables(request):
    """Parametrize a test over the folders of the realistic sample dataset and the small edge-case dataset."""
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture(scope="module")
def started_queries(request, spark):
    """Run the module's selected queries concurrently, since one query on such small tables leaves most cores idle."""
    items = [item for item in request.session.items if item.module is request.module]
    selected_cases = [
        item.callspec.params for item in items if "result" in item.fixturenames
    ]

    def run_query(name, folder):
        return all_queries()[name](spark, folder).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["kind"]): pool.submit(
                run_query,
                case["name"],
                request.getfixturevalue(f"{case['kind']}_tables"),
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_queries, name, kind):
    """Return the result of query ``name`` on the ``kind`` dataset as an Arrow table."""
    return started_queries[name, kind].result()


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

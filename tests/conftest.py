"""Shared Spark session and support for testing named queries.

A test marked ``query(name, tables)`` receives the query's rows as ``result`` and the input
directory as ``folder``. Planning dominates runtime on small tables, so the queries needed by the
selected tests are run up front, concurrently, and only once each. Tests that use only the
``spark``, ``folder`` and ``tmp_path`` fixtures are also run up front, each in its own session. A
test that patches the library must therefore pass through calls from other threads.

The "as_if_large" dataset reuses the edge-case ("awkward") tables with broadcasting disabled, so
that queries follow the same code paths as on a cluster.
"""

import inspect
import os
from concurrent.futures import Future

import pytest

from recprep.session import build_session
from tests.shop import make_edge_case_tables, write_tables

# Tests run thousands of tiny stages, which the optimizing JIT compiler would only slow down.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
)

PREFETCH_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "3",
            "spark.sql.session.timeZone": "UTC",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


class DataDirs(dict):
    """Dataset paths. "sample" is resolved lazily, so only tests that use it need TEST_DATA_DIR."""

    def __missing__(self, name: str) -> str:
        return os.path.join(os.environ["TEST_DATA_DIR"], {"sample": "sf0.01"}[name])


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    edge_case_dir = write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables()
    )
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    return DataDirs(awkward=edge_case_dir, as_if_large=edge_case_dir, empty=empty_dir)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Report a test's prefetched outcome, if any, instead of running it again."""
    if PREFETCH_FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[PREFETCH_FUTURE_KEY].result()
    return True


@pytest.fixture
def folder(request, folders):
    marker = request.node.get_closest_marker("query")
    return folders[marker.args[1] if marker else "awkward"]

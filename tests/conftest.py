"""Fixtures shared by all tests."""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from unittest import mock

import pytest

from panelwise.runtime import files
from panelwise.runtime.session import build_session
from panelwise.runtime.settings import BROADCAST_LIMIT, TASK_LIMIT
from tests import odd_tables
from tests.helpers import create_reports, create_session
from tests.stops import PublishFailureInjector

_TIME_ZONE = "America/Los_Angeles"
_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run a module's ``side_by_side`` tests concurrently, because a single test leaves most cores idle."""
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if _FUTURE_KEY not in pyfuncitem.stash:
        with ThreadPoolExecutor(7) as pool:
            for item in pyfuncitem.session.items:
                if item.module is pyfuncitem.module and item.get_closest_marker(
                    "side_by_side"
                ):
                    arguments = _resolve_test_arguments(item, pyfuncitem._request)
                    item.stash[_FUTURE_KEY] = pool.submit(item.function, **arguments)
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True


def _resolve_test_arguments(item, request):
    """Return a test's arguments: its own parameters and temporary directory, plus the shared fixtures."""
    item_args = {"tmp_path": request.getfixturevalue("tmp_path_factory").mktemp("case")}
    if hasattr(item, "callspec"):
        item_args |= item.callspec.params
    param_names = inspect.signature(item.function).parameters
    return {
        name: item_args[name] if name in item_args else request.getfixturevalue(name)
        for name in param_names
    }


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local Spark session in a time zone with daylight saving time, which must not affect any result.

    Failed tasks are retried once. The tables are tiny, so the JIT is tuned for fast compilation over optimization.
    """
    jvm_options = f"-Duser.timezone={_TIME_ZONE} -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
    return build_session(
        "panelwise tests",
        {
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": jvm_options,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.session.timeZone": _TIME_ZONE,
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
        },
    )


@pytest.fixture(scope="session")
def as_if_large(spark):
    """A session that forces the large-table code paths by disabling broadcasts and limiting the work per task."""
    limits = {
        BROADCAST_LIMIT.name: 0,
        TASK_LIMIT.name: 60,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    return create_session(spark, limits)


@pytest.fixture(scope="session")
def data_root():
    """The root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    """A sample dataset of about 6,000 results."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    """A sample dataset of about 60,000 results, large enough for model training."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A dataset of edge-case rows."""
    return odd_tables.write_dataset(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A dataset whose tables have no rows."""
    return odd_tables.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def datasets(small_dir, medium_dir, odd_dir, empty_dir):
    """Dataset directories keyed by name, for tests that run on multiple datasets."""
    return {
        "small": small_dir,
        "medium": medium_dir,
        "odd": odd_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="session")
def stops():
    """A failure injector that lets a test fail a job just before it commits a table version."""
    injector = PublishFailureInjector(files.publish_text)
    with mock.patch.object(files, "publish_text", injector.publish):
        yield injector


@pytest.fixture
def reports(spark, tmp_path):
    return create_reports(spark, tmp_path)

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from logweir.session import build_session
from logweir.storage.files import SharedPath
from logweir.storage.warehouse import Warehouse
from tests.builders import make_child_session
from tests.odd_tables import generate_fuzzed_rows, write_tables

pytest.register_assert_rewrite("tests.compare")

_OUTCOME = pytest.StashKey[Future]()


def pytest_configure(config: pytest.Config) -> None:
    config.addinivalue_line(
        "markers",
        "side_by_side: run in threads, with the module's other tests so marked",
    )


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run a module's ``side_by_side`` tests concurrently, since small Spark jobs spend most of their time waiting.

    The first marked test runs them all. They share its fixtures, and each test still reports its own outcome.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if _OUTCOME not in pyfuncitem.stash:
        get_fixture = pyfuncitem.funcargs["request"].getfixturevalue
        module_items = (
            item
            for item in pyfuncitem.session.items
            if item.module is pyfuncitem.module
        )
        with ThreadPoolExecutor(6) as pool:
            for case in (
                item for item in module_items if item.get_closest_marker("side_by_side")
            ):
                params = case.callspec.params if hasattr(case, "callspec") else {}
                arg_names = signature(case.function).parameters
                args = [
                    params[name] if name in params else get_fixture(name)
                    for name in arg_names
                ]
                case.stash[_OUTCOME] = pool.submit(case.function, *args)
    pyfuncitem.stash[_OUTCOME].result()
    return True


@pytest.fixture(autouse=True)
def _with_request(request: pytest.FixtureRequest) -> None:
    """Give every test the ``request`` fixture, so it can resolve fixtures for the tests that run concurrently."""


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Jobs on a few rows finish before the optimizing JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Some tests lose shuffle output far more often than a cluster would.
        "spark.stage.maxConsecutiveAttempts": "1000",
        # Results must not depend on the session time zone, so run the tests in an unusual one.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spread_spark(spark: SparkSession) -> SparkSession:
    """Return a session without partition coalescing or auto-broadcast, so small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return make_child_session(spark, settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(
    data_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Return three dataset directories: ``sample`` (smallest scale factor), ``odd`` (fuzzed) and ``empty``."""
    return {
        "sample": str(data_root / "sf0.001"),
        "odd": str(
            write_tables(tmp_path_factory.mktemp("odd"), generate_fuzzed_rows())
        ),
        "empty": str(write_tables(tmp_path_factory.mktemp("empty"), {})),
    }


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> SharedPath:
    return SharedPath(spark, str(tmp_path))


@pytest.fixture
def warehouse(folder: SharedPath) -> Warehouse:
    return Warehouse(folder / "warehouse")

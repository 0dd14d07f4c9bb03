import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.feeds import Feed
from tests.made_up import Tables, make_edge_case_tables
from tests.sessions import start_session

_OUTCOME = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return start_session("local[*]")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def side_by_side(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Callable[[Callable], None]:
    """Run a check concurrently for each test case, passing a new session and the case's parameters.

    Spark is mostly idle on tables this small, so the first case of a parametrized test runs the
    check for all selected cases in a thread pool. Each case then reports its own result.
    """

    def run(check: Callable) -> None:
        if _OUTCOME not in request.node.stash:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(5) as pool:
                for case in cases:
                    parameters = case.callspec.params
                    case.stash[_OUTCOME] = pool.submit(
                        check, spark.newSession(), **parameters
                    )
        request.node.stash[_OUTCOME].result()

    return run


@pytest.fixture
def feed(spark: SparkSession, tmp_path: Path) -> Feed:
    return Feed(spark, tmp_path)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the realistic sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case dataset with many ties, boundary cases and malformed values."""
    return make_edge_case_tables().write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return Tables().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)

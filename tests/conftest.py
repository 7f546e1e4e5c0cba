import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from martshift.session import session_builder
from martshift.sources.folders import SourceFolder
from tests.support.feeds import Feed, make_edge_case_feed, write_feed

pytest.register_assert_rewrite("tests.support.results")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in an unrelated time zone with its own DST transitions, which must not affect any result."""
    session = (
        session_builder("martshift-tests")
        .master("local[*]")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark session settings, and restore the originals after the test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward() -> Feed:
    return make_edge_case_feed()


@pytest.fixture(scope="session")
def awkward_folder(awkward: Feed, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_feed(awkward, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def awkward_tables(spark: SparkSession, awkward_folder: str) -> SourceFolder:
    return SourceFolder(spark, awkward_folder)

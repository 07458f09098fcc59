from collections.abc import Iterator
from datetime import date

import pytest
from pyspark.sql import SparkSession

from monthcast.session import build_session
from tests.awkward_data import make_edge_case_tables
from tests.support import get_shared_data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the JVM's slower, optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A time zone with DST exposes any step that treats timezone-naive timestamps as local time.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """The smallest shared data directory."""
    return get_shared_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample() -> str:
    """A shared data directory with enough campaigns and channels to evaluate a model."""
    return get_shared_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small edge-case tables with one day missing from the source week."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        **make_edge_case_tables(date(2024, 11, 13), seed=1)
    )


@pytest.fixture(scope="session")
def early_month(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Edge-case tables whose facts end early in the month, so the source week spans two months."""
    return write_tables(
        tmp_path_factory.mktemp("early"),
        **make_edge_case_tables(date(2024, 11, 2), seed=2)
    )


@pytest.fixture(scope="session")
def stale(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Edge-case tables whose facts end a month early, so the extract window truncates the source week."""
    return write_tables(
        tmp_path_factory.mktemp("stale"),
        **make_edge_case_tables(date(2024, 10, 16), seed=3)
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Tables without any rows."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(
    scope="module", params=["sample", "awkward", "early_month", "stale", "empty"]
)
def any_data(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the data directories."""
    return request.getfixturevalue(request.param)

"""Shared pytest fixtures for the Spark session and sample tables."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from bidweave.plans.match import MatchFolders
from bidweave.session import build_session
from bidweave.sources.topics import Topic
from tests.awkward import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    """Return an input directory, parametrized over sample, edge-case and empty tables."""
    if request.param == "sample":
        return str(request.getfixturevalue("sample_tables") / "sf0.001")
    tables_dir = tmp_path_factory.mktemp(request.param)
    write_tables(
        spark,
        tables_dir,
        generate_edge_case_tables() if request.param == "awkward" else {},
    )
    return str(tables_dir)


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def folders(tmp_path: Path) -> MatchFolders:
    """Return temporary root directories for the match job."""
    return MatchFolders.under(str(tmp_path))


@pytest.fixture
def topic(tmp_path: Path) -> Topic:
    """Return a topic backed by a local directory instead of message brokers."""
    return Topic(folder=str(tmp_path / "topic"))

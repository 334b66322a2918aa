"""Shared fixtures for the Spark session and test data directories."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyworks.session import build_session, temporary_settings
from tests import awkward_tables
from tests.support import sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Retry failed tasks once to mimic cluster behavior.
    session = build_session("tests", "local[4,2]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    return {
        "awkward": awkward_tables.write(
            tmp_path_factory.mktemp("awkward"), awkward_tables.ROWS
        ),
        "empty": awkward_tables.write(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest, data_dirs: dict[str, str]) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return (
        sample_data_dir("sf0.01")
        if request.param == "sample"
        else data_dirs[request.param]
    )


@pytest.fixture(params=["broadcast", "shuffle"])
def join_strategy(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[None]:
    """Run a test once with automatic broadcast joins enabled and once with them disabled."""
    threshold = "10MB" if request.param == "broadcast" else "-1"
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        yield

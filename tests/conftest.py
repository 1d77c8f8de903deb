import os
import time
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import (
    write_edge_case_datasets,
    write_datasets,
    write_skewed_datasets,
)
from varve import Lakehouse, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # PySpark uses the process's local time zone to convert between naive datetimes and timestamps.
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_conf = {
        "spark.driver.memory": "4g",
        # Tests run many query plans only once, so higher-tier JIT optimisation doesn't pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("varve-tests", "local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture
def lake(spark: SparkSession) -> Lakehouse:
    return Lakehouse.temporary(spark)


@pytest.fixture(scope="session")
def samples() -> str:
    """Return the directory containing the sample datasets at several scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_data(samples: str) -> str:
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_datasets(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def flooded_data(samples: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_skewed_datasets(tmp_path_factory.mktemp("flooded"), f"{samples}/sf0.1")


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_datasets(tmp_path_factory.mktemp("empty"), {})

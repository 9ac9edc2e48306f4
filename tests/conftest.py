import os
from collections.abc import Callable, Iterator
from itertools import count

import pytest
from pyspark.sql import SparkSession

from spendlake.runtime.session import build_session, overriding
from tests.support.awkward import write_edge_case_tables
from tests.support.settings import LARGE_TABLE_CONF
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a SparkSession that retries a failed task once, to mimic cluster behavior."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "ERROR",
        # Reduce Spark overhead, which would dominate the runtime on tiny datasets.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    }
    with build_session("local[*,2]", conf) as session:
        yield session


@pytest.fixture
def large_plans(spark) -> Iterator[None]:
    with overriding(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(params=[{}, LARGE_TABLE_CONF], ids=["small plans", "large plans"])
def both_plans(spark, request) -> Iterator[None]:
    with overriding(spark, request.param):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def data_set(tmp_path) -> Callable[..., str]:
    """Return a factory that writes tables to a new directory, using defaults for omitted ones."""
    counter = count()
    return lambda **tables: write_tables(tmp_path / f"data-{next(counter)}", **tables)

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from holdback.operators.sizing import ROWS_PER_TASK, SMALL_INPUT_BYTES
from holdback.session import build_session, session_options
from tests.ledgers import generate_edge_case_tables, write_ledger

# Force the query plans used for large inputs: disable broadcasts and split large groups.
LARGE_INPUT_CONFIG = {
    SMALL_INPUT_BYTES: -1,
    ROWS_PER_TASK: 25,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "2g",
            # Tests are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset so that jobs which depend on the session time zone fail.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_ledgers() -> Path:
    """Return the directory containing the sample ledgers sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(sample_ledgers: Path) -> str:
    return str(sample_ledgers / "sf0.01")


@pytest.fixture(scope="session")
def make_ledger(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes a ledger and returns its path. Omitted tables are empty."""
    return lambda **tables: write_ledger(tmp_path_factory.mktemp("ledger"), tables)


@pytest.fixture(scope="session")
def tangled(make_ledger: Callable[..., str]) -> str:
    return make_ledger(**generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(make_ledger: Callable[..., str]) -> str:
    return make_ledger()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_options(spark, LARGE_INPUT_CONFIG):
        yield


@pytest.fixture(scope="session")
def spark_as_if_large(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in LARGE_INPUT_CONFIG.items():
        session.conf.set(key, value)
    return session

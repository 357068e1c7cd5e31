from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from siltline.session import ROWS_PER_SLICE, build_session
from siltline.sources.records import from_records
from tests.odd_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    root = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(root / "shared"),
        "spark.sql.warehouse.dir": str(root / "warehouse"),
    }
    session = build_session("siltline-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    """Return a session with a very low skew threshold, automatic broadcast joins disabled and a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_SLICE, "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(params=["spark", "strained_spark"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    """Run a test with both sessions to cover the default and skew-handling code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def make(spark: SparkSession) -> Callable[..., DataFrame]:
    """``make("a int, b string", (1, "x"), ...)`` builds a DataFrame."""
    return lambda schema, *rows: from_records(spark, rows, schema)


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})

from __future__ import annotations

import os
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from panelcast.queries import sql_parts
from panelcast.session import local_session
from tests import odd_tables
from tests.comparing import run_sql


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.default.parallelism": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a non-UTC zone to expose time zone bugs in dates and comparisons.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Test inputs are too small to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = local_session(8, "6g", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(sample_dir, tmp_path_factory) -> str:
    """Return a directory containing the sample tables plus the edge-case rows from `odd_tables`."""
    return odd_tables.write(sample_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def days(odd_dir) -> pd.DataFrame:
    """Return the daily rows of the edge-case history with log sales `y`, sorted by series and date."""
    query = f"WITH {sql_parts.days()} SELECT store, item, date, sales, y FROM days ORDER BY ALL"
    return run_sql(odd_dir, query).to_pandas(date_as_object=False)


@pytest.fixture(scope="session")
def observed(days) -> pd.DataFrame:
    return days.dropna(subset="y").reset_index(drop=True)


@pytest.fixture(scope="session")
def horizon(odd_dir) -> pd.DataFrame:
    return run_sql(odd_dir, "FROM demand_horizon ORDER BY store, item, date").to_pandas(
        date_as_object=False
    )


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

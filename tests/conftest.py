import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from payrank.sources.outputs import Output
from tests.support import LARGE_SCALE_OPTIONS


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def out(spark, tmp_path) -> Output:
    return Output(spark, str(tmp_path / "out"))


@pytest.fixture
def options(spark):
    """A context manager that sets `spark.payrank.*` options for a while."""

    @contextmanager
    def override_options(**overrides):
        for name, value in overrides.items():
            spark.conf.set(f"spark.payrank.{name}", str(value))
        try:
            yield
        finally:
            for name in overrides:
                spark.conf.unset(f"spark.payrank.{name}")

    return override_options


@pytest.fixture
def at_scale(options):
    with options(**LARGE_SCALE_OPTIONS):
        yield

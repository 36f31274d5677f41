from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from arrears.jobs import AS_OF_YEAR_ENV_VAR
from tests.conditions import every_repeated_key_is_hot
from tests.odd_rows import EDGE_CASE_ROWS
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", autouse=True)
def fixed_year() -> Iterator[None]:
    """Pin the as-of year to 2025, which the expected ages are based on."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(AS_OF_YEAR_ENV_VAR, "2025")
        yield


@pytest.fixture(scope="session")
def delivery(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the smallest sample dataset with edge-case rows added, and return its path."""
    return write_tables(
        tmp_path_factory.mktemp("delivery"), EDGE_CASE_ROWS, base=data_dir / "sf0.001"
    )


@pytest.fixture
def tiny_hot_keys() -> Iterator[None]:
    with every_repeated_key_is_hot():
        yield

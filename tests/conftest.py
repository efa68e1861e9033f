from __future__ import annotations

import os

import pytest

from shoptrail import Warehouse, build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "shoptrail-tests",
        local_cores=min(os.cpu_count(), 8),
        settings={
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "3",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Apia",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Thousands of small plans run once each, so the optimizing JIT is not worth its cost.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample tables in all three sizes."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of the sample tables.", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)

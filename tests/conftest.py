import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from eventimpact.settings import ROWS_PER_TASK_KEY, STATIC_DEFAULTS
from tests.builders import write_source_tables
from tests.hostile import AdversarialDataGenerator
from tests.support import session_settings

JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=STATIC_DEFAULTS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        # Tests run thousands of tiny plans, so the optimising JIT compiler only adds overhead.
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        # Deliberately far from UTC: results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_on_a_cluster(spark):
    """Force small inputs through the code paths used for large, skewed data."""
    settings = {
        ROWS_PER_TASK_KEY: "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def hostile_tables():
    return AdversarialDataGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def hostile_dir(hostile_tables, tmp_path_factory):
    return write_source_tables(tmp_path_factory.mktemp("hostile"), **hostile_tables)


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "store")

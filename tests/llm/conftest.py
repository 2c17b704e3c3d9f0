import random

import pytest

from tests.support import session_settings


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture(autouse=True, scope="package")
def few_partitions(spark):
    """Use three shuffle partitions to exercise partition boundaries with far fewer workers."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield

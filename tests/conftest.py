import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from logloom.session import recommended_conf


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("logloom-tests")
    for k, v in recommended_conf(8).items():
        builder = builder.config(k, v)
    # A fresh shared folder per test session, so stored tables start empty.
    builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="logloom-tests-"))
    builder = builder.config("spark.driver.memory", "6g")
    s = builder.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return os.path.join(data_root(), "sf0.01")

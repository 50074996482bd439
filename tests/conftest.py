import os
import tempfile

import pytest

from flowsentry.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="flowsentry-test-")
    s = build_session("local[4]", "flowsentry-tests", shuffle_partitions=4,
                      conf={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                            "spark.driver.memory": "6g",
                            # Off by default in Spark, so the jobs must work without it.
                            "spark.sql.execution.arrow.pyspark.enabled": "false"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root):
    return os.path.join(data_root, "sf0.01")

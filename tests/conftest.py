import os
import tempfile

import pytest

from gravtab.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="gravtab-tests")
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gravtab-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="gravtab-test-")

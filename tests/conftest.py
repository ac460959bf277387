import os
import tempfile

import pytest

from staffwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="staffwise-test-")
    session = build_session(
        "local[4]", "staffwise-tests",
        {"spark.sql.shuffle.partitions": "8",
         "spark.checkpoint.dir": os.path.join(scratch, "shared"),
         "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()

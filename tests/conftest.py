import os

import pytest

from spindle.session import build_session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared = str(tmp_path_factory.mktemp("shared"))
    s = build_session(
        "local[4]",
        "spindle-tests",
        shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": shared, "spark.sql.warehouse.dir": f"{shared}/warehouse"},
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()

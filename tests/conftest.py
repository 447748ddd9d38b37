import os

import pytest

from skyfold.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    """Folder of one copy of the tables (``sf0.001``, ``sf0.01``, ``odd`` ...)."""
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared = tmp_path_factory.mktemp("shared")
    session = build_session("local[4]", conf={
        "spark.ui.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "skyfold.output.dir": str(shared),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()

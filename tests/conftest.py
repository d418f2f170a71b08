import os
from pathlib import Path

import pytest

from tidemark.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("local[8]", "tidemark-tests", 8)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoint")))
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(Path(data_dir()) / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(Path(data_dir()) / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(Path(data_dir()) / "odd")

import os
import tempfile

import pytest

from creditlens.session import build_session, ensure_checkpoint_dir

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("creditlens-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="creditlens-ckpt-"))
    yield session
    session.stop()


@pytest.fixture
def work_dir():
    return tempfile.mkdtemp(prefix="creditlens-test-")

import os
import tempfile

import pytest

from haulmark.session import build_session


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 (and odd); from TEST_DATA_DIR, no default."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", shuffle_partitions=8)
    ctx = s.sparkContext
    if not ctx.getConf().get("spark.checkpoint.dir", None) and not ctx.getCheckpointDir():
        ctx.setCheckpointDir(tempfile.mkdtemp(prefix="haulmark-test-"))
    yield s


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)

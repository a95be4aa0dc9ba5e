import os
import tempfile

import pytest

from sluice.session import local_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="sluice-ckpt-")
    s = local_session(cores=8, checkpoint_dir=checkpoints)
    s.conf.set("spark.sql.shuffle.partitions", "8")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root):
    """The small scale factor folder most tests run on."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")

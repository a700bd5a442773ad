import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    from icecap.session import build_session

    checkpoint = tempfile.mkdtemp(prefix="icecap-test-")
    session = build_session("local[4]", 8, app_name="icecap-tests",
                            extra={"spark.checkpoint.dir": checkpoint})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="icecap-case-")

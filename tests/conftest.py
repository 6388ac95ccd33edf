import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def _data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def dataset_dirs():
    """Small table folders the comparisons run on (the odd copy has nulls,
    repeated rows and repeated keys)."""
    base = _data_dir()
    return [os.path.join(base, name) for name in ("sf0.001", "odd") if os.path.isdir(os.path.join(base, name))]


@pytest.fixture(scope="session")
def data_dir():
    return _data_dir()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from romcat.session import build_session

    session = build_session(
        "local[4]",
        app_name="romcat-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.executorEnv.PYTHONPATH": ROOT,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    # Tests run on one machine, so a local checkpoint folder is the shared one.
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()

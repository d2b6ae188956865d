import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    found = os.environ.get("TEST_DATA_DIR")
    if not found:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(found)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession
    ckpt = tmp_path_factory.mktemp("checkpoint")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", str(ckpt))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_store():
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def odd_store():
    odd = data_dir().parent / "odd" if not (data_dir() / "odd").exists() else data_dir() / "odd"
    if not odd.exists():
        pytest.skip("no odd tables next to the test data")
    return str(odd)

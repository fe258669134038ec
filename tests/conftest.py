import os

import pytest

from fleetlake.session import build_session
from fleetlake.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a shared local session with a non-UTC time zone and non-UTF-8 charset to expose reliance on either."""
    # Test queries are too short to benefit from the optimising JIT compiler.
    jvm_flags = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    options = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dfile.encoding=US-ASCII {jvm_flags}",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("fleetlake-tests", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data directory for the smallest scale factor large enough to train the models."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data folders sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.at(spark, str(tmp_path / "lake"))


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)

import os
from contextlib import ExitStack

import pytest

from sluiceway.session import CHECKPOINT_DIR, overriding, session_builder
from sluiceway.storage.warehouse import Warehouse
from tests import awkward_data

# The tests run thousands of tiny jobs, so the JVM's optimizing JIT compiler is not worth its overhead.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("sluiceway tests")
        .master("local[*]")
        .config("spark.driver.memory", "2g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), name=tmp_path.name.lower())


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of a test."""
    with ExitStack() as stack:
        yield lambda options: stack.enter_context(overriding(spark, options))


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of samples.")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward():
    return awkward_data.generate_datasets(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward):
    return awkward_data.write(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_data.write(tmp_path_factory.mktemp("empty"), {})

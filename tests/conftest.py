import os

import pytest

from quayhouse.session import build_session
from tests.brute_force.terms import DataFolder
from tests.made_up import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession that allows two attempts per task.

    The session uses a time zone with daylight saving time to catch results that depend on the time zone.
    """
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "2m",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample():
    """A realistic data folder with about 400 files."""
    return DataFolder(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def hostile(tmp_path_factory):
    """A synthetic data folder with edge-case rows."""
    return DataFolder(write_data_folder(tmp_path_factory.mktemp("hostile")))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """A data folder whose tables have no rows."""
    return DataFolder(
        write_data_folder(tmp_path_factory.mktemp("empty"), files=0, stored=False)
    )


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing and automatic broadcast joins to mimic query plans for large datasets."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

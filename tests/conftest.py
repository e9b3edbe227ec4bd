"""Shared fixtures."""

import os

import pytest

from cartcast.operators.skew import MIN_SLICE_ROWS_SETTING
from cartcast.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.leafNodeDefaultParallelism": "2",
            # Use a half-hour UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.driver.memory": "4g",
            # On inputs this small, the C2 JIT compiler costs far more time than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(datasets):
    return os.path.join(datasets, "sf0.001")


@pytest.fixture(scope="session")
def medium_data(datasets):
    return os.path.join(datasets, "sf0.01")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Trigger skew handling on keys with only a few rows, and disable automatic broadcast joins."""
    configure(MIN_SLICE_ROWS_SETTING, 2)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 4)


@pytest.fixture
def bytes_read(spark, configure):
    """Return a function that reports the bytes Spark has read from files since its last call."""
    # Vectored reads are not counted, and read-ahead buffering would inflate the count.
    configure("parquet.hadoop.vectored.io.enabled", "false")
    configure("fs.file.impl.disable.cache", "true")
    configure("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
    configure("io.file.buffer.size", 64)
    file_system, total = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem"), 0

    def bytes_since_last_call():
        nonlocal total
        previous, total = total, sum(
            stats.getBytesRead() for stats in file_system.getAllStatistics()
        )
        return total - previous

    bytes_since_last_call()
    return bytes_since_last_call

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cinetally.config import Settings, StreamSettings, create_scratch_settings
from cinetally.session import configured
from cinetally.sources.topic import EARLIEST, FolderTopic
from tests.odd_data import write_edge_case_dataset
from tests.support import LARGE_DATA_CONF, UTC_CONF

# The suite runs thousands of tiny jobs, so code compilation and file creation dominate its runtime.
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with daylight saving time. Results must not depend on the time zone."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config(map=FAST_STARTUP_CONF)
        .config("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true")
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(scratch_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the recorded datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def recorded_data(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def settings(spark: SparkSession, tmp_path: Path) -> Settings:
    """Return settings with empty storage, a file-based topic and streaming jobs that stop once caught up."""
    return Settings(
        str(tmp_path / "storage"),
        namespace=create_scratch_settings(spark).namespace,
        topic=FolderTopic(str(tmp_path / "topic"), EARLIEST),
        stream=StreamSettings(drain=True),
    )


@pytest.fixture
def in_utc(spark: SparkSession) -> Iterator[None]:
    """Set the session time zone to UTC, as in a typical deployment, to use the fast path for timestamp parsing."""
    with configured(spark, UTC_CONF):
        yield


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths on small inputs by disabling broadcasts and salting hot keys."""
    with configured(spark, LARGE_DATA_CONF):
        yield

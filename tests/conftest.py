import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from postlytics.sources.locations import Location
from tests import archives
from tests.sizes import lowered_limits


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone far from UTC to expose any dependence on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Reduce JIT and codegen overhead, which dominates when running thousands of tiny queries.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return archives.write_edge_case_archive(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return archives.write_archive(
        tmp_path_factory.mktemp("empty"), stopwords=[], sentiment_lexicon=[]
    )


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path / "stored"))


@pytest.fixture
def full_shuffles(spark):
    """Disable partition coalescing and automatic broadcast joins, which Spark would apply to small tables."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def as_if_huge():
    with lowered_limits():
        yield


@pytest.fixture(params=["ordinary", "huge"])
def at_any_size(request):
    """Run a test twice: with the default limits, and with lowered limits that simulate very large tables."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")

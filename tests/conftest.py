"""Shared Spark session and source data fixtures."""

import os
from itertools import count

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import LARGE_DATA_CONF, write_source
from tillwork.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        # Tests create thousands of tiny jobs and files, so higher-tier JIT compilation and checksum files dominate runtime.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    for key, value in LARGE_DATA_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_DATA_CONF:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def sample_source():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd", "empty"])
def any_source(request):
    """Parametrize a test over the sample, edge-case (with the large-data config) and empty datasets."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_source")


@pytest.fixture
def make_source(tmp_path):
    """Return a factory that writes a source dataset from lists of rows. Omitted tables are empty."""
    counter = count()
    return lambda **tables: write_source(tmp_path / f"source-{next(counter)}", tables)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")

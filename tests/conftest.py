import os
import re
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from heliomark.session import build_session
from heliomark.sources.files import Folder
from tests import fleets

DEFAULT_FLEETS = ["awkward"]

# The tests run many small queries, for which the optimizing JIT compiler costs more time than it saves.
JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
]


def pytest_addoption(parser):
    parser.addoption(
        "--fleet",
        action="append",
        help="compare the jobs with their SQL on this fleet: awkward, empty, or a folder under TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "fleet_name" in metafunc.fixturenames:
        metafunc.parametrize(
            "fleet_name",
            metafunc.config.getoption("fleet") or DEFAULT_FLEETS,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "heliomark tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Keep the package off the workers' path, as on a cluster, to catch code that is not shipped to executors.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Australia/Hobart",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path of a sample dataset that is large enough to train models on."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return fleets.write(
        tmp_path_factory.mktemp("awkward"), **fleets.make_edge_case_fleet()
    )


@pytest.fixture(scope="session")
def fleet_dir(fleet_name, request, tmp_path_factory):
    if fleet_name == "awkward":
        return request.getfixturevalue("awkward_dir")
    if fleet_name == "empty":
        return fleets.write(tmp_path_factory.mktemp("empty"))
    return str(Path(os.environ["TEST_DATA_DIR"]) / fleet_name)


@pytest.fixture
def make_fleet(tmp_path_factory):
    """Return a factory that writes a fleet from rows keyed by table name and returns its folder."""
    return lambda **tables: fleets.write(tmp_path_factory.mktemp("fleet"), **tables)


@pytest.fixture
def stopping_before(monkeypatch):
    """Return a context manager that injects and expects a crash just before a file with a matching path is committed."""
    original_create_json = Folder.create_json

    @contextmanager
    def expect_crash(path_substring):
        def create_json_or_fail(folder, name, content):
            if path_substring in folder.path(name):
                raise RuntimeError("stopped by the test")
            original_create_json(folder, name, content)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "create_json", create_json_or_fail)
            yield

    return expect_crash


@pytest.fixture
def shuffles_of_writes(monkeypatch, capsys):
    """Record the number of shuffles in the query plan of each partitioned write in a test."""
    shuffle_counts = []
    original_partition_by = DataFrameWriter.partitionBy

    def partition_by_spy(writer, *columns):
        capsys.readouterr()
        writer._df.explain()
        shuffle_counts.append(len(re.findall(r"\bExchange ", capsys.readouterr().out)))
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", partition_by_spy)
    return shuffle_counts


@pytest.fixture
def metered(spark):
    """Return a function that instruments a DataFrame, returning it with an accumulator of the rows read from it."""

    def attach_row_counter(df):
        rows_read = spark.sparkContext.accumulator(0)

        def count_row():
            rows_read.add(1)
            return True

        return df.filter(F.udf(count_row, "boolean").asNondeterministic()()), rows_read

    return attach_row_counter


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")

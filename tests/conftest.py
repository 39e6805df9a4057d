"""Shared pytest fixtures for the Spark session and test tables."""

import os
from pathlib import Path

import pytest

from latchlog.operators import ordered
from latchlog.session import build_session, overridden
from latchlog.storage.workspace import scratch_scope
from tests import awkward
from tests.support import TableSet

# 'awkward' and 'empty' are generated by the tests. Other names are subdirectories of TEST_DATA_DIR.
TABLE_SETS = os.environ.get("TEST_TABLE_SETS", "awkward,odd").split(",")

# The tests run thousands of tiny jobs, so tune the session for low startup overhead.
FAST_STARTUP_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC -Xms2g"
    ),
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = str(Path(__file__).parent.parent)
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [root, os.environ.get("PYTHONPATH")])
    )
    dir_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Use three cores and retry a failed task once.
    session = build_session(
        "latchlog-tests", "local[3,2]", FAST_STARTUP_CONF | dir_conf
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def cleared_scratch_space():
    with scratch_scope():
        yield


@pytest.fixture
def spread_out(spark, monkeypatch):
    """Force large-data query plans so small inputs exercise multiple slices and shuffle joins."""
    monkeypatch.setattr(ordered, "LEAST_SLICE_ROWS", 10)
    monkeypatch.setattr(ordered, "SAMPLES_PER_SLICE", 8)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return TableSet.write(tmp_path_factory.mktemp("awkward"), **awkward.build_tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return TableSet.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def recorded():
    """Return a factory that opens a recorded table set by directory name under TEST_DATA_DIR."""
    return lambda name: TableSet(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(params=TABLE_SETS)
def tables(request, recorded):
    if request.param not in ("awkward", "empty"):
        if not Path(recorded(request.param).dir).exists():
            pytest.skip(f"TEST_DATA_DIR has no tables named {request.param}")
        return recorded(request.param)
    request.getfixturevalue("spread_out")
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def database_url(spark, tmp_path):
    """Return the JDBC URL of a new in-memory Derby database in the driver JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{tmp_path.name};create=true"

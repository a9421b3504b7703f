"""Shared fixtures for the Spark session and input tables."""

import os
import uuid

import pytest

from spanbook.operators import skew
from spanbook.session import local_session
from tests import odd_rows
from tests.support import Tables, session_settings


def _load_sample_tables(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    return _load_sample_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return _load_sample_tables("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return _load_sample_tables("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return Tables.write(
        tmp_path_factory.mktemp("odd"), **odd_rows.generate_all_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return Tables.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "odd"])
def tables(request):
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def plain_shuffles(spark):
    """Disable auto-broadcast joins and AQE so rows are partitioned as they would be at scale."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def shuffled_lookups(spark, monkeypatch):
    """Disable broadcasting of lookup tables so joins shuffle as they would at scale."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def database_url(spark):
    """Return the JDBC URL of a new in-memory Derby database in the Spark JVM (no ports or files)."""
    jvm = spark._jvm
    jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex}"
    jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
    return url


@pytest.fixture
def catalog_database(spark, tmp_path):
    """Create a database in the session catalog and return its name."""
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/the tables'")
    return name

"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests import awkward_city
from tests.builders import add_parquet_file, box, polygon, write_data_dir
from tractwise.jobs.ingest import IngestLocations
from tractwise.schema import NEIGHBORHOOD, TRACT
from tractwise.session import build_session
from tractwise.workspace import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={temp_dir}",
        "spark.sql.shuffle.partitions": "4",
        # Use a time zone with DST to expose any step that depends on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session(8, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def work(spark):
    return Workspace.fresh(spark, "test")


@pytest.fixture
def locations(work, tmp_path):
    """Return ingest locations with one tract, one address inside it, and no feed or lake yet."""
    tract = {
        TRACT: "01",
        NEIGHBORHOOD: "Hill",
        "the_geom": polygon(box(-100, 40, -99, 41)),
    }
    address = {"point_id": 1, "address": "1 OAK ST", "lat": 40.5, "long": -99.5}
    return IngestLocations(
        feed=str(tmp_path / "feed"),
        boundaries=add_parquet_file(tmp_path / "tracts", "tract_boundaries", [tract]),
        addresses=add_parquet_file(tmp_path / "addresses", "address_points", [address]),
        lake=str(tmp_path / "lake"),
        lake_table=work.table("lake"),
        quarantine=str(tmp_path / "quarantine"),
    )


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **awkward_city.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))

"""Shared fixtures for the local Spark session and test data directories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from rxintake.sources.tables import read_pilot_xsds, read_xsds
from rxintake.sources.xsd import NEW_XSD
from tests import awkward, random_feed
from tests.brute_force.feed import table
from tests.builders import envelope, envelope_table


def _data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local session that retries failed tasks once and uses a time zone with DST."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "Europe/Brussels")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.local.dir", str(tmp_path_factory.mktemp("local")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, sample_dir):
    return awkward.write_data_folder(
        tmp_path_factory.mktemp("awkward"), sample_dir, awkward.envelopes()
    )


@pytest.fixture(scope="session")
def random_dir(tmp_path_factory, sample_dir, xsds):
    envelopes = random_feed.envelopes(xsds.texts[NEW_XSD], 400)
    return awkward.write_data_folder(
        tmp_path_factory.mktemp("random"), sample_dir, envelopes
    )


@pytest.fixture(scope="session")
def pilot_dir(tmp_path_factory, sample_dir):
    """Create a data directory from the pilot feed, which covers less common markup and errors."""
    envelopes = table(sample_dir, "pilot_envelopes")
    return awkward.write_data_folder(
        tmp_path_factory.mktemp("pilot"), sample_dir, envelopes
    )


@pytest.fixture(scope="session")
def all_rejected_dir(tmp_path_factory, sample_dir):
    envelopes = [envelope(1, None), envelope(2, "no XML")]
    return awkward.write_data_folder(
        tmp_path_factory.mktemp("rejected"), sample_dir, envelopes
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def xsds(spark, sample_dir):
    return read_xsds(spark, sample_dir)


@pytest.fixture(scope="session")
def wider_xsds(spark, sample_dir):
    return read_pilot_xsds(spark, sample_dir)


@pytest.fixture
def frame_of(spark):
    """Return a factory that creates a DataFrame from :mod:`tests.builders` envelopes."""
    return lambda *envelopes: spark.createDataFrame(envelope_table(envelopes))

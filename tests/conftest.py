"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from revloom.skew.sampling import MIN_SLICE_ROWS_KEY
from revloom.sources.store import Store
from tests import made_up
from tests.support import setting

# A large UTC offset plus daylight saving time exposes any dependence on the session time zone.
SESSION_ZONE = "Pacific/Auckland"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local Spark session with four cores and one retry per task."""
    session = (
        SparkSession.builder.master("local[4,2]")
        .appName("revloom-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", SESSION_ZONE)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.executorEnv.PYTHONPATH", str(Path(__file__).parents[1]))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Realistic sample tables, large enough for every query to return rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Small edge-case tables with many nulls, duplicates, ties and boundary values."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Empty input tables."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_slices(spark):
    """Force hot-key splitting even on tables with only a few rows."""
    with setting(spark, MIN_SLICE_ROWS_KEY, "1"):
        yield


@pytest.fixture(scope="session")
def dump_files(tmp_path_factory) -> dict[int, str]:
    """Paths of two small XML dumps, keyed by dump number."""
    folder = tmp_path_factory.mktemp("dumps")
    xml_by_dump = {1: made_up.FIRST_DUMP, 2: made_up.SECOND_DUMP}
    return {
        dump_no: made_up.write_file(folder / f"dump{dump_no}.xml", xml)
        for dump_no, xml in xml_by_dump.items()
    }


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """An empty store at a path that needs escaping."""
    return Store(spark, str(tmp_path / "the store"))

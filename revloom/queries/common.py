"""Default parameters and input/output helpers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from revloom.operators.compare import tag_dump_sides
from revloom.sources.scratch import create_scratch_folder
from revloom.sources.store import Store
from revloom.sources.tables import read_revisions

# Defaults for queries that filter by contributor or year.
DEFAULT_CONTRIBUTOR = "Quorvelith"
DEFAULT_YEAR = 2013


def read_dump_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flat revisions, tagging dump 1 as the left side and dump 2 as the right."""
    return tag_dump_sides(read_revisions(spark, data_dir))


def create_output_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder for a job's output and return its path."""
    return create_scratch_folder(spark, label).path


def create_store(spark: SparkSession, label: str) -> Store:
    """Create an empty store for a job's tables."""
    return Store(spark, create_output_folder(spark, label))

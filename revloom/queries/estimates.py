"""Approximate queries backed by bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from revloom.operators import sketches
from revloom.plans import summaries
from revloom.queries.common import create_store, read_dump_pair
from revloom.sources.tables import read_revisions


def approx_contributor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct contributors per year, per dump and overall from stored sketches."""
    store = create_store(spark, "sketches")
    summaries.store_contributor_sketches(read_revisions(spark, data_dir), store)
    return summaries.estimate_contributors(store)


def approx_common_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of contributors common to both dumps, per year and overall."""
    return sketches.estimate_common_contributors(read_dump_pair(spark, data_dir))


def approx_heavy_contributors(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: contributors with roughly ``min_share`` or more of all revisions."""
    return sketches.find_heavy_hitters(read_revisions(spark, data_dir), min_share)


def approx_edit_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly percentiles of the time between an article's consecutive revisions."""
    return sketches.estimate_edit_gap_quantiles(read_revisions(spark, data_dir))

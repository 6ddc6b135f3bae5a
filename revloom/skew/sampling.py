"""Slice sizing and sampling for hot key detection."""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from revloom.sources.scratch import snapshot

# Session config: the minimum row count at which a key is worth splitting.
MIN_SLICE_ROWS_KEY = "spark.revloom.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000

# Use several slices per shuffle partition so that hash partitioning balances the load.
SLICES_PER_PARTITION = 8
SAMPLES_PER_SLICE = 32

# Caps the sample (about a million rows) and all broadcast tables, regardless of input size.
MAX_SLICES = 32_768


@dataclass(frozen=True)
class SliceSample:
    """A uniform sample in which ``per_slice`` rows represent one slice of the input."""

    rows: DataFrame
    per_slice: int


def sample_slices(
    df: DataFrame, n_rows: int | None = None, min_slices: int = 1
) -> SliceSample | None:
    """Sample ``df`` in a single pass, or return None if it fits in one slice.

    If ``n_rows`` is omitted, a sample is first materialized at the highest fraction that could be
    needed. It is used to estimate the row count and is then downsampled.
    """
    spark, fraction = df.sparkSession, 1.0
    split_threshold = int(
        spark.conf.get(MIN_SLICE_ROWS_KEY, str(DEFAULT_MIN_SLICE_ROWS))
    )
    if n_rows is None:
        fraction = min(SAMPLES_PER_SLICE / split_threshold, 1.0)
        initial_sample = snapshot(df.sample(fraction, seed=0), "sample")
        df = initial_sample.rows
        n_rows = round(initial_sample.n_rows / fraction)
    min_slice_rows = min(split_threshold, math.ceil(n_rows / min_slices))
    n_slices = min(MAX_SLICES, SLICES_PER_PARTITION * get_shuffle_parallelism(spark))
    slice_rows = max(min_slice_rows, math.ceil(n_rows / n_slices))
    if n_rows <= slice_rows:
        return None
    per_slice = min(SAMPLES_PER_SLICE, slice_rows)
    return SliceSample(
        df.sample(min(per_slice / slice_rows / fraction, 1.0), seed=1), per_slice
    )


def collect_layout(layout_df: DataFrame) -> pa.Table:
    """Collect a table with one row per hot key so that all later stages see identical data."""
    return layout_df.limit(MAX_SLICES).toArrow()


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    n_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(n_partitions, spark.sparkContext.defaultParallelism)

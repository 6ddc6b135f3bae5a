"""Explode numeric ranges that may be too large for a single array or task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from revloom.skew.sampling import get_shuffle_parallelism

_BLOCK_LENGTH = 16_384


def explode_range(
    df: DataFrame, output_col: str, first: Column, last: Column
) -> DataFrame:
    """Repeat each row for every integer in ``[first, last]``, storing it in ``output_col``.

    Ranges must be non-empty. Each is split into blocks that are expanded in parallel.
    """
    block_start = col("_start")
    block_starts = sequence(first.cast("bigint"), last, lit(_BLOCK_LENGTH))
    blocks_df = df.withColumn("_start", explode(block_starts))
    block_values = sequence(block_start, least(block_start + _BLOCK_LENGTH - 1, last))
    shuffled_df = blocks_df.repartition(
        get_shuffle_parallelism(df.sparkSession), *blocks_df.columns
    )
    return shuffled_df.withColumn(output_col, explode(block_values)).drop("_start")

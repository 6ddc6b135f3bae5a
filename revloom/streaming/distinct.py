"""Exact distinct counts on streams, which Spark's streaming aggregations do not support.

Each distinct value is a separate small entry in the state store. State for a hot key, such as a
year or a busy article, is thus spread over all partitions, and batch cost does not grow with history.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, lit, sequence, when


def emit_first_occurrences(
    stream: DataFrame, keys: Sequence[str], **value_columns: Column
) -> DataFrame:
    """Emit a row for each value's first occurrence per key, with the other value columns null."""
    column_index = explode(sequence(lit(0), lit(len(value_columns) - 1)))
    occurrences = stream.withColumn("_turn", column_index).select(
        *keys,
        *(
            when(col("_turn") == i, column).alias(name)
            for i, (name, column) in enumerate(value_columns.items())
        ),
    )
    return _deduplicate_arrow_batches(
        occurrences.dropna(how="all", subset=list(value_columns))
    ).dropDuplicates()


def count_distinct_per_key(
    stream: DataFrame, keys: Sequence[str], **value_columns: Column
) -> DataFrame:
    """Return the running count of distinct non-null values per key for each value column."""
    first_occurrences = emit_first_occurrences(stream, keys, **value_columns)
    return first_occurrences.groupBy(*keys).agg(
        *(count(name).alias(name) for name in value_columns)
    )


def _deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Spark deduplicates a stream only after the shuffle, which would send all rows of a hot key, such
    as a high-volume bot, to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flattened = pa.table(batch).flatten()
            indexed = flattened.append_column("_row", pa.array(np.arange(len(batch))))
            groups = indexed.group_by(flattened.column_names, use_threads=False)
            yield batch.take(groups.aggregate([("_row", "min")])["_row_min"].to_numpy())

    return df.mapInArrow(deduplicate, df.schema.toNullable())

"""Collect groups of revisions into sorted arrays of bounded size.

A group, such as a year or a bot account, can be arbitrarily large, but an array must fit in one
task. Each group is therefore split into consecutive chunks, numbered from 0 by ``chunk_no``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    flatten,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from revloom.functions.expressions import floor_div
from revloom.operators.filters import with_year
from revloom.skew.ranges import explode_range
from revloom.skew.windows import SlicedWindow, row_number, running_sum

CHUNK_SIZE = 500
TIME_ORDER = ("ts", "rid", "contributor")
LISTED_ORDER = ("pos", "rid", "ts", "contributor")


def group_by_year(revisions: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Collect each year's revisions into chunks, in chronological order."""
    return chunk_groups(with_year(revisions), ["year"], TIME_ORDER, chunk_size)


def nest_in_chunks(revisions: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Collect each page's revisions into chunks in listed order, for histories of any length."""
    return chunk_groups(revisions, ["dump_no", "aid"], LISTED_ORDER, chunk_size)


def chunk_groups(
    revisions: DataFrame, keys: Sequence[str], order_by: Sequence[str], chunk_size: int
) -> DataFrame:
    """Return one row per group and chunk, with the chunk's entries in ``revisions``."""
    chunks = assign_chunks(revisions, keys, order_by, chunk_size).groupBy(
        *keys, "chunk_no"
    )
    return chunks.agg(collect_chunk(order_by).alias("revisions"))


def assign_chunks(
    revisions: DataFrame, keys: Sequence[str], order_by: Sequence[str], chunk_size: int
) -> DataFrame:
    """Select ``keys`` and ``order_by``, adding ``chunk_no`` and the repeat count ``copies``."""
    if chunk_size < 1:
        raise ValueError(f"chunk_size must be positive, not {chunk_size}")
    projected = revisions.select(*dict.fromkeys([*keys, *order_by]))
    window = SlicedWindow(
        projected, keys, [name for name in order_by if name not in keys]
    )
    if not window.crowded:
        chunk_no = floor_div(col("end") - 1, chunk_size).alias("chunk_no")
        numbered = window.with_columns(projected, end=row_number())
        return numbered.select(*projected.columns, chunk_no, lit(1).alias("copies"))
    # Some row is heavily duplicated. Shuffle duplicates as a count, then split it across chunks.
    counted = window.with_columns(
        projected.groupBy(*projected.columns).count(), end=running_sum("count")
    )
    end = col("end")
    start = end - col("count")
    chunk_start = col("chunk_no") * chunk_size
    first_chunk = floor_div(start, chunk_size)
    last_chunk = floor_div(end - 1, chunk_size)
    copies = least(end, chunk_start + chunk_size) - greatest(start, chunk_start)
    return explode_range(counted, "chunk_no", first_chunk, last_chunk).select(
        *projected.columns, "chunk_no", copies.cast("int").alias("copies")
    )


def collect_chunk(order_by: Sequence[str], only: Column | None = None) -> Column:
    """Aggregate rows from ``assign_chunks`` into a sorted array of ``(rid, contributor, ts)``."""
    row = struct(*order_by, "copies")
    sorted_rows = sort_array(collect_list(row if only is None else when(only, row)))

    def repeat_entry(item: Column) -> Column:
        entry = struct(
            *(item[name].alias(name) for name in ("rid", "contributor", "ts"))
        )
        return array_repeat(entry, item["copies"])

    return flatten(transform(sorted_rows, repeat_entry))

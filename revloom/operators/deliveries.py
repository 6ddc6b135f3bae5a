"""Deduplicate repeated deliveries of a revision, within a batch and across batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from revloom.functions.expressions import null_to_zero


def deduplicate_deliveries(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the row with the lowest ``delivery_id`` for each key."""
    return _deduplicate_by_key(feed, keys, min_by, col("delivery_id"))


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``version_cols``."""
    return _deduplicate_by_key(df, keys, max_by, struct(*version_cols))


def with_existing_row(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the matching ``existing`` row as the struct column ``held``, or null if there is none.

    Both sides must have one row per key. ``existing`` may be far larger, so it is first semi-joined
    to the incoming keys, which Spark does without shuffling it when ``incoming`` is small.
    """
    matched = existing.join(incoming.select(*keys), list(keys), "left_semi")
    return incoming.join(
        matched.select(*keys, struct("*").alias("held")), list(keys), "left"
    )


def filter_upserts(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Apply ``with_existing_row`` and keep incoming rows with a new key or a higher version."""
    existing_version = struct(*(col("held")[name].alias(name) for name in version_cols))
    should_upsert = col("held").isNull() | (struct(*version_cols) > existing_version)
    return with_existing_row(incoming, existing, keys).filter(should_upsert)


def update_counts(
    counts: DataFrame, upserts: DataFrame, group_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Return the rows of ``counts`` that change when each upsert replaces its ``held`` row.

    ``count_col`` is incremented for the upserted row's group and decremented for the replaced
    row's group. For a new group, the other columns of ``counts`` default to 0.
    """

    def build_delta(prefix: str, delta: int) -> Column:
        group_fields = (col(prefix + name).alias(name) for name in group_cols)
        return struct(*group_fields, lit(delta).alias("change"))

    row_deltas = array(
        build_delta("", 1), when(col("held").isNotNull(), build_delta("held.", -1))
    )
    group_deltas = (
        upserts.select(inline(array_compact(row_deltas)))
        .groupBy(*group_cols)
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )
    count_exprs = {
        name: null_to_zero(col("held")[name])
        for name in counts.columns
        if name not in group_cols
    }
    count_exprs[count_col] += col("change")
    return (
        with_existing_row(group_deltas, counts, group_cols)
        .withColumns(count_exprs)
        .select(*counts.columns)
    )


def explode_new_and_old_values(column: str) -> Column:
    """Explode each upsert into two rows: the column's new value and its old value from ``held``."""
    return explode(array(column, f"held.{column}"))


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_fn: Callable, order_by: Column
) -> DataFrame:
    payload = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_fn(payload, order_by).alias("row"))
        .select(*keys, "row.*")
    )

"""Measures: user-defined aggregations that reduce a group of revisions to one value.

``years.aggregate_by_year`` applies them per year, and ``compare.filter_cogrouped`` uses boolean
measures as predicates. A group may be too large for one task, so a measure is defined in one of
three ways that avoid collecting the whole group:

* as an aggregate column, using ``aggregate``;
* as a function on DataFrames, using ``Measure`` directly (see ``h_index``);
* as Python code on pandas DataFrames that merges partial results, using ``fold``.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    collect_list,
    count,
    desc,
    greatest,
    lag,
    least,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    udf,
    weekday,
)

from revloom.functions import instants
from revloom.functions.expressions import null_to_zero
from revloom.functions.revision_lists import ENTRY_FIELDS
from revloom.operators.chunks import TIME_ORDER
from revloom.skew.windows import SLICE, SlicedWindow

State = TypeVar("State")


@dataclass(frozen=True)
class Measure:
    """An aggregation whose ``compute(revisions, keys)`` returns ``keys`` and ``value`` per group.

    ``if_empty`` is the value for a group with no revisions. A measure that is a single aggregate
    expression also exposes it as ``column``, so it can run in the same pass as other aggregates.
    """

    compute: Callable[[DataFrame, Sequence[str]], DataFrame]
    if_empty: Any = None
    column: Column | None = None


def aggregate(agg_expr: Column, if_empty: Any = None) -> Measure:
    """Build a measure from an aggregate expression over ``rid``, ``contributor`` and ``ts``."""
    value_col = agg_expr.alias("value")
    return Measure(
        lambda df, keys: df.groupBy(*keys).agg(value_col), if_empty, value_col
    )


def fold(
    summarise: Callable[[pd.DataFrame], State],
    merge: Callable[[State, State], State],
    finish: Callable[[State], Any],
    result_type: str,
    if_empty: Any = None,
) -> Measure:
    """Build a measure from Python functions that process all of a group's revisions in time order.

    ``summarise`` takes a non-empty batch of consecutive revisions (``rid``, ``contributor`` and
    ``ts`` in UTC) and returns a small, picklable state. ``merge`` combines the states of two
    adjacent batches, earlier first, and must be associative. ``finish`` converts a group's final
    state into a value.
    """

    @udf("binary", useArrow=True)
    def merge_states(states: list[bytes]) -> bytes:
        return pickle.dumps(reduce(merge, map(pickle.loads, states)))

    @udf(result_type, useArrow=True)
    def finalise_state(state: bytes) -> Any:
        return finish(pickle.loads(state))

    def merge_in_order(order_by: str) -> Column:
        return merge_states(
            sort_array(collect_list(struct(order_by, "state")))["state"]
        )

    def compute(revisions: DataFrame, keys: Sequence[str]) -> DataFrame:
        partial_states = _compute_partial_states(
            _sort_within_slices(revisions, keys), [*keys, SLICE, "nth"], summarise
        )
        slice_states = partial_states.groupBy(*keys, SLICE).agg(
            merge_in_order("nth").alias("state")
        )
        return slice_states.groupBy(*keys).agg(
            finalise_state(merge_in_order(SLICE)).alias("value")
        )

    return Measure(compute, if_empty)


def h_index() -> Measure:
    """Measure the largest h such that h contributors made at least h revisions each."""

    def compute(revisions: DataFrame, keys: Sequence[str]) -> DataFrame:
        # T revisions produce at most sqrt(2T) distinct counts, which bounds the window size.
        histogram = (
            revisions.groupBy(*dict.fromkeys([*keys, "contributor"]))
            .agg(count("*").alias("n_revisions"))
            .groupBy(*keys, "n_revisions")
            .count()
        )
        cumulative_contributors = F.sum("count").over(
            Window.partitionBy(*keys).orderBy(desc("n_revisions"))
        )
        candidates = histogram.withColumn(
            "h", least("n_revisions", cumulative_contributors)
        )
        return candidates.groupBy(*keys).agg(F.max("h").alias("value"))

    return Measure(compute, if_empty=0)


def longest_gap() -> Measure:
    """Measure the longest gap between consecutive revisions, in whole seconds."""

    def compute(revisions: DataFrame, keys: Sequence[str]) -> DataFrame:
        # Gaps within a one-second bucket count as 0. Other gaps are found between each day's
        # buckets, then between days, so window size is bounded by the time range, not row count.
        second_buckets = _aggregate_periods(revisions, keys, 1)
        second_buckets = second_buckets.withColumn(
            "day", instants.period_index("first_ts", instants.DAY)
        )
        merged = _merge_periods(_merge_periods(second_buckets, [*keys, "day"]), keys)
        gap_seconds = call_function(
            "div", col("pause"), lit(instants.MICROS_PER_SECOND)
        )
        return merged.select(*keys, gap_seconds.alias("value"))

    return Measure(compute, if_empty=0)


def longest_streak() -> Measure:
    """Measure the most consecutive calendar days with a revision; an example of using ``fold``."""

    def get_active_days(pdf: pd.DataFrame) -> np.ndarray:
        return np.unique(pdf["ts"].to_numpy("datetime64[D]"))

    def get_max_streak(days: np.ndarray) -> int:
        breaks = np.flatnonzero(np.diff(days) > np.timedelta64(1, "D")) + 1
        return int(np.diff([0, *breaks, len(days)]).max())

    return fold(get_active_days, np.union1d, get_max_streak, "bigint", if_empty=0)


def any_revision() -> Measure:
    """Return a predicate that is true if the group has any revision."""
    return aggregate(count("*") > 0, if_empty=False)


def any_revision_in(year: int, zone: str = "UTC") -> Measure:
    """Return a predicate that is true if the group has a revision in ``year``."""
    return aggregate(bool_or(instants.in_year("ts", year, zone)), if_empty=False)


def any_revision_on_a_weekend() -> Measure:
    """Return a predicate that is true if the group has a revision on a Saturday or Sunday (UTC)."""
    return aggregate(bool_or(weekday(instants.utc_date("ts")) >= 5), if_empty=False)


def no_gap_over(days: int) -> Measure:
    """Return a predicate that is true if no gap between consecutive revisions exceeds ``days``."""
    if days < 1:
        raise ValueError(f"days must be positive, not {days}")
    max_gap_seconds = days * instants.DAY

    def compute(revisions: DataFrame, keys: Sequence[str]) -> DataFrame:
        # Each period is as long as the maximum allowed gap, so no gap within one can exceed it.
        merged = _merge_periods(
            _aggregate_periods(revisions, keys, max_gap_seconds), keys
        )
        is_within_limit = col("pause") <= max_gap_seconds * instants.MICROS_PER_SECOND
        return merged.select(*keys, is_within_limit.alias("value"))

    return Measure(compute, if_empty=True)


def _sort_within_slices(revisions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort each group's revisions within their ``SLICE`` and add the row number as ``nth``."""
    projected = revisions.select(*dict.fromkeys([*keys, *ENTRY_FIELDS]))
    window = SlicedWindow(
        projected, keys, [name for name in TIME_ORDER if name not in keys]
    )
    if window.crowded:
        # The order of duplicate rows is irrelevant, so split them by input partition id.
        projected = projected.withColumn("read_in", spark_partition_id())
        window = SlicedWindow(projected, keys, [*window.order, "read_in"])
    row_num = row_number().over(Window.partitionBy(*keys, SLICE).orderBy(*window.order))
    return window.sliced(projected).withColumn("nth", row_num)


def _compute_partial_states(
    sorted_revisions: DataFrame,
    position_cols: list[str],
    summarise: Callable[[pd.DataFrame], Any],
) -> DataFrame:
    """Return a pickled ``state`` per slice and Arrow batch, with its starting ``position_cols``."""

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pdf = batch.select(ENTRY_FIELDS).to_pandas()
            pdf["ts"] = pdf["ts"].dt.tz_convert("UTC")
            starts = np.union1d([0], np.flatnonzero(batch["nth"].to_numpy() == 1))
            bounds = zip(starts, [*starts[1:], len(pdf)], strict=True)
            states = [
                pickle.dumps(summarise(pdf.iloc[start:end])) for start, end in bounds
            ]
            first_rows = batch.select(position_cols).take(starts)
            yield first_rows.append_column("state", pa.array(states, pa.binary()))

    schema = sorted_revisions.select(
        *position_cols, lit(None).cast("binary").alias("state")
    ).schema
    return sorted_revisions.mapInArrow(summarise_batches, schema)


def _aggregate_periods(
    revisions: DataFrame, keys: Sequence[str], period_seconds: int
) -> DataFrame:
    """Return the first and last timestamp per group and period, ignoring gaps within a period."""
    return revisions.groupBy(
        *keys, instants.period_index("ts", period_seconds).alias("period")
    ).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        lit(0).alias("pause"),
    )


def _merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's periods into one, keeping the longest gap as ``pause`` in microseconds."""
    previous_last_ts = lag("last_ts").over(
        Window.partitionBy(*keys).orderBy("first_ts")
    )
    gap_micros = null_to_zero(instants.micros_between(previous_last_ts, "first_ts"))
    return (
        periods.withColumn("pause", greatest("pause", gap_micros))
        .groupBy(*keys)
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max("pause").alias("pause"),
        )
    )

"""Skew-tolerant ordered window functions.

Spark evaluates each window group in a single task. This module range-partitions hot groups into
slices, evaluates each slice independently, and merges the results using per-slice summaries::

    window = SlicedWindow(revisions, ["aid"], ["ts", "rid"])
    window.with_columns(revisions, seq=row_number(), before=lag("contributor"))

If there are no hot groups, a standard window is used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from revloom.functions.expressions import (
    ColumnOrName,
    as_column,
    evaluate_once,
    null_to_zero,
)
from revloom.skew.sampling import collect_layout, sample_slices
from revloom.skew.splitting import compute_with_hot_key_isolation

SLICE = "_slice"
_BOUNDARIES = "_cuts"
_CARRY = "_carried"


@dataclass(frozen=True)
class SlicedFunction:
    """A window function decomposed into four steps.

    ``within`` evaluates the function within one slice. ``summary`` aggregates a slice, given the
    sort key. ``carry`` is a window function over a group's summaries that computes each slice's
    carry-over from the other slices. ``stitch`` merges the slice-local value with the carry-over,
    which is null if there is none.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    stitch: Callable[[Column, Column], Column]


def row_number() -> SlicedFunction:
    """Return the 1-based row number within the group as a bigint."""
    return _build_additive_function(
        lambda window: F.row_number().over(window).cast("bigint"), count("*")
    )


def running_sum(value: ColumnOrName) -> SlicedFunction:
    """Return the cumulative sum of a non-null value up to the current sort key, including ties."""
    return _build_additive_function(
        lambda window: F.sum(value).over(window), F.sum(value)
    )


def running_max(value: ColumnOrName) -> SlicedFunction:
    """Return the maximum non-null value up to the current sort key."""
    return SlicedFunction(
        within=lambda window: F.max(value).over(window),
        summary=lambda sort_key: F.max(value),
        carry=lambda slice_max, window: F.max(slice_max).over(
            _preceding_slices_frame(window)
        ),
        stitch=greatest,
    )


def lag(value: ColumnOrName) -> SlicedFunction:
    """Return the previous row's value, or null for the first row of a group."""
    return _build_offset_function(value, F.lag, max_by)


def lead(value: ColumnOrName) -> SlicedFunction:
    """Return the next row's value, or null for the last row of a group."""
    return _build_offset_function(value, F.lead, min_by)


class SlicedWindow:
    """``PARTITION BY keys ORDER BY order`` (ascending), with hot groups split into slices.

    Slice boundaries are sampled from ``reference_df``. This can be the window's input or any
    similarly distributed table that is cheaper to scan, such as the input before deduplication.
    Pass its row count as ``n_rows`` to avoid materializing the sample, or 0 for a standard window.

    Rows with equal sort keys share a slice. ``crowded`` is true if such ties exceed the target
    slice size, in which case the caller should pre-aggregate them.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        n_rows: int | None = None,
    ):
        self.keys, self.order = list(keys), list(order)
        self.crowded = False
        self._cuts: DataFrame | None = None
        self._most_cuts = 0
        # Without partition keys the table is a single group, which is always worth splitting.
        sample = sample_slices(
            reference_df.select(*keys, *order), n_rows, min_slices=1 if keys else 3
        )
        if sample is None:
            return
        sample_row_number = F.row_number().over(
            Window.partitionBy(*keys).orderBy(*order)
        )
        layout = collect_layout(
            sample.rows.withColumn("_place", sample_row_number)
            .filter(col("_place") % sample.per_slice == 0)
            .groupBy(*keys)
            .agg(sort_array(collect_list(self._sort_key())).alias(_BOUNDARIES))
            .filter(size(_BOUNDARIES) > 0)
            .withColumn("crowded", _has_adjacent_duplicates(col(_BOUNDARIES)))
        )
        if layout.num_rows:
            self.crowded = pc.any(layout["crowded"]).as_py()
            self._most_cuts = pc.max(pc.list_value_length(layout[_BOUNDARIES])).as_py()
            self._cuts = reference_df.sparkSession.createDataFrame(layout).drop(
                "crowded"
            )

    def apply(
        self, df: DataFrame, compute: Callable[[DataFrame, Self], DataFrame]
    ) -> DataFrame:
        """Apply a multi-step, per-group computation, called as ``compute(df, window)``.

        Hot groups use this window. All others use a standard window and share a single shuffle.
        """
        standard_window = SlicedWindow(df, self.keys, self.order, n_rows=0)
        return compute_with_hot_key_isolation(
            df,
            self.keys,
            self._cuts,
            on_ordinary=lambda non_hot_df: compute(non_hot_df, standard_window),
            on_hot=lambda hot_df: compute(hot_df, self),
        )

    def narrowed(self, reference_df: DataFrame, key: str) -> Self:
        """Return a window with an additional partition key.

        Sampling is skipped if no group is hot, since no subgroup can be hot either.
        """
        n_rows = 0 if self._cuts is None else None
        return SlicedWindow(reference_df, [*self.keys, key], self.order, n_rows)

    def with_columns(self, df: DataFrame, **functions: SlicedFunction) -> DataFrame:
        """Add one column per window function."""
        return self.extend(self.sliced(df), **functions).drop(SLICE)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE``: the row's slice index in sort order, or null outside hot groups."""
        if self._cuts is None:
            return df.withColumn(SLICE, lit(None).cast("int"))
        if self.keys:
            joined_df = df.join(broadcast(self._cuts), self.keys, "left")
            df = joined_df.select(*df.columns, _BOUNDARIES)
        else:
            df = df.withColumn(_BOUNDARIES, self._cuts.scalar())
        # Count the boundaries below the row's sort key using a bitwise binary search.
        df = df.withColumn(SLICE, when(col(_BOUNDARIES).isNotNull(), 0))
        for bit in reversed(range(self._most_cuts.bit_length())):
            candidate = col(SLICE) + (1 << bit)
            is_past_boundary = get(_BOUNDARIES, candidate - 1) < self._sort_key()
            df = df.withColumn(
                SLICE, when(is_past_boundary, candidate).otherwise(col(SLICE))
            )
        return df.drop(_BOUNDARIES).withColumn(SLICE, evaluate_once(col(SLICE)))

    def extend(self, sliced_df: DataFrame, **functions: SlicedFunction) -> DataFrame:
        """Add window columns to sliced rows, keeping ``SLICE`` so that calls share one shuffle."""
        partition_keys = self.keys if self._cuts is None else [*self.keys, SLICE]
        slice_window = Window.partitionBy(*partition_keys).orderBy(*self.order)
        df = sliced_df.withColumns(
            {name: f.within(slice_window) for name, f in functions.items()}
        )
        carries = dict.fromkeys(functions, lit(None))
        if self._cuts is not None:
            df = df.join(
                broadcast(self._carries(sliced_df, functions)), partition_keys, "left"
            )
            carries = {name: col(_CARRY)[name] for name in functions}
        results = {
            name: f.stitch(col(name), carries[name]) for name, f in functions.items()
        }
        return df.withColumns(results).select(*sliced_df.columns, *results)

    def _carries(
        self, sliced_df: DataFrame, functions: dict[str, SlicedFunction]
    ) -> DataFrame:
        """Compute carry-over values. The result has one row per slice, so its size is bounded."""
        summaries_df = (
            sliced_df.filter(col(SLICE).isNotNull())
            .groupBy(SLICE, *self.keys)
            .agg(
                *(
                    f.summary(self._sort_key()).alias(name)
                    for name, f in functions.items()
                )
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(SLICE)
        carries = [
            f.carry(col(name), window).alias(name) for name, f in functions.items()
        ]
        return summaries_df.select(*self.keys, SLICE, struct(*carries).alias(_CARRY))

    def _sort_key(self) -> Column:
        return struct(*self.order)


def _build_additive_function(
    within: Callable[[WindowSpec], Column], total: Column
) -> SlicedFunction:
    return SlicedFunction(
        within=within,
        summary=lambda sort_key: total,
        carry=lambda slice_total, window: F.sum(slice_total).over(
            _preceding_slices_frame(window)
        ),
        stitch=lambda local_value, carry: local_value + null_to_zero(carry),
    )


def _build_offset_function(
    value: ColumnOrName, offset_fn: Callable, boundary_agg: Callable
) -> SlicedFunction:
    # Wrap the value in a struct to distinguish a null value from no adjacent row in the slice.
    wrapped = struct(as_column(value).alias("value"))
    return SlicedFunction(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        carry=lambda boundary_value, window: offset_fn(boundary_value).over(window),
        stitch=lambda local_value, carry: coalesce(local_value, carry)["value"],
    )


def _preceding_slices_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _has_adjacent_duplicates(sorted_array: Column) -> Column:
    return (
        size(F.filter(sorted_array, lambda item, i: item == get(sorted_array, i + 1)))
        > 0
    )

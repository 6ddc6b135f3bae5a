"""Data-skipping predicates that prune a large, sorted table using values from a small one."""

import math
from collections.abc import Callable
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from revloom.functions.expressions import ColumnOrName

MAX_RANGES = 64

# Maximum number of distinct values collected to compute ranges. Above this, use a full scan.
_MAX_VALUES = 500_000

# Builds the predicate for one range from its inclusive lower and upper bounds.
RangePredicate = Callable[[int | str, int | str], Column]


def build_pruning_predicate(
    df: DataFrame, value: ColumnOrName, in_range: RangePredicate
) -> Column:
    """Build an OR of ``in_range`` predicates over a few ranges covering every ``value`` in ``df``.

    Values must be integers or strings. The ranges may include false positives, so this prunes a
    join's input but does not replace the join. Integers are split at their largest gaps, so an
    outlier gets its own range.
    """
    distinct_df = df.select(value).dropna().distinct().limit(_MAX_VALUES + 1)
    values = sorted(distinct_df.toArrow().column(0).to_pylist())
    if not 0 < len(values) <= _MAX_VALUES:
        return lit(bool(values))
    if isinstance(values[0], str):
        starts = range(0, len(values), math.ceil(len(values) / MAX_RANGES))
    else:
        gaps = {
            i: current - previous
            for i, (previous, current) in enumerate(pairwise(values), 1)
        }
        starts = [0, *sorted(nlargest(MAX_RANGES - 1, gaps, key=gaps.get))]
    bounds = pairwise([*starts, len(values)])
    return reduce(
        or_, (in_range(values[start], values[end - 1]) for start, end in bounds)
    )

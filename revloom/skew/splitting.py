"""Process hot keys separately from non-hot keys."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

Computation = Callable[[DataFrame], DataFrame]


def compute_with_hot_key_isolation(
    df: DataFrame,
    keys: list[str],
    layout_df: DataFrame | None,
    on_ordinary: Computation,
    on_hot: Computation,
) -> DataFrame:
    """Run a per-key computation separately on the hot keys in ``layout_df`` and on the rest.

    A chain of aggregations, windows and joins avoids skew by shuffling on finer-grained keys at
    every step. Non-hot keys are shuffled only once, and all steps reuse that partitioning.
    """
    if layout_df is None:
        return on_ordinary(df.repartition(*keys))
    hot_keys_df = broadcast(layout_df.select(keys))
    non_hot_df = on_ordinary(df.join(hot_keys_df, keys, "left_anti").repartition(*keys))
    return non_hot_df.unionByName(on_hot(df.join(hot_keys_df, keys, "left_semi")))

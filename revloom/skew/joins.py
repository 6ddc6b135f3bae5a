"""Salted joins that distribute hot keys across multiple tasks."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from revloom.skew.sampling import collect_layout, sample_slices, get_shuffle_parallelism
from revloom.skew.splitting import Computation, compute_with_hot_key_isolation

_SALT = "_salt"
_N_SALTS = "_n_salts"

# Target number of left-side rows per key and task in a many-to-many join.
_ROWS_PER_BLOCK = 256


class HotKeys:
    """Values of ``keys`` that exceed one slice of ``reference_df``, detected by sampling.

    Spark's AQE skew join optimization does not apply when the other side of a join comes directly
    from an aggregation on the join key, which is the usual case here. Salting has no such limit.
    """

    def __init__(
        self, reference_df: DataFrame, keys: Sequence[str], n_rows: int | None = None
    ):
        self.keys = list(keys)
        self._salts: DataFrame | None = None
        sample = sample_slices(reference_df.select(*keys), n_rows)
        if sample is None:
            return
        layout = collect_layout(
            sample.rows.groupBy(*keys)
            .agg(ceil(count("*") / sample.per_slice).cast("int").alias(_N_SALTS))
            .filter(col(_N_SALTS) > 1)
        )
        if layout.num_rows:
            self._salts = reference_df.sparkSession.createDataFrame(layout)

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``df`` to a lookup table that has few rows per key and ``also_on`` value.

        Hot-key rows are salted by a hash of their values and input partition. Their lookup rows
        are replicated for every salt, so ``how`` cannot preserve unmatched lookup rows.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a salted join cannot be of type {how!r}")
        join_keys = [*self._join_keys(), *also_on]
        return self._dealt(df).join(self._copied(lookup_df), join_keys, how).drop(_SALT)

    def apply(self, df: DataFrame, compute: Computation) -> DataFrame:
        """Apply a per-key computation to ``df``, using a single shuffle for non-hot keys."""
        return compute_with_hot_key_isolation(
            df, self.keys, self._salts, compute, compute
        )

    @contextmanager
    def pinned(self, df: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a function for repeated inner joins to ``df`` that shuffles only the lookup side.

        ``df`` stays cached, partitioned and sorted until the context exits.
        """
        keys = self._join_keys()
        shuffled_df = self._dealt(df).repartition(
            get_shuffle_parallelism(df.sparkSession), *keys
        )
        cached_df = shuffled_df.sortWithinPartitions(*keys).persist()
        try:
            yield lambda lookup_df: cached_df.join(
                self._copied(lookup_df).hint("merge"), keys
            ).drop(_SALT)
        finally:
            cached_df.unpersist()

    def _join_keys(self) -> list[str]:
        return self.keys if self._salts is None else [*self.keys, _SALT]

    def _dealt(self, df: DataFrame) -> DataFrame:
        def compute_salt(n_salts: Column) -> Column:
            return pmod(xxhash64(spark_partition_id(), *df.columns), n_salts).cast(
                "int"
            )

        return self._salted(df, compute_salt)

    def _copied(self, lookup_df: DataFrame) -> DataFrame:
        return self._salted(
            lookup_df, lambda n_salts: explode(sequence(lit(0), n_salts - 1))
        )

    def _salted(self, df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        if self._salts is None:
            return df
        joined_df = df.join(broadcast(self._salts), self.keys, "left")
        return joined_df.select(
            *df.columns, salt_fn(coalesce(_N_SALTS, lit(1))).alias(_SALT)
        )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    n_rows: int | None = None,
) -> DataFrame:
    """Run a one-off ``HotKeys.join``. Sampling scans ``df``, so it should be cheap to compute."""
    return HotKeys(df, keys, n_rows).join(df, lookup_df, how)


def blocked_join(
    left_df: DataFrame, right_df: DataFrame, key: str, size_col: str
) -> DataFrame:
    """Run a many-to-many inner join, splitting each key into blocks.

    The cost of a key is the product of its row counts on both sides, so even a small share of the
    rows can cause skew. Both sides must hold the key's row count, or a bound on it, in
    ``size_col``. Left rows are salted into blocks by that count; right rows are replicated to each.
    """
    max_blocks = 2 * get_shuffle_parallelism(left_df.sparkSession)
    n_blocks = least(ceil(col(size_col) / _ROWS_PER_BLOCK), lit(max_blocks))
    salted_df = left_df.withColumn(_SALT, pmod(xxhash64(*left_df.columns), n_blocks))
    replicated_df = right_df.withColumn(
        _SALT, explode(sequence(lit(0), n_blocks - 1))
    ).drop(size_col)
    # Spark plans by input size and would otherwise coalesce partitions or broadcast the replicas.
    return (
        salted_df.repartition(max_blocks, key, _SALT)
        .join(replicated_df.hint("merge"), [key, _SALT])
        .drop(_SALT)
    )

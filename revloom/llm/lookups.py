"""Skew-aware joins of group aggregates back to their rows, for any size or number of groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from revloom.skew.sampling import (
    MAX_SLICES,
    SLICES_PER_PARTITION,
    get_shuffle_parallelism,
)
from revloom.sources.scratch import snapshot

# Session config: lookup tables larger than this many bytes are never broadcast.
MAX_BROADCAST_BYTES_KEY = "spark.revloom.llm.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 4 << 20

_SALT_COLUMN = "_salt"
_N_SALTS_COLUMN = "_n_salts"


class LookupTable:
    """A materialized lookup table with one row per key.

    The column named by ``uses`` counts the rows that will join to each key. The table is broadcast
    if its measured size is small enough. Otherwise it uses a salted shuffle join, where the counts
    determine the number of salts per key.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], uses: str):
        self._keys, self._uses = list(keys), uses
        n_bytes = F.sum(octet_length(to_json(struct(*df.columns))))
        self._stored = snapshot(df, "lookup", n_bytes=n_bytes, n_uses=F.sum(uses))
        self.rows, self.n_rows = self._stored.rows, self._stored.n_rows

    def attach(
        self, df: DataFrame, spread_by: Column | str, how: str = "left"
    ) -> DataFrame:
        """Left or inner join ``df`` to the lookup table, salting hot keys by ``spread_by``."""
        spark = df.sparkSession
        metrics = self._stored.metrics
        max_broadcast_bytes = int(
            spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(DEFAULT_MAX_BROADCAST_BYTES))
        )
        if (metrics["n_bytes"] or 0) <= max_broadcast_bytes:
            return df.join(broadcast(self.rows.drop(self._uses)), self._keys, how)

        n_slices = min(
            MAX_SLICES, SLICES_PER_PARTITION * get_shuffle_parallelism(spark)
        )
        rows_per_slice = max(metrics["n_uses"] / n_slices, 1)
        n_salts = greatest(ceil(col(self._uses) / rows_per_slice), lit(1))
        lookup_df = self.rows.withColumn(_N_SALTS_COLUMN, n_salts)
        # Safe to broadcast: fewer than ``n_slices`` keys can need more than one slice each.
        hot_keys_df = broadcast(
            lookup_df.filter(col(_N_SALTS_COLUMN) > 1).select(
                *self._keys, _N_SALTS_COLUMN
            )
        )
        salt = pmod(
            xxhash64(spread_by, spark_partition_id()), coalesce(_N_SALTS_COLUMN, lit(1))
        )
        salted_df = (
            df.join(hot_keys_df, self._keys, "left")
            .withColumn(_SALT_COLUMN, salt)
            .drop(_N_SALTS_COLUMN)
        )
        replicated_df = lookup_df.withColumn(
            _SALT_COLUMN, explode(sequence(lit(0), col(_N_SALTS_COLUMN) - 1))
        )
        return salted_df.join(
            replicated_df.drop(_N_SALTS_COLUMN, self._uses),
            [*self._keys, _SALT_COLUMN],
            how,
        ).drop(_SALT_COLUMN)

"""Block-partitioned integer tables that are shuffled as packed arrays.

Shuffling and hashing a narrow row costs far more than the arithmetic on it, which matters when an
algorithm iterates over all edges dozens of times. To reduce this overhead, each Spark row packs
many rows of a named ``table`` that share the same destination ``block``.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# (table name, rows) pairs, where the ``block`` column holds each row's destination block.
RoutedFrames = Iterable[tuple[str, pd.DataFrame]]

_PACKED_SCHEMA = "block bigint, table string, dtype string, numbers binary"
_MAX_PACKED_ROWS = 16_384


@dataclass(frozen=True)
class BlockedTables:
    """Tables partitioned into ``n_blocks`` blocks; ``columns`` maps table names to column names."""

    n_blocks: int
    columns: Mapping[str, list[str]]

    def pack(
        self, df: DataFrame, route: Callable[[pd.DataFrame], RoutedFrames]
    ) -> DataFrame:
        """Apply ``route`` to each batch of ``df`` and pack the output. ``df`` must have no nulls."""

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from self._packed(route(batch.to_pandas()))

        return df.mapInArrow(pack_partition, _PACKED_SCHEMA)

    def apply(
        self, func: Callable[[int, dict], RoutedFrames], *packed_dfs: DataFrame
    ) -> DataFrame:
        """Repartition by block, call ``func(block, tables)`` on each block and pack the output."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            packed_rows = [row for batch in batches for row in batch.to_pylist()]
            if packed_rows:
                block = packed_rows[0]["block"]
                tables = self._tables(packed_rows)
                packed_rows.clear()
                yield from self._packed(func(block, tables))

        union_df = reduce(DataFrame.union, packed_dfs)
        partitioned_df = union_df.repartitionById(
            self.n_blocks, col("block").cast("int")
        )
        return partitioned_df.mapInArrow(process_partition, _PACKED_SCHEMA)

    def unpack(self, packed_df: DataFrame, table_name: str) -> DataFrame:
        """Unpack the given table into a DataFrame with one row per record."""

        def unpack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_pandas(
                    self._tables(batch.to_pylist())[table_name]
                )

        schema = ", ".join(f"{column} bigint" for column in self.columns[table_name])
        return filter_tables(packed_df, table_name).mapInArrow(unpack_partition, schema)

    def collect(self, packed_df: DataFrame, table_name: str) -> pd.DataFrame:
        """Collect a table to the driver. Intended for tables with about one row per block."""
        return self._tables(filter_tables(packed_df, table_name).collect())[table_name]

    def _tables(self, packed_rows: Iterable[Mapping]) -> dict[str, pd.DataFrame]:
        chunks = defaultdict(lambda: [np.empty(0, np.int64)])
        for row in packed_rows:
            chunks[row["table"]].append(np.frombuffer(row["numbers"], row["dtype"]))
        return {
            name: pd.DataFrame(
                np.concatenate(chunks[name]).reshape(-1, len(cols)), columns=cols
            )
            for name, cols in self.columns.items()
        }

    def _packed(self, routed_frames: RoutedFrames) -> Iterator[pa.RecordBatch]:
        for name, pdf in routed_frames:
            if pdf.empty:
                continue
            values = np.column_stack(
                [pdf[column].to_numpy() for column in self.columns[name]]
            )
            if -(2**31) <= values.min() and values.max() < 2**31:
                values = values.astype(np.int32)
            metadata = {"table": name, "dtype": values.dtype.str}
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "block": int(block),
                        **metadata,
                        "numbers": values.take(chunk, 0).tobytes(),
                    }
                    for block, indices in pdf.groupby("block").indices.items()
                    for chunk in np.array_split(
                        indices, -(-len(indices) // _MAX_PACKED_ROWS)
                    )
                ]
            )


def filter_tables(packed_df: DataFrame, *table_names: str) -> DataFrame:
    """Filter packed rows to the given tables."""
    return packed_df.where(col("table").isin(*table_names))

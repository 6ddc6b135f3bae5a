"""Shuffle helpers for sorting and comparing many small records derived from large arrays.

A shard is a DataFrame row with a ``shard`` ID and NumPy arrays serialized as bytes. Its records are
shuffled in blocks, one per destination, which is much cheaper than one row per record.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from revloom.sources.scratch import Snapshot, snapshot

# Caps the number of splitters, the only data that is collected or broadcast.
MAX_BUCKETS = 1 << 20
_SAMPLES_PER_BUCKET = 32

_BLOCK_SCHEMA = "target bigint, origin bigint, places binary, records binary"

Shard = dict
RecordExtractor = Callable[[Shard], np.ndarray]


def iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """Yield the rows of a task's Arrow batches as dicts, one at a time."""
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()


def encode_sort_keys(*columns: np.ndarray) -> np.ndarray:
    """Encode non-negative integer columns as one order-preserving byte string per row."""
    table = np.column_stack(columns).astype(">u8", order="C")
    return table.view(f"S{8 * table.shape[1]}").ravel()


def choose_splitters(
    shards: DataFrame,
    key_fn: RecordExtractor,
    key_dtype: str,
    n_keys: int,
    bucket_size: int,
) -> Broadcast:
    """Sample and broadcast sorted splitters that range-partition all keys into similar-sized buckets."""
    n_buckets = min(math.ceil(n_keys / bucket_size), MAX_BUCKETS)
    step = min(_SAMPLES_PER_BUCKET, bucket_size)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_shards(batches):
            keys = key_fn(shard)
            random_values = np.random.default_rng(shard["shard"]).random(len(keys))
            is_sampled = random_values < step * n_buckets / n_keys
            yield pa.record_batch(
                [pa.array(keys[is_sampled].tolist(), pa.binary())], names=["key"]
            )

    splitters = []
    if n_buckets > 1:
        sorted_sample = (
            shards.mapInArrow(sample_keys, "key binary")
            .repartition(1)
            .sortWithinPartitions("key")
        )
        splitter_rows = sorted_sample.filter(
            (monotonically_increasing_id() + 1) % step == 0
        )
        splitters = splitter_rows.toArrow()["key"].to_pylist()
    return shards.sparkSession.sparkContext.broadcast(np.array(splitters, key_dtype))


def map_in_buckets(
    shards: DataFrame,
    partition_fn: Callable[[Shard], tuple[np.ndarray, np.ndarray]],
    map_fn: Callable[[int, np.ndarray], np.ndarray],
    record_dtype: np.dtype,
    result_dtype: np.dtype,
) -> Snapshot:
    """Apply ``map_fn`` per bucket and return each ``shard``'s results, in record order, as ``answers``.

    ``partition_fn`` returns a shard's records and their bucket IDs. ``map_fn`` receives a bucket ID
    and all of its records, always in the same order, so task retries are deterministic.
    """

    def scatter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_shards(batches):
            records, buckets = partition_fn(shard)
            positions = np.argsort(buckets, kind="stable").astype(np.int32)
            targets, sizes = np.unique(buckets, return_counts=True)
            yield _blocks(targets, shard["shard"], sizes, positions, records[positions])

    def process_bucket(blocks: pa.Table) -> pa.Table:
        origins, sizes, positions, records = _deserialize_blocks(blocks, record_dtype)
        bucket = blocks["target"][0].as_py()
        return pa.table(
            _blocks(origins, bucket, sizes, positions, map_fn(bucket, records))
        )

    def gather_results(blocks: pa.Table) -> pa.Table:
        _, _, positions, results = _deserialize_blocks(blocks, result_dtype)
        ordered_results = np.empty_like(results)
        ordered_results[positions] = results
        return pa.table(
            {"shard": blocks["target"][:1], "answers": [ordered_results.tobytes()]}
        )

    result_blocks = (
        shards.mapInArrow(scatter_records, _BLOCK_SCHEMA)
        .groupBy("target")
        .applyInArrow(process_bucket, _BLOCK_SCHEMA)
    )
    shard_results = result_blocks.groupBy("target").applyInArrow(
        gather_results, "shard bigint, answers binary"
    )
    return snapshot(shard_results, "answers")


def _blocks(
    targets: np.ndarray,
    origin: int,
    sizes: np.ndarray,
    positions: np.ndarray,
    records: np.ndarray,
) -> pa.RecordBatch:
    def split_by_target(array: np.ndarray) -> pa.Array:
        offsets = (np.append(0, sizes.cumsum()) * array.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(array.view(np.uint8))]
        return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)

    columns = [
        targets.astype(np.int64),
        np.full(len(sizes), origin),
        split_by_target(positions),
        split_by_target(records),
    ]
    return pa.record_batch(columns, names=["target", "origin", "places", "records"])


def _deserialize_blocks(
    blocks: pa.Table, record_dtype: np.dtype
) -> tuple[np.ndarray, ...]:
    blocks = blocks.sort_by("origin")
    positions = [
        np.frombuffer(block, np.int32) for block in blocks["places"].to_pylist()
    ]
    records = np.frombuffer(
        b"".join(block.as_buffer() for block in blocks["records"]), record_dtype
    )
    return (
        blocks["origin"].to_numpy(),
        np.array(list(map(len, positions))),
        np.concat(positions),
        records,
    )

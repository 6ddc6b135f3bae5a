"""Find all repeated byte windows by sorting suffixes and comparing adjacent ones.

Passages are concatenated into shards and split into phrases. Sorting the phrase-level suffixes
orders the byte suffixes that start at a phrase boundary, using far fewer records than a byte-level
sort. Every other suffix is a short prefix plus a boundary suffix, so its matches sort next to that
boundary suffix. All comparisons use the raw bytes, so matches are exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    inline,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
)

from revloom.llm.phrases import PhraseSplitter
from revloom.llm.shards import (
    Shard,
    map_in_buckets,
    choose_splitters,
    iter_shards,
    encode_sort_keys,
)
from revloom.llm.suffix_sort import SYMBOL_DTYPE, name_keys, rank_suffixes
from revloom.sources.scratch import snapshot

SHARD_BYTES = 1 << 19

# Bit d describes the window starting d bytes before a phrase boundary. "repeated" means it has a
# match in its own bucket; "open" means it represents windows that may match in another bucket.
_MATCH_STATUS_DTYPE = np.dtype([("repeated", np.uint64), ("open", np.uint64)])


def find_repeats(passages: DataFrame, window: int, bucket_size: int) -> DataFrame:
    """Return spans (``owner``, ``start``, ``end``) that cover exactly the repeated windows.

    Each passage holds the ``data`` of its ``owner`` from offset ``start`` and must be at least one
    window long. A window is repeated if it also occurs at another position in any passage.
    """
    phrasing = PhraseSplitter(window)
    owner_type = passages.schema["owner"].dataType.simpleString()
    concatenated = passages.mapInArrow(
        partial(_concat_into_shards, phrasing=phrasing),
        f"text binary, cuts binary, ends binary, owners array<{owner_type}>, starts binary, depth int",
    )
    shard_snapshot = snapshot(
        concatenated.withColumn("shard", monotonically_increasing_id()),
        "shards",
        n_phrases=F.sum(octet_length("cuts") / 4 - 1).cast("bigint"),
        depth=F.max("depth"),
    )
    result_schema = f"owner {owner_type}, start int, end int"
    if not shard_snapshot.n_rows:
        return passages.sparkSession.createDataFrame([], result_schema)
    shards = shard_snapshot.rows
    n_phrases = shard_snapshot.metrics["n_phrases"]

    def build_phrase_keys(shard: Shard) -> np.ndarray:
        return phrasing.keys(shard["text"], _read_int32_array(shard, "cuts"))

    texts = shards.select("shard", "text", "cuts", "ends")
    phrase_ids = name_keys(
        texts, build_phrase_keys, phrasing.key_type, n_phrases, bucket_size
    )
    strings = phrase_ids.rows.withColumnRenamed("answers", "symbols")
    ranks = rank_suffixes(
        strings, n_phrases, shard_snapshot.metrics["depth"], bucket_size
    )
    phrase_ids.discard()
    statuses = _compare_neighbours(texts, ranks.rows, phrasing, n_phrases, bucket_size)
    statuses = statuses.hint("merge")
    ranks.discard()

    # A window is emitted once per bucket whose edge it touches, so the collected lists are bounded.
    unresolved_windows = texts.join(statuses, "shard").mapInArrow(
        partial(_extract_unresolved_windows, window=window),
        "bytes binary, shard bigint, place int",
    )
    cross_bucket_matches = (
        unresolved_windows.groupBy("bytes")
        .agg(collect_list(struct("shard", "place")).alias("places"))
        .filter(size("places") > 1)
        .select(inline("places"))
        .groupBy("shard")
        .agg(collect_list("place").alias("confirmed"))
    )
    annotated = (
        shards.drop("text")
        .join(statuses, "shard")
        .join(cross_bucket_matches, "shard", "left")
    )
    return annotated.mapInArrow(
        partial(_extract_repeated_spans, window=window), result_schema
    )


def _concat_into_shards(
    batches: Iterator[pa.RecordBatch], phrasing: PhraseSplitter
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = np.array([len(data.as_buffer()) for data in batch["data"]])
        _, first_rows, counts = np.unique(
            (lengths.cumsum() - lengths) // SHARD_BYTES,
            return_index=True,
            return_counts=True,
        )
        for first_row, count in zip(first_rows, counts, strict=True):
            passages = batch.slice(first_row, count)
            text = b"".join(passages["data"].to_pylist())
            boundaries = phrasing.cuts(text)
            yield pa.record_batch(
                {
                    "text": [text],
                    "cuts": [boundaries.tobytes()],
                    "ends": [
                        lengths[first_row : first_row + count]
                        .cumsum(dtype=np.int32)
                        .tobytes()
                    ],
                    "owners": pa.ListArray.from_arrays([0, count], passages["owner"]),
                    "starts": [passages["start"].to_numpy().tobytes()],
                    "depth": pa.array([phrasing.depth(boundaries)], pa.int32()),
                }
            )


def _compare_neighbours(
    texts: DataFrame,
    ranks: DataFrame,
    phrasing: PhraseSplitter,
    n_phrases: int,
    bucket_size: int,
) -> DataFrame:
    """Range-partition by suffix rank and return a ``_MATCH_STATUS_DTYPE`` per leading boundary."""
    max_phrase_len = phrasing.longest
    window = phrasing.window
    record_dtype = np.dtype(
        [
            ("rank", SYMBOL_DTYPE),
            ("leads", np.uint8, 2),
            ("bytes", np.uint8, max_phrase_len + window),
        ]
    )

    def build_rank_keys(shard: Shard) -> np.ndarray:
        shard_ranks = np.frombuffer(shard["answers"], SYMBOL_DTYPE)
        return encode_sort_keys(
            shard_ranks,
            np.full(len(shard_ranks), shard["shard"]),
            np.arange(len(shard_ranks)),
        )

    splitters = choose_splitters(ranks, build_rank_keys, "S24", n_phrases, bucket_size)

    def assign_buckets(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        is_leading, boundaries, lookbacks = _find_leading_boundaries(shard, window)
        padded = np.frombuffer(
            bytes(max_phrase_len) + shard["text"] + bytes(window), np.uint8
        )
        records = np.empty(len(boundaries), record_dtype)
        records["rank"], records["leads"] = (
            np.frombuffer(shard["answers"], SYMBOL_DTYPE)[is_leading],
            lookbacks,
        )
        records["bytes"] = sliding_window_view(padded, max_phrase_len + window)[
            boundaries
        ]
        return records, splitters.value.searchsorted(build_rank_keys(shard)[is_leading])

    def classify_bucket(bucket: int, records: np.ndarray) -> np.ndarray:
        order = np.argsort(records["rank"], kind="stable")
        statuses = np.empty(len(records), _MATCH_STATUS_DTYPE)
        statuses[order] = _classify_sorted_windows(
            records["bytes"][order], records["leads"][order], max_phrase_len
        )
        return statuses

    ranked = texts.join(ranks.hint("merge"), "shard")
    return map_in_buckets(
        ranked, assign_buckets, classify_bucket, record_dtype, _MATCH_STATUS_DTYPE
    ).rows


def _classify_sorted_windows(
    contexts: np.ndarray, lookbacks: np.ndarray, max_phrase_len: int
) -> np.ndarray:
    """Flag the windows that repeat within this bucket or may have a match in another.

    Two windows with lookback d are equal if the d bytes before their boundaries and the remaining
    bytes after them both match.
    """
    n = len(contexts)
    window = contexts.shape[1] - max_phrase_len
    right_lcp = _common_prefix_lengths(contexts[:, max_phrase_len:])
    left_reversed = np.ascontiguousarray(contexts[:, max_phrase_len - 1 :: -1])
    left_order = np.argsort(left_reversed.view(f"S{max_phrase_len}").ravel())
    left_lcp = _common_prefix_lengths(left_reversed[left_order])
    left_ranks = np.argsort(left_order)

    statuses, (lookback_start, lookback_stop) = (
        np.zeros(n, _MATCH_STATUS_DTYPE),
        lookbacks.T.copy(),
    )
    for lookback in range(max_phrase_len):
        members = np.flatnonzero(
            (lookback_start <= lookback) & (lookback < lookback_stop)
        )
        run_ids = np.cumsum(right_lcp < window - lookback)
        group_keys = (
            run_ids[members] * (n + 1)
            + np.cumsum(left_lcp < lookback)[left_ranks[members]]
        )
        _, first_indices, group_ids, group_sizes = np.unique_all(group_keys)
        statuses["repeated"][members[group_sizes[group_ids] > 1]] |= np.uint64(
            1 << lookback
        )
        representatives = members[first_indices]
        at_edge = (run_ids[representatives] == run_ids[0]) | (
            run_ids[representatives] == run_ids[-1]
        )
        statuses["open"][representatives[at_edge]] |= np.uint64(1 << lookback)
    return statuses


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the length of each row's longest common prefix (LCP) with the previous row."""
    differs = rows[1:] != rows[:-1]
    return np.append(
        0, np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])
    )


def _find_leading_boundaries(
    shard: Shard, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of the leading phrase boundaries, their offsets and their lookback ranges.

    A boundary is leading if it is the first in some window of a passage. A window's lookback is the
    distance from its start to that boundary. Each range is half-open: ``[start, stop)``.
    """
    boundaries = _read_int32_array(shard, "cuts")[:-1]
    passage_bounds = np.append(0, _read_int32_array(shard, "ends"))
    end_indices = passage_bounds.searchsorted(boundaries, "right")
    lookback_start = np.maximum(boundaries + window - passage_bounds[end_indices], 0)
    lookback_stop = np.minimum(
        np.diff(boundaries, prepend=-1),
        boundaries - passage_bounds[end_indices - 1] + 1,
    )
    is_leading = lookback_start < lookback_stop
    return (
        is_leading,
        boundaries[is_leading],
        np.column_stack([lookback_start, lookback_stop])[is_leading],
    )


def _get_flagged_offsets(shard: Shard, window: int, flag: str) -> np.ndarray:
    _, boundaries, _ = _find_leading_boundaries(shard, window)
    masks = np.frombuffer(shard["answers"], _MATCH_STATUS_DTYPE)[flag]
    boundaries = boundaries[masks > 0]
    masks = masks[masks > 0].astype("<u8")
    bits = np.unpackbits(masks.view(np.uint8), bitorder="little")
    boundary_indices, lookbacks = divmod(np.flatnonzero(bits), 64)
    return (boundaries[boundary_indices] - lookbacks).astype(np.int32)


def _extract_unresolved_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for shard in iter_shards(batches):
        offsets = _get_flagged_offsets(shard, window, "open")
        windows = pa.array(
            [shard["text"][offset : offset + window] for offset in offsets], pa.binary()
        )
        shard_ids = np.full(len(offsets), shard["shard"])
        yield pa.record_batch({"bytes": windows, "shard": shard_ids, "place": offsets})


def _extract_repeated_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shards = iter_shards([batch.drop_columns("owners")])
        for shard, owners in zip(shards, batch["owners"], strict=True):
            passage_bounds = np.append(0, _read_int32_array(shard, "ends"))
            is_repeated = np.zeros(passage_bounds[-1], bool)
            is_repeated[_get_flagged_offsets(shard, window, "repeated")] = True
            is_repeated[shard["confirmed"] or []] = True
            run_starts, run_stops = (
                np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
            )
            passage_indices = passage_bounds.searchsorted(run_starts, "right") - 1
            shifts = (
                _read_int32_array(shard, "starts")[passage_indices]
                - passage_bounds[passage_indices]
            )
            yield pa.record_batch(
                {
                    "owner": owners.values.take(passage_indices),
                    "start": (run_starts + shifts).astype(np.int32),
                    "end": (run_stops - 1 + window + shifts).astype(np.int32),
                }
            )


def _read_int32_array(shard: Shard, column: str) -> np.ndarray:
    return np.frombuffer(shard[column], np.int32)

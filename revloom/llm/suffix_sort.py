"""Distributed suffix sorting with the difference cover algorithm (DC3).

Triples starting at positions 1 and 2 modulo 3 are sorted and given lexicographic names
(order-preserving integer IDs). The string of names, a third shorter than the input, is suffix-sorted
recursively to rank the sampled suffixes. Any two suffixes reach sampled positions within two steps,
so the remaining third can be merged in using constant-size keys (Kärkkäinen, Sanders and Burkhardt,
2006; Kulla and Sanders, 2007).

Each shard holds one string of positive 64-bit symbols, and suffixes are ranked globally across
shards. Names and ranks preserve order but are not consecutive: their high bits hold the bucket ID,
so no task depends on another task's count.
"""

import math
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from revloom.llm.shards import (
    RecordExtractor,
    Shard,
    map_in_buckets,
    choose_splitters,
    encode_sort_keys,
)
from revloom.sources.scratch import Snapshot

SYMBOL_DTYPE = np.dtype(np.int64)

# Recursion base case: prefixes up to this length are used directly as sort keys.
_DIRECT_SORT_DEPTH = 6
_BUCKET_SHIFT = 32

# A suffix record: its first two symbols and the ranks at the two sampled positions among its first three.
_SUFFIX_DTYPE = np.dtype(
    [
        ("residue", np.int8),
        ("first", SYMBOL_DTYPE),
        ("second", SYMBOL_DTYPE),
        ("near", SYMBOL_DTYPE),
        ("far", SYMBOL_DTYPE),
    ]
)


def rank_suffixes(
    strings: DataFrame, n_symbols: int, depth: int, bucket_size: int
) -> Snapshot:
    """Rank all suffixes of the (``shard``, ``symbols``) rows and return the ranks as ``answers``.

    Suffixes are ordered by at least their first ``depth`` symbols. End of string sorts before any
    symbol. ``n_symbols`` (the approximate total symbol count) and ``bucket_size`` only affect
    partitioning.
    """
    if depth <= _DIRECT_SORT_DEPTH:
        key_fn = partial(_build_prefix_keys, length=depth)
        return name_keys(strings, key_fn, f"S{8 * depth}", n_symbols, bucket_size)

    n_sampled = math.ceil(2 * n_symbols / 3)
    triple_ids = name_keys(strings, _sample_triples, "S24", n_sampled, bucket_size)
    reduced = triple_ids.rows.withColumnRenamed("answers", "symbols")
    sample_ranks = rank_suffixes(reduced, n_sampled, math.ceil(depth / 3), bucket_size)
    triple_ids.discard()
    ranks = _merge_suffix_ranks(
        strings.join(sample_ranks.rows.hint("merge"), "shard"), n_symbols, bucket_size
    )
    sample_ranks.discard()
    return ranks


def name_keys(
    shards: DataFrame,
    key_fn: RecordExtractor,
    key_dtype: str,
    n_keys: int,
    bucket_size: int,
) -> Snapshot:
    """Map keys to positive integer IDs that preserve equality and order, returned as ``answers``.

    A hot key that would skew a bucket becomes a splitter. Its ID is derived from its position among
    the splitters, so its occurrences stay partitioned by shard and never land in a single bucket.
    """
    splitters = choose_splitters(shards, key_fn, key_dtype, n_keys, bucket_size)

    def find_ranges(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left, right = (
            splitters.value.searchsorted(keys, side) for side in ("left", "right")
        )
        return left + right, left < right

    def assign_buckets(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        keys = key_fn(shard)
        range_ids, is_splitter = find_ranges(keys)
        return keys, np.where(is_splitter, ~shard["shard"], range_ids)

    def assign_ids(bucket: int, keys: np.ndarray) -> np.ndarray:
        distinct_keys, inverse = np.unique(keys, return_inverse=True)
        range_ids, is_splitter = find_ranges(distinct_keys)
        local_ranks = np.where(is_splitter, 0, np.arange(len(distinct_keys)))
        return ((range_ids << _BUCKET_SHIFT) + local_ranks + 1)[inverse]

    return map_in_buckets(
        shards, assign_buckets, assign_ids, np.dtype(key_dtype), SYMBOL_DTYPE
    )


def _build_prefix_keys(shard: Shard, length: int) -> np.ndarray:
    padded = np.append(
        np.frombuffer(shard["symbols"], SYMBOL_DTYPE),
        np.zeros(length - 1, SYMBOL_DTYPE),
    )
    return encode_sort_keys(sliding_window_view(padded, length))


def _sample_triples(shard: Shard) -> np.ndarray:
    """Return the triples at positions 1 mod 3, a zero sentinel, then the triples at 2 mod 3."""
    triples = _build_prefix_keys(shard, 3)
    return np.concat([triples[1::3], np.zeros(1, triples.dtype), triples[2::3]])


def _build_suffix_records(shard: Shard) -> np.ndarray:
    symbols, sample_ranks = (
        np.frombuffer(shard[column], SYMBOL_DTYPE) for column in ("symbols", "answers")
    )
    n, n_mod1 = len(symbols), len(symbols[1::3])
    ranks = np.zeros(n + 2, SYMBOL_DTYPE)
    ranks[1:n:3], ranks[2:n:3] = sample_ranks[:n_mod1], sample_ranks[n_mod1 + 1 :]
    positions = np.arange(n)
    residues = positions % 3
    suffixes = np.empty(n, _SUFFIX_DTYPE)
    suffixes["residue"], suffixes["first"] = residues, symbols
    suffixes["second"] = np.where(residues == 1, 0, np.append(symbols[1:], 0))
    suffixes["near"] = ranks[positions + (residues == 0)]
    suffixes["far"] = ranks[positions + 2 - (residues == 1)]
    return suffixes


def _build_merge_key(
    residue: int, suffixes: np.ndarray, *tie_breakers: np.ndarray
) -> np.ndarray:
    """Build sort keys for comparing residue-0 suffixes with those of ``residue`` (1 or 2)."""
    if residue == 1:
        next_rank = np.where(
            suffixes["residue"] == 0, suffixes["near"], suffixes["far"]
        )
        return encode_sort_keys(suffixes["first"], next_rank, *tie_breakers)
    return encode_sort_keys(
        suffixes["first"], suffixes["second"], suffixes["far"], *tie_breakers
    )


def _merge_suffix_ranks(
    strings: DataFrame, n_symbols: int, bucket_size: int
) -> Snapshot:
    """Rank all suffixes, given the ranks of the sampled suffixes in ``answers``.

    Splitters are drawn from residue-0 suffixes because they can be compared with any other suffix.
    """
    key_pair_dtype = np.dtype([("1", "S24"), ("2", "S32")])

    def build_keyed_suffixes(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        suffixes = _build_suffix_records(shard)
        # Suffixes that match to the full depth may sort in any order, so salt the keys to avoid skew.
        salts = np.random.default_rng([shard["shard"], 1]).integers(
            1 << 62, size=len(suffixes)
        )
        keys = np.empty(len(suffixes), key_pair_dtype)
        keys["1"], keys["2"] = (
            _build_merge_key(residue, suffixes, salts) for residue in (1, 2)
        )
        return suffixes, keys

    def build_mod0_keys(shard: Shard) -> np.ndarray:
        return build_keyed_suffixes(shard)[1].view("S56")[::3]

    mod0_bucket_size = math.ceil(bucket_size / 3)
    splitters = choose_splitters(
        strings, build_mod0_keys, "S56", math.ceil(n_symbols / 3), mod0_bucket_size
    )

    def assign_buckets(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        (suffixes, keys), bounds = build_keyed_suffixes(shard), splitters.value.view(
            key_pair_dtype
        )
        mod1_buckets, mod2_buckets = (
            np.sort(bounds[field], kind="stable").searchsorted(keys[field])
            for field in "12"
        )
        return suffixes, np.where(suffixes["residue"] == 2, mod2_buckets, mod1_buckets)

    return map_in_buckets(
        strings, assign_buckets, _merge_bucket, _SUFFIX_DTYPE, SYMBOL_DTYPE
    )


def _merge_bucket(bucket: int, suffixes: np.ndarray) -> np.ndarray:
    """Rank a bucket's suffixes by sorting each pair of residues and counting each suffix's predecessors."""
    residues = suffixes["residue"]
    ranks = np.full(len(suffixes), (bucket << _BUCKET_SHIFT) + 1)
    for residue_a, residue_b in ((0, 1), (1, 2), (2, 0)):
        indices = np.flatnonzero((residues == residue_a) | (residues == residue_b))
        subset = suffixes[indices]
        keys = (
            subset["near"]
            if residue_a == 1
            else _build_merge_key(residue_a + residue_b, subset)
        )
        sorted_indices = indices[np.argsort(keys, kind="stable")]
        is_residue_a = residues[sorted_indices] == residue_a
        ranks[sorted_indices] += np.where(
            is_residue_a, np.arange(len(sorted_indices)), is_residue_a.cumsum()
        )
    return ranks

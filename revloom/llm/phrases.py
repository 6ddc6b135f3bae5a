"""Content-defined chunking and fingerprinting, so identical passages get the same boundaries."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# An odd constant with well mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NGRAM_BYTES = 4
_MAX_PHRASE_BYTES = 62


def hash_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of every n-gram of ``length`` bytes using prefix doubling."""
    hashes, covered = data.astype(np.uint64), 1
    while covered < length:
        step = min(covered, length - covered)
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        mixed *= _HASH_MULTIPLIER
        hashes, covered = mixed, covered + step
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def winnow(data: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Return the start, end, fingerprint and repeat flag of each run of same-fingerprint windows.

    A window's fingerprint is the minimum hash of its half-window n-grams (Schleimer, Wilkerson and
    Aiken, 2003). Identical windows always share a fingerprint, and adjacent windows usually do. Two
    windows in the same run can only be identical if the fingerprinted n-gram repeats in that run.
    """
    ngram_size = window // 2
    hashes = hash_ngrams(data, ngram_size)
    n_grams = window - ngram_size + 1
    min_hashes = sliding_minimum(hashes, n_grams)
    bounds = np.flatnonzero(
        np.concat([[True], min_hashes[1:] != min_hashes[:-1], [True]])
    ).astype(np.int32)
    starts = bounds[:-1]
    fingerprints = min_hashes[bounds[:-1]]
    # The run's first window contains one occurrence; the next, if any, is within one window of it.
    nearby_hashes = hashes.take(starts[:, None] + np.arange(2 * n_grams), mode="clip")
    in_run = np.arange(2 * n_grams) < (np.diff(bounds) + n_grams - 1)[:, None]
    has_repeats = ((nearby_hashes == fingerprints[:, None]) & in_run).sum(axis=1) > 1
    return starts, bounds[1:] + (window - 1), fingerprints.view(np.int64), has_repeats


@dataclass(frozen=True)
class PhraseSplitter:
    """Splits text into phrases of at most ``longest`` bytes using a string synchronising set.

    Whether an offset is a cut point depends only on the ``context`` bytes starting there (Kempa and
    Kociumaka, 2019), so identical windows have their first cut point at the same offset. A phrase's
    key extends through the context of the next cut point. This makes the keys prefix-free, so key
    sequences sort in the same order as the underlying bytes.
    """

    window: int

    @property
    def longest(self) -> int:
        """The maximum distance in bytes between consecutive cut points."""
        return min(self.window // 4, _MAX_PHRASE_BYTES)

    @property
    def context(self) -> int:
        """The number of lookahead bytes that determine a cut point."""
        return self.longest + _NGRAM_BYTES

    @property
    def key_type(self) -> str:
        """The NumPy dtype of a phrase key."""
        return f"S{self.longest + self.context}"

    def cuts(self, text: bytes) -> np.ndarray:
        """Return the cut points in ``text``, plus the first one at or past its end."""
        hashes = hash_ngrams(
            np.frombuffer(text + bytes(2 * self.context), np.uint8), _NGRAM_BYTES
        )
        first = hashes[: -self.longest]
        last = hashes[self.longest :]
        min_hashes = sliding_minimum(hashes[:-1], self.longest)
        offsets = np.flatnonzero((first == min_hashes) | (last < min_hashes))
        return offsets[: offsets.searchsorted(len(text)) + 1].astype(np.int32)

    def keys(self, text: bytes, cuts: np.ndarray) -> np.ndarray:
        """Return the zero-padded sort key of each phrase."""
        width = self.longest + self.context
        key_bytes = sliding_window_view(
            np.frombuffer(text + bytes(width), np.uint8), width
        )[cuts[:-1]]
        key_bytes *= np.arange(width) < (np.diff(cuts) + self.context)[:, None]
        return key_bytes.view(self.key_type).ravel()

    def depth(self, cuts: np.ndarray) -> int:
        """Return the maximum number of consecutive keys needed to cover a window."""
        end_indices = cuts[:-1].searchsorted(cuts[:-1] + self.window - self.context)
        return int((end_indices - np.arange(len(end_indices))).max())

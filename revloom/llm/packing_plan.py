"""Build a sequence packing plan from a histogram of chunk lengths.

Patterns of up to three lengths that fill a sequence are enumerated, and their repeat counts are
fitted to the histogram with non-negative least squares (Krell et al., 2021). The counts are
rounded, and the remaining chunks are packed with best-fit decreasing. The cost depends on the
capacity, not on the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# For the least squares fit, lengths are rounded up into at most this many bins.
_MAX_BINS = 256


class PackingPattern(NamedTuple):
    """An ordered layout of chunk ``lengths`` shared by ``repeats`` sequences."""

    lengths: tuple[int, ...]
    repeats: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns with exactly one slot for every chunk in the length ``histogram``."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must be from 1 to {capacity} tokens long")
    remaining = +Counter(histogram)
    bin_width = -(-capacity // _MAX_BINS)
    n_bins = capacity // bin_width
    bin_counts = np.zeros(n_bins + 1)
    for length, n_chunks in remaining.items():
        # Skip the last bin: its chunks leave almost no free space and would dominate the fit.
        if length <= (n_bins - 1) * bin_width:
            bin_counts[-(-length // bin_width)] += n_chunks

    candidates = enumerate_patterns(n_bins)
    repeats = np.rint(fit_repeats(candidates, bin_counts)).astype(np.int64)
    fitted_patterns = []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        bins = [
            range(b * bin_width, (b - 1) * bin_width, -1)
            for b in candidates[index].tolist()
            if b
        ]
        fitted_patterns += _fill_sequences(
            bins, int(repeats[index]), remaining, capacity
        )
    return _pack_best_fit(fitted_patterns, remaining, capacity)


def enumerate_patterns(total: int) -> np.ndarray:
    """List all partitions of ``total`` into at most three parts, as zero-padded descending rows."""
    middle, smallest = np.meshgrid(np.arange(total // 2 + 1), np.arange(total // 3 + 1))
    patterns = np.column_stack(
        [(total - middle - smallest).ravel(), middle.ravel(), smallest.ravel()]
    )
    return patterns[(np.diff(patterns) <= 0).all(axis=1)]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit repeat counts for ``patterns`` to ``histogram`` with non-negative least squares.

    Uses the active set method of Lawson and Hanson (1974). It selects no more patterns than there
    are bins, which keeps rounding error small. Bin 0 represents an empty slot and is not fitted.
    """

    def build_design_matrix(indices: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(histogram), len(indices)))
        np.add.at(matrix, (patterns[indices], np.arange(len(indices))[:, None]), 1)
        return matrix[1:]

    target = histogram[1:]
    slot_bins = patterns.T.copy()
    tolerance = 1e-7 * max(target.max(), 1)
    active = np.empty(0, int)
    values = np.empty(0)
    residual = target
    while True:
        gains = np.append(0, residual)[slot_bins].sum(axis=0)
        if gains.max() <= tolerance:
            break
        active = np.append(active, gains.argmax())
        values = np.append(values, 0)
        while True:
            matrix = build_design_matrix(active)
            unconstrained = np.linalg.solve(matrix.T @ matrix, matrix.T @ target)
            if (unconstrained >= 0).all():
                break
            # Step towards the unconstrained solution until a count hits zero; drop that pattern.
            negative = np.flatnonzero(unconstrained < 0)
            steps = values[negative] / (values[negative] - unconstrained[negative])
            values = np.delete(
                values + steps.min() * (unconstrained - values),
                negative[steps.argmin()],
            )
            active = np.delete(active, negative[steps.argmin()])
        values = unconstrained
        prev_residual = residual
        residual = target - matrix @ unconstrained
        if residual @ residual >= prev_residual @ prev_residual:
            break
    repeats = np.zeros(len(patterns))
    repeats[active] = values
    return repeats


def _fill_sequences(
    bins: list[range], n_sequences: int, remaining: Counter, capacity: int
) -> Iterator[PackingPattern]:
    """Fill up to ``n_sequences`` sequences with one chunk per bin, consuming ``remaining``.

    Stops early if chunks run out. The last chunk may exceed its bin by the space that the other
    chunks leave unused.
    """
    while n_sequences:
        selected = Counter()
        for lengths in bins:
            if selected.total() == len(bins) - 1:
                lengths = range(capacity - sum(selected.elements()), lengths.stop, -1)
            length = next(
                (length for length in lengths if remaining[length] > selected[length]),
                0,
            )
            if not length:
                return
            selected[length] += 1
        repeats = min(
            n_sequences,
            *(remaining[length] // count for length, count in selected.items()),
        )
        remaining.subtract(
            {length: count * repeats for length, count in selected.items()}
        )
        n_sequences -= repeats
        yield PackingPattern(tuple(selected.elements()), repeats)


def _pack_best_fit(
    patterns: list[PackingPattern], remaining: Counter, capacity: int
) -> list[PackingPattern]:
    """Pack the remaining chunks using best-fit decreasing."""
    by_free_space: dict[int, list[PackingPattern]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_pattern(lengths: tuple[int, ...], repeats: int) -> None:
        if repeats:
            by_free_space[capacity - sum(lengths)].append(
                PackingPattern(lengths, repeats)
            )
            insort(free_spaces, capacity - sum(lengths))

    for pattern in [*patterns, PackingPattern((), remaining.total())]:
        add_pattern(*pattern)
    for length, n_chunks in sorted(remaining.items(), reverse=True):
        while n_chunks:
            free_space = free_spaces.pop(bisect_left(free_spaces, length))
            lengths, repeats = by_free_space[free_space].pop()
            chunks_per_sequence = min(free_space // length, n_chunks)
            n_sequences = min(repeats, n_chunks // chunks_per_sequence)
            add_pattern(lengths + (length,) * chunks_per_sequence, n_sequences)
            add_pattern(lengths, repeats - n_sequences)
            n_chunks -= n_sequences * chunks_per_sequence
    return sorted(
        pattern
        for group in by_free_space.values()
        for pattern in group
        if pattern.lengths
    )

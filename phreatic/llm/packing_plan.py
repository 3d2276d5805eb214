"""Plan which piece lengths to pack into the same sequence, given a length histogram.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). A pattern is up to three
lengths that fill a sequence exactly. Non-negative least squares finds the count of each pattern that best
reproduces the histogram. The counts are rounded and capped by the available pieces, and the residual pieces are
packed best-fit decreasing. The cost depends on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

N_STRATA = 16

_PRICING_ROUNDS = 24
_STEPS_PER_PRICING = 40


class SequenceBatch(NamedTuple):
    """A group of sequences with the same layout. ``runs`` holds (piece length, pieces per sequence) pairs."""

    runs: tuple[tuple[int, int], ...]
    n_sequences: int


def plan_packing(histogram: np.ndarray) -> list[SequenceBatch]:
    """Plan sequences holding exactly ``histogram[n]`` pieces of each length ``n`` >= 1. The last index is the capacity."""
    full_batches, residual = round_pattern_counts(
        *fit_pattern_counts(histogram), histogram
    )
    return full_batches + pack_best_fit_decreasing(residual)


def fit_pattern_counts(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and their non-negative counts that minimize the weighted squared error against the histogram.

    A pattern is three lengths in descending order, padded with 0. Long pieces have higher weights, since short ones
    are easy to place afterwards. Rounding needs a sparse solution, and the number of triples is quadratic in the
    capacity, so only a working set is fitted (column generation). Each pricing round adds the steepest-descent
    triples of one stratum; cycling through the strata keeps them from all competing for the same length.
    """
    capacity = len(histogram) - 1
    weights = np.arange(len(histogram)) / len(histogram)
    lengths = np.flatnonzero(histogram)
    long_lengths = lengths[
        (2 * lengths >= capacity)
        & ((lengths == capacity) | (histogram[capacity - lengths] > 0))
    ]
    new_patterns = np.column_stack(
        [long_lengths, capacity - long_lengths, np.zeros_like(long_lengths)]
    )
    patterns, counts = new_patterns[:0], np.empty(0)
    for pricing_round in range(_PRICING_ROUNDS):
        patterns, first_indices = np.unique(
            np.concatenate([patterns, new_patterns]), axis=0, return_index=True
        )
        counts = _run_projected_gradient(
            patterns,
            np.append(counts, np.zeros(len(new_patterns)))[first_indices],
            histogram,
            weights,
        )
        patterns = patterns[counts > 0]
        counts = counts[counts > 0]
        new_patterns = find_best_triples(
            histogram,
            weights
            * (histogram - _count_used_pieces(patterns, counts, len(histogram))),
            pricing_round,
        )
    return patterns, counts


def find_best_triples(
    histogram: np.ndarray, gains: np.ndarray, stratum: int
) -> np.ndarray:
    """For each longest length, return the triple in ``stratum`` with the highest total gain, if that is positive.

    Only triples that fill a sequence exactly and whose lengths occur in the histogram are considered. Any
    ``N_STRATA`` consecutive strata cover every triple.
    """
    capacity, triples = len(histogram) - 1, []
    gains = np.where(histogram > 0, gains, -np.inf)
    phases = (
        np.random.default_rng(0).integers(N_STRATA, size=len(histogram)) + stratum
    ) % N_STRATA
    for longest in np.flatnonzero(histogram[capacity // 3 :]) + capacity // 3:
        remaining = capacity - longest
        shortest = np.arange(
            max(1, remaining - longest) + phases[longest], remaining // 2 + 1, N_STRATA
        )
        if (
            len(shortest)
            and gains[longest]
            + (pair_gains := gains[shortest] + gains[remaining - shortest]).max()
            > 0
        ):
            triples.append(
                (longest, remaining - (best := shortest[pair_gains.argmax()]), best)
            )
    return np.array(triples, np.int64).reshape(-1, 3)


def _count_used_pieces(
    patterns: np.ndarray, counts: np.ndarray, n_bins: int
) -> np.ndarray:
    return np.bincount(patterns.ravel(), np.repeat(counts, patterns.shape[1]), n_bins)


def _run_projected_gradient(
    patterns: np.ndarray, counts: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent, scaling each pattern's step by a bound on its curvature."""
    curvature = (
        weights * _count_used_pieces(patterns, np.ones(len(patterns)), len(histogram))
    )[patterns.T].sum(axis=0)
    lookahead = counts
    for step in range(_STEPS_PER_PRICING):
        weighted_residual = weights * (
            histogram - _count_used_pieces(patterns, lookahead, len(histogram))
        )
        previous = counts
        counts = np.maximum(
            lookahead + weighted_residual[patterns.T].sum(axis=0) / curvature, 0
        )
        lookahead = counts + step / (step + 3) * (counts - previous)
    return counts


def round_pattern_counts(
    patterns: np.ndarray, counts: np.ndarray, histogram: np.ndarray
) -> tuple[list[SequenceBatch], np.ndarray]:
    """Round the counts, capped by the available pieces, and return the full sequences and the residual histogram."""
    residual, batches = histogram.copy(), []
    for index in sorted(np.flatnonzero(counts > 0.5), key=lambda index: -counts[index]):
        runs = tuple(
            Counter(int(length) for length in patterns[index] if length).items()
        )
        if n_sequences := min(
            round(counts[index]),
            *(int(residual[length]) // per_sequence for length, per_sequence in runs),
        ):
            batches.append(SequenceBatch(runs, n_sequences))
            for length, per_sequence in runs:
                residual[length] -= per_sequence * n_sequences
    return batches, residual


def pack_best_fit_decreasing(histogram: np.ndarray) -> list[SequenceBatch]:
    """Pack pieces longest first into the fullest sequence that fits them, processing a whole batch at a time."""
    capacity = len(histogram) - 1
    by_free_space: list[tuple[int, SequenceBatch]] = []
    for length in map(int, np.flatnonzero(histogram)[::-1]):
        n_remaining = int(histogram[length])
        while n_remaining:
            best_fit = bisect_left(by_free_space, (length,))
            free_space, batch = (
                by_free_space.pop(best_fit)
                if best_fit < len(by_free_space)
                else (capacity, SequenceBatch((), n_remaining))
            )
            per_sequence = min(free_space // length, n_remaining)
            n_filled = min(batch.n_sequences, n_remaining // per_sequence)
            insort(
                by_free_space,
                (
                    free_space - per_sequence * length,
                    SequenceBatch((*batch.runs, (length, per_sequence)), n_filled),
                ),
            )
            if batch.runs and n_filled < batch.n_sequences:
                insort(
                    by_free_space,
                    (
                        free_space,
                        SequenceBatch(batch.runs, batch.n_sequences - n_filled),
                    ),
                )
            n_remaining -= per_sequence * n_filled
    return [batch for _, batch in by_free_space]

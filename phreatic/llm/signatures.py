"""MinHash signatures of word shingles, and an inverted index over one block of signatures."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
from xxhash import xxh3_64_intdigest

from phreatic.llm.words import find_run_starts

# Arbitrary odd base for the polynomial hash that combines a shingle's word hashes.
_SHINGLE_HASH_BASE = np.uint64(0xA0761D6478BD642F)
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHashScheme:
    """Similarity threshold and MinHash parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        similarity: Minimum Jaccard similarity for two shingle sets to be near-duplicates.
        n_coordinates: Signature length.
        miss_chance: Upper bound on the false-negative probability, i.e. that two sets exactly at the similarity
            threshold have too few collisions to be compared. The probability is far lower for more similar sets.
    """

    shingle_words: int = 5
    similarity: Fraction = Fraction(4, 5)
    n_coordinates: int = 128
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.similarity <= 1
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(
                "shingle_words must be positive, and similarity and miss_chance between 0 and 1"
            )
        if self.least_collisions < 1:
            raise ValueError("so low a similarity needs more coordinates")

    @cached_property
    def least_collisions(self) -> int:
        """Minimum collisions for a candidate pair. Each coordinate collides with probability equal to the similarity."""
        n = self.n_coordinates
        p = Fraction(self.similarity)
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k
            for k, probability in enumerate(binomial_cdf)
            if probability > self.miss_chance
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return np.array(
            [xxh3_64_intdigest(b"", seed) | 1 for seed in range(self.n_coordinates)],
            np.uint64,
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes. A text shorter than a shingle gives one, or none if it has no words."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1].copy()
        for offset in range(1, width):
            hashes *= _SHINGLE_HASH_BASE
            hashes += word_hashes[offset : offset + len(hashes)]
        hashes.sort()
        return hashes[find_run_starts(hashes)]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum permuted shingle hash per coordinate, with the coordinate index in its low bits."""
        min_hashes = np.full(self.n_coordinates, 2**64 - 1, np.uint64)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = np.multiply.outer(
                shingles[start : start + _SHINGLE_BATCH_SIZE], self._multipliers
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        n_bits = (self.n_coordinates - 1).bit_length()
        return (min_hashes >> n_bits << n_bits).view(np.int64) | np.arange(
            self.n_coordinates
        )

    def are_similar(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair meets the Jaccard similarity threshold, using exact integer arithmetic."""
        threshold = Fraction(self.similarity).limit_denominator(10**6)
        return (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )


class SignatureIndex:
    """Inverted index from each signature coordinate-value pair to the members of one block that have it.

    Collisions are counted as in Sarawagi and Kirpal, "Efficient Set Joins on Similarity Predicates" (2004). A member
    that meets the threshold cannot appear only in the longest posting lists. Therefore only the prefix of short lists
    is merged, and the long lists are probed only for the candidates found in that prefix.
    """

    def __init__(self, signatures: np.ndarray) -> None:
        order = np.argsort(signatures, axis=None)
        self._by_coordinate = np.ascontiguousarray(signatures.T)
        self._pairs = signatures.ravel()[order]
        self._holders = order // signatures.shape[1]

    def matches(
        self, signature: np.ndarray, min_collisions: int, is_eligible: np.ndarray
    ) -> np.ndarray:
        """Return the eligible members with at least ``min_collisions`` collisions with ``signature``, highest first."""
        starts, ends = (
            np.searchsorted(self._pairs, signature, side) for side in ("left", "right")
        )
        prefix, suffix = np.split(
            np.argsort(ends - starts), [len(signature) - min_collisions + 1]
        )
        posting_lists = [
            self._holders[start:end]
            for start, end in zip(starts[prefix].tolist(), ends[prefix].tolist())
        ]
        prefix_counts = np.bincount(
            np.concatenate(posting_lists), minlength=len(is_eligible)
        )
        candidates = np.flatnonzero((prefix_counts > 0) & is_eligible)
        suffix_matches = (
            self._by_coordinate[suffix].take(candidates, axis=1)
            == signature[suffix, None]
        )
        collisions = prefix_counts[candidates] + suffix_matches.sum(axis=0)
        return candidates[
            np.argsort(-collisions)[: np.count_nonzero(collisions >= min_collisions)]
        ]


class ShingleSets:
    """The full shingle sets of one block's members, used to verify candidate pairs."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.fromiter(map(len, sets), np.int64)
        all_shingles = np.concatenate(sets)
        self._shingles, codes, self._n_holders = np.unique(
            all_shingles, return_inverse=True, return_counts=True
        )
        self._codes = np.split(codes, np.cumsum(self.sizes[:-1]))

    def common(self, shingles: np.ndarray, is_member: bool) -> np.ndarray:
        """Return the dictionary codes of the ``shingles`` that occur in some member other than the query set itself."""
        positions = np.searchsorted(self._shingles, shingles)
        codes = positions[self._shingles.take(positions, mode="clip") == shingles]
        return codes[self._n_holders[codes] > is_member]

    def n_shared(self, codes: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Count how many of the shingle ``codes`` each of ``members`` contains."""
        in_query = np.zeros(len(self._shingles), bool)
        in_query[codes] = True
        hits = in_query[
            np.concatenate([self._codes[member] for member in members.tolist()])
        ]
        sizes = self.sizes[members]
        return np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=np.int64)

"""Array helpers for the work that one task does on one batch of texts."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_NORMALIZATION_TABLE = bytes(
    byte if byte in _ALPHANUMERIC or byte >= 0x80 else ord(" ") for byte in range(256)
).lower()


def normalize_text(text: bytes) -> bytes:
    """``text`` with A-Z in lower case, and a space for each ASCII character that is no letter or digit."""
    return text.translate(_NORMALIZATION_TABLE)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """:func:`fold` for an array of texts."""
    return pa.array(
        [normalize_text(text) for text in texts.cast(pa.binary()).to_pylist()],
        pa.binary(),
    ).view(pa.string())


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts, in order.

    Attributes:
        terms: The distinct words.
        codes: For each word, its index in ``terms``.
        rows: For each word, the index of its text.
        n_texts: The number of texts, those without words included.
    """

    terms: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts at ASCII white space."""
        parts = pc.ascii_split_whitespace(texts)
        flat = parts.flatten()
        is_word = pc.not_equal(flat, "")
        encoded = flat.filter(is_word).dictionary_encode()
        rows = pc.list_parent_indices(parts).filter(is_word)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), rows.to_numpy(), len(texts)
        )

    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.bincount(self.rows, minlength=self.n_texts)

    def total(self, per_term: np.ndarray) -> np.ndarray:
        """For each text, the sum over its words of a whole number given per term."""
        return np.bincount(self.rows, per_term[self.codes], self.n_texts).astype(
            np.int64
        )

    def only(self, is_kept: np.ndarray) -> TokenizedTexts:
        """The same texts with some of their words."""
        return TokenizedTexts(
            self.terms, self.codes[is_kept], self.rows[is_kept], self.n_texts
        )

    def distinct(self) -> TokenizedTexts:
        """The same texts with each of their terms once."""
        pairs = np.sort(self.rows << 32 | self.codes)
        pairs = pairs[find_run_starts(pairs)]
        return TokenizedTexts(self.terms, pairs & 0xFFFFFFFF, pairs >> 32, self.n_texts)


@dataclass(frozen=True)
class WordNgrams:
    """Every run of ``width`` consecutive words of some texts, which are split at ASCII white space.

    Attributes:
        word_hashes: A hash of each word of all texts.
        starts: For each window, the index of its first word in ``word_hashes``.
        rows: For each window, the index of its text.
    """

    width: int
    word_hashes: np.ndarray
    starts: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], width: int) -> WordNgrams:
        """The windows of ``texts``. A text of fewer than ``width`` words has none."""
        hashes = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in texts
        ]
        rows = np.repeat(
            np.arange(len(texts), dtype=np.int32),
            np.fromiter(map(len, hashes), np.int64),
        )
        last_rows = rows[width - 1 :]
        starts = np.flatnonzero(rows[: len(last_rows)] == last_rows)
        return cls(
            width,
            np.concatenate([np.empty(0, np.uint64), *hashes]),
            starts,
            rows[starts],
        )

    def rolling_hashes(self, base: int) -> np.ndarray:
        """Each window's Rabin-Karp hash: its words as the digits of a number in an odd ``base``, modulo 2**64.

        The hash is rolled by differences of prefix sums, so a window costs the same whatever its width.
        """
        n_words = len(self.word_hashes)
        prefixes = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            self.word_hashes * _powers(pow(base, -1, 2**64), n_words), out=prefixes[1:]
        )
        sums = prefixes[self.width :] - prefixes[: -self.width]
        return (sums * _powers(base, n_words)[self.width - 1 :])[self.starts]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """The indexes at which a run of equal values starts in any of some arrays of one length."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The maximal intervals that half-open intervals, given in order of their starts, cover."""
    if not len(starts):
        return starts, ends
    reach = np.maximum.accumulate(ends)
    after_gap = starts[1:] > reach[:-1]
    return starts[np.append(True, after_gap)], reach[np.append(after_gap, True)]


def to_list_array(values: np.ndarray | pa.Array, starts: np.ndarray) -> pa.ListArray:
    """``values`` cut into one list from each of ``starts`` to the next."""
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )

"""MinHash signatures of paragraphs and sliding windows, computed per batch of texts."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd base for the rolling hash: 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class LshBanding:
    """LSH scheme of ``bands`` bands of ``rows`` MinHashes. Sets collide if a whole band matches."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, most_hashes: int) -> LshBanding:
        """Choose the longest bands that still reach ``recall``, to minimise false positives."""
        for rows in range(most_hashes, 0, -1):
            for bands in range(1, most_hashes // rows + 1):
                if cls(bands, rows).collision_chance(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{most_hashes} hashes cannot reach a recall of {recall} at {similarity}"
        )

    def collision_chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a bucket key per set and band. ``offsets`` delimits the sets in ``shingles``."""
        hashes32 = (shingles >> 32).astype(np.uint32)
        odd_multipliers = (
            np.random.default_rng(0).integers(2**32, size=(self.bands, self.rows)) | 1
        )
        keys = np.tile(
            np.arange(1, self.bands + 1, dtype=np.uint64)[:, None], len(offsets) - 1
        )
        for band_keys, multipliers in zip(keys, odd_multipliers.astype(np.uint32)):
            for multiplier in multipliers:
                band_keys *= np.uint64(_HASH_BASE)
                band_keys += np.minimum.reduceat(hashes32 * multiplier, offsets[:-1])
        return keys.T


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


def _concat_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ranges ``[start, start + count)`` and their offsets in the result."""
    offsets = np.concatenate([[0], counts.cumsum()])
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts), offsets


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    for level in range(math.ceil(math.log2(width))):
        shift = min(2**level, width - 2**level)
        values = np.minimum(values[:-shift], values[shift:])
    return values


class HashedWords:
    """A rolling hash over the concatenated words of a batch of texts, with O(1) range hashing.

    ``text_bounds`` and ``line_bounds`` hold the index of the first word of each text and line,
    followed by the total word count.
    """

    def __init__(self, texts: Sequence[bytes]):
        lines = [line.split() for text in texts for line in text.split(b"\n")]
        hashes = np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(lines)), np.uint64
        )
        self.line_bounds = np.cumsum([0, *map(len, lines)])
        self.text_bounds = self.line_bounds[
            np.cumsum([0, *(t.count(b"\n") + 1 for t in texts)])
        ]
        self._sums = np.pad(
            (hashes * _compute_powers(_HASH_BASE, len(hashes))).cumsum(), (1, 0)
        )
        self._undo = _compute_powers(pow(_HASH_BASE, -1, 2**64), len(hashes))

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the words in each range, independent of the range's position."""
        raw_hashes = (self._sums[ends] - self._sums[starts]) * self._undo[starts]
        return (raw_hashes ^ (raw_hashes >> 32)) * np.uint64(_HASH_BASE)

    def shingles(
        self, starts: np.ndarray, ends: np.ndarray, widths: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``widths``-word shingles in each range, and per-range offsets."""
        counts = np.maximum(ends - starts - widths + 1, 0)
        positions, offsets = _concat_ranges(starts, counts)
        widths = np.repeat(np.broadcast_to(widths, counts.shape), counts)
        return self.digests(positions, positions + widths), offsets

    def paragraphs(self, min_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end word indices of lines with at least ``min_words`` words."""
        long_enough = np.diff(self.line_bounds) >= min_words
        return self.line_bounds[:-1][long_enough], self.line_bounds[1:][long_enough]

    def stretches(
        self, window_size: int, shingle_size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and MinHash of each run of sliding windows with the same MinHash.

        Identical windows always share a MinHash, and adjacent windows usually do, so a few spans
        can represent all windows of a text without missing a match (Schleimer, Wilkerson and
        Aiken, "Winnowing", 2003).
        """
        shingle_starts = np.arange(max(self.text_bounds[-1] - shingle_size + 1, 0))
        hashes = self.digests(shingle_starts, shingle_starts + shingle_size)
        counts = np.maximum(np.diff(self.text_bounds) - window_size + 1, 0)
        window_starts, offsets = _concat_ranges(self.text_bounds[:-1], counts)
        minhashes = _sliding_minimum(hashes, window_size - shingle_size + 1)[
            window_starts
        ]
        bounds = np.union1d(
            offsets, np.flatnonzero(minhashes[1:] != minhashes[:-1]) + 1
        )
        return (
            window_starts[bounds[:-1]],
            window_starts[bounds[1:] - 1] + window_size,
            minhashes[bounds[:-1]],
        )

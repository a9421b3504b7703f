"""Shingle sets and their MinHash signatures (Broder, 1997)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spanbook.llm.arrays import (
    RollingHash,
    Words,
    distinct,
    lengths_to_offsets,
    expand_ranges,
    splitmix64,
)

_SHINGLES_PER_CHUNK = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection and MinHash candidate selection.

    Each text is represented by its distinct shingles of ``shingle_words`` words, with ASCII letters
    lowercased. A shorter text forms a single shingle. Two sets are similar if their Jaccard
    similarity is at least ``percent`` percent. The false negative rate is below ``miss_rate`` for
    pairs exactly at that threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 96
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.coordinates) < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"not a usable similarity: {self}")
        if self.min_matches < 1:
            raise ValueError(
                f"{self.coordinates} coordinates are too few for this miss rate"
            )

    @property
    def min_matches(self) -> int:
        """The minimum number of matching signature coordinates for a candidate pair."""
        n = self.coordinates
        match_prob = self.percent / 100
        miss_prob = 0.0
        for matches in range(n):
            miss_prob += (
                math.comb(n, matches)
                * match_prob**matches
                * (1 - match_prob) ** (n - matches)
            )
            if miss_prob > self.miss_rate:
                return matches
        return n

    def holds(
        self, intersection_sizes: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair meets the Jaccard threshold, from set and intersection sizes."""
        return 100 * intersection_sizes >= self.percent * (
            size + other_sizes - intersection_sizes
        )

    def hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes that are stable across tasks."""
        words, starts, ends, offsets = self._shingles(texts)
        return _sets(RollingHash(words.hashes()).of(starts, ends), offsets)

    def exact_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as dense IDs that are collision-free within ``texts``."""
        words, starts, ends, offsets = self._shingles(texts)
        vocabulary, codes = words.encoded()
        shingle_ids = np.zeros(len(starts), np.int64)
        for i in range(self.shingle_words):
            word_ids = np.where(
                starts + i < ends, codes.take(starts + i, mode="clip") + 1, 0
            )
            prefix_keys = pa.array(shingle_ids * (len(vocabulary) + 1) + word_ids)
            shingle_ids = (
                prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        return list(_sets(shingle_ids, offsets))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature: the lowest-ranked shingle hash under each permutation."""
        if len(shingles) > _SHINGLES_PER_CHUNK:
            chunks = np.array_split(shingles, -(-len(shingles) // _SHINGLES_PER_CHUNK))
            shingles = distinct(
                np.concatenate([self.signature(chunk) for chunk in chunks])
            )
        multipliers = (
            splitmix64(np.arange(1, self.coordinates + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        ranks = np.multiply.outer(multipliers, shingles.astype(np.uint32) | 1)
        return shingles[ranks.argmin(axis=1)]

    def _shingles(
        self, texts: pa.Array
    ) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        words = Words(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = expand_ranges(words.offsets[:-1], counts)
        return (
            words,
            starts,
            starts + np.repeat(widths, counts),
            lengths_to_offsets(counts),
        )


def _sets(shingles: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    return (distinct(shingles[start:end]) for start, end in zip(offsets, offsets[1:]))

"""Arrow and numpy helpers for the work that corpus operators do inside their tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_POLYNOMIAL_BASE = 0x9E3779B97F4A7C15


def slice_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with about ``max_bytes`` in ``column``. No row is cut or left out."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        firsts = find_run_starts((np.cumsum(sizes) - sizes) // max_bytes)
        for first, end in zip(firsts, [*firsts[1:], len(batch)]):
            yield batch.slice(first, end - first)


def release_memory() -> None:
    """Workers are reused, and Arrow would keep for good what their earlier tasks have needed."""
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of the given lengths starts when they are laid end to end, and the total."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all ranges ``[start, start + length)``, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The first position of every run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, in order."""
    ordered = np.sort(values)
    return ordered[find_run_starts(ordered)]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit values (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Words:
    """The words of several texts, laid end to end and split at ASCII white space.

    Text ``i`` has the words ``offsets[i]`` up to ``offsets[i + 1]``; a null text has none.
    """

    def __init__(self, texts: pa.Array) -> None:
        pieces = pc.ascii_split_whitespace(texts.fill_null(""))
        is_word = pc.binary_length(pieces.values).to_numpy() > 0
        bounds = pieces.offsets.to_numpy().astype(np.int64)
        self.values = pieces.values.filter(is_word)
        self.offsets = bounds - np.searchsorted(np.flatnonzero(~is_word), bounds)
        self.counts = np.diff(self.offsets)

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """The different words, and for each word its place among them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word that is the same in every task."""
        vocabulary, codes = self.encoded()
        spellings = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashed = map(xxhash.xxh3_64_intdigest, spellings)
        return np.fromiter(hashed, np.uint64, len(spellings))[codes]


class RollingHash:
    """Hashes any stretch of a sequence of 64-bit values in constant time, by its content alone."""

    def __init__(self, values: np.ndarray) -> None:
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(values), base, np.uint64))

        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(_POLYNOMIAL_BASE), out=self._sums[1:])
        self._undo_shift = powers(pow(_POLYNOMIAL_BASE, -1, 1 << 64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hashes of the non-empty stretches ``[start, end)``."""
        return splitmix64(
            (self._sums[ends] - self._sums[starts]) * self._undo_shift[starts]
        )

"""Recompression (Jeż, JACM 2016) of word sequences, so identical windows share an anchor.

Two kinds of round shorten a sequence. Run compression merges each run of equal symbols. Pair
compression pseudorandomly labels symbols "left" or "right" and merges each left-right pair. A
symbol's name is a hash of the names it replaces and its label is one bit of that hash, so all tasks
produce the same names without sharing a dictionary.

Two copies of a passage can be parsed differently only at their boundaries. Each symbol therefore
tracks its context, the range of words it depends on. A symbol is interior to a window that contains
its context: every copy of that window has the same symbol at the same offset.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from spanbook.llm.arrays import find_run_starts, splitmix64

# Symbols of at least this many words rarely match by chance. Among them, the best anchor is the
# one that is interior to the most windows.
_MIN_ANCHOR_WORDS = 5
# Run compression widens every context, so it is followed by several rounds of pair compression.
_PAIR_ROUNDS_PER_RUN_ROUND = 4
_ROUNDS = 8


class Symbols(NamedTuple):
    """Symbols in text order: names (hashes), lengths in words and contexts ``[first, end)``."""

    names: np.ndarray
    lengths: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray

    def at(self, indices: np.ndarray) -> "Symbols":
        """Return the symbols at the given indices."""
        return Symbols(*(column[indices] for column in self))


def select_window_anchors(
    word_hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select an interior symbol as the anchor of the window starting at each word.

    Returns each window's anchor index and the array of symbol names it indexes into. The choice
    depends only on the words in the window, so texts can safely be concatenated.
    """
    candidates = [
        symbols.at(np.flatnonzero(symbols.ends - symbols.firsts <= window))
        for symbols in _iter_new_symbols(word_hashes)
    ]
    symbols = Symbols(*map(np.concatenate, zip(*candidates)))
    first_window = symbols.ends.astype(np.int64) - window
    n_windows = symbols.firsts - first_window + 1

    # The low bits of a rank hold the symbol index. A window with no interior symbol, which consists
    # of one or two runs, falls back to its first word.
    scores = np.minimum(symbols.lengths, _MIN_ANCHOR_WORDS).astype(np.int64) << 12
    scores = (scores | np.minimum(n_windows, 0xFFF)) << 12 | (
        symbols.names >> 52
    ).astype(np.int64)
    ranks = scores << 32 | np.arange(len(word_hashes), len(word_hashes) + len(scores))
    max_ranks = _max_covering_rank(
        np.maximum(first_window, 0), symbols.firsts + 1, ranks, len(word_hashes)
    )
    anchor_indices = np.maximum(max_ranks, np.arange(len(word_hashes))) & 0xFFFFFFFF
    return anchor_indices, np.concatenate([word_hashes, symbols.names])


def _iter_new_symbols(word_hashes: np.ndarray) -> Iterator[Symbols]:
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, np.ones_like(positions), positions, positions + 1)
    for round_index in range(_ROUNDS):
        if round_index % _PAIR_ROUNDS_PER_RUN_ROUND == 0:
            symbols, new_indices = _compress_runs(symbols)
            yield symbols.at(new_indices)
        symbols, new_indices = _compress_pairs(symbols, coin=round_index)
        yield symbols.at(new_indices)


def _compress_runs(symbols: Symbols) -> tuple[Symbols, np.ndarray]:
    starts = find_run_starts(symbols.names)
    run_lengths = np.diff(starts, append=len(symbols.names))
    new_indices = np.flatnonzero(run_lengths > 1)
    names = symbols.names[starts]
    names[new_indices] = splitmix64(
        names[new_indices] + run_lengths[new_indices].astype(np.uint64)
    )
    # The context includes both neighbours, since they determine that the run is maximal.
    return (
        _merge_symbols(symbols, names, starts, starts - 1, starts + run_lengths),
        new_indices,
    )


def _compress_pairs(symbols: Symbols, coin: int) -> tuple[Symbols, np.ndarray]:
    is_left = (symbols.names >> coin & 1).astype(bool)
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    starts = np.flatnonzero(~np.roll(is_pair_start, 1))
    new_indices = np.flatnonzero(is_pair_start[starts])
    names = symbols.names[starts]
    names[new_indices] = splitmix64(
        splitmix64(names[new_indices]) + symbols.names[starts[new_indices] + 1]
    )
    # Pairing depends on the next symbol for a left symbol, and on the previous for a right one.
    context_last = starts + is_left[starts]
    return (
        _merge_symbols(symbols, names, starts, context_last - 1, context_last),
        new_indices,
    )


def _merge_symbols(
    symbols: Symbols,
    names: np.ndarray,
    starts: np.ndarray,
    context_first: np.ndarray,
    context_last: np.ndarray,
) -> Symbols:
    """Merge the groups at ``starts``, with contexts from ``context_first`` to ``context_last``."""
    # A symbol that depends on a sequence boundary must not be interior to any window.
    sentinel = np.int32(1 << 29)
    firsts = np.append(symbols.firsts, -sentinel)[context_first]
    ends = np.append(symbols.ends, sentinel + sentinel)[context_last]
    return Symbols(names, np.add.reduceat(symbols.lengths, starts), firsts, ends)


def _max_covering_rank(
    starts: np.ndarray, ends: np.ndarray, ranks: np.ndarray, n: int
) -> np.ndarray:
    """Return the highest rank of the ranges covering each of ``n`` positions, or 0 if none do.

    Uses a reverse sparse table: each range is split into two overlapping power-of-two blocks, and
    each block propagates its maximum to its two halves.
    """
    levels = np.log2(ends - starts).astype(np.int8)
    max_ranks = np.zeros(n, np.int64)
    for level in range(int(levels.max(initial=0)), -1, -1):
        width = 1 << level
        indices = np.flatnonzero(levels == level)
        max_ranks[width:] = np.maximum(max_ranks[width:], max_ranks[:-width])
        np.maximum.at(max_ranks, starts[indices], ranks[indices])
        np.maximum.at(max_ranks, ends[indices] - width, ranks[indices])
    return max_ranks

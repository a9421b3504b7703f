"""The task-local part of the MinHash join, which runs on a tile of bounded size.

Collisions are counted with DivideSkip (Li, Lu and Lu, ICDE 2008): the short posting lists of a
document's prefix are merged, and its remaining lists are only probed for the resulting candidates.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa

from spanbook.llm.arrays import lengths_to_offsets, expand_ranges
from spanbook.llm.minhash import SimilarityConfig

# Number of lists to probe between rounds of pruning candidates that cannot reach the threshold.
_LISTS_PER_SKIP = 24


class Tile:
    """Documents with ``block``, ``component``, ``signature``, ``prefix``, ``n_shingles``, ``text``.

    A single-block tile can link any two documents; a two-block tile only links across blocks.
    Documents are sorted by descending ``centrality`` so that the likeliest matches come first.
    """

    def __init__(self, rows: pa.Table, similarity: SimilarityConfig) -> None:
        self._rows = rows = rows.sort_by(
            [("block", "ascending"), ("centrality", "descending")]
        )
        self._similarity = similarity
        self._min_matches = similarity.min_matches
        self._n_docs = len(rows)
        self._sizes = rows["n_shingles"].to_numpy()
        self._components = rows["component"].to_numpy().copy()

        terms = (
            rows["signature"]
            .combine_chunks()
            .flatten()
            .dictionary_encode()
            .indices.to_numpy()
        )
        self._terms = terms.astype(np.int64).reshape(self._n_docs, -1)
        # Store all posting lists in one sorted array, encoded as term * n_docs + document.
        entries = self._terms * self._n_docs + np.arange(self._n_docs)[:, None]
        self._entries = np.sort(entries, axis=None)
        self._postings = self._entries % self._n_docs
        self._list_lengths = np.bincount(terms)
        self._list_starts = lengths_to_offsets(self._list_lengths)

    def links(self) -> pa.Table:
        """Return the minimal component edges ``a``, ``b`` that connect all similar documents."""
        blocks = self._rows["block"].to_numpy()
        before = self._rows["component"].to_numpy()
        last_block_start = np.searchsorted(blocks, blocks[-1])
        prefixes = self._rows["prefix"].to_pylist()
        for probe in range(max(last_block_start, 1), self._n_docs):
            self._link(probe, prefixes[probe], n_partners=last_block_start or probe)
        after = self._components
        edges = np.unique(np.stack([before, after])[:, before != after], axis=1)
        return pa.table({"a": edges[0], "b": edges[1]})

    def _link(self, probe: int, prefix: list[int], n_partners: int) -> None:
        """Merge the components of ``probe`` and its matches in the first ``n_partners`` documents."""
        terms = self._terms[probe, prefix]
        postings = self._postings[
            expand_ranges(self._list_starts[terms], self._list_lengths[terms])
        ]
        collisions = np.bincount(postings, minlength=self._n_docs)[:n_partners]
        probe_size = self._sizes[probe]
        sizes = self._sizes[:n_partners]
        size_filter = self._similarity.holds(
            np.minimum(probe_size, sizes), probe_size, sizes
        )
        pending = np.flatnonzero((collisions > 0) & size_filter)
        pending = pending[np.lexsort((-collisions[pending], pending > 0))]
        suffix_terms = np.delete(self._terms[probe], prefix)

        # Check the likeliest candidates first: one verified match merges its entire component.
        components, batch_size = self._components, 2
        while len(pending := pending[components[pending] != components[probe]]):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = batch_size * 16
            candidates = self._skip_merge(suffix_terms, batch, collisions[batch])
            if len(candidates):
                to_merge = components[[probe, *self._confirmed(probe, candidates)]]
                components[np.isin(components, to_merge)] = to_merge.min()

    def _skip_merge(
        self, terms: np.ndarray, docs: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the ``docs`` that reach the threshold after adding collisions on ``terms``."""
        while True:
            can_qualify = counts + len(terms) >= self._min_matches
            docs = docs[can_qualify]
            counts = counts[can_qualify]
            if not len(terms) or (counts >= self._min_matches).all():
                return docs
            batch = terms[:_LISTS_PER_SKIP]
            terms = terms[_LISTS_PER_SKIP:]
            search_keys = batch[:, None] * self._n_docs + docs
            found = self._entries.take(
                np.searchsorted(self._entries, search_keys), mode="clip"
            )
            counts = counts + (found == search_keys).sum(axis=0)

    def _confirmed(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose exact shingle sets are similar to the probe's."""
        sets, in_probe = self._sets
        other_sets = [sets[candidate] for candidate in candidates]
        sizes = np.array([len(shingles) for shingles in other_sets])
        in_probe[sets[probe]] = 1
        overlaps = np.add.reduceat(
            in_probe[np.concatenate(other_sets)], lengths_to_offsets(sizes)[:-1]
        )
        in_probe[sets[probe]] = 0
        return candidates[self._similarity.holds(overlaps, len(sets[probe]), sizes)]

    @cached_property
    def _sets(self) -> tuple[list[np.ndarray], np.ndarray]:
        """Exact shingle sets and a membership mask, built lazily as many tiles never need them."""
        sets = self._similarity.exact_sets(self._rows["text"].combine_chunks())
        return sets, np.zeros(max(shingles[-1] for shingles in sets) + 1, np.int8)

"""One shard of a BM25 inverted index over token ids (Robertson and Zaragoza, 2009)."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from spanbook.llm.arrays import (
    distinct,
    lengths_to_offsets,
    expand_ranges,
    find_run_starts,
)

K1, B = 1.2, 0.75
# Approximate cost of traversing one posting, in matrix product operations.
_POSTING_COST = 256
# Building a term's dense matrix row costs about as much as using it for this many queries.
_ROW_COST = 32
# Maximum number of terms in the matrix product; all others use posting list traversal.
_TERMS_PER_PRODUCT = 2048
# Postings traversed per chunk, sized so that the working arrays fit in the CPU cache.
_POSTINGS_PER_CHUNK = 1 << 15
# Maximum quantized score. Leaves headroom for rounding error within 16 bits.
_QUANTIZATION_LEVELS = 65_000


def term_counts(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of a non-empty array and their counts."""
    sorted_ids = np.sort(ids)
    bounds = np.concatenate((find_run_starts(sorted_ids), [len(sorted_ids)]))
    return sorted_ids[bounds[:-1]], bounds[1:] - bounds[:-1]


def saturate_term_frequency(
    counts: np.ndarray, damping: np.ndarray | float
) -> np.ndarray:
    """Apply BM25 term frequency saturation to ``counts``, given the document's ``damping``."""
    return counts * (K1 + 1) / (counts + damping)


def _align_to_8_bytes(n_bytes: np.ndarray | int) -> np.ndarray | int:
    """Round up to a multiple of 8 bytes so that the next stored array is aligned."""
    return n_bytes + -n_bytes % 8


@dataclass(frozen=True)
class CorpusStatistics:
    """Statistics shared by all shards: per-term IDF and the mean document length."""

    idf: np.ndarray
    mean_length: float

    @classmethod
    def of(
        cls, doc_freqs: np.ndarray, n_docs: int, n_tokens: int
    ) -> "CorpusStatistics":
        """Compute the statistics, where ``doc_freqs[t]`` is the document frequency of term ``t``."""
        idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(idf.astype(np.float32), n_tokens / max(n_docs, 1))

    def damping(self, lengths: np.ndarray | int) -> np.ndarray | float:
        """Return the length-normalized K1: the term frequency that gives half the maximum weight."""
        return K1 * (1 - B + B * (lengths / self.mean_length))

    def ceiling(self, terms: np.ndarray, counts: np.ndarray, length: int) -> float:
        """Return a document's maximum score, reached by a query containing all of its terms."""
        return float(
            self.idf.take(terms) @ saturate_term_frequency(counts, self.damping(length))
        )


class Postings(NamedTuple):
    """Concatenated posting lists: ``terms[i]`` has ``sizes[i]`` entries in ``docs`` and ``counts``.

    Documents are numbered from 0, and ``lengths`` holds their token counts.
    """

    terms: np.ndarray
    sizes: np.ndarray
    docs: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls, terms: Sequence[np.ndarray], counts: Sequence[np.ndarray]
    ) -> "Postings":
        """Build posting lists from each document's distinct ``terms`` and their ``counts``."""
        sizes = np.array([len(doc_terms) for doc_terms in terms])
        terms, counts = np.concatenate(terms), np.concatenate(counts, dtype=np.int64)
        order = np.argsort(terms, kind="stable")
        docs = np.repeat(np.arange(len(sizes)), sizes)
        lengths = np.add.reduceat(counts, lengths_to_offsets(sizes)[:-1])
        return cls(*term_counts(terms), docs[order], counts[order], lengths)

    @classmethod
    def joined(cls, parts: Sequence["Postings"]) -> "Postings":
        """Merge the postings of all ``parts``, renumbering documents consecutively across parts."""
        doc_offsets = lengths_to_offsets([len(part.lengths) for part in parts])
        terms = np.concatenate([np.repeat(part.terms, part.sizes) for part in parts])
        docs = np.concatenate(
            [part.docs + offset for part, offset in zip(parts, doc_offsets)]
        )
        counts = np.concatenate([part.counts for part in parts])
        lengths = np.concatenate([part.lengths for part in parts])
        order = np.argsort(terms, kind="stable")
        starts = find_run_starts(terms[order])
        sizes = np.diff(starts, append=len(terms))
        return cls(terms[order[starts]], sizes, docs[order], counts[order], lengths)

    @classmethod
    def from_bytes(cls, data: bytes) -> "Postings":
        """Deserialize postings written by :meth:`to_bytes`."""
        header = np.frombuffer(data, "<i8", 2 * len(cls._fields))
        sizes, widths = header.reshape(2, -1)
        starts = header.nbytes + lengths_to_offsets(_align_to_8_bytes(sizes * widths))
        specs = zip(widths, sizes, starts)
        return cls(
            *(
                np.frombuffer(data, f"<u{width}", size, pos)
                for width, size, pos in specs
            )
        )

    def to_bytes(self) -> bytes:
        """Serialize as a header of sizes and widths, then each array in its narrowest dtype."""
        widths = [np.min_scalar_type(values.max()).itemsize for values in self]
        parts = [np.array([*map(len, self), *widths], "<i8").tobytes()]
        parts += [
            values.astype(f"<u{width}").tobytes() for values, width in zip(self, widths)
        ]
        return b"".join(
            part.ljust(_align_to_8_bytes(len(part)), b"\0") for part in parts
        )

    def only(self, doc_mask: np.ndarray) -> "Postings":
        """Filter the postings to the documents selected by ``doc_mask``, renumbered from 0."""
        indices = np.flatnonzero(doc_mask.take(self.docs))
        sizes = np.diff(np.searchsorted(indices, lengths_to_offsets(self.sizes)))
        docs = (np.cumsum(doc_mask) - 1).take(self.docs.take(indices))
        return Postings(
            self.terms, sizes, docs, self.counts.take(indices), self.lengths[doc_mask]
        )

    def weights(self, corpus: CorpusStatistics, dtype: type[np.floating]) -> np.ndarray:
        """Return each posting's contribution to its document's BM25 score."""
        damping = corpus.damping(self.lengths).astype(dtype).take(self.docs)
        idf = np.repeat(corpus.idf[self.terms], self.sizes)
        return idf * saturate_term_frequency(self.counts.astype(dtype), damping)


class QueryBatch:
    """Queries preprocessed once for reuse across shards. A query must not have duplicate terms.

    ``vocabulary`` holds the terms that match the most query-document pairs, and ``asked`` is a
    boolean query-by-term matrix over them. The remaining terms are stored in coordinate format:
    query ``askers[i]`` contains ``terms[i]``.
    """

    def __init__(self, queries: Sequence[np.ndarray], corpus: CorpusStatistics) -> None:
        self.sizes = np.array([len(query) for query in queries])
        terms = np.concatenate(queries)
        query_ids = np.repeat(np.arange(len(queries)), self.sizes)
        query_freqs = np.bincount(terms)
        unique_terms = np.flatnonzero(query_freqs)
        by_pair_count = np.argsort(
            corpus.idf[unique_terms] - np.log(query_freqs[unique_terms])
        )
        self.vocabulary = unique_terms[by_pair_count[:_TERMS_PER_PRODUCT]]
        term_to_column = np.full(len(query_freqs), -1)
        term_to_column[self.vocabulary] = np.arange(len(self.vocabulary))
        columns = term_to_column.take(terms)
        self.asked = np.zeros((len(queries), len(self.vocabulary)), bool)
        self.asked[query_ids[columns >= 0], columns[columns >= 0]] = True
        self.askers = query_ids[columns < 0]
        self.terms = terms[columns < 0]


class _WeightedPostings:
    """Posting lists that accumulate ``weights`` into score table ``columns``, one row per query."""

    def _hold(
        self,
        postings: Postings,
        n_terms: int,
        weights: np.ndarray,
        columns: np.ndarray,
        width: int,
    ) -> None:
        self._weights, self._columns, self._width = weights, columns, width
        # Terms missing from the shard map to an empty sentinel list at the end.
        self._list_of = np.full(n_terms, len(postings.terms), np.int32)
        self._list_of[postings.terms] = np.arange(len(postings.terms))
        self._sizes = np.concatenate((postings.sizes, [0]), dtype=np.intp)
        self._starts = lengths_to_offsets(self._sizes)

    def sums(self, queries: QueryBatch, query_ids: np.ndarray) -> np.ndarray:
        """Return one row of summed term weights for each query in ``query_ids``.

        Terms common to many queries and documents are summed with a matrix product for speed.
        """
        term_mask = queries.asked[query_ids]
        list_ids = self._list_of[queries.vocabulary]
        n_pairs = term_mask.sum(axis=0, dtype=np.int32) * self._sizes[list_ids]
        ops_per_row = (
            self._width * self._weights.itemsize / np.dtype(np.float64).itemsize
        )
        is_common = n_pairs * _POSTING_COST > (len(query_ids) + _ROW_COST) * ops_per_row
        weights = self._matrix(list_ids[is_common])
        table = self._multiplied(
            term_mask.compress(is_common, axis=1).astype(np.float64), weights
        )

        rare_cols = np.flatnonzero(~is_common & (n_pairs > 0))
        rows, indices = np.divmod(
            np.flatnonzero(term_mask.take(rare_cols, axis=1)), len(rare_cols)
        )
        self._add_lists(table, rows, list_ids[rare_cols[indices]])
        query_to_row = np.full(len(queries.sizes), -1)
        query_to_row[query_ids] = np.arange(len(query_ids))
        rows = query_to_row[queries.askers]
        self._add_lists(table, rows[rows >= 0], self._list_of[queries.terms[rows >= 0]])
        return table

    def _matrix(self, list_ids: np.ndarray) -> np.ndarray:
        """Build a dense weight matrix with one row per posting list in ``list_ids``."""
        matrix = np.zeros((len(list_ids) + 1, self._width), self._weights.dtype)
        if len(list_ids):
            # Unselected lists are written to a scratch row that is dropped on return.
            list_to_row = np.full(len(self._sizes), len(list_ids))
            list_to_row[list_ids] = np.arange(len(list_ids))
            cells = np.repeat(list_to_row * self._width, self._sizes)
            cells += self._columns
            matrix.ravel()[cells] = self._weights
        return matrix[:-1]

    def _multiplied(self, query_matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return query_matrix @ weights

    def _add_lists(
        self, table: np.ndarray, rows: np.ndarray, list_ids: np.ndarray
    ) -> None:
        """Add the weights of posting list ``list_ids[i]`` to row ``rows[i]`` of ``table``."""
        starts = self._starts[list_ids]
        sizes = self._sizes[list_ids]
        chunk_starts = find_run_starts(np.cumsum(sizes) // _POSTINGS_PER_CHUNK)
        for chunk in map(slice, chunk_starts, [*chunk_starts[1:], None]):
            indices = expand_ranges(starts[chunk], sizes[chunk])
            cells = np.repeat(
                rows[chunk] * self._width, sizes[chunk]
            ) + self._columns.take(indices)
            np.add.at(table.ravel(), cells, self._weights.take(indices))


class IndexShard(_WeightedPostings):
    """Posting lists for a subset of documents, scored with corpus-wide statistics."""

    def __init__(
        self, ids: np.ndarray, lengths: np.ndarray, corpus: CorpusStatistics
    ) -> None:
        """Index documents from their concatenated token ``ids`` and per-document ``lengths``."""
        doc_term_counts = map(
            term_counts, np.split(ids, lengths_to_offsets(lengths)[1:-1])
        )
        self._weigh(Postings.of(*zip(*doc_term_counts)), corpus)

    @classmethod
    def from_postings(
        cls, postings: Postings, corpus: CorpusStatistics
    ) -> "IndexShard":
        """Create a shard from precomputed posting lists."""
        shard = cls.__new__(cls)
        shard._weigh(postings, corpus)
        return shard

    def _weigh(self, postings: Postings, corpus: CorpusStatistics) -> None:
        self._corpus = corpus
        weights = postings.weights(corpus, np.float64)
        self._hold(
            postings, len(corpus.idf), weights, postings.docs, len(postings.lengths)
        )

    def scores(self, query: np.ndarray) -> np.ndarray:
        """Score every document against the distinct token ids in ``query``."""
        return self.score_table([distinct(query)])[0]

    def score_table(self, queries: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row of :meth:`scores` per query. A query must not have duplicate terms."""
        return self.sums(QueryBatch(queries, self._corpus), np.arange(len(queries)))


class QuantizedShard(_WeightedPostings):
    """Approximate scores for the documents in ``doc_mask``, which must not exceed ``max_score``.

    Weights are rounded down to multiples of ``step`` so that a score fits in 16 bits. Three such
    values pack exactly into a float64, so a matrix product scores three times as many documents.
    """

    def __init__(
        self,
        postings: Postings,
        doc_mask: np.ndarray,
        max_score: float,
        corpus: CorpusStatistics,
    ) -> None:
        self.step = np.float32(max_score / _QUANTIZATION_LEVELS)
        self._n_docs = np.count_nonzero(doc_mask)
        quantized = (postings.weights(corpus, np.float32) / self.step).astype("<u2")
        # Four columns form the lanes of one 64-bit word. The spare fourth takes excluded documents.
        n_words = -(-self._n_docs // 3)
        lane, word_index = np.divmod(np.arange(self._n_docs), n_words)
        columns = np.full(len(doc_mask), 3)
        columns[doc_mask] = 4 * word_index + lane
        self._hold(
            postings,
            len(corpus.idf),
            quantized,
            columns.take(postings.docs),
            4 * n_words,
        )

    def step_table(self, queries: QueryBatch, query_ids: np.ndarray) -> np.ndarray:
        """Return one row of scores, in units of ``step``, for each query in ``query_ids``.

        Quantization lowers a score by less than one step per query term. Single-precision rounding
        adds an error of far less than one step in either direction.
        """
        lanes = self.sums(queries, query_ids).reshape(len(query_ids), -1, 4)
        return np.hstack([lanes[:, :, lane] for lane in range(3)])[:, : self._n_docs]

    def _multiplied(self, query_matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
        weights[:, 3] = 0
        return (
            (query_matrix @ weights.view("<i8").astype(np.float64))
            .astype("<i8")
            .view("<u2")
        )

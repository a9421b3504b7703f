"""Cluster documents into topics with their own vocabularies, such as the languages of a corpus.

Search uses topics to bound a document's score for queries from other topics. The bounds hold for
any clustering, so the sample used for fitting affects only search time, not the results.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from spanbook.llm.bm25 import K1, CorpusStatistics

MAX_TOPICS = 32
_ITERATIONS = 12
# Clustering features and topic vocabularies are limited to this many of the most frequent terms.
_MAX_TERMS = 2048
# Topics are merged when the cosine similarity of their centroids exceeds this threshold.
_SIMILARITY_THRESHOLD = 0.7
# A topic's vocabulary contains the terms that occur in more than this fraction of its documents.
_VOCABULARY_SHARE = 0.02


@dataclass(frozen=True)
class Topics:
    """``affinities[t, k]`` is term ``t``'s weight for topic ``k``; ``vocabularies[k]`` is a mask."""

    affinities: np.ndarray
    vocabularies: np.ndarray

    @classmethod
    def fitted(
        cls, sample: Sequence[np.ndarray], corpus: CorpusStatistics, min_fraction: float
    ) -> "Topics":
        """Fit spherical k-means on ``sample``, which holds one array of token ids per document.

        Topics with less than ``min_fraction`` of the documents are dropped, except for the largest.
        """
        terms = np.argsort(corpus.idf, kind="stable")[:_MAX_TERMS]
        term_presence = np.array(
            [np.isin(terms, ids) for ids in sample or [[]]], np.float32
        )
        doc_vectors = _normalize_rows(term_presence * corpus.idf[terms])
        centroids = doc_vectors[:: -(-len(doc_vectors) // MAX_TOPICS)]
        # Raise the minimum cluster size gradually so that fragments of a topic can merge first.
        for min_size in np.linspace(
            1, max(min_fraction * len(doc_vectors), 1), _ITERATIONS
        ):
            membership = _build_membership_matrix(doc_vectors, centroids)
            membership = membership[np.argsort(-membership.sum(axis=1), kind="stable")]
            sizes = membership.sum(axis=1)
            centroids = _normalize_rows(
                membership[sizes >= min(min_size, sizes[0])] @ doc_vectors
            )
            centroids = centroids[
                ~np.tril(centroids @ centroids.T > _SIMILARITY_THRESHOLD, -1).any(
                    axis=1
                )
            ]

        affinities = np.zeros((len(corpus.idf), len(centroids)), np.float32)
        affinities[terms] = (centroids * corpus.idf[terms]).T
        membership = _build_membership_matrix(doc_vectors, centroids)
        vocabularies = np.zeros((len(centroids), len(corpus.idf)), bool)
        vocabularies[:, terms] = (
            membership @ term_presence
            > _VOCABULARY_SHARE * membership.sum(axis=1)[:, None]
        )
        return cls(affinities, vocabularies)

    def placed(self, terms: np.ndarray, corpus: CorpusStatistics) -> tuple[int, float]:
        """Return the topic of the distinct ``terms`` and the maximum score of those outside it."""
        topic = int(
            (np.ones(len(terms), np.float32) @ self.affinities.take(terms, 0)).argmax()
        )
        off_topic_terms = terms[~self.vocabularies[topic].take(terms)]
        return topic, float(corpus.idf.take(off_topic_terms).sum(dtype=np.float64)) * (
            K1 + 1
        )


def _build_membership_matrix(
    doc_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return a one-hot centroid-by-document matrix marking each document's nearest centroid."""
    return np.eye(len(centroids), dtype=np.float32)[
        :, (doc_vectors @ centroids.T).argmax(axis=1)
    ]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)

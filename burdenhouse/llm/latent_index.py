"""Latent semantic index (LSI) for matching every passage in a corpus against a set of queries.

Texts are split into segments of `SEGMENT_LENGTH` words. A query is one segment and a corpus passage
is two consecutive segments, so a copy of a query at any offset fits within one passage. Both are
TF-IDF vectors over the query vocabulary, projected onto the leading singular vectors.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burdenhouse.llm.batches import (
    NON_ALPHANUMERIC,
    to_list_array,
    counts_to_offsets,
    expand_group_indices,
    slices,
    split_words,
    sum_partition_vectors,
    make_text_udf,
)
from burdenhouse.operators.staging import materialize, release_scratch_tables

SEGMENT_LENGTH = 32

_OVERSAMPLING = 10
_POWER_ITERATIONS = 1
# Weight of the corpus sample relative to the queries, whose terms the latent space must preserve.
_CORPUS_WEIGHT = 0.1
# Latent estimates are noisy, so they only need to reach this fraction of the exact threshold.
_LATENT_SLACK = 0.7
_ROWS_PER_BATCH = 256


class Passages(NamedTuple):
    """Texts as per-word term IDs (1-based, 0 if unknown) and a row of distinct terms per segment."""

    terms: np.ndarray
    word_bounds: np.ndarray
    segments: np.ndarray
    segment_bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.LargeBinaryArray, vocabulary: pa.LargeBinaryArray
    ) -> "Passages":
        words = split_words(texts, NON_ALPHANUMERIC)
        terms = words.numbered(vocabulary) + 1
        pad_positions = np.repeat(words.bounds[1:], -words.counts % SEGMENT_LENGTH)
        segments = distinct_terms(
            np.insert(terms, pad_positions, 0).reshape(-1, SEGMENT_LENGTH)
        )
        return cls(
            terms,
            words.bounds,
            segments,
            counts_to_offsets(-(-words.counts // SEGMENT_LENGTH)),
        )


def distinct_terms(segments: np.ndarray) -> np.ndarray:
    sorted_terms = np.sort(segments, axis=1)
    sorted_terms[:, 1:][sorted_terms[:, 1:] == sorted_terms[:, :-1]] = 0
    return sorted_terms


class LatentIndex:
    """Query segments projected onto `basis`, which has one column per singular vector."""

    def __init__(self, queries: np.ndarray, idf: np.ndarray, basis: np.ndarray):
        self._queries = queries
        self._energies = idf[queries] ** 2 / (idf[queries] ** 2).sum(
            axis=1, keepdims=True
        )
        self._term_vectors = (idf[:, None] * basis).astype(np.float32)
        query_vectors = _project(queries, self._term_vectors)
        self._lengths = np.linalg.norm(query_vectors, axis=1) + np.float32(1e-9)
        self._directions = query_vectors / self._lengths[:, None]

    def search(
        self, passages: Passages, least_cosine: float, least_share: float
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, start word, query index, latent cosine) for each candidate match.

        A single shared rare word can produce a high cosine similarity, so a passage must also
        cover `least_share` of the query's squared weights. Coverage is prefiltered with the latent
        estimate and then verified exactly.
        """
        text_ids, positions = expand_group_indices(np.diff(passages.segment_bounds))
        has_next = np.append(text_ids[1:] == text_ids[:-1], False)
        segments = np.pad(passages.segments, ((0, 1), (0, 0)))
        for start in range(0, len(text_ids), _ROWS_PER_BATCH):
            batch = segments[start : start + _ROWS_PER_BATCH + 1]
            batch_has_next = has_next[start : start + _ROWS_PER_BATCH, None]
            segment_vectors = _project(batch, self._term_vectors)
            passage_vectors = (
                segment_vectors[:-1] + segment_vectors[1:] * batch_has_next
            )
            projections = passage_vectors @ self._directions.T
            rows, query_ids = np.nonzero(
                projections >= _LATENT_SLACK * least_share * self._lengths
            )
            cosines = projections[rows, query_ids] / np.linalg.norm(
                passage_vectors[rows], axis=1
            )
            has_term = np.zeros((len(passage_vectors), len(self._term_vectors)), bool)
            np.put_along_axis(
                has_term,
                np.hstack([batch[:-1], batch[1:] * batch_has_next]),
                True,
                axis=1,
            )
            is_shared = has_term[rows[:, None], self._queries[query_ids]]
            rows += start
            coverage = (is_shared * self._energies[query_ids]).sum(axis=1)
            for i in np.flatnonzero(
                (cosines >= least_cosine) & (coverage >= least_share)
            ):
                yield text_ids[rows[i]], positions[rows[i]] * SEGMENT_LENGTH, query_ids[
                    i
                ], min(float(cosines[i]), 1)

    def cosine(
        self, passages: Passages, text_id: int, start: int, query_id: int
    ) -> float:
        """Return the latent cosine similarity of a query and the passage at word offset `start`."""
        segments = passages.segments[
            slice(*passages.segment_bounds[text_id : text_id + 2])
        ]
        passage_vector = self._term_vectors[
            segments[start // SEGMENT_LENGTH :][:2].ravel()
        ].sum(axis=0)
        projection = passage_vector @ self._directions[query_id]
        return float(
            np.clip(projection / (np.linalg.norm(passage_vector) + 1e-9), -1, 1)
        )


def fit_index(
    texts: DataFrame,
    vocabulary: pa.LargeBinaryArray,
    queries: np.ndarray,
    rank: int,
    sample_size: int,
) -> LatentIndex:
    """Compute IDF over all `texts` and fit a latent space of the given `rank` by randomised SVD.

    The matrix contains the queries and about `sample_size` corpus segments. The segments stay on
    the executors: each pass multiplies them by the current basis and collects only the sum.
    """
    n_terms = len(vocabulary) + 1
    frequencies = _compute_segment_frequencies(texts, vocabulary)
    idf = 1 + np.log((1 + frequencies[0]) / (1 + frequencies))
    idf[0] = 0
    sampled_segments = _sample_segments(
        texts, vocabulary, sample_size / max(frequencies[0], 1)
    )
    sample_weight = _CORPUS_WEIGHT * len(queries) / max(sampled_segments.count(), 1)

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        def multiply_partition(batches: Iterator[pa.Array]) -> np.ndarray:
            segment_batches = (
                batch.flatten().to_numpy().reshape(-1, SEGMENT_LENGTH)
                for batch in batches
            )
            return sum(
                _gram_product(segments, idf, basis) for segments in segment_batches
            ).ravel()

        corpus_product = sum_partition_vectors(
            sampled_segments, multiply_partition, basis.size
        ).reshape(basis.shape)
        return sample_weight * corpus_product + _gram_product(queries, idf, basis)

    product = np.random.default_rng(0).normal(
        size=(n_terms, min(rank + _OVERSAMPLING, n_terms))
    )
    for _ in range(_POWER_ITERATIONS + 1):
        basis = np.linalg.qr(product).Q.astype(np.float32)
        product = multiply_by_gram(basis)
    release_scratch_tables(sampled_segments)
    return LatentIndex(
        queries, idf, basis @ np.linalg.eigh(basis.T @ product)[1][:, -rank:]
    )


def _compute_segment_frequencies(
    texts: DataFrame, vocabulary: pa.LargeBinaryArray
) -> np.ndarray:
    """Count the segments containing each term. Index 0 holds the total number of segments."""
    n_terms = len(vocabulary) + 1

    def count_partition(batches: Iterator[pa.Array]) -> np.ndarray:
        totals = np.zeros(n_terms)
        for chunk in (chunk for batch in batches for chunk in slices(batch)):
            segments = Passages.of(chunk, vocabulary).segments
            totals[0] += len(segments)
            totals[1:] += np.bincount(segments.ravel(), minlength=n_terms)[1:]
        return totals

    return sum_partition_vectors(texts, count_partition, n_terms)


def _sample_segments(
    texts: DataFrame, vocabulary: pa.LargeBinaryArray, fraction: float
) -> DataFrame:
    """Sample a `fraction` of the texts by hash and materialize their distinct segments."""

    def split_segments(chunk: pa.LargeBinaryArray) -> pa.ListArray:
        passages = Passages.of(chunk, vocabulary)
        offsets = np.arange(len(passages.segments) + 1) * SEGMENT_LENGTH
        return to_list_array(
            to_list_array(passages.segments.ravel(), offsets), passages.segment_bounds
        )

    sampled_texts = texts.filter(
        F.pmod(F.xxhash64("text"), F.lit(2**53)) < fraction * 2**53
    )
    segments = make_text_udf(split_segments, "array<array<int>>")("text")
    return materialize(
        sampled_texts.select(F.explode(segments).alias("segment")).distinct()
    )


def _project(segments: np.ndarray, term_vectors: np.ndarray) -> np.ndarray:
    segment_vectors = np.zeros(
        (len(segments), term_vectors.shape[1]), term_vectors.dtype
    )
    for terms in segments.T[segments.any(axis=0)]:
        segment_vectors += term_vectors.take(terms, axis=0)
    return segment_vectors


def _gram_product(
    segments: np.ndarray, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute `A.T @ A @ basis`, where the rows of A are the segments' unit TF-IDF vectors."""
    product = np.zeros(basis.shape)
    for start in range(0, len(segments), _ROWS_PER_BATCH):
        batch = segments[start : start + _ROWS_PER_BATCH]
        terms, columns = np.unique(batch, return_inverse=True)
        tfidf = np.zeros((len(batch), len(terms)), np.float32)
        weights = idf[batch] / np.maximum(
            np.linalg.norm(idf[batch], axis=1, keepdims=True), 1
        )
        np.put_along_axis(tfidf, columns.reshape(batch.shape), weights, axis=1)
        product[terms] += tfidf.T @ (tfidf @ basis[terms])
    return product

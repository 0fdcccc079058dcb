"""Detect near-duplicate documents by weighted MinHash, using DartMinHash signatures.

Each text is a weighted set of word shingles. A shingle's weight is 1 + floor(log2(count)), so
repetition matters but a single heavily repeated phrase cannot dominate the similarity.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burdenhouse.llm.batches import (
    WHITESPACE,
    to_list_array,
    expand_group_indices,
    hash_words,
    mix64,
    split_words,
    make_text_udf,
)
from burdenhouse.llm.corpus import apply_decisions, document_key, text_or_empty
from burdenhouse.llm.linking import cluster_similar_sets, aggregate_by_key, with_roots
from burdenhouse.operators.staging import materialize, release_scratch_tables

_NO_DART = np.iinfo(np.uint64).max
_SHINGLE_BITS = 48
_SLICE_BYTES = 512 << 10


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    num_bands: int = 25,
    band_size: int = 5,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `class_id`, `class_size`, `kept` and `key` per row.

    Two texts match if their exact weighted Jaccard similarity meets the threshold, and clusters are
    the connected components of the matches. The default LSH bands miss one match in 20,000 at
    similarity 0.8, and fewer above that. A cluster's id is its lowest `doc_id`, nulls last, and
    that document is the one kept.

    Case and whitespace are ignored. A text shorter than a shingle becomes one shingle, so all null,
    empty and blank texts form one cluster. Duplicate rows each count and get the same result. Other
    columns are ignored.
    """
    text_id = F.xxhash64("text").alias("id")
    texts = documents.select(document_key().alias("key"), text_or_empty().alias("text"))

    def compute_lsh_buckets(batch: pa.LargeBinaryArray) -> pa.ListArray:
        shingles = compute_weighted_shingles(batch, shingle_size)
        signatures = compute_dart_signatures(
            *shingles, len(batch), num_bands * band_size
        )
        band_hashes = mix64(signatures).reshape(-1, band_size).sum(axis=1)
        return to_list_array(
            band_hashes.view(np.int64), np.arange(len(batch) + 1) * num_bands
        )

    def expand_shingles(batch: pa.LargeBinaryArray) -> pa.ListArray:
        # Expand a shingle of weight w into w elements, so plain Jaccard equals weighted Jaccard.
        text_indices, shingles, weights = compute_weighted_shingles(batch, shingle_size)
        shingle_indices, copy_indices = expand_group_indices(weights)
        offsets = np.searchsorted(
            text_indices[shingle_indices], np.arange(len(batch) + 1)
        )
        return to_list_array(
            copy_indices << _SHINGLE_BITS | shingles[shingle_indices].view(np.int64),
            offsets,
        )

    def fetch_contents(ids: DataFrame) -> DataFrame:
        matched_texts = texts.select(text_id, "text").join(
            ids.hint("shuffle_hash"), "id", "left_semi"
        )
        content = make_text_udf(expand_shingles, "array<bigint>")(F.lower("text"))
        return (
            matched_texts.select("text")
            .distinct()
            .select(text_id, content.alias("content"))
        )

    buckets = make_text_udf(compute_lsh_buckets, "array<bigint>", _SLICE_BYTES)(
        F.lower("text")
    )
    doc_signatures = materialize(texts.select("key", text_id, buckets.alias("buckets")))
    distinct_signatures = materialize(
        doc_signatures.groupBy("id", "buckets").agg(F.count("*").alias("copies"))
    )
    clusters = cluster_similar_sets(
        distinct_signatures, fetch_contents, lambda content: content, threshold
    )
    clustered = materialize(with_roots(doc_signatures.select("key", "id"), clusters))
    release_scratch_tables(doc_signatures, distinct_signatures)
    canonical_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"].alias(
        "first"
    )
    return clustered.join(
        aggregate_by_key(clustered, "root", canonical_key, F.count("*").alias("size")),
        "root",
    ).select(
        "key.doc_id",
        F.col("first.doc_id").alias("class_id"),
        F.col("size").alias("class_size"),
        (F.col("key") == F.col("first")).alias("kept"),
        "key",
    )


def drop_near_duplicates(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep one row per cluster, with all its columns."""
    decisions = (
        clusters.filter("kept")
        .select("key", F.col("kept").alias("decision"))
        .distinct()
    )
    return apply_decisions(
        documents, decisions, lambda rows, is_kept: rows.filter(is_kept)
    )


def compute_weighted_shingles(
    texts: pa.LargeBinaryArray, shingle_size: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, hash and weight of each distinct shingle, ordered by text index."""
    words = split_words(texts, WHITESPACE)
    pad_positions = np.repeat(
        words.bounds[1:], np.maximum(shingle_size - words.counts, 0)
    )
    hashes = np.insert(hash_words(words.values), pad_positions, 0)
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint64), np.maximum(words.counts, shingle_size)
    )
    num_shingles = len(hashes) - shingle_size + 1
    shingles = np.zeros(num_shingles, np.uint64)
    for offset in range(shingle_size):
        shingles = mix64(shingles + hashes[offset : offset + num_shingles])
    keys = text_indices[:num_shingles] << _SHINGLE_BITS | shingles >> (
        64 - _SHINGLE_BITS
    )
    keys, counts = np.unique(
        keys[text_indices[:num_shingles] == text_indices[shingle_size - 1 :]],
        return_counts=True,
    )
    text_indices = (keys >> _SHINGLE_BITS).astype(np.int64)
    return text_indices, keys & ((1 << _SHINGLE_BITS) - 1), np.frexp(counts)[1]


def compute_dart_signatures(
    set_indices: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    sets: int,
    size: int,
) -> np.ndarray:
    """Compute each weighted set's DartMinHash signature: its lowest-rank dart in each of `size` slots.

    Darts are points of a unit-rate Poisson process on each element's weight-rank plane. They are
    shared by all sets, and hit a set when they fall below the element's weight in it. The plane is
    split into regions that double along both axes; a region's hash determines the number and
    positions of its darts. Higher-rank regions are searched only while a set has an empty slot, so
    it needs about size * log(size) darts, rather than size per element. Two sets agree in a slot
    with probability equal to their weighted Jaccard similarity.

    A dart's top 32 bits are its rank within the region, followed by 16 each for slot and weight.
    """
    signatures = np.full(sets * size, _NO_DART)
    for rank_level in itertools.count():
        if not len(set_indices):
            return signatures.reshape(sets, size)
        rank_span = 2.0 ** (max(rank_level, 1) - 2)
        min_darts = np.full(sets * size, _NO_DART)
        for weight_level in range(math.ceil(math.log2(weights.max() + 1))):
            weight_span = 2**weight_level
            eligible = np.flatnonzero(weights > weight_span - 1)
            region_hashes = mix64(
                elements[eligible]
                ^ np.uint64((rank_level << 8 | weight_level) << _SHINGLE_BITS)
            )
            region_indices, dart_indices = expand_group_indices(
                _sample_poisson(region_hashes, weight_span * rank_span)
            )
            darts = mix64(region_hashes[region_indices] + dart_indices.view(np.uint64))
            element_indices = eligible[region_indices]
            bits = darts.view(np.int64)
            is_hit = (
                weight_span - 1 + (bits & 0xFFFF) * (weight_span / 2**16)
                < weights[element_indices]
            )
            slots = set_indices[element_indices] * size + (
                (bits >> 16 & 0xFFFF) * size >> 16
            )
            np.minimum.at(min_darts, slots, np.where(is_hit, darts, _NO_DART))
        signatures = np.where(signatures == _NO_DART, min_darts, signatures)
        is_active = (signatures == _NO_DART).reshape(sets, size).any(axis=1)[
            set_indices
        ] & (weights > 0)
        set_indices = set_indices[is_active]
        elements = elements[is_active]
        weights = weights[is_active]


def _sample_poisson(hashes: np.ndarray, mean: float) -> np.ndarray:
    """Draw a Poisson count from each hash by inverse transform sampling."""
    counts = np.arange(1, mean + 10 * math.sqrt(mean) + 10)
    pmf = np.exp(np.append(0, np.cumsum(np.log(mean / counts))) - mean)
    return np.searchsorted(np.cumsum(pmf), (hashes >> 11).view(np.int64) / 2**53)

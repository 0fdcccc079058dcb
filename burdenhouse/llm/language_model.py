"""Train a recurrent language model on a full corpus and use it to score documents.

Each text is tokenized into ASCII-lowercased words followed by an end-of-sequence (EOS) token. The
network models the most frequent tokens individually and groups the rest into buckets (the `family`
column) by their first two bytes. A rare word's probability within its bucket comes from exact
corpus counts with add-one smoothing.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burdenhouse.llm.batches import (
    WHITESPACE,
    TokenizedBatch,
    to_binary_array,
    to_list_array,
    to_struct_array,
    pack,
    slices,
    split_words,
    sum_segments,
    sum_partition_vectors,
    make_text_udf,
    unpack_texts,
)
from burdenhouse.llm.recurrent import GRUNetwork
from burdenhouse.operators.staging import materialize, release_scratch_tables

# Words are never empty, so the empty token is safe to use as the EOS marker.
_EOS_TOKEN = b""
_NUM_TOKEN_BUCKETS = 251
_SLICE_BYTES = 8 << 20
# The top-k sort only considers tokens with a relative frequency of at least 1 / _MAX_SORT_SIZE.
_MAX_SORT_SIZE = 20_000_000

_PARTIAL_SCORES_SCHEMA = (
    "struct<n_tokens: bigint, n_known: bigint, log_counts: double, score: double, "
    "uncounted: array<binary>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` covers all training tokens; the rest is fixed-size and sent to tasks."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    vocabulary: "Vocabulary"
    network: GRUNetwork


def train_language_model(
    documents: DataFrame,
    hidden_size: int = 16,
    shortlist: int = 2_048,
    held_counts: int = 250_000,
    phases: int = 3,
    epochs: int = 1,
    learning_rate: float = 0.02,
) -> LanguageModel:
    """Count tokens and train a network of the given `hidden_size` on all documents.

    The network models `shortlist` tokens individually, and tasks cache the counts of the top
    `held_counts` tokens. Each epoch splits the documents into `phases` rounds. In each round,
    every task trains on its own partition starting from the shared weights, and the resulting
    weights are averaged in proportion to token count.

    A null or empty text is a single EOS token, duplicate rows are counted separately, and ties in
    token count are broken by byte order. Empty input produces a uniform model.
    """
    texts = documents.select("text")
    counts = materialize(
        texts.mapInArrow(_count_tokens, "token binary, family int, count bigint")
        .groupBy("token", "family")
        .agg(F.sum("count").alias("count"))
    )
    bucket_stats = np.zeros((2, _NUM_TOKEN_BUCKETS), np.int64)
    for bucket, *totals in (
        counts.groupBy("family").agg(F.sum("count"), F.count("*")).collect()
    ):
        bucket_stats[:, bucket] = totals
    total_tokens, distinct_tokens = bucket_stats.sum(axis=1).tolist()
    is_eos = F.col("token") == F.lit(_EOS_TOKEN)
    top_tokens = (
        counts.filter(is_eos | (F.col("count") >= total_tokens / _MAX_SORT_SIZE))
        .orderBy(is_eos.desc(), F.desc("count"), "token")
        .limit(max(held_counts, shortlist))
    )
    vocabulary = Vocabulary(top_tokens.toArrow(), bucket_stats, shortlist)
    network = GRUNetwork(vocabulary.symbol_counts, vocabulary.end, hidden_size)
    encoded = materialize(
        documents.select(
            F.pmod(F.xxhash64("doc_id"), F.lit(phases)).alias("phase"),
            make_text_udf(vocabulary.packed_symbols, "binary", _SLICE_BYTES)(
                "text"
            ).alias("run"),
        ),
        split_by="phase",
    )
    for step in range(epochs * phases):
        sequences = encoded.filter(F.col("phase") == step % phases).select("run")
        _train_phase(network, sequences, learning_rate * (1 - step / (epochs * phases)))
    release_scratch_tables(encoded)
    return LanguageModel(counts, total_tokens, distinct_tokens, vocabulary, network)


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` and two log10 probabilities for each full text.

    `score` comes from the model, and `unigram_score` is an add-one smoothed unigram baseline.
    A null or empty text is scored as a single EOS token. Rows are scored independently, and other
    columns are ignored. Frequent words are never shuffled: only words missing from the counts
    cached in each task are joined with the full counts table.
    """
    vocabulary = model.vocabulary
    network = model.network
    score_udf = make_text_udf(
        lambda texts: _compute_partial_scores(texts, vocabulary, network),
        _PARTIAL_SCORES_SCHEMA,
        _SLICE_BYTES,
    )
    partial_scores = materialize(
        documents.select("doc_id", score_udf("text").alias("partial")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "partial.*"
        )
    )
    rare_token_scores = (
        partial_scores.select("row", F.explode("uncounted").alias("token"))
        .join(model.counts.hint("shuffle_hash"), "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare"),
        )
    )
    log_normalizer = math.log10(model.train_tokens + model.distinct_tokens + 1)
    unigram_score = (
        F.col("log_counts") + F.zeroifnull("rare") - F.col("n_tokens") * log_normalizer
    )
    return partial_scores.join(rare_token_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("n_rare")).alias("n_known"),
        unigram_score.alias("unigram_score"),
        (F.col("score") + F.zeroifnull("rare")).alias("score"),
    )


class Vocabulary:
    """The most frequent tokens (EOS first), their counts and the mapping to network symbol IDs."""

    def __init__(self, top_tokens: pa.Table, bucket_stats: np.ndarray, shortlist: int):
        tokens = to_binary_array(top_tokens["token"].combine_chunks())
        self.tokens = tokens if len(top_tokens) else to_binary_array([_EOS_TOKEN])
        self.counts = (
            top_tokens["count"].to_numpy() if len(top_tokens) else np.zeros(1, np.int64)
        )
        self.listed = min(shortlist, len(self.tokens))
        shortlisted = top_tokens.slice(0, self.listed)
        buckets = shortlisted["family"].to_numpy()
        rare_counts = bucket_stats[0] - np.bincount(
            buckets, shortlisted["count"].to_numpy(), _NUM_TOKEN_BUCKETS
        )
        rare_distinct_counts = bucket_stats[1] - np.bincount(
            buckets, minlength=_NUM_TOKEN_BUCKETS
        )
        self.log_family_sizes = np.log10(rare_counts + rare_distinct_counts + 1)
        counts = np.concatenate([self.counts[: self.listed], rare_counts])
        order = np.argsort(-counts, kind="stable")
        self.symbol_counts = counts[order]
        self._symbols = np.argsort(order).astype(np.min_scalar_type(len(order)))
        self.end = int(self._symbols[0])

    def symbols(
        self, words: TokenizedBatch, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of symbol IDs with EOS after each text, and the text offsets."""
        is_shortlisted = (ranks >= 0) & (ranks < self.listed)
        symbols = self._symbols[
            np.where(
                is_shortlisted, ranks, self.listed + _assign_token_buckets(words.values)
            )
        ]
        symbols_with_eos = np.insert(symbols, words.bounds[1:], self.end)
        return symbols_with_eos, words.bounds + np.arange(len(words.bounds))

    def packed_symbols(self, texts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        words = split_words(texts, WHITESPACE, lower=True)
        symbols, offsets = self.symbols(
            words, words.numbered(self.tokens[: self.listed])
        )
        return pack(symbols.tobytes(), offsets * symbols.itemsize)


def _assign_token_buckets(tokens: pa.LargeBinaryArray) -> np.ndarray:
    data, offsets = unpack_texts(tokens)
    prefixes = np.ndarray(len(data) + 1, "<u2", data + bytes(2), strides=(1,))[
        offsets[:-1]
    ]
    length_masks = np.array([0, 0xFF, 0xFFFF], np.uint16)[
        np.minimum(np.diff(offsets), 2)
    ]
    return ((prefixes & length_masks) % _NUM_TOKEN_BUCKETS).astype(np.int32)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch["text"], 2 * _SLICE_BYTES):
            words = split_words(texts, WHITESPACE, lower=True).values
            distinct_words, counts = pc.value_counts(words).flatten()
            tokens = pa.concat_arrays([distinct_words, to_binary_array([_EOS_TOKEN])])
            columns = [
                tokens.cast(pa.binary()),
                _assign_token_buckets(tokens),
                np.append(counts, len(texts)),
            ]
            yield pa.record_batch(columns, ["token", "family", "count"])


def _train_phase(
    network: GRUNetwork, sequences: DataFrame, learning_rate: float
) -> None:
    symbol_dtype = np.min_scalar_type(len(network.class_of))

    def train_partition(batches: Iterator[pa.Array]) -> np.ndarray:
        buffers = (
            unpack_texts(chunk)[0]
            for batch in batches
            for chunk in slices(batch, _SLICE_BYTES)
        )
        n_tokens = network.train(
            (np.frombuffer(data, symbol_dtype) for data in buffers), learning_rate
        )
        return n_tokens * np.append(network.weights.flat, 1.0)

    weighted_sums = sum_partition_vectors(
        sequences, train_partition, len(network.weights.flat) + 1
    )
    if weighted_sums[-1]:
        network.weights.flat[:] = weighted_sums[:-1] / weighted_sums[-1]


def _compute_partial_scores(
    texts: pa.LargeBinaryArray, vocabulary: Vocabulary, network: GRUNetwork
) -> pa.StructArray:
    """Score texts, treating words without a cached count as unseen, and also return those words."""
    words = split_words(texts, WHITESPACE, lower=True)
    ranks = words.numbered(vocabulary.tokens)
    log_counts = np.append(np.log10(vocabulary.counts + 1), 0)[ranks]
    in_bucket_log_probs = (
        log_counts - vocabulary.log_family_sizes[_assign_token_buckets(words.values)]
    )
    in_bucket_log_probs[(ranks >= 0) & (ranks < vocabulary.listed)] = 0
    network_log_probs = network.log_likelihoods(
        *vocabulary.symbols(words, ranks)
    ) / math.log(10)
    uncached_indices = np.flatnonzero(ranks < 0)
    uncached_offsets = np.searchsorted(uncached_indices, words.bounds)
    eos_count = vocabulary.counts[0]
    return to_struct_array(
        n_tokens=words.counts + 1,
        n_known=words.counts - np.diff(uncached_offsets) + (eos_count > 0),
        log_counts=sum_segments(log_counts, words.bounds) + np.log10(eos_count + 1),
        score=network_log_probs + sum_segments(in_bucket_log_probs, words.bounds),
        uncounted=to_list_array(words.values.take(uncached_indices), uncached_offsets),
    )

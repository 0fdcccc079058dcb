"""A supervised quality classifier on averaged embeddings of hashed words and character n-grams.

The n-grams preserve case, punctuation and whitespace, since these signal low-quality text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burdenhouse.llm.batches import (
    WHITESPACE,
    hash_words,
    slices,
    split_words,
    make_text_udf,
)
from burdenhouse.llm.corpus import document_key, text_or_empty

_BUCKET_BITS = 18
_MAX_NGRAM_LENGTH = 3
_MAX_PAIR_DISTANCE = 4
# Knuth's multiplier for hashing 32-bit values.
_HASH_MULTIPLIER = np.uint32(2_654_435_761)

_MAX_EPOCHS = 30
_OUTPUT_LEARNING_RATE = 0.01
_INITIAL_ACCUMULATOR = 0.01

_WEIGHTS_SCHEMA = "embeddings binary, output binary, bias binary"


@dataclass(frozen=True)
class QualityModel:
    """An embedding per hash bucket, and a softmax layer mapping their mean to labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1. Null is treated as empty text."""
        # Mean pooling and the output layer are both linear, so each bucket reduces to one logit.
        bucket_logits = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        bias = self.bias[1] - self.bias[0]

        def predict_proba(texts: pa.LargeBinaryArray) -> pa.Array:
            mean_logits = [
                bucket_logits.take(buckets).mean(dtype=float)
                for buckets in _extract_features(texts)
            ]
            return pa.array(0.5 + 0.5 * np.tanh((np.array(mean_logits) + bias) / 2))

        return make_text_udf(predict_proba, "double")(text)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    most_examples: int = 4_000,
    most_bytes: int = 8 << 20,
    width: int = 8,
    steps: int = 10_000,
    rate: float = 20.0,
) -> QualityModel:
    """Fit the model by stochastic gradient descent to a `label` of 0 or 1 for each `doc_id`.

    Trains on a deterministic sample of at most `most_examples` untruncated texts, adding no more
    once they total `most_bytes`. Null ids and other label values are excluded. Duplicate rows count
    once, and conflicting labels for an id resolve to the lower one. With no training examples,
    every text scores 0.5.

    The features are many times larger than the texts, so feature extraction and training run in
    a single executor task. Only the weights are collected to the driver.
    """
    texts = documents.select(document_key().alias("key"), text_or_empty().alias("text"))
    valid_labels = labels.filter(F.col("label").isin(0, 1))
    sample_order = F.xxhash64("key"), "key"
    bytes_before = F.sum("bytes").over(Window.orderBy(*sample_order)) - F.col("bytes")
    sampled_keys = (
        texts.select("key", "key.doc_id", F.octet_length("text").alias("bytes"))
        .distinct()
        .join(
            valid_labels.groupBy("doc_id").agg(F.min("label").alias("label")), "doc_id"
        )
        .orderBy(*sample_order)
        .limit(most_examples)
        .select("key", "label", bytes_before.alias("before"))
        .filter(F.col("before") < most_bytes)
    )
    sample = (
        texts.join(F.broadcast(sampled_keys), "key")
        .distinct()
        .select(sample_order[0].alias("draw"), F.col("label").cast("int"), "text")
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _fit_sgd(batches, width, steps, rate)
        yield pa.record_batch(
            {name: [weights.tobytes()] for name, weights in vars(model).items()}
        )

    weight_rows = (
        sample.repartition(1).mapInArrow(fit_partition, _WEIGHTS_SCHEMA).collect()
    )
    if not weight_rows:
        return _fit_sgd([], width, steps, rate)
    embeddings, output, bias = (
        np.frombuffer(buffer, np.float32) for buffer in weight_rows[0]
    )
    return QualityModel(embeddings.reshape(-1, width), output.reshape(width, 2), bias)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and a quality `score` from 0 to 1, based only on the document's full text.

    Null and empty texts get the same score. Each row is scored independently.
    """
    return documents.select("doc_id", model.score("text").alias("score"))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep the rows whose text scores at least `threshold`, with all their columns."""
    return documents.filter(model.score("text") >= threshold)


def _extract_features(texts: pa.LargeBinaryArray) -> Iterator[np.ndarray]:
    """Yield the hash buckets of each text's words, word pairs and character n-grams (never empty).

    Nearby word pairs hash to the difference of their hashes, so all repeated words share a bucket.
    """
    words = split_words(texts, WHITESPACE)
    hashes_by_text = np.split(
        hash_words(words.values).astype(np.uint32), words.bounds[1:-1]
    )
    for text, word_hashes in zip(texts.to_pylist(), hashes_by_text, strict=True):
        padded_text = f"\n{text.decode(errors='replace')}\n"
        code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
        ngrams = [(code_points + 1) * _HASH_MULTIPLIER]
        for length in range(1, _MAX_NGRAM_LENGTH):
            ngrams.append((ngrams[-1][:-1] + code_points[length:]) * _HASH_MULTIPLIER)
        pairs = [
            word_hashes[gap:] - word_hashes[:-gap]
            for gap in range(1, _MAX_PAIR_DISTANCE + 1)
        ]
        yield np.concatenate([word_hashes, *pairs, *ngrams]) >> (32 - _BUCKET_BITS)


def _build_feature_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    for batch in slices(texts):
        for features in _extract_features(batch):
            buckets, counts = np.unique(features, return_counts=True)
            yield buckets, (counts / len(features)).astype(np.float32)


def _fit_sgd(
    batches: Iterable[pa.RecordBatch], width: int, steps: int, rate: float
) -> QualityModel:
    random = np.random.default_rng(0)
    embeddings = np.zeros((1 << _BUCKET_BITS, width), np.float32)
    output = random.normal(0, width**-0.5, (width, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    grad_sq_sums = np.full(len(embeddings), _INITIAL_ACCUMULATOR, np.float32)
    sort_keys, examples = [], []
    for batch in batches:
        sort_keys += batch["draw"].to_pylist()
        examples += zip(
            batch["label"].to_pylist(), _build_feature_bags(batch["text"]), strict=True
        )
    order = np.argsort(sort_keys)
    steps = min(steps, _MAX_EPOCHS * len(examples))
    for step in range(steps):
        if step % len(order) == 0:
            random.shuffle(order)
        label, (buckets, freqs) = examples[order[step % len(order)]]
        vectors = embeddings.take(buckets, axis=0)
        pooled = freqs @ vectors
        logits = pooled @ output + bias
        exp_logits = np.exp(logits - logits.max())
        error = exp_logits / exp_logits.sum()
        error[label] -= 1
        gradient = output @ error
        lr_decay = 1 - step / steps
        # Use AdaGrad so that n-grams common to every text do not dominate each update.
        grad_sq_sums[buckets] = updated_sums = grad_sq_sums.take(
            buckets
        ) + freqs * freqs * (gradient @ gradient)
        embeddings[buckets] = vectors - np.outer(
            freqs / np.sqrt(updated_sums), rate * lr_decay * gradient
        )
        output -= _OUTPUT_LEARNING_RATE * lr_decay * np.outer(pooled, error)
        bias -= _OUTPUT_LEARNING_RATE * lr_decay * error
    return QualityModel(embeddings, output, bias)

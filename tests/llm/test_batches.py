import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from burdenhouse.llm.batches import (
    WHITESPACE,
    to_binary_array,
    hash_words,
    slices,
    split_words,
    sum_segments,
    sum_partition_vectors,
)

texts = st.lists(st.none() | st.text("aB \n\x0b\x00é😀", max_size=30), max_size=8)
hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(texts, st.integers(1, 40))
def test_slicing_preserves_words_per_text(values, max_bytes):
    actual = []
    for chunk in slices(pa.array(values, pa.string()), max_bytes):
        words = split_words(chunk, WHITESPACE, lower=True)
        actual += [
            words.values[a:b].to_pylist()
            for a, b in zip(words.bounds, words.bounds[1:])
        ]
        ones = np.ones(len(words.values))
        assert sum_segments(ones, words.bounds).tolist() == words.counts.tolist()
    assert actual == [(value or "").encode().lower().split() for value in values]


@hypothesis_settings
@given(st.lists(st.text("a\x00", max_size=20)))
def test_word_hashes_are_deterministic_and_do_not_collide(words):
    hashes = hash_words(to_binary_array(words + words)).tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(words + words, hashes)))


def test_sums_vectors_across_partitions(spark):
    def compute_vector(batches):
        return sum(batch.to_numpy().sum() for batch in batches) * np.arange(9_000)

    total = sum_partition_vectors(spark.range(0, 4, 1, 6), compute_vector, 9_000)
    assert total.tolist() == list(range(0, 54_000, 6))

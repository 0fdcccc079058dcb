import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from burdenhouse.llm.corpus import read_corpus
from burdenhouse.llm.token_counts import (
    PrefixScoreTrie,
    count_tokens,
    load_piece_scores,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents

PIECES = {"a": -2.3, "b": -2.9, "ab": -3.7, "ba": -4.1, "bab": -5.3, "aaab": -6.1}


def segmentations(word):
    for separators in itertools.product(("", " "), repeat=len(word) - 1):
        pieces = "".join(map("".join, zip(word, (*separators, "")))).split()
        if set(pieces) <= PIECES.keys():
            yield len(pieces), sum(map(PIECES.get, pieces))


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", min_size=1, max_size=8)), st.integers(0, 30))
def test_trie_finds_optimal_segmentation_for_any_node_limit(words, max_nodes):
    trie = PrefixScoreTrie(PIECES, max_nodes)
    for word in words:
        count, score = trie.insert(word)
        assert score == pytest.approx(max(score for _, score in segmentations(word)))
        assert (count, pytest.approx(score)) in segmentations(word)


def test_shared_prefix_is_scored_once():
    trie = PrefixScoreTrie(PIECES, 100)
    for word in ("abab", "abaa", "ab"):
        trie.insert(word)
    assert len(trie) == 5


def test_tie_break_prefers_longer_last_piece():
    assert PrefixScoreTrie({"a": -1.0, "aa": -2.0}, 100).insert("aa") == (1, -2.0)


def test_counts_match_unigram_tokenizer_on_full_texts(spark, small_dir):
    scores = load_piece_scores()
    fallback = [("<unk>", 0.0), *((f"<0x{byte:02X}>", 0.0) for byte in range(256))]
    tokenizer = Tokenizer(
        models.Unigram([*fallback, *scores.items()], 0, byte_fallback=True)
    )
    sample = (
        read_corpus(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    rows = [*EDGE_CASE_DOCUMENTS, (12, "a▁b    c"), *map(tuple, sample)]
    result = count_tokens(
        documents(spark, rows, clashing=True), scores, most_nodes=5_000
    )
    assert [(row.doc_id, row.n_tokens) for row in result.collect()] == [
        (doc_id, len(tokenizer.encode(f" {text}".replace(" ", "▁"))) if text else 0)
        for doc_id, text, *_ in rows
    ]

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from burdenhouse.llm import decontamination
from burdenhouse.llm.batches import NON_ALPHANUMERIC, to_binary_array, split_words
from burdenhouse.llm.corpus import read_corpus
from burdenhouse.llm.decontamination import (
    lcs_length,
    drop_contaminated_documents,
    find_leaks,
)
from burdenhouse.llm.latent_index import Passages, fit_index
from burdenhouse.llm.line_dedup import dedup_lines
from burdenhouse.llm.queries import benchmark_leaks
from burdenhouse.session import session_settings
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import collect_sorted_tuples


def reference_lcs_length(query, candidate):
    row = [0] * (len(query) + 1)
    for term in candidate:
        prev_row, row = row, [0]
        for i, query_term in enumerate(query):
            row.append(
                prev_row[i] + 1 if query_term == term else max(row[-1], prev_row[i + 1])
            )
    return row[-1]


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3)), st.lists(st.integers(0, 4)))
def test_bit_parallel_lcs_matches_dynamic_programming(query, candidate):
    assert lcs_length(query, candidate) == reference_lcs_length(query, candidate)


def test_flags_exactly_the_documents_containing_benchmark_items(spark, corpus):
    docs, items = (
        read_corpus(spark, corpus, n).collect() for n in ("documents", "benchmark")
    )
    item_texts = [" ".join(words_of(item.text)) for item in items if item.text]
    normalized_docs = [(row.doc_id, " ".join(words_of(row.text))) for row in docs]
    expected = [
        (doc_id, any(item_text in text for item_text in item_texts))
        for doc_id, text in normalized_docs
    ]
    actual = collect_sorted_tuples(
        benchmark_leaks(spark, corpus), "doc_id", "contaminated"
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert any(contaminated for _, contaminated in actual)


def test_low_rank_index_has_high_recall_against_brute_force(spark, sample_dir):
    rng = random.Random(4)
    rows = read_corpus(spark, sample_dir, "documents").filter("lang = 'en'").collect()
    words = [word for row in rows for word in words_of(row.text)[:100]]
    items = [" ".join(rng.choices(words, k=rng.randrange(15, 50))) for _ in range(300)]
    noise = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in items]
    copies = [
        replace_random_words(item, n, len(item.split()) * (n % 4) // 10)
        for n, item in enumerate(items)
    ]
    texts = [f"{noise[n]} {copy} {noise[n - 1]}" for n, copy in enumerate(copies)]
    expected = {
        (doc_id, item_id)
        for item_id, item in enumerate(map(str.split, items))
        for doc_id, copy in enumerate(map(str.split, copies))
        if lcs_length(item, copy) >= 0.7 * len(item)
    }
    benchmark = spark.createDataFrame(enumerate(items), "item_id long, text string")
    leaks = find_leaks(documents(spark, [*texts, *noise]), benchmark, rank=96)
    actual = set(collect_sorted_tuples(leaks, "doc_id", "item_id"))
    assert actual <= expected and len(actual) >= 0.97 * len(expected) >= 290


def test_flags_paraphrases_only_with_answer_and_partial_quotes_of_long_items(spark):
    question = generate_text("question", 30)
    story = generate_text("story", 320)
    paraphrase = replace_random_words(question, "reworded", 12)
    texts = [
        f"{generate_text(0, 50)} {paraphrase} It is: Forty-Two!",
        f"{generate_text(1, 50)} {paraphrase} It is: seven!",
        " ".join(sorted(question.split())) + " forty two",
        f"{generate_text(3, 20_000)} {' '.join(story.split()[100:170]).upper()}",
        "yes it is",
    ]
    items = [(1, question, "forty two")] * 2 + [(2, story, None), (3, "yes", "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string, answer string")
    df = documents(spark, texts, clashing=True)
    leaks = find_leaks(df, benchmark, block_chars=100)
    assert collect_sorted_tuples(leaks, "doc_id", "item_id", "has_answer") == [
        (0, 1, True),
        (3, 2, False),
    ]
    clean_rows = sorted(drop_contaminated_documents(df, leaks).collect())
    assert [(row.doc_id, row[5:]) for row in clean_rows] == [
        (n, CONFLICTING_COLUMNS) for n in (1, 2, 4)
    ]


def test_flags_13_gram_overlap_at_any_item_offset(spark):
    items = [generate_text(("item", length), length) for length in (30, 59, 130)]
    excerpts = [
        (item_id, words[start : start + length])
        for item_id, words in enumerate(map(str.split, items))
        for length in (12, 13, 20, 40)
        for start in range(len(words) - length + 1)
    ]
    texts = [
        " ".join([generate_text(n, n % 70), *words, generate_text(-n, n % 3)])
        for n, (_, words) in enumerate(excerpts)
    ]
    # N-gram matches must not span document boundaries.
    texts += [
        " ".join(items[2].split()[start : start + 10]) for start in range(0, 50, 10)
    ]
    benchmark = spark.createDataFrame(enumerate(items), "item_id long, text string")
    leaks = find_leaks(documents(spark, texts), benchmark, rank=2)
    expected = [
        (n, item_id, len(words) / len(items[item_id].split()))
        for n, (item_id, words) in enumerate(excerpts)
        if len(words) >= 13
    ]
    actual = collect_sorted_tuples(leaks, "doc_id", "item_id", "overlap")
    assert len(actual) == len(expected) and actual == expected
    assert all(-1 <= row.cosine <= 1 for row in leaks.collect())


def test_flags_partial_item_remaining_after_line_dedup(spark):
    lines = [generate_text(("line", n), 20) for n in range(3)]
    item = "\n".join(lines)
    deduped_df = dedup_lines(
        documents(spark, [lines[0], lines[2], item, generate_text("clean", 60)])
    )
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert collect_sorted_tuples(deduped_df.filter("doc_id = 2"), "text") == [
        (lines[1],)
    ]
    assert collect_sorted_tuples(
        drop_contaminated_documents(deduped_df, find_leaks(deduped_df, benchmark)),
        "doc_id",
    ) == [(3,)]


def test_query_matches_itself_with_cosine_similarity_one(spark):
    texts = [generate_text(n, 20) for n in range(5)]
    vocabulary = split_words(to_binary_array(texts), NON_ALPHANUMERIC).values.unique()
    passages = Passages.of(to_binary_array(texts), vocabulary)
    index = fit_index(
        documents(spark, texts).select("text"), vocabulary, passages.segments, 5, 99
    )
    matches = list(index.search(passages, least_cosine=0.1, least_share=0.1))
    assert np.allclose(matches, [(n, 0, n, 1) for n in range(5)])


def test_benchmark_read_job_count_does_not_grow_with_partitions(spark, as_if_large):
    items = spark.range(200).selectExpr("id AS item_id", "concat('item ', id) AS text")
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "reading items")
    with session_settings(spark, {"spark.sql.shuffle.partitions": 50}):
        (block,) = decontamination._iter_benchmark_blocks(items, 150_000)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert [item.item_id for item in block] == list(range(200))
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("reading items")) < 5


def test_benchmark_pagination_yields_distinct_items_in_order(spark, monkeypatch):
    rows = [
        (None, "a"),
        (None, "b"),
        (None, "é"),
        (-1, ""),
        (1, "a"),
        (1, "b"),
        (1, "c"),
        (2, "a"),
    ]
    items = spark.createDataFrame(rows[::-1] * 3, "item_id bigint, text string")
    monkeypatch.setattr(decontamination, "_PAGE_ITEMS", 2)
    blocks = [
        [item[:2] for item in block]
        for block in decontamination._iter_benchmark_blocks(items, 5)
    ]
    assert blocks == [rows[:3], rows[3:6], rows[6:]]

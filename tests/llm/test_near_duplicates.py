from collections import Counter

import numpy as np
import pytest

from burdenhouse.llm.corpus import read_corpus
from burdenhouse.llm.near_duplicates import (
    compute_dart_signatures,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    components,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("elements", [1, 30, 20_000])
def test_signature_collision_rate_matches_weighted_jaccard_similarity(elements):
    weights = np.random.default_rng(elements).exponential(3, (2, elements))
    set_ids = np.repeat([0, 1], elements)
    element_ids = np.tile(np.arange(elements, dtype=np.uint64), 2)
    left_sig, right_sig = compute_dart_signatures(
        set_ids, element_ids, weights.ravel(), sets=2, size=4_000
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (left_sig == right_sig).mean() == pytest.approx(similarity, abs=0.03)
    (unbatched_sig,) = compute_dart_signatures(
        set_ids[:elements], element_ids[:elements], weights[0], 1, 4_000
    )
    assert (unbatched_sig == left_sig).all()


def weighted_set(text):
    words = text.lower().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {
        (shingle, level)
        for shingle, n in counts.items()
        for level in range(n.bit_length())
    }


def test_clusters_match_all_pairs_comparison(spark, small_dir):
    texts = [row.text for row in read_corpus(spark, small_dir, "documents").collect()]
    texts += [
        replace_random_words(generate_text("hot", 150), n, n % 6) for n in range(120)
    ]
    for step in range(8):
        texts.append(
            replace_random_words(
                texts[-1] if step else generate_text("chain", 200), ("chain", step), 3
            )
        )
    roots = components(
        [*map(weighted_set, texts)], lambda a, b: len(a & b) >= 0.8 * len(a | b)
    )
    clusters = cluster_near_duplicates(documents(spark, texts)).drop("key")
    expected = [(n, root, roots.count(root), n == root) for n, root in enumerate(roots)]
    assert collect_sorted_tuples(clusters) == expected
    assert len(set(roots[-8:])) == 1 and len(set(roots[200:-8])) > 5


def test_handles_edge_cases_and_keeps_one_row_per_cluster(spark):
    df = documents(spark, [*EDGE_CASE_DOCUMENTS, (None, "WORD\n")], clashing=True)
    clusters = cluster_near_duplicates(df)
    assert collect_sorted_tuples(clusters.filter("class_size > 1").drop("key")) == [
        *[(1, 1, 3, True), (2, 1, 3, False), (3, 1, 3, False), (4, 4, 2, True)],
        *[
            (10, 10, 3, True),
            (10, 10, 3, True),
            (11, 10, 3, False),
            (None, 4, 2, False),
        ],
    ]
    deduped_rows = drop_near_duplicates(df, clusters).collect()
    assert Counter(row.doc_id for row in deduped_rows) == Counter(
        [1, *range(4, 11), 10, None, -(2**63)]
    )
    assert {row[5:] for row in deduped_rows} == {CONFLICTING_COLUMNS}

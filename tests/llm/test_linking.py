import random

from pyspark.sql import functions as F

from burdenhouse.llm import linking
from burdenhouse.llm.linking import cluster_similar_sets, union_find
from burdenhouse.operators.staging import materialize
from tests.llm.support import components


def cluster_roots(spark, sets, buckets, **options):
    rows = [(n, sorted(elements), buckets[n]) for n, elements in enumerate(sets)]
    df = spark.createDataFrame(
        rows, "id long, content array<long>, buckets array<long>"
    )
    table = materialize(df.coalesce(1).withColumn("copies", F.lit(1)))

    def fetch_content(ids):
        return table.select("id", "content").join(ids, "id")

    roots = dict(
        cluster_similar_sets(
            table, fetch_content, lambda content: content, 0.8, **options
        ).collect()
    )
    return [roots.get(n, n) for n in range(len(sets))]


def test_union_find_handles_long_paths_and_large_star_graphs(spark):
    path = random.Random(5).sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((9_999, leaf) for leaf in range(1_000, 1_500)),
        (500, 500),
    ]
    df = spark.createDataFrame(edges, "one long, other long").coalesce(1)
    expected = dict.fromkeys(range(-99, 100), -100) | dict.fromkeys(
        range(1_001, 1_500), 1_000
    )
    assert sorted(union_find(df).collect()) == [*expected.items(), (9_999, 1_000)]


def test_clusters_match_all_pairs_comparison_within_buckets(spark, as_if_large):
    rng = random.Random(6)
    sets = [
        {
            *rng.sample(range(n % 3 * 4, n % 3 * 4 + 24), 21),
            *range(100 * n, 100 * n + n % 4),
        }
        for n in range(1, 121)
    ]
    buckets = [[n % 2, 10 + rng.randrange(20)] for n in range(len(sets))]

    def is_linked(left, right):
        return {*left[1]} & {*right[1]} and len(left[0] & right[0]) >= 0.8 * len(
            left[0] | right[0]
        )

    expected = components(list(zip(sets, buckets)), is_linked)
    assert 10 < len(set(expected)) < 100
    assert cluster_roots(spark, sets, buckets) == expected


def test_comparison_count_is_linear_for_skewed_bucket(spark, monkeypatch):
    pair_counts = []
    original_similar_pairs = linking._similar_pairs

    def similar_pairs_spy(pairs, *args):
        pair_counts.append(pairs.select(F.count("*")).first()[0])
        return original_similar_pairs(pairs, *args)

    monkeypatch.setattr(linking, "_similar_pairs", similar_pairs_spy)
    # Near-duplicates, sets just below the similarity threshold, and sets with only a small overlap.
    edit_counts = [1, 5, 25] * 100
    sets = [
        {*range(k, 40), *range(100 * n, 100 * n + k)}
        for n, k in enumerate(edit_counts, 1)
    ]
    sets.append(set(range(40)))
    assert len(set(cluster_roots(spark, sets, [[0]] * len(sets)))) == 201
    assert sum(pair_counts) < 2 * len(sets)

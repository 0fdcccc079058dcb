import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from burdenhouse.llm import mixing
from burdenhouse.llm.mixing import (
    LANDING_UNITS,
    run_flight_phase,
    plan_mix,
    apply_mix_plan,
)
from burdenhouse.llm.queries import source_mix
from tests.llm.support import CONFLICTING_COLUMNS, documents
from tests.support import collect_sorted_tuples


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = rng.choice([0.0, 5, 5, 40, 900], 40)
    inclusion_probs = rng.random(40)
    samples = np.array(
        [run_flight_phase(inclusion_probs, sizes, rng) for _ in range(1_500)]
    )
    assert samples @ sizes == pytest.approx(inclusion_probs @ sizes)
    assert samples.sum(axis=1) == pytest.approx(inclusion_probs.sum())
    assert (samples % 1 > 0).sum(axis=1).max() <= LANDING_UNITS
    assert samples.mean(axis=0) == pytest.approx(inclusion_probs, abs=0.05)


def test_targets_follow_weights_capped_at_twice_source_size(spark, corpus):
    rows = source_mix(spark, corpus).collect()
    sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
    docs = spark.read.parquet(f"{corpus}/documents.parquet").collect()
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(
        (row.doc_id, len((row.text or "").encode().split())) for row in docs
    )
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, 1.5 * sizes.total()
    while weights:
        targets |= {
            s: budget * weight / sum(weights.values()) for s, weight in weights.items()
        }
        capped = [source for source in weights if targets[source] > 2 * sizes[source]]
        targets |= {source: 2 * sizes[source] for source in capped}
        budget -= sum(targets[source] for source in capped)
        weights = {
            s: weight for s, weight in weights.items() if capped and s not in capped
        }
    for source in sizes:
        source_rows = [row for row in rows if row.source == source]
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert all(
            row[2:4] == (sizes[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        deviation = abs(sum(row.taken for row in source_rows) - targets[source])
        assert deviation <= max(row.size for row in source_rows) / 2


def test_skewed_source_is_balanced_across_groups_regardless_of_row_order(
    spark, as_if_large
):
    rng = random.Random(2)
    sources = ["hot", "hot", "hot", None, "unweighted"]
    rows = [(n, "w " * rng.randrange(200), sources[n % 5]) for n in range(500)]
    rows += rows[:3]
    weights = spark.createDataFrame(
        [("hot", 1), (None, 1)], "source string, weight int"
    )
    df = documents(spark, rows, clashing=True)
    reversed_df = documents(spark, rows[::-1])
    plan, reversed_plan = (
        plan_mix(input_df, weights, 0.6, group_size=64)
        for input_df in (df, reversed_df)
    )
    assert collect_sorted_tuples(plan, "doc_id", "copies") == collect_sorted_tuples(
        reversed_plan, "doc_id", "copies"
    )
    plan_rows, copies = plan.collect(), Counter()
    for source in set(sources):
        source_rows = [row for row in plan_rows if row.source == source]
        assert (source_rows[0].target == 0) == (source == "unweighted")
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=10
        )
        expected_copies = (
            len(source_rows) * source_rows[0].target / source_rows[0].source_size
        )
        assert sum(row.copies for row in source_rows) == pytest.approx(
            expected_copies, abs=1
        )
    for row in plan_rows:
        copies[row.doc_id] += row.copies
    mix = apply_mix_plan(df, plan).collect()
    assert Counter(row.doc_id for row in mix) == copies
    assert len({(row.doc_id, row.copy) for row in mix}) == len(mix)
    assert {row[5:-1] for row in mix} == {CONFLICTING_COLUMNS}


def test_heavily_duplicated_row_is_distributed_across_groups_and_tasks(
    spark, monkeypatch
):
    max_group_sizes = []
    original_materialize = mixing.materialize

    def materialize_spy(input_df):
        table = original_materialize(input_df)
        if "group" in table.columns:
            max_group_sizes.append(
                max(Counter(table.select("group").collect()).values())
            )
        return table

    monkeypatch.setattr(mixing, "materialize", materialize_spy)
    rows = [(None, "the same again", "a")] * 1_001 + [
        (n, "w " * n, "a") for n in range(99)
    ]
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    df = documents(spark, rows)
    reversed_df = documents(spark, rows[::-1])
    plan, reversed_plan = (
        plan_mix(input_df, weights, 1.5, group_size=100)
        for input_df in (df, reversed_df)
    )
    assert max(max_group_sizes) <= 300
    assert Counter(plan.collect()) == Counter(reversed_plan.collect())
    plan_rows = plan.collect()
    assert Counter(row.doc_id for row in plan_rows) == Counter(row[0] for row in rows)
    total_words = 3 * 1_001 + sum(range(99))
    assert {(row.source_size, row.target) for row in plan_rows} == {
        (total_words, 1.5 * total_words)
    }
    assert sum(row.copies * row.size for row in plan_rows) == pytest.approx(
        1.5 * total_words, abs=49
    )

    mix = apply_mix_plan(df, plan, run_length=50).withColumn(
        "task", F.spark_partition_id()
    )
    duplicates = [row for row in mix.collect() if row.doc_id is None]
    expected_copies = sum(row.copies for row in plan_rows if row.doc_id is None)
    assert sorted(row["copy"] for row in duplicates) == list(
        range(1, expected_copies + 1)
    )
    assert max(Counter(row.task for row in duplicates).values()) < expected_copies / 2

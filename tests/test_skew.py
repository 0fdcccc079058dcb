"""Test that hot keys are split across tasks and results match plain joins and window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from burdenhouse.operators.ordering import (
    with_adjacent_rows,
    top_n_per_group,
    with_row_number,
)
from burdenhouse.operators.skew import Lookup, estimate_tasks_per_key
from burdenhouse.sources.dumps import packed_dump_rows
from burdenhouse.sources.tables import read_table
from tests.support import (
    add_parquet_file,
    get_executed_plan,
    settings,
    collect_sorted_tuples,
)

ROW_COUNT = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id % 500 END AS key"
    return spark.range(0, ROW_COUNT, 1, 12).selectExpr(
        "id", key_expr, "xxhash64(id) AS rank"
    )


@pytest.fixture
def labels(spark):
    return spark.range(400).selectExpr("id AS key", "string(id) AS label")


def largest_partition_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(as_if_large, skewed, labels, how):
    joined = Lookup.of(labels, "key").join_to(skewed, how)
    assert collect_sorted_tuples(joined) == collect_sorted_tuples(
        skewed.join(labels, "key", how)
    )


def test_salted_join_spreads_identical_rows_across_partitions(
    as_if_large, skewed, labels
):
    keys_df = skewed.select("key")
    assert largest_partition_share(keys_df.join(labels, "key", "left")) > 1 / 3
    assert (
        largest_partition_share(Lookup.of(labels, "key").join_to(keys_df, "left"))
        < 1 / 4
    )


def test_lookup_with_few_large_rows_is_not_broadcast(spark, skewed):
    large_rows_df = spark.range(70).selectExpr(
        "id AS key", "struct(repeat('x', 1000000)) AS nested"
    )
    lookup = Lookup.of(large_rows_df, "key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Broadcast" not in get_executed_plan(lookup.join_to(skewed).select("id"))


def test_lookup_is_broadcast_only_within_row_limit(as_if_large, skewed, labels):
    assert "Broadcast" not in get_executed_plan(
        Lookup.of(labels, "key").join_to(skewed)
    )
    skewed.sparkSession.conf.set("spark.burdenhouse.broadcastRows", 400)
    assert "BroadcastHashJoin" in get_executed_plan(
        Lookup.of(labels, "key").join_to(skewed)
    )


def test_uniformly_distributed_keys_are_not_split(as_if_large, skewed):
    assert estimate_tasks_per_key(skewed, ["id"]) is None


@pytest.mark.parametrize("group", [["key"], []])
def test_row_numbers_match_window_function(as_if_large, skewed, group):
    numbered = with_row_number(skewed, group, [F.desc("rank")], "number")
    window = Window.partitionBy(*group).orderBy(F.desc("rank"))
    assert collect_sorted_tuples(numbered) == collect_sorted_tuples(
        skewed.withColumn("n", F.row_number().over(window))
    )


def test_row_numbering_splits_skewed_group_across_partitions(as_if_large, skewed):
    skewed.sparkSession.conf.set("spark.burdenhouse.broadcastRows", ROW_COUNT)
    assert (
        largest_partition_share(with_row_number(skewed, ["key"], ["rank"], "number"))
        < 1 / 4
    )


def test_adjacent_rows_match_window_lag_and_lead(as_if_large, skewed):
    adjacent_df = with_adjacent_rows(
        skewed.union(skewed.limit(100)), ["key"], ["rank"], ["id"]
    )
    window = Window.partitionBy("key").orderBy("rank")
    window_columns = [
        expr.over(window) for expr in (F.row_number(), F.lag("id"), F.lead("id"))
    ]
    actual = collect_sorted_tuples(
        adjacent_df, "id", "position", "previous.id", "next.id"
    )
    assert actual == collect_sorted_tuples(skewed, "id", *window_columns)


def test_large_file_rows_are_evenly_partitioned(spark, tmp_path):
    for file_id, row_count in enumerate([1, 200_000]):
        content = b"INSERT INTO t VALUES (1, 2);" * row_count
        add_parquet_file(
            tmp_path, "dump_files", [dict(file_id=file_id, content=content)]
        )
    parsed = packed_dump_rows(read_table(spark, str(tmp_path), "dump_files"))
    assert largest_partition_share(parsed) < 1.1 / spark.sparkContext.defaultParallelism


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    plan = get_executed_plan(top_n_per_group(skewed, ["key"], ["rank"], 3))
    assert "Partial" in plan[plan.index("Exchange") :]

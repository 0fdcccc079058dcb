from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from burdenhouse.errors import StoreError
from burdenhouse.operators.hierarchy import roll_up
from burdenhouse.operators.staging import (
    materialize,
    release_scratch_tables,
    scratch_scope,
    get_shared_dir,
)
from burdenhouse.sinks.store import TableStore


def publish(store, **row_counts):
    with store.publishing() as draft:
        draft.replace_all(
            {
                name: store.spark.range(row_count)
                for name, row_count in row_counts.items()
            }
        )


def test_publish_is_atomic_and_readers_have_snapshot_isolation(spark, store):
    publish(store, a=1, b=1, c=1)
    snapshot = store.current()
    with store.publishing() as draft:
        draft.replace("a", spark.range(2))
        draft.append("b", spark.range(2))
        assert store.current().read("a").count() == 1
    assert [store.current().read(name).count() for name in "abc"] == [2, 3, 1]
    assert snapshot.read("b").count() == store.version(1).read("b").count() == 1


def test_failed_write_publishes_nothing_and_removes_only_its_own_files(spark, store):
    publish(store, a=1)
    Path(str(store), "notes.txt").write_text("not the store's")
    paths_before = set(Path(str(store)).rglob("*"))
    failing_df = spark.range(1).selectExpr(
        "if(id = 0, raise_error('broken'), id) AS id"
    )
    with pytest.raises(PySparkException), store.publishing() as draft:
        draft.replace_all({"a": spark.range(5), "b": failing_df})
    assert set(Path(str(store)).rglob("*")) == paths_before


def test_concurrent_write_conflict_rejects_second_commit(spark, store):
    with pytest.raises(StoreError, match="another run"), store.publishing() as draft:
        draft.replace("a", spark.range(1))
        publish(store, a=2)
    assert store.current().read("a").count() == 2


def test_stale_paths_exclude_retained_versions_and_in_progress_writes(spark, store):
    assert store.stale_paths(1) == []
    publish(store, a=1, b=1)
    publish(store, a=2)
    with store.publishing() as draft:
        draft.replace("a", spark.range(3))
        assert store.stale_paths(2) == []
        stale = [*store.version(1).parts("a"), "versions/000000000001.json"]
        assert store.stale_paths(1) == [f"{store}/{path}" for path in stale]


def test_split_write_populates_tables_and_retains_shared_dir_while_referenced(
    spark, store
):
    df = spark.range(3).selectExpr(
        "id", "-id AS minus", "if(id = 0, 'a', 'ab') AS target"
    )
    with store.publishing() as draft:
        columns_by_table = {"a": ["id"], "ab": ["minus", "id"], "none": ["minus"]}
        assert draft.replace_split(df, "target", columns_by_table).count() == 3
    version = store.current()
    assert {
        name: version.read(name).columns for name in version.tables
    } == columns_by_table
    actual = [sorted(version.read(name).collect()) for name in columns_by_table]
    assert actual == [[(0,)], [(-2, 2), (-1, 1)], []]
    publish(store, a=1)
    assert not [path for path in store.stale_paths(1) if "/split-" in path]
    publish(store, ab=1)
    assert len([path for path in store.stale_paths(1) if "/split-" in path]) == 1


@pytest.mark.parametrize(
    ("size", "marked"), [(0, []), (1, []), (3, [(1, -1), (2, -2)])]
)
def test_replace_marked_returns_marked_rows_and_omits_marker_column_from_table(
    spark, store, size, marked
):
    df = spark.range(size).selectExpr("id", "nullif(-id, 0) AS minus")
    with store.publishing() as draft:
        assert sorted(draft.replace_marked("a", df, "minus").collect()) == marked
    assert sorted(store.current().read("a").collect()) == [
        (row_id,) for row_id in range(size)
    ]


def test_reading_unpublished_table_or_version_raises(store):
    with pytest.raises(StoreError, match="no table"):
        store.current().read("a")
    with pytest.raises(StoreError, match="no version"):
        store.version(3)


def test_store_root_accepts_uri_with_spaces(spark, tmp_path):
    store = TableStore(spark, f"file://{tmp_path}/my store/")
    publish(store, a=2)
    publish(store, a=3)
    assert (store.current().number, store.current().read("a").count()) == (2, 3)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_cleanup_releases_only_scratch_tables_and_loops_release_intermediates(
    spark, store
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    chain = spark.range(9).selectExpr("id", "id - 1 AS parent", "1 AS amount")
    with scratch_scope():
        roll_up(chain, "id", "parent", ["amount"])
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 2
    assert set(checkpoint_dir.iterdir()) == paths_before
    publish(store, a=2)
    published = store.current().read("a")
    release_scratch_tables(published)
    assert published.count() == 2


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StoreError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))

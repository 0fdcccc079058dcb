"""Manage scratch storage and materialize intermediate results to avoid recomputation."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenhouse.errors import StoreError
from burdenhouse.session import session_settings
from burdenhouse.sinks.locations import Location
from burdenhouse.sinks.store import TableStore

# Once a table is written, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Above this many open files, a task falls back to sorting its rows by output partition.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 16}

_SCRATCH_LOCATIONS: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()
_SCRATCH_SCOPE: ContextVar[list[DataFrame] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors reach: the session's `spark.checkpoint.dir`.

    Only a session on a single machine may go without; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise StoreError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="burdenhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def open_store(spark: SparkSession, root: str | None, job_name: str) -> TableStore:
    """Open the store at `root`, defaulting to a new store for the job in the shared directory."""
    return TableStore(spark, root or new_scratch_path(spark, job_name))


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes a table's shuffle files once it is written."""
    return session_settings(spark, _SHUFFLE_CLEANUP_CONF)


def concurrent_output_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which tasks write several partitions at once without sorting first."""
    return session_settings(spark, _CONCURRENT_WRITERS_CONF)


def materialize(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write `rows` to a scratch table and return it. It lasts until released or the run ends.

    This truncates the lineage and survives executor loss. Parquet also gives downstream
    readers column pruning, and partition pruning on `split_by`.
    """
    spark = rows.sparkSession
    location = Location(spark, new_scratch_path(spark, "scratch"))
    with shuffle_cleanup(spark):
        rows.write.parquet(location.path, partitionBy=split_by)
    location.remove_at_exit()
    table = spark.read.schema(rows.schema).parquet(location.path)
    _SCRATCH_LOCATIONS[table] = location
    if (scope := _SCRATCH_SCOPE.get()) is not None:
        scope.append(table)
    return table


def release_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if location := _SCRATCH_LOCATIONS.pop(table, None):
            location.remove()


@contextmanager
def scratch_scope() -> Iterator[list[DataFrame]]:
    """Track the scratch tables created in a block or function and delete them on exit.

    Remove a table from the yielded list to keep it.
    """
    created_tables: list[DataFrame] = []
    token = _SCRATCH_SCOPE.set(created_tables)
    try:
        yield created_tables
    finally:
        _SCRATCH_SCOPE.reset(token)
        release_scratch_tables(*created_tables)


def evaluate_once(**columns: Column) -> Column:
    """Wrap columns for a `select` so that downstream filters and lambdas reuse their values.

    Otherwise Catalyst inlines a column's expression into each predicate that uses it,
    reparsing the same text every time. Codegen also starts a new method here, which keeps
    wide projections small enough for the JVM to compile.
    """
    return F.inline(F.array(F.struct(*columns.values()))).alias(*columns)

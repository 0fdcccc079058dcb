"""A versioned store of Parquet tables with atomic multi-table commits.

Spark writes each table to a new directory, and a small manifest then lists the directories
that make up the next version. A run that fails or is aborted before that leaves the previous
version current, and readers keep the snapshot they opened. A store supports one writer at a time.

    <root>/versions/000000000007.json
    <root>/data/<run>/<table>-<part>/*.parquet
"""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from burdenhouse.errors import StoreError
from burdenhouse.sinks.locations import Location

_VERSION_GLOB = "[0-9]" * 12


class Version:
    """A snapshot of a store's tables. Version 0 is the empty store before the first load."""

    def __init__(self, store: "TableStore", number: int, tables: dict[str, dict]):
        self.store = store
        self.number = number
        self.tables = tables

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def parts(self, table: str) -> list[str]:
        """Return a table's data directories, oldest first, relative to the store's root."""
        return self.tables[table]["parts"] if table in self else []

    def read(self, table: str) -> DataFrame:
        if table not in self:
            raise StoreError(f"no table {table} is published in {self.store}")
        return self._read_parts(table, self.parts(table))

    def _read_parts(self, table: str, parts: list[str]) -> DataFrame:
        schema = StructType.fromJson(self.tables[table]["schema"])
        if not parts:
            return self.store.spark.createDataFrame([], schema).limit(0)
        paths = [f"{self.store.root.path}/{part}" for part in parts]
        return self.store.spark.read.schema(schema).parquet(*paths)


class Draft(Version):
    """The uncommitted version that follows `base`. It is visible only to its writer."""

    def __init__(self, base: Version, keep_tables: bool):
        super().__init__(
            base.store, base.number + 1, dict(base.tables) if keep_tables else {}
        )
        self.base = base
        self.folder = f"data/{self.number:012d}-{uuid.uuid4().hex}"

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the written rows."""
        return self._write(table, df, kept=[])

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append `df` to the table, creating it if needed, and return the written rows."""
        return self._write(table, df, kept=self.parts(table))

    def replace_all(
        self, tables: Mapping[str, DataFrame], marker_column: str | None = None
    ) -> dict[str, DataFrame]:
        """Overwrite several tables, running their Spark jobs concurrently.

        DataFrames that contain `marker_column` are written with `replace_marked`. Returns the
        result of each write, keyed by table name.
        """

        def replace_table(table: str, df: DataFrame) -> DataFrame:
            if marker_column in df.columns:
                return self.replace_marked(table, df, marker_column)
            return self.replace(table, df)

        return self._side_by_side(replace_table, tables)

    def append_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Append to several tables concurrently and return the rows written to each."""
        return self._side_by_side(self.append, tables)

    def replace_marked(
        self, table: str, df: DataFrame, marker_column: str
    ) -> DataFrame:
        """Overwrite the table with `df` and return the rows where `marker_column` is not null.

        The table's schema excludes `marker_column`. Marked rows get their own partition, so
        reading them back prunes all other files.
        """
        part = self._new_part(table)
        location = self.store.root / part
        flagged_df = df.withColumn("is_marked", df[marker_column].isNotNull())
        flagged_df.write.parquet(location.path, partitionBy="is_marked")
        parts = [
            f"{part}/{partition_dir}"
            for partition_dir in location.matches("is_marked=*")
        ]
        self.tables[table] = {
            "schema": df.drop(marker_column).schema.jsonValue(),
            "parts": parts,
        }
        written_df = self.store.spark.read.schema(flagged_df.schema).parquet(
            location.path
        )
        return written_df.filter("is_marked").drop("is_marked")

    def replace_split(
        self,
        df: DataFrame,
        partition_column: str,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> DataFrame:
        """Overwrite several tables in a single pass and return all written rows.

        Each row is routed to the table named in its `partition_column`. Each table exposes only
        the columns listed for it in `columns_by_table`.
        """
        output_dir = f"{self.folder}/split-{uuid.uuid4().hex[:8]}"
        location = self.store.root / output_dir
        df.write.parquet(location.path, partitionBy=partition_column)
        written_df = self.store.spark.read.schema(df.schema).parquet(location.path)
        partition_dirs = location.matches(f"{partition_column}=*")
        for table, column_names in columns_by_table.items():
            schema = StructType([df.schema[name] for name in column_names])
            parts = [
                f"{output_dir}/{part}"
                for part in partition_dirs
                if part == f"{partition_column}={table}"
            ]
            self.tables[table] = {"schema": schema.jsonValue(), "parts": parts}
        return written_df

    def drop(self, table: str) -> None:
        """Drop a table from this version. Earlier versions are unaffected."""
        self.tables.pop(table, None)

    def merge_last(
        self, table: str, num_parts: int, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact the table's latest `num_parts` parts into one, applying `merge` to their rows."""
        parts = self.parts(table)
        self._write(
            table,
            merge(self._read_parts(table, parts[-num_parts:])),
            kept=parts[:-num_parts],
        )

    def _side_by_side(
        self,
        write: Callable[[str, DataFrame], DataFrame],
        tables: Mapping[str, DataFrame],
    ) -> dict[str, DataFrame]:
        with_session_context = inheritable_thread_target(self.store.spark)
        with ThreadPoolExecutor(len(tables)) as pool:
            futures = [
                pool.submit(with_session_context(write), *entry)
                for entry in tables.items()
            ]
        return {
            table: future.result()
            for table, future in zip(tables, futures, strict=True)
        }

    def _new_part(self, table: str) -> str:
        return f"{self.folder}/{table}-{uuid.uuid4().hex[:8]}"

    def _write(self, table: str, df: DataFrame, kept: list[str]) -> DataFrame:
        part = self._new_part(table)
        df.write.parquet(f"{self.store.root.path}/{part}")
        self.tables[table] = {"schema": df.schema.jsonValue(), "parts": [*kept, part]}
        return self._read_parts(table, [part])


class TableStore:
    """The published tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    def __str__(self) -> str:
        return self.root.path

    def current(self) -> Version:
        latest_manifest = (self.root / "versions").last_match(f"{_VERSION_GLOB}.json")
        return self._open(latest_manifest) if latest_manifest else Version(self, 0, {})

    def version(self, number: int) -> Version:
        """Open a version by number. Published files are never modified or deleted."""
        manifest = self._listing(number)
        if not manifest.exists():
            raise StoreError(f"{self} has no version {number}")
        return self._open(manifest)

    def stale_paths(self, versions_to_keep: int) -> list[str]:
        """List paths used only by expired versions or aborted runs, for the owner to delete."""
        current_number = self.current().number
        retained_versions = [
            self.version(number)
            for number in range(
                max(current_number - max(versions_to_keep, 1), 0) + 1,
                current_number + 1,
            )
            if self._listing(number).exists()
        ]
        if not retained_versions:
            return []
        parts = [
            part
            for version in retained_versions
            for table in version.tables
            for part in version.parts(table)
        ]
        # Tables written in one pass share a directory, which is retained while any is referenced.
        referenced_dirs = {"/".join(part.split("/")[:3]) for part in parts}
        # Names start with the version number. Those above the current one are still being written.
        data_dirs = self.root.matches(f"data/{_VERSION_GLOB}-*/*")
        manifests = self.root.matches(f"versions/{_VERSION_GLOB}.json")
        stale = [
            part
            for part in data_dirs
            if part not in referenced_dirs and part < f"data/{current_number + 1:012d}"
        ]
        stale += [
            name
            for name in manifests
            if name < f"versions/{retained_versions[0].number:012d}"
        ]
        return [f"{self}/{path}" for path in stale]

    @contextmanager
    def publishing(self, keep_tables: bool = True) -> Iterator[Draft]:
        """Commit all writes in the block as one version, or roll them back if it raises.

        The draft starts with the current tables if `keep_tables` is true, and empty otherwise.
        """
        draft = Draft(self.current(), keep_tables)
        try:
            yield draft
        except Exception:
            (self.root / draft.folder).remove()
            raise
        manifest_json = json.dumps({"number": draft.number, "tables": draft.tables})
        if not self._listing(draft.number).create_text(manifest_json):
            raise StoreError(f"another run published version {draft.number} of {self}")

    def _listing(self, number: int) -> Location:
        return self.root / f"versions/{number:012d}.json"

    def _open(self, manifest: Location) -> Version:
        return Version(self, **json.loads(manifest.read_text()))

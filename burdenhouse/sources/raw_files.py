"""Access to the raw national files, either packed into tables or stored as plain files."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenhouse.errors import MissingSource
from burdenhouse.sources.dump_layouts import DUMP_COUNTRIES
from burdenhouse.sources.dumps import packed_dump_rows, read_dump_rows
from burdenhouse.sources.exports import (
    ESTIMATE_KINDS,
    packed_export_lines,
    read_export_lines,
)
from burdenhouse.sources.packed import read_whole_files
from burdenhouse.sources.tables import read_table


class RawFiles(Protocol):
    """The input interface for extraction. Row and line numbers are optional.

    Both methods fail fast with `MissingSource` if a requested source has no files.
    """

    def dump_rows(self, countries: Collection[str]) -> DataFrame: ...

    def export_lines(self, kinds: Collection[str]) -> DataFrame: ...


@dataclass(frozen=True)
class PackedFiles:
    """Files stored one per row in the `dump_files` and `csv_files` tables.

    If `missing_is_empty` is true, a source without files yields no rows instead of raising.
    """

    spark: SparkSession
    data_dir: str
    missing_is_empty: bool = False

    def dump_rows(self, countries: Collection[str]) -> DataFrame:
        return packed_dump_rows(self._files("dump_files", "country_code", countries))

    def export_lines(self, kinds: Collection[str]) -> DataFrame:
        return packed_export_lines(self._files("csv_files", "export_kind", kinds))

    def _files(
        self, table: str, source_column: str, sources: Collection[str]
    ) -> DataFrame:
        files = read_table(self.spark, self.data_dir, table).filter(
            F.col(source_column).isin(*sources)
        )
        if not self.missing_is_empty:
            _require_sources(
                sources, files.agg(F.collect_set(source_column)).first()[0]
            )
        return files


@dataclass(frozen=True)
class PlainFiles:
    """Plain files of any size.

    `paths` maps each country and export kind to a file, directory or glob.
    """

    spark: SparkSession
    paths: Mapping[str, str]

    def dump_rows(self, countries: Collection[str]) -> DataFrame:
        return read_dump_rows(self.spark, self._paths(countries), numbered=False)

    def export_lines(self, kinds: Collection[str]) -> DataFrame:
        return read_export_lines(self.spark, self._paths(kinds), numbered=False)

    def pack(self, data_dir: str) -> PackedFiles:
        """Copy the files into new `dump_files` and `csv_files` tables. Intended for small files."""
        dumps = read_whole_files(self.spark, self._paths(DUMP_COUNTRIES))
        exports = read_whole_files(self.spark, self._paths(ESTIMATE_KINDS))
        tables = {
            "dump_files": dumps.withColumnRenamed("source", "country_code"),
            "csv_files": exports.withColumnRenamed("source", "export_kind").withColumn(
                "content", F.make_valid_utf8(F.col("content").cast("string"))
            ),
        }
        for name, files in tables.items():
            files.write.parquet(f"{data_dir}/{name}.parquet")
        return PackedFiles(self.spark, data_dir)

    def _paths(self, sources: Collection[str]) -> dict[str, str]:
        _require_sources(sources, self.paths)
        return {source: self.paths[source] for source in sources}


def _require_sources(
    sources: Collection[str], available_sources: Collection[str]
) -> None:
    missing = [source for source in sources if source not in available_sources]
    if missing:
        raise MissingSource(f"no files for {', '.join(missing)}")

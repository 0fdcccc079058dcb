"""Read text files of any size in parallel while preserving chunk order."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenhouse.errors import MissingSource
from burdenhouse.operators.ordering import with_row_number
from burdenhouse.operators.skew import Lookup

FILE_KEY = ("source", "path")
CHUNK_ORDER = ("split_start", "step")


def read_sources(
    paths: Mapping[str, str], read_fn: Callable[[str], DataFrame]
) -> DataFrame:
    """Read each source's file, directory or glob, add a `source` column and union the results."""
    source_dfs = []
    for source, path in paths.items():
        try:
            df = read_fn(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise MissingSource(f"no {source} files at {path}") from error
        if not df.inputFiles():
            raise MissingSource(f"no {source} files at {path}")
        source_dfs.append(df.withColumn("source", F.lit(source)))
    return reduce(DataFrame.unionByName, source_dfs)


def read_text_chunks(
    spark: SparkSession, paths: Mapping[str, str], separator: str
) -> DataFrame:
    """Return one row per separator-delimited text chunk.

    Columns: `source`, `path`, `split_start`, `step` and `text`. Spark divides a large file into
    input splits, and `step` increases monotonically within each split. Split boundaries depend
    on cluster size, so `split_start` and `step` order the chunks of a single read but must not
    be used as join keys across reads.
    """

    def read_chunks(path: str) -> DataFrame:
        return spark.read.text(path, lineSep=separator).selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS step",
            "value AS text",
        )

    return read_sources(paths, read_chunks)


def build_file_lookup(files_df: DataFrame) -> Lookup:
    """Build a lookup with one row per file, whose `file_id` sets the read order by path."""
    return Lookup.of(
        with_row_number(files_df, [], ["path", "source"], "file_id"), *FILE_KEY
    )

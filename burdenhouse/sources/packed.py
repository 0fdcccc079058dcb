"""Build tables that hold one whole file per row, and partition them for parallel parsing."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenhouse.operators.skew import get_shuffle_partitions
from burdenhouse.sources.split_text import FILE_KEY, build_file_lookup, read_sources

# Config key for the size threshold above which a file is parsed by multiple tasks.
LARGE_FILE_BYTES_KEY = "spark.burdenhouse.outsizedFileBytes"
_DEFAULT_LARGE_FILE_BYTES = 4 * 1024 * 1024


def read_whole_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each non-empty file as a row of `file_id`, `source`, `path` and binary `content`."""
    files = read_sources(paths, spark.read.format("binaryFile").load)
    return (
        build_file_lookup(files.select(*FILE_KEY))
        .join_to(files)
        .select("file_id", *FILE_KEY, "content")
    )


def unpack_evenly(
    files: DataFrame,
    unpack: Callable[[DataFrame], DataFrame],
    position: str | None = None,
) -> DataFrame:
    """Apply `unpack` to the files, distributing the result across all cores for further parsing.

    To avoid skew, rows from large files are repartitioned by file and `position`, for streams and
    for tables of any size. Other files are parsed where they are read. Separating the two takes
    a second scan, which is far cheaper than parsing or than shuffling all rows.
    """
    spark = files.sparkSession
    threshold_bytes = int(
        spark.conf.get(LARGE_FILE_BYTES_KEY, str(_DEFAULT_LARGE_FILE_BYTES))
    )
    is_large = F.zeroifnull(F.octet_length("content")) > threshold_bytes
    large_files = files.filter(is_large)
    if position is None or (not files.isStreaming and large_files.isEmpty()):
        return unpack(_ensure_parallelism(files))
    num_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    repartitioned_df = unpack(large_files).repartition(
        num_partitions, "file_id", position
    )
    return unpack(_ensure_parallelism(files.filter(~is_large))).unionByName(
        repartitioned_df
    )


def _ensure_parallelism(files: DataFrame) -> DataFrame:
    """Repartition by file if the scan has too few partitions to use all cores."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if files.isStreaming or files.rdd.getNumPartitions() >= 2 * parallelism:
        return files
    return files.repartition(parallelism, "file_id")

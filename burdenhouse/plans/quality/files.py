"""Raw file audits: data lost in parsing, duplicate files, and fields that block a strict load."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenhouse.catalog import query
from burdenhouse.operators.constraints import (
    any_true,
    true_condition_names,
    find_duplicate_keys,
)
from burdenhouse.operators.skew import Lookup
from burdenhouse.operators.staging import evaluate_once, materialize
from burdenhouse.plans.extraction.readability import unparseable_field_checks
from burdenhouse.sources.dump_layouts import with_named_fields
from burdenhouse.sources.dumps import packed_dump_rows, packed_inserts
from burdenhouse.sources.packed import unpack_evenly
from burdenhouse.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def find_blocking_fields(rows: DataFrame) -> DataFrame:
    """Return one row per field that would fail a strict load. If empty, the load can start."""
    named_rows = with_named_fields(rows)
    checks = unparseable_field_checks(named_rows)
    unparseable_flags = {field: F.col(f"bad_{field}") for field in checks}
    return (
        named_rows.select(
            "*", evaluate_once(**{f"bad_{field}": checks[field] for field in checks})
        )
        .filter(any_true(unparseable_flags))
        .withColumn("field", F.explode(true_condition_names(unparseable_flags)))
        .selectExpr(
            "file_id",
            "row_no",
            "field",
            "country_code",
            "table_name",
            "if(field = 'year', year_text, measure_text) AS raw_text",
        )
    )


def summarize_file_losses(files: DataFrame) -> DataFrame:
    """Count invalid UTF-8 bytes, ignored or truncated inserts, and parsed rows per dump file."""
    return unpack_evenly(files, packed_inserts).selectExpr(
        "file_id",
        "bigint(size_bytes) AS size_bytes",
        "bigint(size_bytes - valid_bytes) AS invalid_bytes",
        "bigint(size(inserts)) AS used_inserts",
        "bigint(found_inserts - size(inserts)) AS ignored_inserts",
        "bigint(size(array_remove(inserts.is_whole, true))) AS cut_inserts",
        "aggregate(inserts, 0L, (total, i) -> total + size(i.texts)) AS parsed_rows",
    )


def find_duplicate_files(dumps: DataFrame, exports: DataFrame) -> DataFrame:
    """Return non-empty files that duplicate a file with a lower `file_id` from the same source.

    Files are compared by SHA-256 digest, so their content is never shuffled.
    """

    def hash_files(files: DataFrame, source_column: str) -> DataFrame:
        return files.selectExpr(
            f"{source_column} AS source",
            "file_id",
            "path",
            "bigint(octet_length(content)) AS size_bytes",
            "sha2(content, 256) AS digest",
        ).filter("size_bytes > 0")

    files = materialize(
        hash_files(dumps, "country_code").union(hash_files(exports, "export_kind"))
    )
    content_key = ["source", "digest"]
    originals = find_duplicate_keys(
        files, content_key, F.min("file_id").alias("first_file_id")
    )
    return (
        Lookup.of(originals, *content_key)
        .join_to(files)
        .filter("file_id > first_file_id")
        .select("source", "file_id", "path", "size_bytes", "first_file_id")
    )


@query
def dump_strict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every dump field that would fail a strict load, and log whether the load can start."""
    rows = packed_dump_rows(read_table(spark, data_dir, "dump_files"))
    blocking_fields = materialize(find_blocking_fields(rows))
    if count := blocking_fields.count():
        log.warning("a strict load may not start: %d fields are unreadable", count)
    else:
        log.info("a strict load may start: every field it needs is readable")
    return blocking_fields


@query
def dump_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report silent data loss per dump file: invalid bytes and ignored or truncated inserts."""
    return summarize_file_losses(read_table(spark, data_dir, "dump_files"))


@query
def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate dumps and exports, whose rows are double-counted in every extract."""
    return find_duplicate_files(
        *read_tables(spark, data_dir, "dump_files", "csv_files")
    )

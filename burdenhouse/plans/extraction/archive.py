"""Extract CHE records from the directory of archived, id-coded exports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenhouse import codebooks
from burdenhouse.catalog import query
from burdenhouse.functions.dimensions import within
from burdenhouse.functions.literals import code_to_label, lookup_code
from burdenhouse.functions.numbers import zero_if_null
from burdenhouse.functions.text import contains_ignore_case
from burdenhouse.model import RECORD_KEY
from burdenhouse.operators.attribution import resolve_pair
from burdenhouse.operators.staging import materialize
from burdenhouse.sources.exports import (
    has_column,
    packed_export_lines,
    with_typed_columns,
)
from burdenhouse.sources.tables import read_table

log = logging.getLogger(__name__)

_MAX_SKIPPED_LOGGED = 3
_COLUMNS = (
    "location_name",
    "measure_name",
    "sex_id",
    "age_id",
    "cause_id",
    "risk_id",
    "year",
    "val",
)


def extract_archive_records(lines: DataFrame) -> DataFrame:
    """Build conformed records from export lines, using their single value for both measures.

    Files without a risk column contain no attributable deaths; they are skipped and logged.
    """
    is_in_scope = (
        (F.col("measure_name") == codebooks.CHE_DEATHS_MEASURE)
        & within("year", codebooks.CHE_ARCHIVE_YEARS)
        & contains_ignore_case(
            F.col("location_name"), codebooks.CHE_ARCHIVE_LOCATION_TEXT
        )
    )
    causes = codebooks.CHE_ARCHIVE_CAUSES
    risks = codebooks.CHE_ARCHIVE_RISKS
    key = F.struct(
        resolve_pair("cause_id", F.col("risk_id"), F.lit(False), causes, risks).alias(
            "pair"
        ),
        F.lit("CHE").alias("country_code"),
        lookup_code("sex_id", codebooks.SEX_BY_ID).alias("sex_code"),
        code_to_label("age_id", codebooks.CHE_ARCHIVE_AGE_IDS).alias("age_group_code"),
        "year",
    )
    has_risk = has_column("risk_id")
    aggregated_df = materialize(
        with_typed_columns(lines, *_COLUMNS)
        .groupBy(
            F.when(has_risk & is_in_scope, key).alias("key"),
            F.when(~has_risk, F.struct("path", "file_id")).alias("skipped"),
        )
        .agg(zero_if_null(F.sum("val")).alias("deaths"))
    )
    _log_skipped_files(
        aggregated_df.filter("skipped IS NOT NULL").select("skipped.path")
    )
    return aggregated_df.selectExpr(
        "key.*", "deaths AS total_deaths", "deaths AS attributable_deaths"
    ).dropna(subset=list(RECORD_KEY))


def _log_skipped_files(paths: DataFrame) -> None:
    if num_skipped := paths.count():
        sample_paths = ", ".join(
            row.path for row in paths.orderBy("path").take(_MAX_SKIPPED_LOGGED)
        )
        log.warning(
            "%d files skipped for lack of a risk column, first: %s",
            num_skipped,
            sample_paths,
        )


@query
def che_folder_extract(
    spark: SparkSession, data_dir: str, *, path_like: str = "exports/estimates-%.csv"
) -> DataFrame:
    """Extract conformed CHE records from all id-coded exports whose path matches a LIKE pattern."""
    files = read_table(spark, data_dir, "csv_files").filter(
        F.col("path").like(path_like)
    )
    return extract_archive_records(packed_export_lines(files))

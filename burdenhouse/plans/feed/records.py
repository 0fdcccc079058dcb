"""Validate feed records and select the current record for each cell.

Rows with the same `record_id` are exact duplicates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenhouse.functions.dimensions import is_known_pair
from burdenhouse.functions.text import read_integer
from burdenhouse.model import CELL_KEY, MEASURES
from burdenhouse.operators.constraints import (
    any_true,
    true_condition_names,
    with_region_known,
)
from burdenhouse.operators.staging import evaluate_once
from burdenhouse.plans.warehouse.resolution import (
    overflows,
    rounded_measures,
    with_dimension_ids,
)
from burdenhouse.sources.tables import read_checked_table, read_tables

REJECTS_TABLE = "rejected_records"

# Sort order for a cell's versions; the last one is current.
VERSION_ORDER = ("issued_at", "record_id")

# Encode the same order as one number: ordering by a struct would force a sort aggregation.
_ISSUED_SECONDS = (
    "CAST(issued_at - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS decimal(18,6))"
)
_VERSION_NUMBER = (
    f"CAST({_ISSUED_SECONDS} * 1000000 AS decimal(18,0)) * {2**64} + record_id"
)

# Cell sort key. The highest-cardinality column comes first so most comparisons stop there.
CELL_BY_REGION = ("region_id", *(name for name in CELL_KEY if name != "region_id"))

_ADDED_COLUMNS = ("country_id", "sex_id", "age_group_id", "year_id", "region_known")


def resolve_dimensions(
    records: DataFrame, countries: DataFrame, regions: DataFrame
) -> DataFrame:
    """Add dimension ids and `region_known` to the records. No row is added or dropped."""
    records_with_ids = with_dimension_ids(
        records, countries, year=read_integer(F.col("year"))
    )
    return with_region_known(records_with_ids, regions)


def read_resolved_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed and resolve its dimensions.

    Raises `SchemaMismatchError` if the feed does not have the declared columns.
    """
    records = read_checked_table(spark, data_dir, "burden_records")
    return resolve_dimensions(
        records, *read_tables(spark, data_dir, "dim_country", "dim_region")
    )


def failed_lookups() -> dict[str, Column]:
    return {
        "pair": ~is_known_pair().eqNullSafe(True),
        "country": F.isnull("country_id"),
        "region": ~F.col("region_known"),
        "sex": F.isnull("sex_id"),
        "age": F.isnull("age_group_id"),
        "year": F.isnull("year_id"),
    }


def failures() -> dict[str, Column]:
    """Return all validation failure conditions for a resolved record. They are never null."""
    return {**failed_lookups(), "measure": overflows()}


def is_valid() -> Column:
    return ~any_true(failures())


def rejected_records(resolved: DataFrame) -> DataFrame:
    """Return the deduplicated invalid records with their input columns and rejection `reasons`."""
    failure_checks = failures()
    return (
        resolved.filter(any_true(failure_checks))
        .distinct()
        .withColumn("reasons", true_condition_names(failure_checks))
        .drop(*_ADDED_COLUMNS)
    )


def latest(column: str) -> Column:
    """Return an aggregate expression that selects `column` from the latest version."""
    return F.max_by(column, F.expr(_VERSION_NUMBER))


def latest_per_cell(versions: DataFrame, *apart: str) -> DataFrame:
    """Return each cell's latest version, with `apart` as extra grouping columns.

    Map-side aggregation means only one version per cell and task is shuffled.
    """
    agg_exprs = [latest(name).alias(name) for name in (*VERSION_ORDER, *MEASURES)]
    return versions.groupBy(*CELL_KEY, *apart).agg(*agg_exprs)


def current_records(resolved: DataFrame) -> DataFrame:
    """Return the latest valid record per cell, with measures rounded to fact table precision."""
    return latest_per_cell(resolved.filter(is_valid())).withColumns(rounded_measures())


def sift(resolved: DataFrame) -> DataFrame:
    """Return the current and rejected records together, using one scan and one shuffle of the feed.

    Materialize the result before splitting it with `split_current_and_rejected`.
    """
    failure_checks = failures()
    input_columns = [name for name in resolved.columns if name not in _ADDED_COLUMNS]
    rejected = F.when(
        any_true(failure_checks),
        F.struct(*input_columns, true_condition_names(failure_checks).alias("reasons")),
    )
    flagged = resolved.select("*", evaluate_once(rejected=rejected))
    return latest_per_cell(flagged, "rejected").withColumns(rounded_measures())


def split_current_and_rejected(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    current = validated.filter("rejected IS NULL").drop("rejected")
    return current, validated.filter("rejected IS NOT NULL").select("rejected.*")

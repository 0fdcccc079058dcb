"""Version history of each cell with validity periods (SCD Type 2), to reproduce earlier reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burdenhouse.catalog import query
from burdenhouse.functions.dimensions import calendar_year
from burdenhouse.functions.numbers import zero_if_null, sum_deaths
from burdenhouse.model import SUM_TYPE
from burdenhouse.operators.ordering import with_adjacent_rows
from burdenhouse.plans.feed.records import (
    CELL_BY_REGION,
    VERSION_ORDER,
    is_valid,
    latest,
    read_resolved_feed,
)
from burdenhouse.plans.warehouse.resolution import rounded_measures


def build_revision_history(resolved: DataFrame) -> DataFrame:
    """Return one row per valid record. `valid_to` is null for the current version of a cell."""
    version_columns = (*VERSION_ORDER, "total_deaths")
    valid_records = resolved.filter(is_valid()).withColumns(rounded_measures())
    versions = valid_records.select(*CELL_BY_REGION, *version_columns)
    return with_adjacent_rows(
        versions, CELL_BY_REGION, VERSION_ORDER, version_columns
    ).selectExpr(
        "record_id",
        "CAST(position AS int) AS version",
        "previous.record_id AS previous_record_id",
        "issued_at AS valid_from",
        "next.issued_at AS valid_to",
        "total_deaths - previous.total_deaths AS total_change",
    )


def build_monthly_snapshots(resolved: DataFrame) -> DataFrame:
    """Return the cell count and total deaths per pair, country and year at each issue month's end.

    A group has no row for months in which none of its records was issued. `revised_deaths` is the
    part of a month's change that comes from previously reported cells. A null total counts as 0.
    Only each cell's latest version per month is kept, so the windows run over months.
    """
    report_key = ["pair", "country_code", "year_id"]
    previous_deaths = F.lag("deaths").over(
        Window.partitionBy(*CELL_BY_REGION).orderBy("month")
    )
    cumulative_window = Window.partitionBy(*report_key).orderBy("month")
    return (
        resolved.filter(is_valid())
        .withColumns({"month": F.trunc("issued_at", "month"), **rounded_measures()})
        .groupBy(*CELL_BY_REGION, "country_code", "month")
        .agg(zero_if_null(latest("total_deaths")).alias("deaths"))
        .withColumn("before", previous_deaths)
        .groupBy(*report_key, "month")
        .agg(
            F.count_if(F.isnull("before")).alias("new_cells"),
            sum_deaths(F.col("deaths") - zero_if_null("before")).alias("change"),
            zero_if_null(sum_deaths(F.col("deaths") - F.col("before"))).alias(
                "revised_deaths"
            ),
        )
        .select(
            "pair",
            "country_code",
            calendar_year(),
            "month",
            F.sum("new_cells").over(cumulative_window).alias("cells"),
            F.sum("change")
            .over(cumulative_window)
            .cast(SUM_TYPE)
            .alias("total_deaths"),
            "revised_deaths",
        )
    )


@query
def report_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly snapshots of each country's yearly deaths, to track revisions."""
    return build_monthly_snapshots(read_resolved_feed(spark, data_dir))


@query
def record_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each cell, with its validity period and change in deaths."""
    return build_revision_history(read_resolved_feed(spark, data_dir))

"""Audits of data that each country's pipeline silently drops, overwrites or double-counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burdenhouse.catalog import query
from burdenhouse.codebooks import CHE_CAUSES, CHE_AGGREGATE_AGE_NAMES, DEU_RATE_TABLES
from burdenhouse.functions.dimensions import within
from burdenhouse.functions.literals import code_to_label, lookup_code
from burdenhouse.functions.numbers import bit_mask, has_bit, zero_if_null, sum_where
from burdenhouse.model import AGE_GROUP_IDS, ALL_AGES, YEARS
from burdenhouse.plans.extraction import che, usa
from burdenhouse.plans.subnational.deu import filter_area_indicators, read_indicators
from burdenhouse.plans.subnational.swe import deduplicate_year_lookup
from burdenhouse.plans.subnational.usa import (
    ATTRIBUTABLE_TABLE,
    TOTALS_TABLE,
    conform_pair_estimates,
    read_estimates,
)
from burdenhouse.sources.exports import TOTAL_KIND, packed_export_lines
from burdenhouse.sources.tables import read_table, read_tables


def summarize_filter_losses(estimates: DataFrame) -> DataFrame:
    """Count USA rows and sum their values per table and outcome: first failed filter or `kept`."""
    pair = usa.conformed_codes(F.col("is_total"))["pair"]
    filters = {**usa.death_count_conditions(), "pair": pair.isNotNull()}
    failure_reasons = [
        F.when(~condition.eqNullSafe(True), name) for name, condition in filters.items()
    ]
    return estimates.groupBy(
        F.when(F.col("is_total"), TOTALS_TABLE)
        .otherwise(ATTRIBUTABLE_TABLE)
        .alias("table_name"),
        F.coalesce(*failure_reasons, F.lit("kept")).alias("outcome"),
    ).agg(
        F.count("*").alias("row_count"), zero_if_null(F.sum("value")).alias("value_sum")
    )


def find_attribution_gaps(estimates: DataFrame) -> DataFrame:
    """Return USA (location, cause, sex, age group, year) keys found in only one of the tables."""
    return (
        conform_pair_estimates(estimates)
        .groupBy(
            "location_id", "cause_id", "sex_code", "age_group_code", "year", "pair"
        )
        .agg(
            F.when(F.bool_and("is_total"), "attributable")
            .when(~F.bool_or("is_total"), "total")
            .alias("missing_side"),
            zero_if_null(F.sum("value")).alias("deaths"),
        )
        .filter("missing_side IS NOT NULL")
    )


def find_rate_conflicts(indicators: DataFrame) -> DataFrame:
    """Return DEU (area, sex, year) keys with conflicting death rates for a pair."""
    return (
        filter_area_indicators(indicators, DEU_RATE_TABLES.values())
        .withColumns(
            {
                "pair": code_to_label("source_table", DEU_RATE_TABLES),
                "rate": zero_if_null("value"),
            }
        )
        .groupBy("pair", "country", "sex_code", "year")
        .agg(
            F.count("*").alias("source_rows"),
            F.min_by("rate", "row_no").alias("first_rate"),
            F.max("row_no").alias("winning_row_no"),
            F.max_by("rate", "row_no").alias("winning_rate"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
        )
        .filter("min_rate != max_rate")
    )


def check_year_decoding(registry: DataFrame, year_lookup: DataFrame) -> DataFrame:
    """Return each year id in the SWE registry with its decoded year and validation status."""
    status = (
        F.when(F.isnull("lookup_rows"), "unlisted")
        .when(F.isnull("year"), "no_year")
        .when(~within("year", YEARS), "out_of_range")
        .when(
            F.count("*").over(Window.partitionBy("year", "unlisted_id")) > 1,
            "shared_year",
        )
        .otherwise("ok")
    )
    return (
        registry.filter("year_id IS NOT NULL")
        .groupBy("year_id")
        .agg(F.count("*").alias("source_rows"))
        .join(deduplicate_year_lookup(year_lookup), "year_id", "left")
        .withColumn("unlisted_id", F.when(F.isnull("lookup_rows"), F.col("year_id")))
        .select(
            "year_id",
            "source_rows",
            zero_if_null("lookup_rows").alias("lookup_rows"),
            "year",
            status.alias("status"),
        )
    )


def find_export_overlaps(lines: DataFrame) -> DataFrame:
    """Return counted, double-counted and net deaths per CHE location, pair and year.

    A line is double-counted if its parent cause has a line with the same age name or, failing
    that, if its own cause has a line for a wider age range. Lines are pre-aggregated into
    parent and child cause columns, so each window partition has one row per age name.
    """
    partition_columns = ["location_name", "pair", "year", "sex_code"]
    is_child = F.col("cause_name").isin(
        [name for cause_names in CHE_CAUSES.values() for name in cause_names[1:]]
    )
    deaths_by_age_name = (
        che.extract_death_counts(lines)
        .filter(che.is_mapped() & F.col("is_total") & F.isnotnull("location_name"))
        .groupBy(
            *partition_columns,
            lookup_code("age_group_code", AGE_GROUP_IDS).alias("age_group_id"),
            "age_name",
        )
        .agg(
            sum_where(~is_child, zero_if_null("val")).alias("parent"),
            sum_where(is_child, zero_if_null("val")).alias("child"),
        )
    )
    age_group = F.col("age_group_id")
    all_ages = F.lit(AGE_GROUP_IDS[ALL_AGES])
    is_aggregate_age = (age_group == all_ages) | F.col("age_name").isin(
        *CHE_AGGREGATE_AGE_NAMES
    )

    def classify_overlap(cause_column: str, has_parent: Column) -> Column:
        aggregate_bit = F.when(
            F.isnotnull(cause_column) & is_aggregate_age, bit_mask(age_group)
        )
        aggregate_mask = F.bit_or(aggregate_bit).over(
            Window.partitionBy(*partition_columns)
        )
        has_wider_age = (
            (age_group != all_ages) & has_bit(aggregate_mask, all_ages)
        ) | (~is_aggregate_age & has_bit(aggregate_mask, age_group))
        overlap_type = F.when(has_parent, "cause_overlap").when(
            has_wider_age, "age_overlap"
        )
        return F.struct(
            overlap_type.otherwise("net").alias("kind"),
            F.col(cause_column).alias("deaths"),
        )

    causes = F.array(
        classify_overlap("parent", F.lit(False)),
        classify_overlap("child", F.isnotnull("parent")),
    )
    sums_by_type = [
        zero_if_null(sum_where(F.col("kind") == name, "deaths")).alias(f"{name}_deaths")
        for name in ("cause_overlap", "age_overlap", "net")
    ]
    return (
        deaths_by_age_name.withColumn("causes", causes)
        .select(*partition_columns, F.inline("causes"))
        .groupBy("location_name", "pair", "year")
        .agg(F.sum("deaths").alias("counted_deaths"), *sums_by_type)
    )


@query
def usa_filter_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all USA source rows: kept, or dropped by a specific filter or missing code."""
    return summarize_filter_losses(read_estimates(spark, data_dir))


@query
def usa_attribution_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find USA totals with no matching attributable estimate, and vice versa."""
    return find_attribution_gaps(read_estimates(spark, data_dir))


@query
def deu_rate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting DEU death rates, where the last source row silently overwrites the rest."""
    return find_rate_conflicts(read_indicators(spark, data_dir))


@query
def swe_year_decode_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag SWE registry year ids that would drop rows during a load or map to the same year."""
    return check_year_decoding(
        *read_tables(spark, data_dir, "swe_disease_data", "swe_rok")
    )


@query
def che_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much parent and child causes and overlapping age labels inflate CHE totals."""
    files = read_table(spark, data_dir, "csv_files").filter(
        F.col("export_kind") == TOTAL_KIND
    )
    return find_export_overlaps(packed_export_lines(files))

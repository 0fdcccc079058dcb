"""Checks for integrity constraints that the warehouse declares but its tables do not enforce."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenhouse.catalog import query
from burdenhouse.model import CELL_KEY, MEASURES
from burdenhouse.operators.constraints import (
    any_true,
    find_foreign_key_violations,
    dimension_member_checks,
    true_condition_names,
    find_duplicate_keys,
)
from burdenhouse.operators.hierarchy import find_cycle_members
from burdenhouse.operators.skew import Lookup
from burdenhouse.sources.tables import read_table, read_tables

# Replaces null when comparing measures. The value is just outside the range of their data type.
_NULL_MEASURE_SENTINEL = Decimal(10**13)


def find_duplicate_cells(facts: DataFrame) -> DataFrame:
    """Return cells with multiple facts, flagging those whose measures conflict."""
    measures = [F.coalesce(name, F.lit(_NULL_MEASURE_SENTINEL)) for name in MEASURES]
    # A valid cell has one fact, so its maxima equal its minima. Placed after the minima and in
    # the same order, they add almost nothing to the compressed shuffle size.
    duplicate_cells = find_duplicate_keys(
        facts,
        CELL_KEY,
        F.min("fact_id").alias("first_fact_id"),
        F.array(*map(F.min, measures)).alias("minima"),
        F.max("fact_id").alias("last_fact_id"),
        F.array(*map(F.max, measures)).alias("maxima"),
    )
    return (
        duplicate_cells.withColumn("conflicting", F.col("minima") != F.col("maxima"))
        .withColumnRenamed("holders", "facts")
        .drop("minima", "maxima")
    )


def check_measures(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Count the facts that fail each measure check, and the valid ones, per country and pair."""
    total = F.col("total_deaths")
    attributable = F.col("attributable_deaths")
    violations = {
        "null_totals": total.isNull(),
        "null_attributable": attributable.isNull(),
        "negative": (total < 0) | (attributable < 0),
        "above_total": attributable > total,
    }
    count_conditions = {
        "facts": F.lit(True),
        **violations,
        "sound": ~any_true(violations),
    }
    return (
        facts.groupBy("country_id", "pair")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .join(countries, "country_id")
        .select("country_code", "pair", *count_conditions)
    )


def check_dimension_members(dimension: DataFrame, entity: str) -> DataFrame:
    """Validate `<entity>_id`, `_code` and `_name`; return one row per member and violated rule."""
    code_column = f"{entity}_code"
    rules = {**dimension_member_checks(entity), "code_repeated": F.isnotnull("holders")}
    return (
        Lookup.of(find_duplicate_keys(dimension, [code_column]), code_column)
        .join_to(dimension, "left")
        .select(
            F.lit(f"dim_{entity}").alias("dimension"),
            F.col(f"{entity}_id").alias("member_id"),
            F.explode(true_condition_names(rules)).alias("rule"),
        )
    )


def check_region_hierarchy(regions: DataFrame) -> DataFrame:
    """Return one row per region and `problem`: `unknown_parent`, `foreign_parent` or `cycle`.

    `related_id` is the parent id, or the lowest id in the cycle.
    """
    parents = regions.selectExpr(
        "region_id AS parent_region_id", "struct(country_id) AS parent"
    )
    problem = F.when(F.isnull("parent"), "unknown_parent").when(
        F.col("parent.country_id") != F.col("country_id"), "foreign_parent"
    )
    cycles = find_cycle_members(regions, "region_id", "parent_region_id")
    return (
        Lookup.of(parents, "parent_region_id")
        .join_to(regions.filter("parent_region_id IS NOT NULL"), "left")
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
        .selectExpr("region_id", "problem", "parent_region_id AS related_id")
        .union(cycles.selectExpr("region_id", "'cycle'", "cycle"))
    )


@query
def fact_duplicate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unique key violations in the facts."""
    return find_duplicate_cells(read_table(spark, data_dir, "fact_burden"))


@query
def fact_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts whose foreign keys are null or match no dimension member."""
    tables = read_tables(spark, data_dir, "fact_burden", "dim_country", "dim_region")
    return find_foreign_key_violations(*tables).select(
        "fact_id", "column_name", "pair", "problem", "bad_id"
    )


@query
def fact_measure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for null or negative measures, or attributable above total, per country and pair."""
    return check_measures(*read_tables(spark, data_dir, "fact_burden", "dim_country"))


@query
def dimension_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries and regions whose codes or names are missing, duplicated or too long."""
    countries, regions = read_tables(spark, data_dir, "dim_country", "dim_region")
    return check_dimension_members(countries, "country").union(
        check_dimension_members(regions, "region")
    )


@query
def region_hierarchy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regions whose parent is unknown or in another country, or that form a cycle."""
    return check_region_hierarchy(read_table(spark, data_dir, "dim_region"))

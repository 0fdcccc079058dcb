"""Checks for coverage gaps and double counting in the facts."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenhouse.catalog import query
from burdenhouse.functions.dimensions import (
    calendar_year,
    is_known_age_group,
    is_known_pair,
    is_known_sex,
    is_known_year,
)
from burdenhouse.functions.literals import constant
from burdenhouse.functions.numbers import (
    bit_mask,
    has_bit,
    zero_if_null,
    sum_deaths,
    sum_where,
)
from burdenhouse.model import (
    AGE_GROUP_IDS,
    ALL_AGES,
    BOTH_SEXES,
    PAIR_NAMES,
    SEX_IDS,
    SUM_TYPE,
    YEAR_IDS,
)
from burdenhouse.sources.tables import read_tables


def find_coverage_gaps(facts: DataFrame, regions: DataFrame) -> DataFrame:
    """Return each range of consecutive years in which a region has no total for a pair.

    Covered years are encoded as one bitmask per region and pair, so each region is a single
    row in the shuffle and gaps are derived from the bitmask without a window function.
    """
    year_id = F.col("year_id")
    year_masks = [
        F.bit_or(F.when(F.col("pair") == name, bit_mask(year_id))).alias(name)
        for name in PAIR_NAMES
    ]
    coverage = (
        facts.filter(is_known_pair() & is_known_year() & F.isnotnull("total_deaths"))
        .groupBy("region_id")
        .agg(*year_masks)
    )
    # Mark the years just outside the warehouse range as covered, so every gap is bounded.
    boundary_mask = 1 | 1 << (len(YEAR_IDS) + 1)
    # The gap length is the number of consecutive zero bits starting at its first year.
    shifted_mask = F.expr("shiftright(covered, year_id)")
    gap_length = F.bit_count(shifted_mask.bitwiseXOR(shifted_mask - 1)) - 1
    return (
        regions.join(coverage, "region_id", "left")
        .unpivot("region_id", list(PAIR_NAMES), "pair", "covered")
        .withColumn("covered", zero_if_null("covered").bitwiseOR(boundary_mask))
        .withColumn("year_id", F.explode(constant(YEAR_IDS.values())))
        .filter(has_bit("covered", year_id - 1) & ~has_bit("covered", year_id))
        .select(
            "region_id",
            "pair",
            calendar_year().alias("from_year"),
            (calendar_year() + gap_length - 1).alias("to_year"),
            gap_length.alias("missing_years"),
        )
    )


def find_double_counts(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Return reported, double-counted and net deaths per pair, country and year.

    A both-sex fact is double-counted if its region has male and female facts for the same
    age group. Otherwise, an all-age fact is double-counted if that sex has a fact for another
    age group. Each region and year is pre-aggregated to one row per pair: a bitmask of the
    sex and age group combinations present, and sums for the seven that can overlap others.
    """
    both_sexes = SEX_IDS[BOTH_SEXES]
    all_ages = AGE_GROUP_IDS[ALL_AGES]
    sexes = SEX_IDS.values()
    ages = AGE_GROUP_IDS.values()

    def bit_position(sex_id: Column | int, age_group_id: Column | int) -> Column | int:
        return sex_id * len(ages) + age_group_id

    def has_any_age_group(sex_id: int, age_group_ids: Iterable[int]) -> Column:
        return F.expr(
            f"present & {sum(1 << bit_position(sex_id, age) for age in age_group_ids)} != 0"
        )

    sex_overlaps = {
        bit_position(both_sexes, age): has_any_age_group(SEX_IDS["M"], [age])
        & has_any_age_group(SEX_IDS["F"], [age])
        for age in ages
    }
    age_overlaps = {
        bit_position(sex, all_ages): has_any_age_group(sex, range(1, all_ages))
        for sex in sexes
    }
    age_overlaps[bit_position(both_sexes, all_ages)] &= ~sex_overlaps[
        bit_position(both_sexes, all_ages)
    ]
    candidate_sums = [
        sum_where(F.col("place") == position, "total_deaths").alias(
            f"deaths_{position}"
        )
        for position in {**sex_overlaps, **age_overlaps}
    ]

    def sum_overlaps(conditions: dict[int, Column]) -> Column:
        sums = [
            zero_if_null(sum_where(condition, f"deaths_{position}"))
            for position, condition in conditions.items()
        ]
        return reduce(operator.add, sums).cast(SUM_TYPE)

    return (
        facts.filter(
            is_known_sex()
            & is_known_age_group()
            & is_known_year()
            & F.isnotnull("region_id")
        )
        .withColumn("place", bit_position(F.col("sex_id"), F.col("age_group_id")))
        .groupBy("pair", "country_id", "region_id", "year_id")
        .agg(
            F.bit_or(bit_mask(F.col("place"))).alias("present"),
            F.sum("total_deaths").alias("deaths"),
            *candidate_sums,
        )
        .groupBy("pair", "country_id", calendar_year())
        .agg(
            zero_if_null(sum_deaths("deaths")).alias("reported_deaths"),
            sum_overlaps(sex_overlaps).alias("sex_overlap_deaths"),
            sum_overlaps(age_overlaps).alias("age_overlap_deaths"),
        )
        .join(countries, "country_id")
        .selectExpr(
            "pair",
            "country_code",
            "year",
            "reported_deaths",
            "sex_overlap_deaths",
            "age_overlap_deaths",
            f"CAST(reported_deaths - sex_overlap_deaths - age_overlap_deaths AS {SUM_TYPE})"
            " AS net_deaths",
        )
    )


@query
def fact_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the year ranges in which a region has no total deaths for a pair."""
    return find_coverage_gaps(
        *read_tables(spark, data_dir, "fact_burden", "dim_region")
    )


@query
def fact_double_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much both-sex and all-age facts inflate report totals."""
    return find_double_counts(
        *read_tables(spark, data_dir, "fact_burden", "dim_country")
    )

"""Impute missing years and age breakdowns in regional data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burdenhouse.catalog import query
from burdenhouse.functions.dimensions import (
    age_group_code,
    is_known_year,
    is_single_age_group,
    is_single_sex,
)
from burdenhouse.functions.literals import constant
from burdenhouse.functions.numbers import bit_mask, has_bit, ratio, sum_deaths
from burdenhouse.model import AGE_GROUP_IDS, ALL_AGES, MEASURES, YEAR_IDS, YEARS
from burdenhouse.operators.raking import rake
from burdenhouse.operators.skew import Lookup
from burdenhouse.operators.staging import materialize
from burdenhouse.sources.tables import read_table, read_tables


def filter_positive_regional_facts(facts: DataFrame) -> DataFrame:
    """Return single-sex facts with a non-null region, a known year and positive deaths."""
    return facts.filter(is_single_sex() & is_known_year()).filter(
        "region_id IS NOT NULL AND total_deaths > 0"
    )


def impute_years(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Return observed and fitted deaths for every region and year present per pair and country.

    The fitted value is a region factor times a year factor, chosen to match the observed totals
    per region and per year. It is null if no observations connect the region to the year.
    """
    yearly_sums = [
        sum_deaths(F.when(F.col("year_id") == year_id, F.col("total_deaths")))
        for year_id in YEAR_IDS.values()
    ]
    series = materialize(
        filter_positive_regional_facts(facts)
        .groupBy("pair", "country_id", "region_id")
        .agg(F.array(*yearly_sums).alias("observed"))
        .join(countries, "country_id")
        .select("pair", "country_code", "region_id", "observed")
    )
    yearly_values = F.arrays_zip(constant(YEARS), "observed", "fitted", "column_seen")
    return (
        rake(series, ["pair", "country_code"], "observed", len(YEARS))
        .select(
            "pair",
            "country_code",
            "region_id",
            F.inline(yearly_values).alias(
                "year", "observed_deaths", "fitted_deaths", "year_seen"
            ),
        )
        .filter("year_seen")
        .drop("year_seen")
    )


def disaggregate_all_ages(facts: DataFrame) -> DataFrame:
    """Allocate all-age facts to age groups using the distribution of the age-specific facts.

    The distribution is computed per pair, sex and year. To avoid double counting, an all-age
    fact is excluded if its region already has a matching age breakdown.
    """
    valid_facts = filter_positive_regional_facts(facts)
    age_specific_facts = valid_facts.filter(is_single_age_group())
    cohort_keys = ["pair", "sex_id", "year_id"]
    share = ratio(
        F.col("deaths"), F.sum("deaths").over(Window.partitionBy(*cohort_keys))
    )
    age_distributions = (
        age_specific_facts.groupBy(*cohort_keys, "age_group_id")
        .agg(sum_deaths("total_deaths").alias("deaths"))
        .withColumn("share", share)
        .groupBy(*cohort_keys)
        .agg(F.collect_list(F.struct(age_group_code(), "share")).alias("pattern"))
    )
    sex_year_bit = F.col("sex_id") * len(YEARS) + F.col("year_id")
    coverage = age_specific_facts.groupBy("pair", "region_id").agg(
        F.bit_or(bit_mask(sex_year_bit)).alias("detail")
    )

    all_age_facts = valid_facts.filter(F.col("age_group_id") == AGE_GROUP_IDS[ALL_AGES])
    facts_to_allocate = (
        Lookup.of(materialize(coverage), "pair", "region_id")
        .join_to(all_age_facts, "left")
        .filter(~has_bit("detail", sex_year_bit))
    )
    return (
        Lookup.of(materialize(age_distributions), *cohort_keys)
        .join_to(facts_to_allocate)
        .select("fact_id", *MEASURES, F.inline("pattern"))
        .selectExpr(
            "fact_id",
            "age_group_code",
            *[f"{name} * share {name}" for name in MEASURES],
        )
    )


@query
def fact_gap_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute deaths for each region's missing years so that gaps do not bias national trends."""
    return impute_years(*read_tables(spark, data_dir, "fact_burden", "dim_country"))


@query
def all_age_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all-age facts into the four age groups so all countries can be compared by age."""
    return disaggregate_all_ages(read_table(spark, data_dir, "fact_burden"))

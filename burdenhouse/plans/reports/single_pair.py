"""Reports for a single pair: trend, breakdown by sex, death rate and attributable share.

The named queries default to the smoking and lung cancer pair.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burdenhouse.catalog import query
from burdenhouse.codebooks import BENCHMARK_YEAR, POPULATIONS
from burdenhouse.functions.dimensions import (
    calendar_year,
    is_in_year,
    is_known_year,
    is_single_sex,
)
from burdenhouse.functions.literals import lookup_code
from burdenhouse.functions.numbers import (
    divide_and_round,
    sum_deaths,
    sum_measures,
    whole,
)
from burdenhouse.model import SEX_IDS, SEXES, SMOKING, Pair
from burdenhouse.plans.reports.countries import (
    filter_facts_by_country,
    read_facts_and_countries,
)


def _aggregate_by_country(
    facts: DataFrame, countries: DataFrame, pair: Pair, *extra_keys: str
) -> DataFrame:
    """Sum the pair's measures by country and `extra_keys`, then join the country dimension."""
    return (
        facts.filter(F.col("pair") == pair.name)
        .groupBy("country_id", *extra_keys)
        .agg(*sum_measures())
        .join(countries, "country_id")
    )


def _measure_aliases(pair: Pair) -> dict[str, str]:
    return {
        "total_deaths": f"total_{pair.report_suffix}_deaths",
        "attributable_deaths": f"attributable_{pair.report_suffix}_deaths",
    }


def yearly_trend(facts: DataFrame, countries: DataFrame, pair: Pair) -> DataFrame:
    """Return deaths as whole numbers, grouped and sorted by country name and year."""
    return (
        _aggregate_by_country(facts.filter(is_known_year()), countries, pair, "year_id")
        .groupBy("country_name", calendar_year())
        .agg(whole(sum_deaths("total_deaths")).alias(f"{pair.report_suffix}_deaths"))
        .orderBy("country_name", "year")
    )


def country_trend(
    facts: DataFrame, countries: DataFrame, pair: Pair, country_code: str
) -> DataFrame:
    """Return one country's deaths as whole numbers, grouped and sorted by year."""
    return (
        filter_facts_by_country(facts, countries, country_code)
        .filter((F.col("pair") == pair.name) & is_known_year())
        .groupBy(calendar_year())
        .agg(whole(sum_deaths("total_deaths")).alias(f"{pair.report_suffix}_deaths"))
        .orderBy("year")
    )


def deaths_by_sex(facts: DataFrame, countries: DataFrame, pair: Pair) -> DataFrame:
    """Return male and female deaths per country name; `position` 1 has the higher total."""
    sex_name = lookup_code("sex_id", {sex_id: name for sex_id, _, name in SEXES})
    rank_window = Window.partitionBy("country_name").orderBy(
        F.desc_nulls_first("total_deaths"), "sex_name"
    )
    return (
        _aggregate_by_country(facts.filter(is_single_sex()), countries, pair, "sex_id")
        .groupBy("country_name", sex_name.alias("sex_name"))
        .agg(*sum_measures())
        .withColumn("position", F.row_number().over(rank_window))
        .withColumnsRenamed(_measure_aliases(pair))
        .orderBy("country_name", "position")
    )


def deaths_per_million(
    facts: DataFrame,
    countries: DataFrame,
    pair: Pair,
    year: int,
    populations: Mapping[str, int],
) -> DataFrame:
    """Rank the countries in `populations` by deaths per million inhabitants."""
    population = lookup_code("country_code", populations)
    rate = divide_and_round(
        F.col("total_deaths"), population.cast("decimal(12,0)"), 1_000_000
    )
    rank_window = Window.partitionBy("year_id").orderBy(
        F.desc_nulls_first("deaths_per_million"), "country_code"
    )
    country_facts = filter_facts_by_country(facts, countries, *populations)
    return (
        _aggregate_by_country(
            country_facts.filter(is_in_year(year)), countries, pair, "year_id"
        )
        .withColumn("deaths_per_million", rate.cast("bigint"))
        .select(
            "country_code",
            "country_name",
            whole("total_deaths").alias(f"{pair.report_suffix}_deaths"),
            "deaths_per_million",
            F.row_number().over(rank_window).alias("position"),
        )
        .orderBy("position")
    )


def attributable_share(
    facts: DataFrame, countries: DataFrame, pair: Pair, year: int
) -> DataFrame:
    """Compute the percentage of a year's deaths attributable to the risk, per country name."""
    per_mille = divide_and_round(
        F.col("attributable_deaths"), F.col("total_deaths"), 1000
    )
    return (
        _aggregate_by_country(
            facts.filter(is_in_year(year)), countries, pair, "year_id"
        )
        .groupBy("country_name", calendar_year())
        .agg(*sum_measures())
        .withColumn("attributable_percentage", (per_mille / 10).cast("decimal(25,1)"))
        .withColumnsRenamed(_measure_aliases(pair))
        .orderBy("country_name")
    )


def fact_detail(
    facts: DataFrame, countries: DataFrame, pair: Pair, year: int, sex_code: str
) -> DataFrame:
    """Return the pair's unaggregated fact rows for one year and sex, with the country code."""
    return (
        facts.filter(F.col("pair") == pair.name)
        .filter(is_in_year(year) & (F.col("sex_id") == SEX_IDS[sex_code]))
        .join(countries, "country_id")
        .selectExpr(
            "fact_id",
            "country_code",
            "region_id",
            "age_group_id",
            f"total_deaths AS total_{pair.report_suffix}",
            f"attributable_deaths AS attr_{pair.report_suffix}",
        )
    )


@query
def usa_lung_cancer_trend(
    spark: SparkSession, data_dir: str, *, pair: Pair = SMOKING, country: str = "USA"
) -> DataFrame:
    """Report yearly lung cancer deaths in the USA."""
    return country_trend(*read_facts_and_countries(spark, data_dir), pair, country)


@query
def lung_cancer_trend_by_country(
    spark: SparkSession, data_dir: str, *, pair: Pair = SMOKING
) -> DataFrame:
    """Report yearly lung cancer deaths for each country."""
    return yearly_trend(*read_facts_and_countries(spark, data_dir), pair)


@query
def lung_cancer_by_sex(
    spark: SparkSession, data_dir: str, *, pair: Pair = SMOKING
) -> DataFrame:
    """Report total and smoking-attributable lung cancer deaths by country and sex."""
    return deaths_by_sex(*read_facts_and_countries(spark, data_dir), pair)


@query
def lung_cancer_per_million(
    spark: SparkSession,
    data_dir: str,
    *,
    pair: Pair = SMOKING,
    year: int = BENCHMARK_YEAR,
) -> DataFrame:
    """Rank the source countries by lung cancer deaths per million inhabitants in 2017."""
    return deaths_per_million(
        *read_facts_and_countries(spark, data_dir), pair, year, POPULATIONS
    )


@query
def lung_cancer_attributable_share(
    spark: SparkSession,
    data_dir: str,
    *,
    pair: Pair = SMOKING,
    year: int = BENCHMARK_YEAR,
) -> DataFrame:
    """Report the percentage of each country's 2017 lung cancer deaths attributable to smoking."""
    return attributable_share(*read_facts_and_countries(spark, data_dir), pair, year)


@query
def lung_cancer_female_detail(
    spark: SparkSession,
    data_dir: str,
    *,
    pair: Pair = SMOKING,
    year: int = BENCHMARK_YEAR,
) -> DataFrame:
    """Return the unaggregated fact rows for female lung cancer deaths in 2017."""
    return fact_detail(*read_facts_and_countries(spark, data_dir), pair, year, "F")

"""Regional reports. They use male and female facts and exclude the both-sexes rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burdenhouse.catalog import query
from burdenhouse.codebooks import BENCHMARK_YEAR
from burdenhouse.functions.dimensions import (
    calendar_year,
    is_in_year,
    is_known_year,
    is_single_sex,
)
from burdenhouse.functions.numbers import zero_if_null, ratio, sum_deaths
from burdenhouse.model import SUM_TYPE
from burdenhouse.operators.hierarchy import roll_up
from burdenhouse.operators.ordering import with_row_number
from burdenhouse.operators.skew import Lookup
from burdenhouse.operators.staging import materialize
from burdenhouse.sources.tables import read_table, read_tables

_MILLION = 1_000_000


def yearly_deaths(facts: DataFrame) -> DataFrame:
    """Sum non-null total deaths into `deaths` per region, pair and year."""
    return (
        facts.filter(is_single_sex() & is_known_year())
        .filter("region_id IS NOT NULL AND total_deaths IS NOT NULL")
        .groupBy("region_id", "pair", calendar_year())
        .agg(sum_deaths("total_deaths").alias("deaths"))
    )


def year_on_year(facts: DataFrame) -> DataFrame:
    """Return yearly deaths with the year-over-year change and a three-year rolling mean.

    The windows run over yearly aggregates, so each partition has at most eleven rows.
    """
    year_window = Window.partitionBy("region_id", "pair").orderBy("year")
    rolling_window = year_window.rangeBetween(-2, 0)
    is_consecutive_year = F.lag("year").over(year_window) == F.col("year") - 1
    previous_deaths = F.when(is_consecutive_year, F.lag("deaths").over(year_window))
    change = F.col("deaths") - previous_deaths
    mean = ratio(
        F.sum("deaths").over(rolling_window), F.count("*").over(rolling_window)
    )
    return yearly_deaths(facts).withColumns(
        {
            "change": change,
            "change_percent": ratio(100 * change, previous_deaths),
            "three_year_mean": mean,
        }
    )


def rank_regions_by_rate(
    facts: DataFrame, regions: DataFrame, countries: DataFrame
) -> DataFrame:
    """Rank regions by attributable deaths per million within each country, pair and year."""
    partition_keys = ["country_code", "pair", "year"]
    populated_regions = (
        regions.filter("population > 0")
        .join(countries, "country_id")
        .select("region_id", "country_code", "population")
    )
    deaths = F.col("attributable_deaths")
    rates = (
        facts.filter(is_single_sex() & is_known_year() & deaths.isNotNull())
        .groupBy("region_id", "pair", calendar_year())
        .agg(sum_deaths(deaths).alias("attributable_deaths"))
        .join(populated_regions, "region_id")
        .withColumn("per_million", ratio(deaths * _MILLION, F.col("population")))
    )
    ranked = with_row_number(
        rates, partition_keys, [F.desc("per_million"), "region_id"], "position"
    )
    country_rate = ratio(
        sum_deaths(deaths) * _MILLION, F.sum(F.col("population").cast("double"))
    )
    country_rates = ranked.groupBy(*partition_keys).agg(
        country_rate.alias("country_per_million")
    )
    return (
        Lookup.of(materialize(country_rates), *partition_keys)
        .join_to(ranked)
        .select(
            "region_id",
            "pair",
            "year",
            "country_code",
            "attributable_deaths",
            "per_million",
            "position",
            "country_per_million",
        )
    )


def roll_up_regions(facts: DataFrame, regions: DataFrame, year: int) -> DataFrame:
    """Sum region count, population and attributable deaths over each region and its descendants."""
    deaths = (
        facts.filter(is_single_sex() & is_in_year(year))
        .groupBy("region_id")
        .agg(sum_deaths("attributable_deaths").alias("deaths"))
    )
    region_measures = regions.join(deaths, "region_id", "left").select(
        "region_id",
        "parent_region_id",
        F.lit(1).cast("bigint").alias("regions"),
        zero_if_null("population").alias("population"),
        zero_if_null("deaths").cast(SUM_TYPE).alias("attributable_deaths"),
    )
    measure_columns = ["regions", "population", "attributable_deaths"]
    return roll_up(region_measures, "region_id", "parent_region_id", measure_columns)


@query
def region_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly deaths, year-over-year change and a three-year mean per region and pair."""
    return year_on_year(read_table(spark, data_dir, "fact_burden"))


@query
def region_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each country's regions by attributable deaths per million, per pair and year."""
    return rank_regions_by_rate(
        *read_tables(spark, data_dir, "fact_burden", "dim_region", "dim_country")
    )


@query
def region_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up population and 2017 attributable deaths through the region hierarchy."""
    return roll_up_regions(
        *read_tables(spark, data_dir, "fact_burden", "dim_region"), BENCHMARK_YEAR
    )

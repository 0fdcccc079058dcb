"""Standard reports comparing the four pairs by country and year."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenhouse.catalog import query
from burdenhouse.codebooks import BENCHMARK_YEAR, PUBLISHED_RANGES, USA_YEARS
from burdenhouse.functions.dimensions import (
    calendar_year,
    is_in_year,
    is_known_pair,
    is_known_year,
)
from burdenhouse.functions.literals import create_literal_df
from burdenhouse.functions.numbers import (
    zero_if_null,
    sum_deaths,
    sum_measures,
    sum_where,
    whole,
)
from burdenhouse.model import COUNTRIES, PAIRS, SUM_TYPE, YEARS, Pair
from burdenhouse.sources.tables import read_table, read_tables

SOURCE_COUNTRIES = tuple(code for _, code, _ in COUNTRIES)


def read_facts_and_countries(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "fact_burden", "dim_country")


def filter_facts_by_country(
    facts: DataFrame, countries: DataFrame, *country_codes: str
) -> DataFrame:
    """Filter facts by country code. Ids are collected first to enable predicate pushdown."""
    country_rows = (
        countries.filter(F.col("country_code").isin(*country_codes))
        .select("country_id")
        .collect()
    )
    return facts.filter(
        F.col("country_id").isin([country.country_id for country in country_rows])
    )


def _aggregate_by_year(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Sum the measures per pair, country and year, then join the country dimension."""
    return (
        facts.filter(is_known_pair() & is_known_year())
        .groupBy("pair", "country_id", calendar_year())
        .agg(*sum_measures())
        .join(countries, "country_id")
    )


def _sum_for_pair(pair: Pair, measure: str) -> Column:
    return sum_where(F.col("pair") == pair.name, measure).cast(SUM_TYPE)


def build_wide_report(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Pivot total and attributable deaths by pair, as whole numbers.

    Returns one row for each country and year with at least one non-null total.
    """
    measures = [
        whole(zero_if_null(_sum_for_pair(pair, measure))).alias(
            f"{prefix}_{pair.report_suffix}"
        )
        for pair in PAIRS
        for prefix, measure in (
            ("total", "total_deaths"),
            ("attr", "attributable_deaths"),
        )
    ]
    return (
        _aggregate_by_year(facts, countries)
        .groupBy("country_code", "country_name", "year")
        .agg(F.count("total_deaths").alias("totals"), *measures)
        .filter("totals > 0")
        .drop("totals")
        .orderBy("country_name", "year", "country_code")
    )


def pivot_totals_by_pair(
    facts: DataFrame,
    countries: DataFrame,
    country_codes: Collection[str] = SOURCE_COUNTRIES,
) -> DataFrame:
    """Pivot whole-number total deaths by pair, for each country name and year found in any pair."""
    totals = [
        whole(zero_if_null(_sum_for_pair(pair, "total_deaths"))).alias(
            pair.report_label
        )
        for pair in PAIRS
    ]
    return (
        _aggregate_by_year(
            filter_facts_by_country(facts, countries, *country_codes), countries
        )
        .groupBy("country_name", "year")
        .agg(*totals)
        .orderBy("country_name", "year")
    )


def compare_risks(
    facts: DataFrame, countries: DataFrame, country_code: str, years: Sequence[int]
) -> DataFrame:
    """Return one country's total deaths per pair for each given year, or null where missing."""
    totals = [
        _sum_for_pair(pair, "total_deaths").alias(pair.report_label) for pair in PAIRS
    ]
    yearly_sums = (
        filter_facts_by_country(facts, countries, country_code)
        .filter(is_known_pair() & is_known_year())
        .groupBy("pair", calendar_year())
        .agg(*sum_measures())
    )
    return (
        create_literal_df(facts.sparkSession, [(year,) for year in years], year="int")
        .join(yearly_sums, "year", "left")
        .groupBy("year")
        .agg(*totals)
        .orderBy("year")
    )


def row_counts(facts: DataFrame) -> DataFrame:
    """Return the row count of each fact table, followed by a TOTAL row."""
    counts = [
        F.count_if(F.col("pair") == pair.name).alias(pair.fact_table) for pair in PAIRS
    ]
    return (
        facts.agg(*counts)
        .withColumn("TOTAL", sum(F.col(pair.fact_table) for pair in PAIRS))
        .unpivot([], None, "table_name", "total_records")
    )


def check_expected_ranges(
    facts: DataFrame,
    countries: DataFrame,
    ranges: Sequence[tuple[str, str, int, int]] = PUBLISHED_RANGES,
    year: int = BENCHMARK_YEAR,
) -> DataFrame:
    """Check a year's attributable deaths against each (country code, pair, low, high) range."""
    expected = create_literal_df(
        facts.sparkSession,
        ranges,
        country_code="string",
        pair="string",
        low="long",
        high="long",
    )
    actual = (
        filter_facts_by_country(facts, countries, *(code for code, _, _, _ in ranges))
        .filter(
            is_in_year(year) & F.col("pair").isin([pair for _, pair, _, _ in ranges])
        )
        .groupBy("country_id", "pair")
        .agg(sum_deaths("attributable_deaths").alias("attributable_deaths"))
        .join(countries, "country_id")
    )
    deaths = F.col("attributable_deaths")
    range_status = (
        F.when(deaths.isNull(), "missing")
        .when(deaths < F.col("low"), "below")
        .when(deaths > F.col("high"), "above")
        .otherwise("within")
    )
    return expected.join(actual, ["country_code", "pair"], "left").select(
        *expected.columns, deaths, range_status.alias("verdict")
    )


@query
def burden_report_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total and attributable deaths for all four pairs per country and year."""
    return build_wide_report(*read_facts_and_countries(spark, data_dir))


@query
def warehouse_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source countries' total deaths across the four fact tables, dropping no rows."""
    return pivot_totals_by_pair(*read_facts_and_countries(spark, data_dir))


@query
def usa_risk_comparison(
    spark: SparkSession, data_dir: str, *, country: str = "USA"
) -> DataFrame:
    """Compare yearly deaths across the four pairs for one country, the USA by default."""
    years = USA_YEARS if country == "USA" else YEARS
    return compare_risks(*read_facts_and_countries(spark, data_dir), country, years)


@query
def fact_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count of each fact table and the grand total."""
    return row_counts(read_table(spark, data_dir, "fact_burden"))


@query
def published_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check attributable deaths for 2017 against ranges from official sources."""
    return check_expected_ranges(*read_facts_and_countries(spark, data_dir))

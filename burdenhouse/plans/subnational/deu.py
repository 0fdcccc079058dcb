"""DEU indicators by area. The source stores the area code in the `country` column."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenhouse.catalog import query
from burdenhouse.codebooks import (
    DEU_EXPOSURE_TABLES,
    DEU_FRACTIONS,
    DEU_POPULATION_TABLE,
    DEU_RATE_TABLES,
)
from burdenhouse.functions.dimensions import within
from burdenhouse.functions.literals import code_to_label
from burdenhouse.functions.numbers import zero_if_null
from burdenhouse.functions.text import age_group_from_range, sex_from_text
from burdenhouse.model import BOTH_SEXES, MEASURES, YEARS
from burdenhouse.operators.attribution import (
    compute_deaths_from_rates,
    apply_attributable_fraction,
)
from burdenhouse.operators.staging import evaluate_once
from burdenhouse.sources.tables import read_table

# Relative tolerance: means of equal values can differ this much from floating-point error alone.
_ROUNDING_TOLERANCE = 1e-12


def read_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "deu_indicators")


def _filter_indicators(indicators: DataFrame, tables: Iterable[str]) -> DataFrame:
    return indicators.filter(
        F.col("source_table").isin(*tables) & within("year", YEARS)
    ).select("*", evaluate_once(sex_code=sex_from_text(F.col("sex"))))


def filter_single_sex_indicators(
    indicators: DataFrame, tables: Iterable[str]
) -> DataFrame:
    """Filter to male and female rows from `tables` in the warehouse's years, adding `sex_code`."""
    return _filter_indicators(indicators, tables).filter(
        F.col("sex_code") != BOTH_SEXES
    )


def filter_area_indicators(indicators: DataFrame, tables: Iterable[str]) -> DataFrame:
    return filter_single_sex_indicators(
        indicators.filter("country IS NOT NULL"), tables
    )


def population_by_age_group(indicators: DataFrame) -> DataFrame:
    """Sum population per area, sex, age group and year; labels without a range are `unmapped`."""
    age_group = F.coalesce(age_group_from_range(F.col("age_group")), F.lit("unmapped"))
    return (
        _filter_indicators(
            indicators.filter("country IS NOT NULL"), [DEU_POPULATION_TABLE]
        )
        .groupBy("country", "sex_code", age_group.alias("age_group_code"), "year")
        .agg(
            zero_if_null(F.sum("value")).alias("population"),
            F.count("*").alias("source_rows"),
        )
    )


def exposure_totals(indicators: DataFrame) -> DataFrame:
    """Sum each exposure indicator per sex and year, across all ages and areas."""
    return (
        filter_single_sex_indicators(indicators, DEU_EXPOSURE_TABLES.values())
        .groupBy("source_table", "sex_code", "year")
        .agg(
            zero_if_null(F.sum("value")).alias("exposure_sum"),
            F.count("*").alias("source_rows"),
        )
    )


def area_burden(indicators: DataFrame) -> DataFrame:
    """Compute deaths per area, pair, sex and year from area-level rates and population."""
    area_indicators = filter_area_indicators(
        indicators, [DEU_POPULATION_TABLE, *DEU_RATE_TABLES.values()]
    )
    area_indicators = area_indicators.withColumns(
        {
            "pair": code_to_label("source_table", DEU_RATE_TABLES),
            "source_order": F.col("row_no"),
        }
    )
    return (
        compute_deaths_from_rates(area_indicators, ["country", "sex_code", "year"])
        .withColumn("attributable_deaths", apply_attributable_fraction(DEU_FRACTIONS))
        .select("country", "pair", "sex_code", "year", "rate", "population", *MEASURES)
    )


def exposure_correlation(indicators: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of mean exposure and latest death rate per pair and sex.

    Each data point is an area and year with both values. Negative values indicate missing data
    and are excluded. The correlation is null with fewer than three points, or if either variable
    is constant.
    """
    tables_by_pair = {
        pair: (table, DEU_RATE_TABLES[pair])
        for pair, table in DEU_EXPOSURE_TABLES.items()
    }
    is_exposure = F.col("source_table").isin(*DEU_EXPOSURE_TABLES.values())
    points = (
        filter_area_indicators(
            indicators.filter("value >= 0"), sum(tables_by_pair.values(), ())
        )
        .groupBy(
            code_to_label("source_table", tables_by_pair).alias("pair"),
            "sex_code",
            "country",
            "year",
        )
        .agg(
            F.avg(F.when(is_exposure, F.col("value"))).alias("exposure"),
            F.max_by("value", F.when(~is_exposure, F.col("row_no"))).alias("rate"),
        )
        .dropna(subset=["exposure", "rate"])
    )

    def has_variance(column: str) -> Column:
        return F.max(column) - F.min(column) > F.max(column) * _ROUNDING_TOLERANCE

    stddev_product = F.stddev_pop("exposure") * F.stddev_pop("rate")
    pearson = F.try_divide(F.covar_pop("exposure", "rate"), stddev_product)
    is_defined = (F.count("*") >= 3) & has_variance("exposure") & has_variance("rate")
    return points.groupBy("pair", "sex_code").agg(
        F.count("*").alias("points"),
        F.avg("exposure").alias("mean_exposure"),
        F.avg("rate").alias("mean_rate"),
        F.when(is_defined, pearson).alias("correlation"),
    )


@query
def deu_population_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each DEU area's population by warehouse age group, parsed from free-text labels."""
    return population_by_age_group(read_indicators(spark, data_dir))


@query
def deu_exposure_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the DEU tobacco, alcohol and air pollution indicators across ages and areas."""
    return exposure_totals(read_indicators(spark, data_dir))


@query
def deu_area_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and attributable deaths per DEU area from its rates and population."""
    return area_burden(read_indicators(spark, data_dir))


@query
def deu_exposure_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each DEU risk indicator with its disease's death rate across areas and years."""
    return exposure_correlation(read_indicators(spark, data_dir))

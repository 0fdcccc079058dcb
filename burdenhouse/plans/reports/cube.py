"""Deaths for every combination of the four dimensions, with all subtotals."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenhouse.catalog import query
from burdenhouse.functions.dimensions import (
    age_group_code,
    calendar_year,
    is_known_age_group,
    is_known_year,
    sex_code,
    is_single_sex,
)
from burdenhouse.functions.numbers import ratio, sum_measures
from burdenhouse.model import NATIONAL_CELL_KEY
from burdenhouse.plans.reports.countries import read_facts_and_countries

SUBTOTAL_MARKER = "*"

_DIMENSIONS = ("country_code", "sex_code", "age_group_code", "year")


def build_subtotal_cube(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Build a cube of male and female facts for each pair; `*` marks a rolled-up dimension.

    Facts are pre-aggregated across regions, so the cube expands only the national cells.
    """
    national_cells = (
        facts.filter(is_single_sex() & is_known_age_group() & is_known_year())
        .groupBy(*NATIONAL_CELL_KEY)
        .agg(F.count("*").alias("facts"), *sum_measures())
        .join(countries, "country_id")
        .select(
            "*",
            sex_code(),
            age_group_code(),
            calendar_year().cast("string").alias("year"),
        )
    )
    grouping_sets = [
        ["pair", *subset]
        for size in range(len(_DIMENSIONS) + 1)
        for subset in combinations(_DIMENSIONS, size)
    ]
    return (
        national_cells.groupingSets(grouping_sets, "pair", *_DIMENSIONS)
        .agg(F.sum("facts").alias("facts"), *sum_measures())
        .fillna(SUBTOTAL_MARKER, list(_DIMENSIONS))
        .withColumn("share", ratio(F.col("attributable_deaths"), F.col("total_deaths")))
    )


@query
def burden_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deaths and attributable shares by country, sex, age group and year, with subtotals."""
    return build_subtotal_cube(*read_facts_and_countries(spark, data_dir))

"""Standard analyses of a published warehouse, for any pair, country and year."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burdenhouse.catalog import query
from burdenhouse.codebooks import POPULATIONS
from burdenhouse.functions.dimensions import (
    calendar_year,
    is_in_year,
    is_known_pair,
    is_known_year,
)
from burdenhouse.functions.literals import lookup_code
from burdenhouse.functions.numbers import divide_and_round, sum_deaths, sum_measures
from burdenhouse.model import MEASURES, SEX_IDS, Pair
from burdenhouse.plans.warehouse.load import Warehouse, load_or_warn

log = logging.getLogger(__name__)


def analyse(
    warehouse: Warehouse,
    pair: Pair | None = None,
    country: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Compute deaths (total and by sex), attributable share and rate per pair, country and year.

    `position` ranks countries by rate within each pair and year; those without a known
    population rank last. The `pair`, `country` and `year` arguments only filter the output rows
    and do not affect their values.
    """
    total, attributable = map(F.col, MEASURES)
    sums_by_sex = [
        sum_deaths(F.when(F.col("sex_id") == SEX_IDS[code], total)).alias(name)
        for code, name in (("M", "male_deaths"), ("F", "female_deaths"))
    ]
    population = lookup_code("country_code", POPULATIONS).cast("decimal(12,0)")
    percentage = divide_and_round(attributable, total, 1000) / 10
    rank_window = Window.partitionBy("pair", "year").orderBy(
        F.desc("deaths_per_million"), "country_code"
    )
    return (
        warehouse.facts.filter(
            is_known_pair() if pair is None else F.col("pair") == pair.name
        )
        .filter(is_known_year() if year is None else is_in_year(year))
        .groupBy("pair", "country_id", calendar_year())
        .agg(*sum_measures(), *sums_by_sex)
        .join(warehouse.countries, "country_id")
        .select(
            *(
                "pair",
                "country_code",
                "year",
                *MEASURES,
                "male_deaths",
                "female_deaths",
            ),
            percentage.cast("decimal(25,1)").alias("attributable_percentage"),
            divide_and_round(total, population, 10**6)
            .cast("bigint")
            .alias("deaths_per_million"),
        )
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.lit(True) if country is None else F.col("country_code") == country)
        .orderBy("pair", "year", "position")
    )


@query
def warehouse_analysis(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
    pair: Pair | None = None,
    country: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Load the warehouse from the raw files, log its verification totals and run the analysis.

    To query again without reloading, use the warehouse at `output` with `analyse` or any of the
    named reports.
    """
    warehouse = load_or_warn(spark, data_dir, output, strict)
    for row in warehouse.verification.collect():
        log.info("verified: %s", row.asDict())
    return analyse(warehouse, pair, country, year)

"""SWE registry data by region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenhouse import codebooks
from burdenhouse.catalog import query
from burdenhouse.functions.dimensions import within
from burdenhouse.functions.literals import lookup_code
from burdenhouse.model import YEARS
from burdenhouse.operators.attribution import apply_attributable_fraction
from burdenhouse.plans.extraction.swe import conformed_codes, is_pair_count
from burdenhouse.sources.tables import read_tables


def deduplicate_year_lookup(year_lookup: DataFrame) -> DataFrame:
    """Deduplicate by `year_id`, keeping the last row's `year` and a `lookup_rows` count."""
    return year_lookup.groupBy("year_id").agg(
        F.count("*").alias("lookup_rows"), F.max_by("year", "row_no").alias("year")
    )


def factor_totals(exposures: DataFrame, year_lookup: DataFrame) -> DataFrame:
    """Sum positive exposure values per year id, sex and factor, across all regions."""
    sex_codes_by_id = codebooks.SINGLE_SEX_BY_ID
    return (
        exposures.filter(within("gender_id", sex_codes_by_id))
        .filter("value_pct > 0 AND year_id IS NOT NULL AND faktor_id IS NOT NULL")
        .groupBy(
            "year_id",
            lookup_code("gender_id", sex_codes_by_id).alias("sex_code"),
            "faktor_id",
        )
        .agg(F.sum("value_pct").alias("value_sum"), F.count("*").alias("source_rows"))
        .join(deduplicate_year_lookup(year_lookup), "year_id", "left")
        .select("year_id", "sex_code", "faktor_id", "year", "value_sum", "source_rows")
    )


def region_burden(registry: DataFrame, year_lookup: DataFrame) -> DataFrame:
    """Sum deaths per region, pair, sex and year, combining year ids that map to the same year."""
    years = deduplicate_year_lookup(year_lookup).filter(within("year", YEARS))
    return (
        registry.filter(is_pair_count())
        .filter("region_id IS NOT NULL AND death_cases > 0")
        .join(years, "year_id")
        .withColumns(conformed_codes())
        .groupBy("region_id", "pair", "sex_code", "year")
        .agg(F.sum("death_cases").alias("total_deaths"))
        .withColumns(
            {
                "attributable_deaths": apply_attributable_fraction(
                    codebooks.SWE_FRACTIONS
                ),
                "attributable_low": apply_attributable_fraction(
                    codebooks.SWE_LOW_FRACTIONS
                ),
                "attributable_high": apply_attributable_fraction(
                    codebooks.SWE_HIGH_FRACTIONS
                ),
            }
        )
    )


@query
def swe_factor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the SWE risk factor indicators across all regions."""
    return factor_totals(*read_tables(spark, data_dir, "swe_faktor_data", "swe_rok"))


@query
def swe_region_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attributable deaths per SWE region, with low and high bounds from fixed fractions."""
    return region_burden(*read_tables(spark, data_dir, "swe_disease_data", "swe_rok"))

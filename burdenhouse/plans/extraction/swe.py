"""SWE: registered deaths, summed over regions, times a fixed attributable fraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenhouse.codebooks import SINGLE_SEX_BY_ID, SWE_DISEASES, SWE_FRACTIONS
from burdenhouse.functions.dimensions import within
from burdenhouse.functions.literals import code_to_label, lookup_code
from burdenhouse.model import ALL_AGES, RECORD_COLUMNS, YEARS
from burdenhouse.operators.attribution import apply_attributable_fraction
from burdenhouse.plans.extraction.cells import cell_key_when
from burdenhouse.sources.dump_layouts import SWE_REGISTRY, SWE_YEARS


def conformed_codes() -> dict[str, Column]:
    return {
        "pair": code_to_label("disease_id", SWE_DISEASES),
        "sex_code": lookup_code("gender_id", SINGLE_SEX_BY_ID),
    }


def is_pair_count() -> Column:
    """Return whether a registry row is a single-sex count for one of the four diseases."""
    return F.col("disease_id").isin(*SWE_DISEASES.values()) & within(
        "gender_id", SINGLE_SEX_BY_ID
    )


def cell() -> Column:
    """Build the cell key for registry counts and year lookup rows.

    The registry marks suppressed counts as negative, so only positive counts are summed.
    """
    year_id = F.col("year_id")
    return F.coalesce(
        cell_key_when(
            is_pair_count() & (F.col("measure") > 0),
            year_id=year_id,
            **conformed_codes()
        ),
        cell_key_when(F.col("table_name") == SWE_YEARS.table_name, year_id=year_id),
    )


def decode_registry_years(cells: DataFrame) -> DataFrame:
    """Join registry cells to the year lookup, keeping only years that the warehouse covers."""
    years = (
        cells.filter(F.col("source") == SWE_YEARS.table_name)
        .select("year_id", F.col("last_value").cast("int").alias("year"))
        .filter(within("year", YEARS))
    )
    counts = cells.filter(F.col("source") == SWE_REGISTRY.table_name)
    return (
        counts.drop("year")
        .join(years, "year_id")
        .withColumn("age_group_code", F.lit(ALL_AGES))
    )


def records(cells: DataFrame) -> DataFrame:
    """Build records with their `source_year_id`. Two ids for the same year yield two records."""
    return (
        decode_registry_years(cells)
        .withColumn("total_deaths", F.col("value_sum"))
        .withColumn("attributable_deaths", apply_attributable_fraction(SWE_FRACTIONS))
        .select(*RECORD_COLUMNS, F.col("year_id").alias("source_year_id"))
    )

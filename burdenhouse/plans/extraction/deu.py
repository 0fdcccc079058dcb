"""DEU: death rate times population times a fixed attributable fraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenhouse.codebooks import DEU_FRACTIONS, DEU_POPULATION_TABLE, DEU_RATE_TABLES
from burdenhouse.functions.dimensions import within
from burdenhouse.functions.literals import code_to_label
from burdenhouse.functions.text import sex_from_text
from burdenhouse.model import ALL_AGES, BOTH_SEXES, RECORD_COLUMNS, YEARS
from burdenhouse.operators.attribution import (
    compute_deaths_from_rates,
    apply_attributable_fraction,
)
from burdenhouse.plans.extraction.cells import cell_key_when


def cell() -> Column:
    """Build the cell key for single-sex rate and population rows, ignoring area and age."""
    sex_code = sex_from_text(F.col("sex"))
    is_eligible = (
        F.col("table_name").isin(DEU_POPULATION_TABLE, *DEU_RATE_TABLES.values())
        & within("year", YEARS)
        & F.isnotnull("measure")
        & (sex_code != BOTH_SEXES)
    )
    return cell_key_when(
        is_eligible,
        pair=code_to_label("table_name", DEU_RATE_TABLES),
        sex_code=sex_code,
        age_group_code=F.lit(ALL_AGES),
        year=F.col("year"),
    )


def records(cells: DataFrame) -> DataFrame:
    """Build records from each pair's last rate and the summed population (cells with no pair)."""
    cell_values = cells.withColumn("value", F.nvl2("pair", "last_value", "value_sum"))
    return (
        compute_deaths_from_rates(
            cell_values, ["country_code", "sex_code", "age_group_code", "year"]
        )
        .withColumn("attributable_deaths", apply_attributable_fraction(DEU_FRACTIONS))
        .select(*RECORD_COLUMNS)
    )
